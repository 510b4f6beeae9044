import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from litsieve.functions import records, text, vectors


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, dtype, cases):
        df = spark.createDataFrame([(value,) for value, _ in cases], f"value {dtype}")
        results = [row[0] for row in df.select(column_fn("value")).collect()]
        assert results == [expected for _, expected in cases]

    return assert_cases


def test_publication_year(check):
    cases = [
        ([[2020, 1], [1999]], 2020),
        ([[None]], None),
        ([[]], None),
        ([], None),
        (None, None),
    ]
    check(records.publication_year, "array<array<int>>", cases)


def test_affiliation_names_distinguishes_empty_input_from_null_names(check):
    cases = [
        ([("U",), (None,), None, ("U",)], ["U", "U"]),
        ([(None,)], []),
        ([], None),
        (None, None),
    ]
    check(records.affiliation_names, "array<struct<name: string>>", cases)


def test_paper_id_is_case_sensitive(check):
    check(
        records.paper_id,
        "string",
        [("10.5555/a", "2948d23a2d"), ("10.5555/A", "d054a62160")],
    )


def test_doi_key(check):
    cases = [
        (" doi:10.5/AÉ  ", "10.5/aÉ"),
        ("110.1/10.2\t", "10.1/10.2\t"),
        ("n/a", None),
    ]
    check(records.doi_key, "string", cases)


def test_pdf_stem(check):
    check(
        records.pdf_stem,
        "string",
        [("x/a.v2.pdf", "a.v2"), ("a.pdf", "a"), ("x/.pdf", "")],
    )


def test_clean_abstract(check):
    cases = [
        ("Abstraction and ABSTRACT", "ion and ABSTRACT"),
        ("<p>one</p><p>two</p>", "onetwo"),
        ("p < 0.05 and n > 30", "p  30"),
        ("a\n\nb &amp; c", "a  b &amp; c"),
        ("Abs<i></i>tract", "Abstract"),
        ("<jats:title>Abstract</jats:title>", ""),
        ("\u3000\n\tx\u200b\r\u00a0", "\tx\u200b\r"),
        (None, None),
    ]
    check(text.clean_abstract, "string", cases)


def test_keyword_matching_ignores_case_and_includes_markup(check):
    cases = [("<JATS:p>É", True), ("jats", False), ("ja<b>ts é", False)]
    check(lambda value: text.has_all_keywords(value, ["jats", "é"]), "string", cases)
    check(
        lambda value: text.has_all_keywords(value, "it's a.b"),
        "string",
        [("It's a\rb", True)],
    )
    check(lambda value: text.has_all_keywords(value, []), "string", [("", True)])


def test_phrases_match_literally_on_word_boundaries(check):
    cases = [
        ("use C++ code.", True),
        ("_c++ codeé", True),
        ("c++ codes", False),
        ("cc code", False),
    ]
    check(lambda value: text.has_phrase(value, "c++ code"), "string", cases)


def test_topic_uses_first_matching_rule(check):
    cases = [
        ("Building codes for urban heat", "heat_codes"),
        ("suburban growth", "urban_planning"),
        ("Urban heat", "other"),
        ("After the wildfire", "other"),
        (None, "other"),
    ]
    check(text.topic_of, "string", cases)
    check(
        lambda title: text.topic_of(title, [("b", "y"), ("a", "x")]),
        "string",
        [("xy", "b")],
    )


def test_terms_are_ascii_alphanumeric(check):
    cases = [
        ("İzvaril 300\u212a a_B b", ["zvaril", "300", "a", "b"]),
        ("気温", []),
        (None, []),
    ]
    check(text.distinct_terms, "string", cases)


def test_is_valid_vector(check):
    invalid_vectors = [
        [0.0, -0.0],
        [1.0],
        [],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        None,
    ]
    cases = [([0.0, -1.0], True), *[(vector, False) for vector in invalid_vectors]]
    check(lambda vector: vectors.is_valid_vector(vector, 2), "array<float>", cases)


def test_cosine_similarity_is_null_when_undefined(check):
    invalid_vectors = [[0.0, 0.0], [1.0], [math.nan, 1.0], [math.inf, 1.0], None]
    cases = [
        ([3.0, 4.0], 0.6),
        ([3e38, 0.0], 1.0),
        *[(vector, None) for vector in invalid_vectors],
    ]
    check(
        lambda vector: vectors.cosine_similarity(vector, F.lit([1.0, 0.0])),
        "array<float>",
        cases,
    )


def test_validate_vector_rejects_wrong_dimension(check):
    with pytest.raises(PySparkException, match="must have 2 entries"):
        check(
            lambda vector: vectors.validate_vector(vector, 2),
            "array<double>",
            [([1.0], None)],
        )
