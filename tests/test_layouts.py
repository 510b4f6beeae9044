import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from litsieve.jobs.ingest import flatten_records
from litsieve.operators import corpus, descriptives, layouts, quality, reshape
from litsieve.operators.authors import widen_authors
from litsieve.plans.tables import table
from litsieve.sources.works import scan_works
from tests.support import assert_same_rows, frame, collect_rows


@pytest.mark.parametrize("named_files", [0, 100])
def test_scan_handles_schema_drift_across_files(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr("litsieve.sources.works.MAX_NAMED_FILES", named_files)
    files = {
        "0": {"doi": ["a"], "year": [2020], "title": [None], "author": [None]},
        "1": {
            "year": [2021.0, math.nan, 2.5],
            "doi": ["b", "c", "d"],
            "volume": [7, 8, 9],
        },
        "more/2": {
            "DOI": ["e"],
            "title": [["First", "Second"]],
            "published": [{"date-parts": [[1999, 1]]}],
            "author": [[{"family": "Ng", "ORCID": "o", "suffix": "Jr"}]],
        },
        "_hidden/3": {"doi": ["unseen"]},
    }
    for name, columns in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    works = scan_works(spark, str(tmp_path))
    assert dict(works.dtypes) == {
        name: dtype.simpleString() for name, dtype in layouts.WIDE_COLUMN_TYPES.items()
    }
    assert sorted(
        collect_rows(
            works, "doi", "year", "title", "volume", "family_1", "author.orcid"
        )
    ) == [
        ("a", 2020, None, None, None, None),
        ("b", 2021, None, "7", None, None),
        ("c", None, None, "8", None, None),
        ("d", None, None, "9", None, None),
        ("e", 1999, "First", None, "Ng", ["o"]),
    ]


def test_non_parquet_files_are_ignored(spark, tmp_path):
    pq.write_table(pa.table({"doi": ["a"]}), tmp_path / "0.parquet")
    (tmp_path / "notes.txt").write_text("not Parquet")
    assert collect_rows(scan_works(spark, str(tmp_path), columns=["doi"])) == [("a",)]


def test_partition_columns_are_read(spark, tmp_path):
    df = frame(spark, "doi string, type string, year int", ("a", "book", 2020))
    df.write.partitionBy("type", "year").parquet(str(tmp_path / "works"))
    works = scan_works(spark, str(tmp_path / "works"), columns=df.columns)
    assert collect_rows(works) == [("a", "book", 2020)]


def test_conform_raises_on_incompatible_type(spark):
    with pytest.raises(PySparkException, match="cannot read a stored string"):
        layouts.conform(frame(spark, "author string", ("Ng",)), "author").collect()


@pytest.mark.parametrize(
    "operator",
    [corpus.select_corpus, quality.validate_works, descriptives.affiliation_trends],
)
def test_results_match_across_layouts(spark, odd, operator):
    nested = table(spark, odd, "works")
    expected = collect_rows(operator(nested))
    for works in (flatten_records(nested), widen_authors(flatten_records(nested))):
        assert_same_rows(collect_rows(operator(works)), expected)


def test_flattens_structs_and_standardizes_column_names(spark):
    df = frame(
        spark,
        "`A-b` struct<`c.d`: int, e: array<struct<f: int>>>",
        ((1, [(2,)]),),
        (None,),
    )
    flattened = reshape.standardize_headers(reshape.flatten_structs(df))
    assert flattened.columns == ["a_b_c_d", "a_b_e"]
    assert collect_rows(flattened) == [(1, [{"f": 2}]), (None, None)]
    with pytest.raises(ValueError, match="a_b"):
        reshape.standardize_headers(frame(spark, "`a-b` int, `A.B` int"))


def test_duplicates_across_shards_count_as_one_version(spark):
    works = frame(
        spark,
        "doi string, title string, shard string",
        ("a", "T", "1"),
        ("a", "T", "2"),
    )
    assert collect_rows(quality.find_duplicate_dois(works)) == [("a", 2, 1, 1)]


def test_lookup_accepts_single_id_or_list(spark):
    papers = frame(spark, "uuid string", ("ab",), ("ab",), ("a",), ("AB",))
    counts = [
        corpus.lookup_ids(papers, ids).count() for ids in ("ab", ["a", "a", "x"], [])
    ]
    assert counts == [2, 1, 0]
