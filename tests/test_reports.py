"""Tests for reports on a small synthetic dataset with hand-computed expected rows."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from litsieve.plans import (
    authors,
    corpus,
    descriptives,
    embeddings,
    fulltext,
    records,
    topics,
)
from litsieve.plans.tables import SCHEMAS
from tests.support import assert_same_rows, collect_rows

NG = {
    "given": "Ada",
    "family": "Ng",
    "affiliation": [{"name": None}, {"name": "North"}],
}
LI = {"given": "Bo", "family": "Li", "affiliation": [{"name": "South"}]}
GROUP = {"name": "The Study Group"}
MATCHING_ABSTRACT = "<p>Adaptations, MORTALITY, temperature</p>"
PDF = [{"url": "u", "content_type": "application/pdf"}]
ONES = [1.0] * 768


def work(doi, year, author_list, citation_count, venue, abstract, **overrides):
    return {
        "doi": doi,
        "type": "journal-article",
        "published": {"date_parts": [[year]]},
        "author": author_list,
        "is_referenced_by_count": citation_count,
        "container_title": venue,
        "publisher": "Press",
        "abstract": abstract,
    } | overrides


WORKS = [
    *[
        work(
            "a",
            2019,
            [NG, LI, NG],
            5,
            "Heat",
            MATCHING_ABSTRACT,
            title="On climate adaptation",
        )
    ]
    * 2,
    work("b", 2020, [NG], 2, "Heat", MATCHING_ABSTRACT, link=PDF),
    work("b", 2020, [LI, NG], 3, "Heat", "adaptation and mortality"),
    work("c", 2020, [NG], None, "Heat", "", title="Climate adaptation"),
    work("A", None, [GROUP, LI], 1, None, MATCHING_ABSTRACT),
    work("d", 2020, [LI], 9, None, MATCHING_ABSTRACT, type="book"),
    work("e", 2021, [LI], 0, None, MATCHING_ABSTRACT),
    work("f", 2021, None, 4, "Cold", None),
]
PAPERS = [
    *[{"uuid": "ok", "doi": "a", "year": 2020, "title": "Heat alert systems"}] * 2,
    {"uuid": "twice", "doi": "b", "year": 2020, "title": "Urban trees and smoke"},
    {"uuid": "zero", "doi": "c", "year": 2020},
    {"uuid": "nan", "doi": "d", "year": 2021, "title": "Building codes and urban heat"},
    {"uuid": "bare", "doi": "e"},
]
VECTORS = [("ok", ONES), ("ok", ONES), ("twice", ONES), ("twice", [2.0] * 768)]
VECTORS += [("zero", [0.0] * 768), ("nan", [math.nan] * 768), ("nan", [0.0] * 768)]
VECTORS += [("stray", [1.0])]
FILES = [
    ("papers/ok.pdf", 0),
    ("old/ok.pdf", 9),
    ("papers/zero.pdf", 0),
    ("papers/nan.PDF", 9),
]
ENTRIES = [
    {"uuid": "K1", "doi": "n/a", "title": "climate ADAPTATION!"},
    {"uuid": "K2", "doi": "doi:10.1/X ", "title": "On suburban smoke"},
    {"doi": "10.1/x"},
]
# (pos, level, text) blocks of an orphan document with no matching paper.
BLOCKS = [(0, None, "Before"), (2, 1, "A"), (3, 3, "B"), (5, None, "b"), (5, None, "b")]
BLOCKS += [(6, 2, None), (7, None, "c"), (9, 1, "D")]

EXPECTED = {
    authors.coauthor_groups: [
        ("Ada", "Ng", "Bo", "Li", 2),
        ("Bo", "Li", "Bo", "Li", 2),
    ],
    authors.author_profiles: [
        ("Ada", "Ng", 3, 3, 2019, 2020, 8, 2),
        ("Bo", "Li", 5, 3, 2019, 2021, 18, 3),
    ],
    descriptives.affiliation_counts: [("North", 2, 1), ("South", 2, 1)],
    descriptives.affiliation_trends: [
        (2019, 1, "North", 2, 0),
        (2020, 1, "North", 2, 2),
        (2020, 2, "South", 2, 0),
        (2021, 1, "South", 1, 2),
    ],
    descriptives.title_match_counts: [
        (2019, 1, 1, 1.0),
        (2020, 2, 0, 0.0),
        (2021, 2, 0, 0.0),
        (None, 1, 0, 0.0),
    ],
    descriptives.most_cited_by_year: [
        (2020, 1, "a", "Heat alert systems", 5),
        (2020, 2, "b", "Urban trees and smoke", 3),
        (2021, 1, "d", "Building codes and urban heat", 9),
    ],
    corpus.venue_yield: [("Heat", 3, 2, 2 / 3, 1), (None, 1, 1, 1.0, 2)],
    corpus.corpus_funnel: [
        (1, "all", 9, 7, 0),
        (2, "journal_article", 8, 6, 1),
        (3, "has_abstract", 7, 5, 1),
        (4, "has_first_author", 6, 4, 1),
        (5, "adaptation", 5, 3, 1),
        (6, "mortality", 5, 3, 0),
        (7, "temperature", 4, 3, 1),
    ],
    corpus.abstract_coverage: [
        ("Press", 2019, 2, 2, 0, 1.0),
        ("Press", 2020, 3, 3, 1, 1.0),
        ("Press", 2021, 2, 1, 0, 0.5),
        ("Press", None, 1, 1, 0, 1.0),
    ],
    corpus.keyword_combinations: [
        (True, True, True, 4, 4),
        (True, True, False, 1, 5),
        (True, False, True, 0, 4),
        (True, False, False, 0, 5),
        (False, True, True, 0, 4),
        (False, True, False, 0, 5),
        (False, False, True, 0, 4),
        (False, False, False, 1, 6),
    ],
    corpus.bibliography_match: [
        ("K1", "n/a", "climate ADAPTATION!", "title", "c"),
        ("K2", "doi:10.1/X ", "On suburban smoke", "none", None),
        (None, "10.1/x", None, "none", None),
    ],
    corpus.bibliography_recall: [("10.1/x", 2, "not_in_works")],
    records.validate_works: [
        ("b", "no_title", 2),
        ("c", "empty_abstract", 1),
        ("A", "no_title", 1),
        ("A", "no_year", 1),
        ("A", "no_first_family", 1),
        ("e", "no_title", 1),
    ],
    records.repeated_dois: [("a", 3, 2, 2), ("b", 2, 1, 2)],
    embeddings.embedding_audit: [
        ("ok", 2, 2, "ok"),
        ("twice", 1, 2, "conflicting"),
        ("zero", 1, 1, "zero"),
        ("nan", 1, 2, "not_finite"),
        ("bare", 1, 0, "missing"),
        ("stray", 0, 1, "orphan"),
    ],
    topics.topic_trends: [
        (2020, "information", 1, 1 / 3),
        (2020, "urban_planning", 1, 1 / 3),
        (2020, "other", 1, 1 / 3),
        (2021, "heat_codes", 1, 1.0),
        (None, "other", 1, 1.0),
    ],
    topics.label_topics: [
        ("K1", "climate ADAPTATION!", "other"),
        ("K2", "On suburban smoke", "urban_planning"),
        (None, None, "other"),
    ],
    fulltext.list_fulltext: [
        ("papers/ok.pdf", "ok", 0, True),
        ("old/ok.pdf", "ok", 9, True),
        ("papers/zero.pdf", "zero", 0, True),
    ],
    fulltext.missing_fulltext: [
        ("twice", "b", "papers/twice.pdf"),
        ("nan", "d", "papers/nan.pdf"),
        ("bare", "e", "papers/bare.pdf"),
    ],
    fulltext.fulltext_links: [
        ("twice", "b", True, 1, "u"),
        ("nan", "d", True, 0, None),
        ("bare", "e", True, 0, None),
    ],
    fulltext.section_outline: [
        ("stray", 2, 1, 1, "A"),
        ("stray", 3, 2, 3, "B"),
        ("stray", 6, 3, 2, None),
        ("stray", 9, 4, 1, "D"),
    ],
    fulltext.section_text: [
        ("stray", 2, 5, "A B b c"),
        ("stray", 3, 2, "B b"),
        ("stray", 6, 2, "c"),
        ("stray", 9, 1, "D"),
    ],
    fulltext.fulltext_coverage: [
        (2020, 3, 2, 2, 1, 0),
        (2021, 1, 0, 0, 0, 1),
        (None, 1, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def handful(tmp_path_factory):
    folder = tmp_path_factory.mktemp("handful")
    modified_at = datetime(2025, 1, 1)
    blocks = [
        dict(uuid="stray", pos=pos, level=level, text=text)
        for pos, level, text in BLOCKS
    ]
    tables = {
        "works": WORKS,
        "papers": PAPERS,
        "paper_vectors": [{"id": key, "embeddings": vector} for key, vector in VECTORS],
        "pdf_files": [
            {"path": path, "length": size, "modified_at": modified_at}
            for path, size in FILES
        ],
        "bibliography": ENTRIES,
        "doc_blocks": [{"uuid": "nan", "pos": 0}, *blocks],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(spark, handful, report):
    assert_same_rows(collect_rows(report(spark, handful)), EXPECTED[report])
