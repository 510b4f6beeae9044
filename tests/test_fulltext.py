"""Tests for listing and parsing full-text PDFs. All PDFs and papers are synthetic."""

import json

import pytest

from litsieve.jobs import fulltext
from litsieve.schemas import BLOCK
from litsieve.sources.pdf import TextRun
from tests.support import frame, collect_rows

FIRST_PAGE = [
    (0, 50, 750, 18, "Heat and"),
    (0, 50, 730, 18, "health"),
    (0, 50, 690, 14, "Methods"),
    (0, 50, 660, 10, "We compare cafés (n = 3)"),
    (0, 50, 648, 10, "over ten years."),
    (0, 50, 618, 10, "• First item"),
    (0, 50, 606, 10, "• Second item"),
    (0, 50, 560, 10, "Site"),
    (0, 250, 560, 10, "Deaths"),
    (0, 50, 548, 10, "A"),
    (0, 250, 548, 10, "7"),
]
SECOND_PAGE = [(1, 50, 750, 10, "The end.")]


def pdf(*pages):
    """Build fake PDF bytes by serializing the pages' text runs as JSON."""
    return json.dumps(sum(pages, [])).encode()


@pytest.fixture
def pdfs(tmp_path):
    files = {
        "a.pdf": pdf(FIRST_PAGE, SECOND_PAGE),
        "b.pdf": b"",
        "x/a.pdf": b"longer, but damaged" * 99,
        "x/y/z/c.pdf": pdf(SECOND_PAGE),
        "d.PDF": b"",
        "stray.pdf": pdf(),
        "locked.pdf": b"locked",
    }
    for name, content in files.items():
        (tmp_path / "pdfs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "pdfs" / name).write_bytes(content)
    return tmp_path / "pdfs"


def test_lists_existing_and_missing_pdfs(spark, store, pdfs):
    papers = frame(spark, "uuid string, doi string", *[(key, key) for key in "abcdd"])
    listing = collect_rows(
        fulltext.list_fulltext(str(pdfs), papers), "uuid", "in_corpus"
    )
    assert sorted(listing) == [
        *[(key, True) for key in "aabc"],
        ("locked", False),
        ("stray", False),
    ]

    def get_missing_paths(folder):
        return sorted(
            collect_rows(
                fulltext.missing_fulltext(store, papers, str(folder)), "target_path"
            )
        )

    assert get_missing_paths(pdfs) == [(f"{pdfs}/c.pdf",), (f"{pdfs}/d.pdf",)]
    (pdfs / "c.pdf").touch()
    assert get_missing_paths(pdfs) == [(f"{pdfs}/d.pdf",)]
    assert len(get_missing_paths(pdfs / "not yet")) == 4


def test_pdfs_are_parsed_once_and_failures_retried(spark, store, pdfs):
    def extract(content):
        if not content.startswith(b"["):
            raise ValueError("not a PDF")
        return [TextRun(*run) for run in json.loads(content)]

    already_parsed = frame(spark, "uuid string", ("c",))
    blocks = fulltext.parse_fulltext(
        store, str(pdfs), extract, parsed_elsewhere=already_parsed
    )
    assert blocks.schema == BLOCK
    assert [row[2:] for row in sorted(collect_rows(blocks))] == [
        (1, "header", "Heat and health"),
        (2, "header", "Methods"),
        (None, "para", "We compare cafés (n = 3) over ten years."),
        (None, "list_item", "First item"),
        (None, "list_item", "Second item"),
        (None, "table", "Site | Deaths\nA | 7"),
        (None, "para", "The end."),
    ]
    assert sorted(collect_rows(store.read("doc_blocks_failures"))) == [
        ("b.pdf", "ValueError: not a PDF"),
        ("locked.pdf", "ValueError: not a PDF"),
        ("stray.pdf", "no text"),
        ("x/a.pdf", "ValueError: not a PDF"),
    ]

    (pdfs / "b.pdf").write_bytes(pdf(SECOND_PAGE))
    blocks = fulltext.parse_fulltext(
        store, str(pdfs), extract, parsed_elsewhere=already_parsed
    )
    assert sorted(collect_rows(blocks.groupBy("uuid").count())) == [("a", 7), ("b", 1)]
