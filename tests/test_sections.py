"""Tests for section HTML and estimate extraction from tables. Inline documents are synthetic."""

import html
from itertools import groupby, takewhile

import pytest

from litsieve.jobs.fulltext import build_pooled_estimates
from litsieve.operators.sections import section_html
from litsieve.plans import fulltext
from litsieve.schemas import BLOCK
from tests.support import assert_same_rows, frame, collect_rows, stored


def render_blocks(blocks):
    def render_block(level, tag, text):
        text = html.escape(text or "", quote=False)
        if level is not None:
            return f"<h{min(6, max(1, level))}>{text}</h{min(6, max(1, level))}>"
        if tag == "table":
            rows = (
                "".join(f"<td>{cell}</td>" for cell in row.split(" | "))
                for row in text.split("\n")
            )
            return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        return f"<li>{text}</li>" if tag == "list_item" else f"<p>{text}</p>"

    groups = groupby(
        (render_block(*block[2:]) for block in blocks),
        lambda fragment: fragment.startswith("<li>"),
    )
    return "".join(
        ("<ul>{}</ul>" if is_list else "{}").format("".join(group))
        for is_list, group in groups
    )


@pytest.mark.parametrize("page_bits", [2, 12])
def test_section_html_matches_reference_renderer(spark, folder, monkeypatch, page_bits):
    monkeypatch.setattr("litsieve.primitives.running.PAGE_BITS", page_bits)
    blocks = sorted(set(stored(folder, "doc_blocks", *BLOCK.names)))
    expected = []
    for uuid, document in groupby(blocks, lambda block: block[0]):
        document = list(document)
        headings = [
            (i, *block[1:3]) for i, block in enumerate(document) if block[2] is not None
        ]
        for index, pos, level in headings:
            body = takewhile(
                lambda block: block[2] is None or block[2] > level,
                document[index + 1 :],
            )
            parent_pos = max(
                (
                    other_pos
                    for _, other_pos, other_level in headings
                    if other_pos < pos and other_level < level
                ),
                default=None,
            )
            expected.append(
                (uuid, pos, parent_pos, render_blocks([document[index], *body]))
            )
    assert_same_rows(collect_rows(fulltext.section_html(spark, folder)), expected)


def test_section_html_matches_expected_markup(spark):
    blocks = [
        (None, "para", "before"),
        (0, "table", "A & B"),
        (None, "list_item", "<x>"),
    ]
    blocks += [(None, "list_item", None), (9, None, "Deep"), (None, "table", "a | \n")]
    df = frame(
        spark, BLOCK, *[("d", pos, *block) for pos, block in enumerate(blocks)] * 2
    )
    subsection_html = (
        "<h6>Deep</h6><table><tr><td>a</td><td></td></tr><tr><td></td></tr></table>"
    )
    assert sorted(collect_rows(section_html(df))) == [
        (
            "d",
            1,
            None,
            f"<h1>A &amp; B</h1><ul><li>&lt;x&gt;</li><li></li></ul>{subsection_html}",
        ),
        ("d", 4, 1, subsection_html),
    ]


def test_pooled_estimates_job_stores_valid_rows_and_reports_invalid_rows(spark, store):
    tables = [
        (
            "a",
            "N | Variable|ESTIMATE\r\n10|Heat| +1.5\n30|heat|0.5\n0|heat|1\n1||1\n1|heat|1e3\n",
        ),
        ("b", "variable|estimate|n|note\nheat|-2|60|\nheat|0|100|x"),
        ("c", "variable|estimate|n|n\nheat|1|1|1"),
        ("stray", "variable|estimate|n\nheat|9|9"),
    ]
    blocks = frame(
        spark, BLOCK, *[(key, 7, None, "table", text) for key, text in tables] * 2
    )
    pooled_df = build_pooled_estimates(
        store, blocks, frame(spark, "uuid string", *zip("aabc"))
    )
    assert collect_rows(pooled_df) == [("heat", 4, 2, 1, 0, 200, -0.45, -2.0, 1.5)]
    assert min(collect_rows(store.read("estimates"))) == ("a", 7, 1, "heat", 1.5, 10)
    assert sorted(
        collect_rows(store.read("estimates_problems"), "uuid", "line", "problem")
    ) == [
        ("a", 3, "n is not a positive count"),
        ("a", 4, "no variable"),
        ("a", 5, "estimate is not a plain number"),
        ("a", 6, "wrong number of cells"),
        ("c", 0, "not a table of variable, estimate and n"),
    ]
