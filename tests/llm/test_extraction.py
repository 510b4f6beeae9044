"""All pages and hosts in these tests are synthetic."""

import html
import re

import pytest

from litsieve.llm import queries
from litsieve.llm.extraction import extract_main_text
from litsieve.llm.markup import article_blocks, parse
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_rows, stored


def run_extraction(spark, rows):
    pages = with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", *rows)
    )
    return collect_rows(extract_main_text(pages), "page_id", "text")


def make_page_without_hints(blocks):
    """Build a page with no tags or attributes that identify its boilerplate."""
    body = "".join(
        f"<div>{block}</div>" for block in [*blocks[:1], "Follow us!", *blocks[1:]]
    )
    return f"<div>Site name</div><div>{body}</div><div><div>{prose(300, 0)}</div></div>"


def test_query_returns_article_blocks(spark, given):
    expected = []
    for page_id, url, page in stored(given, "pages", "page_id", "url", "html"):
        parts = re.split("<p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result = queries.main_texts(spark, given)
    assert_same_rows(
        collect_rows(result, "page_id", "url", "text", "n_chars"), expected
    )


def test_detects_template_by_frequency_without_markup_hints(spark):
    quoted = "A line that many articles quote."
    articles = {
        n: [prose(30, n), prose(40, -n - 99), *[quoted] * (n % 2)] for n in range(1, 13)
    }
    rows = [
        (n, f"https://Site.example:80/{n}", make_page_without_hints(b))
        for n, b in articles.items()
    ]
    rows.append((99, "https://other.example/", make_page_without_hints(["alone"])))
    extracted = dict(run_extraction(spark, rows))
    assert prose(300, 0) in extracted.pop(99)
    assert extracted == {n: "\n".join(blocks) for n, blocks in articles.items()}


def test_removes_rotating_boilerplate_but_keeps_quoted_paragraphs(spark):
    page = "<article><p>{}</p><div><p>Offer {}</p></div><p>Quoted {}</p></article>"
    rows = [
        (n, f"//a.example/{n}", page.format(prose(20, n), n % 3, n % 2))
        for n in range(12)
    ]
    expected = [(n, f"{prose(20, n)}\nQuoted {n % 2}") for n in range(12)]
    assert_same_rows(run_extraction(spark, rows), expected)


def test_duplicate_articles_are_not_treated_as_template(spark):
    page = (
        "<div class=ad>Offer {}</div><article><h1>Title</h1><p>Same text.</p></article>"
    )
    rows = [(n, f"http://a.example/{n}", page.format(n % 5)) for n in range(20)]
    assert {text for _, text in run_extraction(spark, rows)} == {"Title\nSame text."}


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; &#233;&#xE9;&nbsp;\n <b>b</b>c 1 < 2<p>d",
            ["a &amp; éé bc 1 < 2", "d"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>a{}</style>ok",
            ["ok"],
        ),
        ('<p title="a > b">one<br>two<br> <br>three</p>', ["one two", "three"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("<header><h1>Site</h1></header><article><h2>T</h2><p>Longer", ["T", "Longer"]),
        (
            "<article><header><h1>T</h1></header>x<footer>f</footer></article>",
            ["T", "x"],
        ),
        (
            "<p>Text <span class=ad>buy <i>it</i></span>here<button>Go</button></p>",
            ["Text here"],
        ),
        (
            "<p>Text</p><form>Name</form><div hidden>h</div><div role=dialog>d</div>",
            ["Text"],
        ),
        ("<p>Text</p><div id=readerComments><article><p>A far longer reply", ["Text"]),
        (
            "<div class=has-sidebar><h1>T</h1><p>Text</p><div class=sidebar>s",
            ["T", "Text"],
        ),
        (
            "<div><a href=/>Home</a> <a href=a>Us</a></div><p><a href=b>Cited</a>.",
            ["Cited."],
        ),
        (
            "<div><h1>T</h1><p>Text</div><div><div>A reply</div><div>More</div>",
            ["T", "Text"],
        ),
        (
            "<section><h1>T</h1><p>Long text</section><section>End",
            ["T", "Long text", "End"],
        ),
        ("<div><h1>T</h1></div><div><p>One<p>Two</div>", ["T", "One", "Two"]),
        ("<p>cut off <a href='x", ["cut off"]),
        ("</div></p>stray<script>never closed", ["stray"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(17),
)
def test_extracts_blocks_from_markup(page, expected):
    assert article_blocks(parse(page), set(), set()) == expected


def test_handles_edge_case_rows(spark):
    blocks = [prose(50, n) for n in range(4000)]
    rows = [
        (1, None, "<p>x</p>"),
        (2, "no url", None),
        (3, "", ""),
        (None, "http://h/", "plain"),
    ]
    rows += [
        (1, None, "<p>x</p>"),
        (4, "http://h/", "<p>".join(["<article>", *blocks])),
    ]
    expected = [
        (1, "x"),
        (1, "x"),
        (2, ""),
        (3, ""),
        (None, "plain"),
        (4, "\n".join(blocks)),
    ]
    assert_same_rows(run_extraction(spark, rows), expected)
    assert run_extraction(spark, []) == []
