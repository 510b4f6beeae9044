"""Extract the main text of web pages by removing each site's template.

Every element subtree of every page is hashed, and Spark counts the hashes per host. Subtrees that
recur across a host's pages form its template. A second pass removes them and extracts the article
from the rest. Only hashes are aggregated, so even a host with a third of all pages causes no skew.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.llm.batches import slice_by_text_bytes
from litsieve.llm.markup import article_blocks, content_digest, parse
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.session import settled

_OUTLINE_SCHEMA = "page long, host long, article long, digests array<long>"
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    site_wide_share: float = 0.9,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract each page's main text as (page_id, url, text, n_chars, n_template_subtrees).

    A subtree is part of the template if it appears on at least `min_pages` pages of its host;
    duplicates of an article count as one page. Inside the article itself it must also appear on
    `site_wide_share` of them. Elements marked up as menus, adverts, forms or comments are removed
    too, which is the only cleanup possible when the URL is null or the host has few pages.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages are parsed in full regardless of length or malformed markup. Null or empty
    HTML yields empty text. Duplicate rows and null ids are preserved.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    pages = (
        pages.select(id_col, url_col, F.coalesce(html_col, F.lit("")))
        .toDF("page_id", "url", "html")
        .withColumn("page", F.xxhash64(host, "html"))
    )
    pages_with_host = pages.filter(host != "").select(
        "page", F.xxhash64(host).alias("host"), "html"
    )
    page_digests = settled(
        pages_with_host.mapInArrow(_compute_page_digests, _OUTLINE_SCHEMA)
    )
    page_templates = _templates_by_page(page_digests, min_pages, site_wide_share)
    n_digests = page_templates.agg(F.sum(F.size("recurring"))).first()[0] or 0
    return skew_join(
        pages, broadcast_if_small(page_templates, n_digests), "page"
    ).mapInArrow(
        _extract_text_batches,
        f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, "
        "n_chars long, n_template_subtrees long",
    )


def _templates_by_page(
    page_digests: DataFrame, min_pages: int, site_wide_share: float
) -> DataFrame:
    """Return the digests of each page's template subtrees as (page, recurring, site_wide)."""
    digest = F.explode("digests").alias("digest")
    articles = settled(
        page_digests.groupBy("host", "article").agg(
            F.min_by("digests", "page").alias("digests")
        )
    )
    recurring = (
        articles.select("host", digest)
        .groupBy("host", "digest")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    templates = settled(
        skew_join(recurring, articles.groupBy("host").count(), "host").select(
            "host",
            "digest",
            (F.col("n_pages") >= site_wide_share * F.col("count")).alias("wide"),
        )
    )
    lookup = broadcast_if_small(templates, templates.count())
    return settled(
        skew_join(
            page_digests.select("page", "host", digest),
            lookup,
            ["host", "digest"],
            "inner",
        )
        .groupBy("page")
        .agg(
            F.collect_set("digest").alias("recurring"),
            F.collect_set(F.when(F.col("wide"), F.col("digest"))).alias("site_wide"),
        )
    )


def _compute_page_digests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each page's distinct subtree digests and a content digest for deduplication."""
    for batch in slice_by_text_bytes(batches, "html"):
        article_digests, subtree_digests = [], []
        for nodes in map(parse, batch["html"].to_pylist()):
            article_digests.append(content_digest(nodes))
            subtree_digests.append(
                list({node.digest for node in nodes[1:] if node.tag} - {0})
            )
        columns = {
            "article": pa.array(article_digests, pa.int64()),
            "digests": pa.array(subtree_digests, pa.list_(pa.int64())),
        }
        yield pa.record_batch({"page": batch["page"], "host": batch["host"]} | columns)


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, "html"):
        recurring, site_wide = (
            [set(digests or ()) for digests in batch[name].to_pylist()]
            for name in ("recurring", "site_wide")
        )
        trees = map(parse, batch["html"].to_pylist())
        texts = [
            "\n".join(blocks)
            for blocks in map(article_blocks, trees, recurring, site_wide)
        ]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "n_chars": [len(text) for text in texts],
                "n_template_subtrees": [len(digests) for digests in recurring],
            }
        )
