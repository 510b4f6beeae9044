"""Extract sections from parsed full texts.

Blocks have the schema (uuid, pos, level, tag, text). A heading is a block with a non-null level,
and its section extends to the document's next heading of the same or a smaller level. Blocks with
the same uuid and pos are duplicates and are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsieve.primitives.running import with_running_count, with_running_max, with_page

METHODS_HEADING = "(?i)method"
TABLE_TAG = "table"


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks on (uuid, pos) and add a `page` column."""
    return with_page(blocks.dropDuplicates(["uuid", "pos"]))


def build_section_outline(blocks: DataFrame) -> DataFrame:
    """Return all headings, numbered from 1 within each document."""
    headings = deduplicate_blocks(blocks.filter(F.col("level").isNotNull()))
    return with_running_count(headings, ["uuid"], "section_no").select(
        "uuid",
        "pos",
        F.col("section_no").cast("int"),
        "level",
        F.col("text").alias("title"),
    )


def group_section_blocks_by_page(
    blocks: DataFrame, heading_pattern: str | None = None
) -> DataFrame:
    """Group blocks by section and page into (uuid, page, section_pos, parent_pos, blocks).

    Blocks are shuffled once, by page, so a large document is spread across many tasks. The context
    needed from earlier pages, the last heading of each level, comes from a scan without the text.
    If `heading_pattern` is given, only sections whose heading matches it are returned.
    """
    matches_pattern = (
        F.col("text").rlike(heading_pattern) if heading_pattern else F.lit(True)
    )
    paged_blocks = with_page(blocks).withColumn(
        "wanted", F.col("level").isNotNull() & matches_pattern
    )
    block = F.struct("pos", "level", "wanted", "tag", "text")
    pages = paged_blocks.groupBy("uuid", "page").agg(
        F.sort_array(F.collect_set(block)).alias("blocks")
    )

    def with_index(entry: Column, index: Column) -> Column:
        fields = (entry[name].alias(name) for name in ("pos", "level", "wanted"))
        return F.struct(*fields, index.alias("index"))

    preceding_headings = F.transform(
        F.coalesce("earlier", F.array()), lambda entry: with_index(entry, F.lit(0))
    )
    page_headings = F.filter(
        F.transform("blocks", with_index), lambda entry: entry.level.isNotNull()
    )

    def slice_section(heading: Column) -> Column:
        end_headings = F.filter(
            "headings", lambda h: (h.pos > heading.pos) & (h.level <= heading.level)
        )
        parent_candidates = F.filter(
            "headings", lambda h: (h.pos < heading.pos) & (h.level < heading.level)
        )
        length = (
            F.coalesce(F.get(end_headings, 0)["index"], F.size("blocks"))
            - heading["index"]
        )
        return F.struct(
            heading.pos.alias("section_pos"),
            F.array_max(parent_candidates["pos"]).alias("parent_pos"),
            F.slice("blocks", heading["index"] + 1, length).alias("blocks"),
        )

    section_slices = F.transform(
        F.filter("headings", lambda heading: heading.wanted), slice_section
    )
    return (
        pages.join(_get_preceding_headings(paged_blocks), ["uuid", "page"], "left")
        .withColumn("headings", F.concat(preceding_headings, page_headings))
        .select("uuid", "page", F.inline(section_slices))
        .filter(F.size("blocks") > 0)
    )


def explode_section_blocks(
    blocks: DataFrame, heading_pattern: str | None = None
) -> DataFrame:
    """Return one row per block and enclosing section, with the heading's `section_pos`."""
    section_slices = group_section_blocks_by_page(blocks, heading_pattern)
    return section_slices.select("uuid", "section_pos", F.inline("blocks")).drop(
        "wanted"
    )


def section_text(blocks: DataFrame, heading_pattern: str | None = None) -> DataFrame:
    """Return the block count and text of each section, including its subsections."""
    texts = F.array_compact("blocks.text")
    return (
        group_section_blocks_by_page(blocks, heading_pattern)
        .withColumn("text", F.when(F.size(texts) > 0, F.array_join(texts, " ")))
        .groupBy("uuid", "section_pos")
        .agg(
            F.sum(F.size("blocks")).alias("n_blocks"),
            _concat_in_page_order("text", " ").alias("text"),
        )
    )


def section_html(blocks: DataFrame) -> DataFrame:
    """Return each section's parent position and HTML, including subsections, lists and tables."""
    # Merge adjacent list items into one list. Text is escaped, so these tags occur nowhere else.
    html = F.replace(_concat_in_page_order("html", ""), F.lit("</ul><ul>"))
    return (
        group_section_blocks_by_page(blocks)
        .withColumn("html", F.array_join(F.transform("blocks", _as_html), ""))
        .groupBy("uuid", "section_pos")
        .agg(F.min_by("parent_pos", "page").alias("parent_pos"), html.alias("html"))
    )


def extract_tables(blocks: DataFrame) -> DataFrame:
    """Return the deduplicated table blocks with non-null text."""
    return deduplicate_blocks(
        blocks.filter((F.col("tag") == TABLE_TAG) & F.col("text").isNotNull())
    )


def methods_sections(blocks: DataFrame) -> DataFrame:
    """Return (uuid, pos, text) for sections whose heading mentions methods."""
    sections = section_text(blocks, METHODS_HEADING)
    return sections.select("uuid", F.col("section_pos").alias("pos"), "text")


def methods_and_tables(blocks: DataFrame) -> DataFrame:
    """Return (uuid, pos, kind, text) for methods sections and for tables with non-null text."""
    tables = extract_tables(blocks)

    def with_kind(passages: DataFrame, kind: str) -> DataFrame:
        return passages.select("uuid", "pos", F.lit(kind).alias("kind"), "text")

    return with_kind(methods_sections(blocks), "methods").union(
        with_kind(tables, "table")
    )


def extract_passages(blocks: DataFrame) -> DataFrame:
    """Return (uuid, pos, heading, text) for body blocks with text, forward-filling the heading."""
    heading = F.when(F.col("level").isNotNull(), F.struct("pos", "text"))
    return (
        with_running_max(deduplicate_blocks(blocks), ["uuid"], heading, "heading")
        .filter(F.col("level").isNull() & F.col("text").isNotNull())
        .select("uuid", "pos", F.col("heading.text").alias("heading"), "text")
    )


def _get_preceding_headings(paged_blocks: DataFrame) -> DataFrame:
    """Return (uuid, page, earlier) with the last heading of each level on preceding pages, if any.

    Each document is reduced to one row per page and level. Each heading is then forward-filled to
    the following pages, up to and including the next page with a heading of the same level.
    """
    doc_window = Window.partitionBy("uuid")
    page_rank = F.col("number")
    target_rank = F.col("at")
    next_same_level_rank = F.lead(page_rank).over(
        Window.partitionBy("uuid", "level").orderBy("page")
    )
    last_page_rank = F.max(page_rank).over(doc_window)
    end_rank = F.coalesce(
        F.when(F.isnull("level"), page_rank), next_same_level_rank, last_page_rank
    )
    return (
        paged_blocks.groupBy("uuid", "page", "level")
        .agg(F.max("pos").alias("pos"), F.max_by("wanted", "pos").alias("wanted"))
        .withColumn("number", F.dense_rank().over(doc_window.orderBy("page")))
        .withColumn("until", end_rank)
        .withColumn("at", F.explode(F.sequence(page_rank, "until")))
        .groupBy("uuid", "at")
        .agg(
            F.max("page").alias("page"),
            F.sort_array(
                F.collect_list(
                    F.when(page_rank < target_rank, F.struct("pos", "level", "wanted"))
                )
            ).alias("earlier"),
        )
        .filter(F.size("earlier") > 0)
    )


def _as_html(block: Column) -> Column:
    def replace_all(text: Column, replacements: dict[str, str]) -> Column:
        for old, new in replacements.items():
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    text = replace_all(
        F.coalesce(block.text, F.lit("")), {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
    )
    cells = replace_all(text, {" | ": "</td><td>", "\n": "</td></tr><tr><td>"})
    level = F.least(F.greatest(block.level, F.lit(1)), F.lit(6))
    return (
        F.when(
            block.level.isNotNull(),
            F.format_string("<h%d>%s</h%d>", level, text, level),
        )
        .when(block.tag == "list_item", F.format_string("<ul><li>%s</li></ul>", text))
        .when(
            block.tag == TABLE_TAG,
            F.format_string("<table><tr><td>%s</td></tr></table>", cells),
        )
        .otherwise(F.format_string("<p>%s</p>", text))
    )


def _concat_in_page_order(column: str, separator: str) -> Column:
    return F.expr(
        f"coalesce(listagg({column}, '{separator}') WITHIN GROUP (ORDER BY page), '')"
    )
