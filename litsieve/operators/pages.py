"""Reconstruct headings, paragraphs, list items and tables from positioned text."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from litsieve.operators.sections import TABLE_TAG
from litsieve.primitives.joins import skew_join

# Distances, as multiples of the font size.
CHARACTER_WIDTH = 0.5
CELL_GAP = 1.5
PARAGRAPH_GAP = 1.5

BULLET = "• "
MAX_HEADING_LEVEL = 6

_PAGE_KEYS = ["uuid", "page"]


def blocks_from_runs(runs: DataFrame) -> DataFrame:
    """Build blocks (uuid, pos, level, tag, text) from runs (uuid, seq, page, x, y, size, text).

    Within each page, runs are merged into lines and lines into blocks. The font size with the most
    characters in a document is its body size. Larger sizes map to heading levels, largest first.
    """
    runs = runs.withColumn("size", F.rint(F.col("size") * 2) / 2)
    is_list_item = F.col("text").startswith(BULLET)
    tag = (
        F.when(F.col("is_row"), TABLE_TAG)
        .when(F.col("level").isNotNull(), "header")
        .when(is_list_item, "list_item")
        .otherwise("para")
    )
    return skew_join(
        _merge_lines_into_blocks(_merge_runs_into_lines(runs)),
        _infer_heading_levels(runs),
        ["uuid", "size"],
    ).select(
        "uuid",
        F.col("seq").alias("pos"),
        F.when(~F.col("is_row"), F.col("level")).alias("level"),
        tag.alias("tag"),
        F.regexp_replace("text", f"^{BULLET}", "").alias("text"),
    )


def _merge_runs_into_lines(runs: DataFrame) -> DataFrame:
    font_size = F.col("size")
    same_line = F.abs(F.col("y") - _previous("y")) < font_size / 2
    gap = F.col("x") - _previous(
        F.col("x") + F.length("text") * font_size * CHARACTER_WIDTH
    )
    is_new_cell = same_line & (gap > font_size * CELL_GAP)
    separator = (
        F.when(is_new_cell, " | ").when(F.col("x") == _previous("x"), "").otherwise(" ")
    )
    return _merge_consecutive(
        runs.withColumn("is_row", is_new_cell.eqNullSafe(True)), same_line, separator
    )


def _merge_lines_into_blocks(lines: DataFrame) -> DataFrame:
    same_block = (
        (_previous("y") - F.col("y")).between(0, F.col("size") * PARAGRAPH_GAP)
        & (F.col("size") == _previous("size"))
        & (F.col("is_row") == _previous("is_row"))
        & ~F.col("text").startswith(BULLET)
    )
    return _merge_consecutive(
        lines, same_block, F.when(F.col("is_row"), "\n").otherwise(" ")
    )


def _merge_consecutive(
    fragments: DataFrame, is_continuation: Column, separator: Column
) -> DataFrame:
    """Merge each continuation into the preceding fragment, joining their text with `separator`."""
    with_separator = fragments.withColumn("joint", F.when(is_continuation, separator))
    group_start = F.max(F.when(F.col("joint").isNull(), F.col("seq"))).over(
        _reading_order_window()
    )
    return (
        with_separator.withColumn("start", group_start)
        .groupBy(*_PAGE_KEYS, "start")
        .agg(
            F.min_by("y", "seq").alias("y"),
            F.max("size").alias("size"),
            F.bool_or("is_row").alias("is_row"),
            F.expr(
                "listagg(concat_ws('', joint, text)) WITHIN GROUP (ORDER BY seq)"
            ).alias("text"),
        )
        .withColumnRenamed("start", "seq")
    )


def _infer_heading_levels(runs: DataFrame) -> DataFrame:
    char_counts = runs.groupBy("uuid", "size").agg(
        F.sum(F.length("text")).alias("characters")
    )
    doc_window = Window.partitionBy("uuid")
    body_size = F.max_by("size", F.struct("characters", -F.col("size"))).over(
        doc_window
    )
    level = F.least(
        F.row_number().over(doc_window.orderBy(F.desc("size"))),
        F.lit(MAX_HEADING_LEVEL),
    )
    return char_counts.select(
        "uuid", "size", F.when(F.col("size") > body_size, level).alias("level")
    )


def _reading_order_window() -> WindowSpec:
    return Window.partitionBy(*_PAGE_KEYS).orderBy("seq")


def _previous(column: Column | str) -> Column:
    return F.lag(column).over(_reading_order_window())
