"""Running aggregates over positions in documents of any length.

Each document is split into pages of at most `2 ** PAGE_BITS` positions. The aggregate runs in a
window per page, so the document-level window processes only one summary row for each page.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_BITS = 12


def with_page(df: DataFrame) -> DataFrame:
    """Add the `page` number for each `pos`."""
    return df.withColumn("page", F.shiftright("pos", PAGE_BITS))


def with_running_count(
    paged_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a running row count, partitioned by `keys` and ordered by `pos`."""
    return with_running_sum(paged_df, keys, F.lit(1), name)


def with_running_sum(
    paged_df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add a running sum of a non-null `value`, partitioned by `keys` and ordered by `pos`."""
    total = F.col("_in_page") + F.coalesce("_before_page", F.lit(0))
    return _with_running_aggregate(paged_df, keys, value, F.sum, total.alias(name))


def with_running_max(
    paged_df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add a running maximum of `value`, partitioned by `keys` and ordered by `pos`."""
    return _with_running_aggregate(
        paged_df, keys, value, F.max, F.greatest("_in_page", "_before_page").alias(name)
    )


def _with_running_aggregate(
    paged_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
    result_expr: Column,
) -> DataFrame:
    page_keys = [*keys, "page"]
    prev_pages_window = (
        Window.partitionBy(*keys)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    page_window = (
        Window.partitionBy(*page_keys)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_aggregates = (
        paged_df.groupBy(*page_keys)
        .agg(agg_func(value).alias("summary"))
        .select(
            *page_keys,
            agg_func(F.col("summary")).over(prev_pages_window).alias("_before_page")
        )
        .filter(F.col("_before_page").isNotNull())
    )
    return (
        paged_df.withColumn("_in_page", agg_func(value).over(page_window))
        .join(prefix_aggregates, page_keys, "left")
        .select(*paged_df.columns, result_expr)
    )
