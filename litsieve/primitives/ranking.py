"""Ranking, top-k and sorting helpers that avoid shuffling an entire group to one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litsieve.functions import ColumnOrName
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.session import checkpoint


def ascending(*columns: str) -> list[ColumnOrName]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def sort_balanced(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally, breaking ties by source partition so that tied rows can span partitions."""
    return (
        df.withColumn("_task", F.spark_partition_id())
        .orderBy(*order_by, "_task")
        .drop("_task")
    )


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    If `k` is within the window group limit threshold, Spark limits each group per task before the
    shuffle. Otherwise, fall back to distributed row numbering.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.withColumn("rank", F.row_number().over(window))
    else:
        ranked = with_row_number(df, group_cols, order_by)
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "rank",
    at_most_groups: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size.

    A single range sort distributes the groups across partitions. The source partition id is the last
    sort key, so even exact duplicates spread out. A row's number is its position within its group
    in that partition plus the group's row count in earlier partitions. The sort is checkpointed so
    both steps see the same partitions. If `at_most_groups` is small, the offsets are broadcast.
    """
    sorted_df = checkpoint(
        sort_balanced(df, [*group_cols, *order_by]).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_run", F.struct(*group_cols, "_slice"))
    runs = sorted_df.groupBy("_run").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    cumulative_window = Window.partitionBy(
        *[F.col("_run")[key] for key in group_cols]
    ).orderBy("_run._slice")
    offset = F.sum("size").over(cumulative_window) - F.col("size") - F.col("first") + 1
    offsets = runs.select("_run", offset.alias("_shift"))
    max_runs = at_most_groups + sorted_df.rdd.getNumPartitions()
    return sorted_df.join(broadcast_if_small(offsets, max_runs), "_run").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def rank_by_low_cardinality(
    df: DataFrame, column: str, descending: bool = False
) -> DataFrame:
    """Sort by a low-cardinality column, such as a year or group count, and add `rank` (SQL RANK).

    Only the histogram of `column` is processed in a single task. It stays small: groups totalling n
    rows have fewer than sqrt(2n) distinct counts. Use `rank_by` for high-cardinality columns.
    """
    order_by = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    df = checkpoint(df)
    histogram = df.groupBy(column).agg(F.count("*").alias("_ties"))
    rank = F.sum("_ties").over(Window.orderBy(order_by)) - F.col("_ties") + 1
    ranks = histogram.select(F.col(column).alias("_value"), rank.alias("rank"))
    return sort_balanced(_with_ranks(df, column, ranks), ["rank"])


def rank_by(df: DataFrame, column: str) -> DataFrame:
    """Sort ascending and add `rank` like `rank_by_low_cardinality`, but for any cardinality."""
    df = checkpoint(df)
    ranks = (
        with_row_number(df.select(column), [], ascending(column), at_most_groups=1)
        .groupBy(F.col(column).alias("_value"))
        .agg(F.min("rank").alias("rank"))
    )
    return sort_balanced(_with_ranks(df, column, ranks), ["rank"])


def _with_ranks(df: DataFrame, column: str, ranks: DataFrame) -> DataFrame:
    return skew_join(df, ranks, [F.col(column).eqNullSafe(F.col("_value"))]).drop(
        "_value"
    )
