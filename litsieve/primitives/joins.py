"""Helpers for skewed joins and size-checked broadcasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow table (ids and numeric columns).
MAX_BROADCAST_ROWS = 1_000_000

_ALL_PARTITIONS = 1 << 20


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "left",
) -> DataFrame:
    """Join on keys that may be skewed in `left` or, for an inner join, on either side.

    Adaptive query execution splits a hot key across tasks, unless the join shares its partitioning
    with an upstream or downstream aggregation. `coalesce` merges no partitions here; it only
    discards the known partitioning so that skew handling always applies. Broadcast joins are
    unaffected.
    """
    left = left.coalesce(_ALL_PARTITIONS)
    right = right.coalesce(_ALL_PARTITIONS)
    return left.join(right, on, how).coalesce(_ALL_PARTITIONS)


def broadcast_if_small(df: DataFrame, row_count_bound: float) -> DataFrame:
    """Broadcast a narrow table (ids and numbers) if its row count upper bound is within the limit."""
    return F.broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df
