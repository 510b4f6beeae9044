"""Vector sums by key, with map-side partial aggregation before any shuffle."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from litsieve.matrices import to_list_array, chunk_batches, sum_rows_by_key

# Maps a batch to an array of keys and a matrix with one row per key.
Contribution = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

MAX_COLLECTED_BYTES = 4 << 20


def sum_by_key(df: DataFrame, map_batch: Contribution) -> DataFrame:
    """Sum the vectors produced by `map_batch` per string key and return (key, total)."""
    partial_sums = _compute_partial_sums(df, map_batch, "string")
    return _compute_partial_sums(partial_sums.repartition("key"), _unpack, "string")


def sum_to_matrix(
    df: DataFrame,
    map_batch: Contribution,
    shape: tuple[int, int],
    scores_per_row: int = 1,
) -> np.ndarray:
    """Return a matrix whose row i is the sum of all vectors that `map_batch` emits with key i.

    `df` should be checkpointed. Partial sums are merged in a shuffle before being collected, unless
    their total size is small. `scores_per_row` is the number of vectors each row is scored against.
    """
    sums = _compute_partial_sums(df, map_batch, "long", scores_per_row)
    if df.rdd.getNumPartitions() * shape[0] * shape[1] * 8 > MAX_COLLECTED_BYTES:
        sums = _compute_partial_sums(sums.repartition("key"), _unpack, "long")
    matrix = np.zeros(shape)
    collected = sums.toArrow()
    if collected.num_rows:
        keys, totals = sum_rows_by_key(*_unpack(collected))
        matrix[keys] = totals
    return matrix


def _compute_partial_sums(
    df: DataFrame, map_batch: Contribution, key_type: str, scores_per_row: int = 1
) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in chunk_batches(batches, scores_per_row):
            keys, sums = sum_rows_by_key(*map_batch(batch))
            for key, row in zip(keys.tolist(), sums):
                totals[key] = totals.get(key, 0.0) + row
        if totals:
            matrix = np.array(list(totals.values()), np.float64)
            yield pa.record_batch({"key": list(totals), "total": to_list_array(matrix)})

    return df.mapInArrow(sum_partition, f"key {key_type}, total array<double>")


def _unpack(sums: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    totals = pc.list_flatten(sums["total"]).to_numpy().reshape(sums.num_rows, -1)
    return sums["key"].to_numpy(zero_copy_only=False), totals
