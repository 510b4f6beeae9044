"""Group large numbers of small records by key, shuffling them as compressed Arrow batches.

The overhead of a Spark row would be several times the size of one record. Instead, tasks
range-partition their records on a uniformly distributed 64-bit key, and Spark shuffles and groups
one row per range, with the serialized batch in its `parcel` column.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litsieve.llm.batches import coalesce_batches, find_runs

# Bytes of records a task serializes at once, and the maximum number of ranges it splits them into.
# If more shards are needed, further shuffles subdivide the ranges, which avoids tiny payloads.
PACKED_BYTES = 12 << 20
FAN_OUT = 4096

_PARCEL = "shard long, parcel binary"

Batches = Iterable[pa.RecordBatch]


class ShuffleStage(NamedTuple):
    """A shuffle stage that sends all records with the same `key` to the same shard.

    `combine` runs before every shuffle and before `finish`, and must pre-aggregate any hot keys.
    `finish` processes a complete shard.
    """

    n_shards: int
    key: Callable[[pa.RecordBatch], np.ndarray]
    finish: Callable[[pa.RecordBatch], pa.Table]
    combine: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda records: records


def run_shuffle_stages(
    rows: DataFrame,
    produce: Callable[[Batches], Batches],
    stages: list[ShuffleStage],
    schema: str,
) -> DataFrame:
    """Generate records from `rows` with `produce` and run them through each stage in order.

    The output of `combine` for a record may depend on neighbouring records. Row order within each
    partition must therefore be deterministic, so that a retried task emits the same payloads.
    """
    min_shards = 2 * rows.sparkSession.sparkContext.defaultParallelism
    apply = partial(_apply_to_batches, rows, produce)
    for stage in stages:
        n_shards = max(stage.n_shards, min_shards)
        n_rounds = max(1, math.ceil(math.log(n_shards, FAN_OUT)))
        for round_number in range(1, n_rounds + 1):
            n_ranges = round(n_shards ** (round_number / n_rounds))
            serialized = apply(
                partial(_serialize_by_shard, grouping=stage, n_ranges=n_ranges), _PARCEL
            )
            repartitioned = serialized.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "parcel"
            )
            apply = partial(_apply_to_batches, repartitioned, _deserialize_batches)
        apply = partial(_apply_to_shards, serialized, stage)
    return apply(iter, schema)


def _apply_to_batches(
    rows: DataFrame, produce: Callable, then: Callable, schema: str
) -> DataFrame:
    return rows.mapInArrow(lambda batches: then(produce(batches)), schema)


def _apply_to_shards(
    parcels: DataFrame, grouping: ShuffleStage, then: Callable, schema: str
) -> DataFrame:
    def finish_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = grouping.finish(
            grouping.combine(pa.concat_batches(_deserialize_batches(batches)))
        )
        yield from then(result.to_batches())
        pa.default_memory_pool().release_unused()

    return parcels.groupBy("shard").applyInArrow(finish_shard, schema)


def _serialize_by_shard(
    batches: Batches, grouping: ShuffleStage, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    for records in map(grouping.combine, coalesce_batches(batches, PACKED_BYTES)):
        shard = ((grouping.key(records) >> 32) * n_ranges >> 32).astype(np.int64)
        order = np.argsort(shard.astype(np.min_scalar_type(n_ranges)), kind="stable")
        starts, lengths = find_runs(shard[order])
        payloads = map(
            _serialize_records, map(records.take(order).slice, starts, lengths)
        )
        yield pa.record_batch({"shard": shard[order[starts]], "parcel": list(payloads)})
        # Python workers are reused and would otherwise retain this memory across later jobs.
        pa.default_memory_pool().release_unused()


def _serialize_records(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_buffer(), options=options)
