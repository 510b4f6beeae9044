"""A block cross join for evaluating a set of queries against every row of a large table."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Kernel = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]

TILE = ["_block", "_slice"]
ROWS_PER_SLICE = 32_768


class BlockCrossJoin:
    """Cross join a build side, such as queries or topic centroids, with a streamed table.

    A build side of up to `block_rows` rows is collected into `members` and broadcast, avoiding a
    shuffle. A larger one stays distributed and `members` is None: the build side is split into
    blocks, the streamed side into slices, and each (block, slice) tile is processed by one task.
    """

    def __init__(self, build_df: DataFrame, key: str, block_rows: int):
        self.frame = build_df
        self.key = key
        self.block_rows = block_rows
        head = build_df.limit(block_rows + 1).toArrow()
        self.members = head.combine_chunks() if head.num_rows <= block_rows else None
        self.size = build_df.count() if self.members is None else head.num_rows

    def tiled(self, df: DataFrame, num_slices: int) -> tuple[DataFrame, DataFrame]:
        """Key `df` and the build side by `TILE`, so each pair of rows shares exactly one tile."""
        num_blocks = math.ceil(self.size / self.block_rows)
        slice_id = F.pmod(
            F.xxhash64(df.columns[0], F.spark_partition_id()), F.lit(num_slices)
        )
        block_id = F.pmod(F.xxhash64(self.key), F.lit(num_blocks))
        return (
            df.withColumn("_slice", slice_id).withColumn(
                "_block", _explode_range(num_blocks)
            ),
            self.frame.withColumn("_block", block_id).withColumn(
                "_slice", _explode_range(num_slices)
            ),
        )

    def apply(self, df: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        """Run `kernel(batches, build_table)` once per tile, or once per partition if broadcasting."""
        if self.members is not None:
            build_bc = self._broadcast
            return df.mapInArrow(
                lambda batches: kernel(batches, build_bc.value), schema
            )

        def process_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_tile, build_table = None, None
            for (tile, is_streamed), group in groupby(
                _split_by_tile_and_side(batches), itemgetter(0)
            ):
                side_batches = (batch for _, batch in group)
                if not is_streamed:
                    current_tile = tile
                    build_table = pa.Table.from_batches(side_batches)
                elif tile == current_tile:
                    yield from kernel(side_batches, build_table)

        def nest_columns(side_df: DataFrame, struct_col: str) -> DataFrame:
            fields = F.struct(
                *[column for column in side_df.columns if column not in TILE]
            )
            return side_df.select(
                *TILE,
                F.lit(struct_col == "row").alias("is_row"),
                fields.alias(struct_col),
            )

        # Sort each tile's build side first, so the other side and the results can be streamed.
        left, right = self.tiled(df, max(1, math.ceil(df.count() / ROWS_PER_SLICE)))
        combined_df = nest_columns(left, "row").unionByName(
            nest_columns(right, "member"), allowMissingColumns=True
        )
        sorted_df = combined_df.repartition(*TILE).sortWithinPartitions(*TILE, "is_row")
        return sorted_df.mapInArrow(process_tiles, schema)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.frame.sparkSession.sparkContext.broadcast(self.members)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _split_by_tile_and_side(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at tile and join side boundaries, yielding ((tile, is_row), batch)."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy(False) for name in (*TILE, "is_row")]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(keys)]):
            *tile, is_streamed = keys[start].tolist()
            side_rows = batch["row" if is_streamed else "member"][start:end]
            yield (tile, is_streamed), pa.RecordBatch.from_struct_array(side_rows)
