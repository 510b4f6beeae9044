"""Subdivide oversized vector-space cells using centroids kept in a DataFrame.

Broadcasting limits the number of centroids. Here it scales with the data: each oversized cell
samples centroids from its own points, and its rows are cogrouped with them in bounded slices.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from litsieve.matrices import chunk_batches, to_unit_vectors
from litsieve.primitives.joins import skew_join
from litsieve.session import checkpoint

# Approximate maximum number of rows from one cell that a task holds.
SLICE_ROWS = 8192

# Takes a batch of a cell's rows, all its centroids, and their cosine similarity matrix.
Kernel = Callable[[pa.RecordBatch, pa.Table, np.ndarray], pa.RecordBatch]


def sample_centroids(points: DataFrame, fraction: Column) -> DataFrame:
    """Sample roughly `fraction` of each cell's distinct vectors as centroids, at least one each.

    Returns (cell, part, centre), where `part` is a subcell id that is unique across cells.
    """
    part = F.xxhash64("cell", "embeddings")
    sampled = points.where(part / 2.0**64 + 0.5 < fraction).select("cell", "embeddings")
    fallback = points.groupBy("cell").agg(F.min_by("embeddings", part))
    centroids = (
        sampled.union(fallback)
        .select("cell", part, "embeddings")
        .toDF("cell", "part", "centre")
    )
    return checkpoint(centroids.dropDuplicates(["cell", "part"]))


def apply_with_centroids(
    df: DataFrame,
    centroids: DataFrame,
    dimension: int,
    kernel: Kernel,
    schema: StructType,
) -> DataFrame:
    """Apply `kernel` to the rows (cell, uuid, embeddings, ...) of every cell that has centroids."""
    empty_result = to_arrow_schema(schema).empty_table()

    def apply_kernel(slice_rows: pa.Table, cell_centroids: pa.Table) -> pa.Table:
        if not (slice_rows.num_rows and cell_centroids.num_rows):
            return empty_result
        cell_centroids = cell_centroids.sort_by("part").combine_chunks()
        targets = to_unit_vectors(cell_centroids["centre"], dimension).T
        return pa.Table.from_batches(
            kernel(
                batch,
                cell_centroids,
                to_unit_vectors(batch["embeddings"], dimension) @ targets,
            )
            for batch in chunk_batches(
                slice_rows.drop_columns("slice").to_batches(), cell_centroids.num_rows
            )
        )

    n_slices = F.ceil(F.count("*") / SLICE_ROWS)
    slice_counts = checkpoint(df.groupBy("cell").agg(n_slices.alias("slice")))
    left = skew_join(df, slice_counts, "cell").withColumn(
        "slice", F.pmod(F.xxhash64("uuid"), "slice")
    )
    right = skew_join(centroids, slice_counts, "cell", "inner")
    right = right.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slice") - 1))
    )
    return (
        left.select(*df.columns, "slice")
        .groupBy("cell", "slice")
        .cogroup(right.toDF(*right.columns).groupBy("cell", "slice"))
        .applyInArrow(apply_kernel, schema)
    )
