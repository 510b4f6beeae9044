"""Exact top-k inner product search using cover trees over queries and data.

Both inputs are split into blocks of bounded size, and each block is indexed once. Every query tree
is then searched against every data tree with a dual-tree traversal. Within a task, a query tree's
data trees are searched sequentially, so the k-th best scores from one search prune the next. Only
the hits are merged.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from litsieve.llm.cover_tree import CoverTree, DualTreeSearch
from litsieve.primitives.ranking import top_k_per_group
from litsieve.session import checkpoint

# Approximate limits on the number of vectors and of vector elements per tree.
BLOCK_ROWS = 8192
BLOCK_NUMBERS = 1 << 19
# Maximum number of data trees in a lane, a group searched sequentially for one query tree.
TREES_PER_LANE = 64


def quantise(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each element, or null if any element is null or non-finite."""
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(_is_finite(vector), quantised)


def top_k_search(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` largest inner products per query.

    Scores are exact longs if both inputs contain integers, and doubles otherwise. Ties are broken
    by ascending id. Rows with a null id, a null vector, or a null or non-finite element are
    ignored. Only vectors of the same length are compared. Rows are deduplicated by id and vector
    length, keeping the lexicographically smallest vector. An integer vector whose scores could
    overflow a long raises an error. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries_df, data_df)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_trees_df, n_query_blocks = _build_index(
        queries_df, id_col, vector_col, numeric_type
    )
    data_trees_df, n_data_blocks = _build_index(
        data_df, id_col, vector_col, numeric_type
    )

    # A tile pairs one query tree with one lane of data trees. Use smaller lanes if cores would idle.
    spark = data_df.sparkSession
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    n_lanes = math.ceil(
        min(
            n_data_blocks, max(n_data_blocks / TREES_PER_LANE, n_tasks / n_query_blocks)
        )
    )
    n_tasks = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    query_tiles_df = query_trees_df.withColumn(
        "lane", _explode_range(n_lanes)
    ).withColumn("is_data", F.lit(False))
    data_tiles_df = (
        data_trees_df.withColumn("lane", F.col("block") % n_lanes)
        .withColumn("block", _explode_range(n_query_blocks))
        .withColumn("is_data", F.lit(True))
    )

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile = None
        query_tree = None
        lower_bounds = None
        for batch in batches:
            for tile, is_data, row in zip(
                batch["tile"].to_pylist(), batch["is_data"], batch["tree"]
            ):
                if not is_data.as_py():
                    current_tile = tile
                    query_tree = CoverTree.from_row(row)
                    lower_bounds = None
                elif tile == current_tile:
                    search = DualTreeSearch(
                        query_tree,
                        CoverTree.from_row(row),
                        k,
                        exclude_own_id,
                        lower_bounds,
                    )
                    yield pa.record_batch(
                        list(search.run()), ["query_id", "vec_id", "score"]
                    )
                    lower_bounds = search.kth

    hits_df = (
        query_tiles_df.unionByName(data_tiles_df)
        .select(F.struct("length", "block", "lane").alias("tile"), "is_data", "tree")
        .repartition(min(n_tasks, n_query_blocks * n_lanes), "tile")
        .sortWithinPartitions("tile", "is_data")
        .mapInArrow(search_tiles, f"query_id long, vec_id long, score {numeric_type}")
    )
    top_k_df = top_k_per_group(hits_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _build_index(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> tuple[DataFrame, int]:
    """Index the valid vectors and return a (length, block, tree) DataFrame and the block count."""
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{numeric_type}>").alias("vector"),
    ).filter(F.col("id").isNotNull() & _is_finite(F.col("vector")))
    n_rows, n_elements = vectors_df.agg(F.count("*"), F.sum(F.size("vector"))).first()
    n_blocks = math.ceil(max(1, n_rows / BLOCK_ROWS, (n_elements or 0) / BLOCK_NUMBERS))

    def build_tree(block: pa.Table) -> pa.Table:
        elements = block["vector"].combine_chunks().flatten().to_numpy()
        points = elements.reshape(len(block), len(elements) // len(block))
        if (
            numeric_type == "long"
            and np.square(points.astype(float)).sum(axis=1).max() >= 2.0**63
        ):
            raise OverflowError(
                "a vector is too long for its inner products to fit a long"
            )
        tree = CoverTree.build(block["id"].to_numpy(), points)
        return block.select(["length", "block"])[:1].append_column(
            "tree", tree.as_row()
        )

    trees_df = (
        vectors_df.groupBy("id", F.size("vector").alias("length"))
        .agg(F.min("vector").alias("vector"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
        .groupBy("length", "block")
        .applyInArrow(
            build_tree,
            f"length int, block long, tree {CoverTree.row_type(numeric_type)}",
        )
    )
    return checkpoint(trees_df), n_blocks
