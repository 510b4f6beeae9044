"""Connected components by iterative graph contraction.

Each task contracts its edges into stars, one per local component. When two tasks assign different
roots to a node, an edge is added between those roots, and these edges form the next, smaller graph.
Roots are chosen by a hash that is reseeded every iteration, so even a long chain converges in a
logarithmic number of iterations. Once the graph fits in one task, a final contraction resolves it.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.primitives.joins import skew_join
from litsieve.session import checkpoint

# Maximum number of edges a task contracts at once.
MAX_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the edge list (a, b) of string or integer ids.

    Each component is labelled with one of its nodes. Pass isolated nodes as self-loops.
    """
    levels = []
    while True:
        seed = F.lit(len(levels))
        stars = _contract_edges(edges, seed)
        root = F.min_by("centre", F.struct(F.xxhash64(seed, "centre"), "centre"))
        levels.append(stars.groupBy("node").agg(root.alias("component")))
        conflicts = skew_join(stars, levels[-1], "node").filter(
            F.col("centre") != F.col("component")
        )
        root_edges = checkpoint(
            conflicts.select("centre", "component").distinct()
        ).toDF("a", "b")
        num_edges = root_edges.count()
        if num_edges < MAX_EDGES:
            if num_edges:
                levels.append(
                    _contract_edges(root_edges.coalesce(1), seed).toDF(
                        "node", "component"
                    )
                )
            break
        # Rebalancing co-locates each node's edges but splits those of high-degree nodes.
        edges = root_edges.union(root_edges.select("b", "a")).hint("rebalance", "a")

    labels = levels.pop()
    for level in reversed(levels):
        labels = skew_join(
            level, labels.toDF("component", "merged"), "component"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return labels


def _contract_edges(edges: DataFrame, seed: Column) -> DataFrame:
    """Return (node, centre) per task, checkpointed because a retry may choose different roots."""
    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.select("a", "b", F.xxhash64(seed, "a"), F.xxhash64(seed, "b"))
    return checkpoint(
        hashed_edges.mapInArrow(
            _contract_partition, f"node {node_type}, centre {node_type}"
        )
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += batch.num_rows
        if num_buffered >= MAX_EDGES:
            yield _find_local_components(pa.Table.from_batches(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _find_local_components(pa.Table.from_batches(buffer))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the smallest hash in its local component."""
    a, b, hash_a, hash_b = edges.columns
    endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate([hash_a, hash_b])
    hash_order = np.argsort(hashes)
    left, right = np.split(np.argsort(hash_order)[endpoints.indices], 2)

    parent = np.arange(len(hash_order))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "centre": nodes.take(parent)})
