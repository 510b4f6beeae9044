"""Cover trees over blocks of vectors, and dual-tree maximum inner product search.

The upper bound for a query node and a data node comes from FastMKS (Curtin and Ram, 2014).
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from litsieve.llm.batches import (
    list_column,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Ratio between the covering radii of adjacent levels, and the size up to which a node is a leaf.
BASE = 1.3
LEAF_SIZE = 32

# Bounds are widened by this fraction of the maximum possible score to absorb rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CoverTree:
    """A cover tree with points in depth-first order and nodes in breadth-first order (root at 0).

    A node covers the points [first, first + size), all within `radius` of its centre, the first
    point. Its children's centres are more than one level's scale apart, and each of its points is
    within that scale of a child's centre.
    """

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build a tree from one or more points."""
        vectors = points.astype(np.float64)
        order = np.arange(len(points))
        spans, nodes = [(0, len(points))], []
        for first, size in spans:
            radius, clusters = 0.0, []
            if size > 1:
                members = order[first : first + size]
                centred = vectors[members] - vectors[members[0]]
                radius = np.sqrt(np.vecdot(centred, centred).max())
                if size > LEAF_SIZE and 0 < radius < np.inf:
                    clusters = _greedy_cover(centred, radius)
                    members[:] = members[np.concatenate(clusters)]
            nodes.append((first, size, radius, len(spans), len(clusters)))
            if sizes := [len(cluster) for cluster in clusters]:
                spans.extend(zip((first + lengths_to_offsets(sizes)).tolist(), sizes))
        return cls(ids[order], points[order], *map(np.array, zip(*nodes)))

    def as_row(self) -> pa.StructArray:
        """Serialise the tree to a single struct matching `row_type`."""
        arrays = {
            field.name: getattr(self, field.name).ravel() for field in fields(self)
        }
        columns = [
            list_column(array, np.array([0, len(array)])) for array in arrays.values()
        ]
        return pa.StructArray.from_arrays(columns, list(arrays))

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "CoverTree":
        """Deserialise a tree produced by `as_row`."""
        ids, points, *nodes = (
            row[field.name].values.to_numpy() for field in fields(cls)
        )
        return cls(ids, points.reshape(len(ids), len(points) // len(ids)), *nodes)

    @classmethod
    def row_type(cls, element_type: str) -> str:
        """Return the Spark DDL type of a tree whose coordinates are of type `element_type`."""
        dtypes = {field.name: "long" for field in fields(cls)}
        dtypes |= {"points": element_type, "radius": "double"}
        return f"struct<{', '.join(f'{name}: array<{dtype}>' for name, dtype in dtypes.items())}>"

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        return concat_ranges(self.first[nodes], self.size[nodes])


def _greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily assign points to centres at the highest level whose scale is below `radius`."""
    scale = BASE ** np.floor(np.log(radius) / np.log(BASE) - 1e-6)
    remaining = np.arange(len(points))
    sq_norms = np.vecdot(points, points)
    clusters = []
    while len(remaining):
        # Compute distances for a batch of candidate centres in one matrix multiplication.
        batch = remaining[:64]
        covers = (
            sq_norms[batch, None]
            + sq_norms[remaining]
            - 2 * points[batch] @ points[remaining].T
            <= scale**2
        )
        unassigned = np.ones(len(remaining), bool)
        for index, covered in enumerate(covers):
            if unassigned[index]:
                assigned = (covered & unassigned).nonzero()[0]
                unassigned[assigned] = False
                clusters.append(remaining[assigned])
        remaining = remaining[unassigned]
    return clusters


class DualTreeSearch:
    """Find the top `k` data points by inner product for each query; ties go to the smaller id.

    `min_scores` is a per-query lower bound on the k-th best score, known from searching other data.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        exclude_own_id: bool,
        min_scores: np.ndarray | None = None,
    ):
        self.queries = queries
        self.data = data
        self.k = k
        self.exclude_own_id = exclude_own_id
        self.asked = queries.points.astype(float)
        self.stored = data.points.astype(float)
        self.asked_norms = np.linalg.norm(self.asked, axis=1)
        self.stored_norms = np.linalg.norm(self.stored, axis=1)
        self.slack = _TOLERANCE * self.asked_norms.max() * self.stored_norms.max()

        shape = (len(queries.ids), k)
        self.filled = np.zeros(shape, bool)
        self.hit_ids = np.zeros(shape, np.int64)
        self.hit_scores = np.zeros(shape, queries.points.dtype)
        self.kth = (
            np.full(shape[0], -np.inf)
            if min_scores is None
            else min_scores.astype(float)
        )
        self.n_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, data ids and scores of the hits."""
        root = np.zeros(1, np.int64)
        stack = [(root, root, np.full(1, np.inf))]
        while stack:
            query_nodes, data_nodes, bounds = stack.pop()
            query_nodes = query_nodes[bounds >= self._worst_kth(query_nodes)]
            if len(query_nodes):
                stack.extend(self._visit(query_nodes, data_nodes))
        query_ids = self.queries.ids.repeat(self.filled.sum(axis=1))
        return query_ids, self.hit_ids[self.filled], self.hit_scores[self.filled]

    def _visit(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> list[tuple]:
        """Prune sibling data nodes and score the leaves; return the pairs to expand, best last."""
        query_nodes = self._descend(query_nodes, self.data.radius[data_nodes].max())
        bounds = self._bounds(query_nodes, data_nodes)
        is_candidate = bounds >= self._worst_kth(query_nodes)[:, None]
        is_leaf = self.data.n_children[data_nodes] == 0
        is_needed = is_candidate.any(axis=0)
        if (is_leaf & is_needed).any():
            query_indices = self.queries.members(
                query_nodes[is_candidate[:, is_leaf].any(axis=1)]
            )
            self._score(
                query_indices, self.data.members(data_nodes[is_leaf & is_needed])
            )
        # Expand each query node's highest-bound data node first to raise its k-th scores early.
        is_best = bounds == bounds.max(
            axis=1, keepdims=True, where=~is_leaf, initial=-np.inf
        )
        return [
            (
                query_nodes[mask[:, i]],
                self.data.children(data_nodes[i : i + 1]),
                bounds[mask[:, i], i],
            )
            for mask in (is_candidate & ~is_best, is_candidate & is_best)
            for i in (~is_leaf & mask.any(axis=0)).nonzero()[0]
        ]

    def _descend(self, nodes: np.ndarray, max_radius: float) -> np.ndarray:
        """Split query nodes until each is a leaf or has a radius of at most `max_radius`."""
        tree = self.queries
        while (
            to_split := (tree.radius[nodes] > max_radius) & (tree.n_children[nodes] > 0)
        ).any():
            nodes = np.concatenate([nodes[~to_split], tree.children(nodes[to_split])])
        return nodes

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each (query node, data node) pair."""
        q = self.queries.first[query_nodes]
        x = self.data.first[data_nodes]
        q_radius = self.queries.radius[query_nodes][:, None]
        x_radius = self.data.radius[data_nodes]
        margin = (
            q_radius * (self.stored_norms[x] + x_radius)
            + self.asked_norms[q, None] * x_radius
        )
        return self.asked[q] @ self.stored[x].T + margin + self.slack

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        starts = lengths_to_offsets(self.queries.size[query_nodes])[:-1]
        return np.minimum.reduceat(self.kth[self.queries.members(query_nodes)], starts)

    def _score(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        """Compute approximate floating-point scores, then rescore the top-k candidates exactly."""
        for chunk in np.split(data_indices, range(256, len(data_indices), 256)):
            approx_scores = self.asked[query_indices] @ self.stored[chunk].T
            self.n_scored += approx_scores.size
            cutoffs = self.kth[query_indices]
            if len(chunk) > self.k + 1 and np.isinf(cutoffs).any():
                # Use the top k + 1, since a query's self-match may be excluded.
                cutoffs = np.maximum(
                    cutoffs, np.partition(approx_scores, -self.k - 1)[:, -self.k - 1]
                )
            rows, columns = (approx_scores >= cutoffs[:, None] - self.slack).nonzero()
            q, x = query_indices[rows], chunk[columns]
            if self.exclude_own_id:
                not_self = self.queries.ids[q] != self.data.ids[x]
                q, x = q[not_self], x[not_self]
            for start in range(0, len(q), 1 << 13):
                self._offer(q[start : start + (1 << 13)], x[start : start + (1 << 13)])

    def _offer(self, q: np.ndarray, x: np.ndarray) -> None:
        """Merge candidate pairs into each query's top-k hits."""
        affected = np.unique(q)
        filled = self.filled[affected]
        exact_scores = (self.queries.points[q] * self.data.points[x]).sum(axis=1)
        scores = np.concatenate([self.hit_scores[affected][filled], exact_scores])
        ids = np.concatenate([self.hit_ids[affected][filled], self.data.ids[x]])
        q = np.concatenate([affected.repeat(filled.sum(axis=1)), q])

        order = np.lexsort((ids, -scores, q))
        starts, counts = find_runs(q[order])
        rank = np.arange(len(q)) - starts.repeat(counts)
        top_k = order[rank < self.k]
        rank = rank[rank < self.k]
        idx = q[top_k], rank
        self.filled[idx], self.hit_ids[idx], self.hit_scores[idx] = (
            True,
            ids[top_k],
            scores[top_k],
        )
        full_queries = affected[self.filled[affected, -1]]
        self.kth[full_queries] = np.maximum(
            self.kth[full_queries], self.hit_scores[full_queries, -1]
        )
