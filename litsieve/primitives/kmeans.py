"""Spherical k-means.

Centroids are initialised from the full dataset with k-means|| (Bahmani et al., VLDB 2012). Each
iteration assigns all points with one matrix product per batch and sums the vectors per cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from litsieve.matrices import (
    SCORE_SCALE,
    chunkwise,
    normalise_rows,
    sum_rows_by_key,
    to_unit_vectors,
)
from litsieve.primitives.cloud import Cloud
from litsieve.primitives.sums import sum_to_matrix

SEED = 42
# Number of candidates sampled per centroid in each initialisation pass.
OVERSAMPLING = 8
SEEDING_PASSES = 3
START_STEPS = 30
MAX_STEPS = 200

# Converged when reassignment improves at most this fraction of points by more than the margin.
UNSETTLED_SHARE = 0.01
MOVE_MARGIN = 0.001

_SAME_DIRECTION = 1 - 2 / SCORE_SCALE


@dataclass(frozen=True)
class Clustering:
    """Points are assigned to the nearest of `anchors`; `centres` are the normalised cluster means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def find_nearest_anchors(unit_vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return each row's nearest anchor index. Ties take the lowest, so identical rows match."""
    scores = unit_vectors.astype(anchors.dtype, copy=False) @ anchors.T
    return np.rint(scores * SCORE_SCALE).argmax(axis=1)


def fit_coarse_cells(cloud: Cloud, num_cells: int, steps: int = 2) -> Clustering:
    """Fit up to `num_cells` non-empty cells that follow the density of a non-empty point cloud."""
    centroids = cloud.draw(num_cells, SEED)
    for _ in range(steps):
        clustering, _ = _run_iteration(cloud, centroids.astype(np.float32))
        non_empty = clustering.sizes > 0
        centroids = clustering.centres[non_empty]
    return Clustering(
        clustering.anchors[non_empty], centroids, clustering.sizes[non_empty]
    )


def fit_kmeans(cloud: Cloud, k: int) -> Clustering:
    """Fit `k` clusters to convergence on a non-empty cloud, or fewer if it has fewer directions."""
    clustering, _ = _run_iteration(cloud, _init_centroids(cloud, k))
    for _ in range(MAX_STEPS):
        centroids = clustering.centres[clustering.sizes > 0]
        if (
            len(centroids) < k
            and (outlier := _find_farthest_point(cloud, centroids)) is not None
        ):
            clustering, _ = _run_iteration(cloud, np.vstack([centroids, outlier]))
            continue
        next_clustering, num_improved = _run_iteration(
            cloud, centroids, clustering.anchors[clustering.sizes > 0]
        )
        if num_improved <= UNSETTLED_SHARE * cloud.size:
            return clustering
        clustering = next_clustering
    raise RuntimeError(f"the grouping did not settle in {MAX_STEPS} steps")


def _run_iteration(
    cloud: Cloud, anchors: np.ndarray, prev_anchors: np.ndarray | None = None
) -> tuple[Clustering, float]:
    """Assign all points, and count those that improve on their cluster under `prev_anchors`."""
    dimension = cloud.dimension
    anchors_bc = cloud.rows.sparkSession.sparkContext.broadcast(anchors)

    def assign_clusters(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = to_unit_vectors(batch["embeddings"], dimension)
        labels = find_nearest_anchors(unit_vectors, anchors_bc.value)
        gain = np.zeros(len(unit_vectors))
        if prev_anchors is not None:
            delta = (
                anchors_bc.value[labels]
                - anchors_bc.value[find_nearest_anchors(unit_vectors, prev_anchors)]
            )
            gain = np.vecdot(unit_vectors, delta)
        return labels, np.column_stack(
            [unit_vectors, np.ones(len(unit_vectors)), gain > MOVE_MARGIN]
        )

    sums = sum_to_matrix(
        cloud.rows, assign_clusters, (len(anchors), dimension + 2), len(anchors)
    )
    anchors_bc.unpersist()
    centroids = np.nan_to_num(normalise_rows(sums[:, :dimension]))
    return (
        Clustering(anchors, centroids, sums[:, -2].astype(np.int64)),
        sums[:, -1].sum(),
    )


def _init_centroids(cloud: Cloud, k: int) -> np.ndarray:
    """Sample well-separated candidates, assign all points to them, and cluster the weighted means."""
    candidates = cloud.draw(OVERSAMPLING * k, SEED)
    for pass_idx in range(1, SEEDING_PASSES):
        weights = _distance_to_nearest_centroid(candidates, cloud.dimension)
        candidates = np.vstack(
            [candidates, cloud.draw(OVERSAMPLING * k, SEED + pass_idx, weights)]
        )
    clustering, _ = _run_iteration(cloud, candidates)
    means = clustering.centres[clustering.sizes > 0]
    sizes = clustering.sizes[clustering.sizes > 0]

    rng = np.random.default_rng(SEED)
    seeds = [means[0]]
    max_similarity = means @ means[0]
    while len(seeds) < k and (max_similarity < _SAME_DIRECTION).any():
        weights = sizes * np.maximum(_SAME_DIRECTION - max_similarity, 0)
        seeds.append(means[rng.choice(len(means), p=weights / weights.sum())])
        max_similarity = np.maximum(max_similarity, means @ seeds[-1])
    centroids = np.array(seeds)
    sums = means * sizes[:, None]
    for _ in range(START_STEPS):
        centroids = np.nan_to_num(
            normalise_rows(
                sum_rows_by_key(find_nearest_anchors(means, centroids), sums)[1]
            )
        )
    return centroids


def _distance_to_nearest_centroid(centroids: np.ndarray, dimension: int) -> Column:
    """Return the cosine distance from `embeddings` to the nearest centroid; 0 if they coincide."""

    @F.arrow_udf("double")
    @chunkwise
    def distance(vectors: pa.Array) -> pa.Array:
        max_similarity = (to_unit_vectors(vectors, dimension) @ centroids.T).max(axis=1)
        return pa.array(np.maximum(_SAME_DIRECTION - max_similarity, 0))

    return distance("embeddings")


def _find_farthest_point(cloud: Cloud, centroids: np.ndarray) -> np.ndarray | None:
    """Return the point farthest from its nearest centroid, or None if all distances are zero."""
    distances = cloud.rows.withColumn(
        "distance", _distance_to_nearest_centroid(centroids, cloud.dimension)
    )
    farthest = distances.orderBy(F.desc("distance"), "uuid").first()
    return (
        normalise_rows(np.array([farthest.embeddings]))
        if farthest.distance > 0
        else None
    )
