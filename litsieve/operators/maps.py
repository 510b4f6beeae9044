"""Compute 2D layouts of a corpus and a bibliography in a shared coordinate space."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.functions.text import TOPIC_RULES, TopicRules
from litsieve.functions.vectors import DIMENSION
from litsieve.matrices import to_list_array, chunkwise, to_unit_vectors
from litsieve.operators.embeddings import points
from litsieve.operators.reshape import union_batches
from litsieve.operators.topics import label_topics
from litsieve.primitives.cells import sample_centroids, apply_with_centroids
from litsieve.primitives.cloud import Cloud
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.primitives.kmeans import SEED, find_nearest_anchors, fit_coarse_cells
from litsieve.primitives.sums import sum_to_matrix
from litsieve.session import checkpoint

PAPERS, BIBLIOGRAPHY = "papers", "bibliography"

# The map is partitioned among up to TOP_LANDMARKS landmarks. An area with more than AREA_POINTS
# points is recursively subdivided among roughly SUB_LANDMARKS landmarks of its own.
TOP_LANDMARKS = 400
AREA_POINTS = 2048
SUB_LANDMARKS = 128
LANDMARK_NEIGHBOURS = 6
LAYOUT_STEPS = 300
MAP_SCALE = 100

# Deeper than any corpus needs. Areas still oversized at this depth consist of parallel vectors.
_DEEPEST_LEVEL = 6


def build_combined_point_cloud(
    papers: DataFrame,
    paper_vectors: DataFrame,
    bibliography: DataFrame,
    bib_vectors: DataFrame,
    dimension: int = DIMENSION,
) -> Cloud:
    """Union the corpus and bibliography points, labelling each with its `source`."""
    sources = {
        PAPERS: (papers, paper_vectors),
        BIBLIOGRAPHY: (bibliography, bib_vectors),
    }
    source_dfs = [
        points(entries, vectors, dimension).select(F.lit(source).alias("source"), "*")
        for source, (entries, vectors) in sources.items()
    ]
    return Cloud(union_batches(*source_dfs), dimension)


def project_2d(cloud: Cloud) -> DataFrame:
    """Project the unit vectors onto their first two principal components as `x` and `y`.

    Moments are aggregated in a single pass. Each component is oriented so that its
    largest-magnitude entry is positive, which makes the coordinates reproducible.
    """
    dimension = cloud.dimension

    def compute_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        augmented = np.column_stack(
            [to_unit_vectors(batch["embeddings"], dimension), np.ones(batch.num_rows)]
        )
        return np.arange(dimension + 1), augmented.T @ augmented

    sums = sum_to_matrix(cloud.rows, compute_moments, (dimension + 1, dimension + 1))
    means = sums / max(sums[-1, -1], 1)
    centroid = means[-1, :-1]
    axes = np.linalg.eigh(means[:-1, :-1] - np.outer(centroid, centroid)).eigenvectors[
        :, :-3:-1
    ]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    return _with_coordinates(
        cloud, lambda unit_vectors: (unit_vectors - centroid) @ axes
    )


def compute_neighbourhood_layout(cloud: Cloud) -> DataFrame:
    """Compute `x` and `y` coordinates that keep similar points close together.

    Landmarks are found by k-means over all points, and t-SNE assigns each an area of the map.
    Tasks subdivide oversized areas in the same way, level by level, then lay out the points within
    each area. The resolution of the map therefore scales with the corpus.
    """
    if cloud.size == 0:
        return _with_coordinates(cloud, lambda unit_vectors: unit_vectors[:, :2])
    dimension = cloud.dimension
    label_schema = cloud.rows.drop("embeddings").schema.toNullable()
    cells = fit_coarse_cells(cloud, min(math.isqrt(cloud.size), TOP_LANDMARKS))
    landmarks = cells.anchors
    areas = _allocate_landmark_areas(cells.centres, np.array([0, 0, MAP_SCALE]))

    @F.arrow_udf("cell long, area array<double>")
    @chunkwise
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        nearest = find_nearest_anchors(
            to_unit_vectors(embeddings, dimension), landmarks
        )
        return pa.StructArray.from_arrays(
            [nearest, to_list_array(areas[nearest])], ["cell", "area"]
        )

    def compute_cell_layout(group: pa.Table) -> pa.Table:
        group = group.sort_by("uuid")
        unit_vectors = to_unit_vectors(group["embeddings"], dimension).round(6)
        row_bytes = unit_vectors.view(f"V{unit_vectors[0].nbytes}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        x, y, _ = _assign_point_areas(
            unit_vectors[unique_idx], group["area"][0].values.to_numpy()
        )[inverse_idx].T
        return pa.table(
            {name: group[name] for name in label_schema.names} | {"x": x, "y": y}
        )

    df = cloud.rows.withColumn("home", assign_cell("embeddings")).select(
        *cloud.rows.columns, "home.*"
    )
    # Make `cell` non-nullable, or a join would add a null filter that starts a second Python
    # worker per task.
    df = df.withColumn("cell", F.coalesce("cell", F.lit(0)))
    # Reuse the top-level cell sizes from k-means to skip a pass when no area is oversized.
    has_oversized_cell = cells.sizes.max() > AREA_POINTS
    df = (
        _subdivide_areas(df, dimension)
        if has_oversized_cell
        else df.withColumn("slice", F.lit(0))
    )
    output_schema = f"{label_schema.toDDL()}, x double, y double"
    return df.groupBy("cell", "slice").applyInArrow(compute_cell_layout, output_schema)


def build_literature_map(
    cloud: Cloud,
    bibliography: DataFrame,
    hits: DataFrame,
    rules: TopicRules = TOPIC_RULES,
) -> DataFrame:
    """Lay out a point cloud, adding bibliography topics and flagging the papers in `hits`.

    Expects a cloud from `build_combined_point_cloud`.
    """
    labelled = label_topics(bibliography, rules)
    annotations = union_batches(
        labelled.select(F.lit(BIBLIOGRAPHY).alias("source"), "uuid", "topic"),
        hits.select(
            F.lit(PAPERS).alias("source"), "uuid", F.lit(True).alias("top_hit")
        ),
    )
    per_point = annotations.groupBy("source", "uuid").agg(
        F.min("topic").alias("topic"), F.bool_or("top_hit").alias("top_hit")
    )
    return (
        compute_neighbourhood_layout(cloud)
        .join(per_point, ["source", "uuid"], "left")
        .fillna({"top_hit": False})
        .select("source", "uuid", "topic", "top_hit", "x", "y")
    )


def _with_coordinates(
    cloud: Cloud, project_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    dimension = cloud.dimension

    @F.arrow_udf("x double, y double")
    @chunkwise
    def compute_position(embeddings: pa.Array) -> pa.Array:
        x, y = project_fn(to_unit_vectors(embeddings, dimension)).T
        return pa.StructArray.from_arrays([x, y], ["x", "y"])

    projected = cloud.rows.withColumn("position", compute_position("embeddings"))
    return projected.select("*", "position.*").drop("embeddings", "position")


def _subdivide_areas(df: DataFrame, dimension: int) -> DataFrame:
    """Subdivide areas until each is small enough or contains only duplicates of one vector.

    Areas that remain oversized are salted with `slice` to spread them across tasks.
    """

    def allocate_subareas(centroids: pa.Table) -> pa.Table:
        centroids = centroids.sort_by("part")
        parent_area = centroids["area"][0].values.to_numpy()
        areas = _allocate_landmark_areas(
            to_unit_vectors(centroids["centre"], dimension), parent_area
        )
        return centroids.drop_columns("area").append_column(
            "area", to_list_array(areas)
        )

    def assign_subarea(
        batch: pa.RecordBatch, centroids: pa.Table, similarities: np.ndarray
    ) -> pa.RecordBatch:
        [nearest] = centroids.take(similarities.argmax(axis=1)).to_batches()
        unassigned = batch.drop_columns(["cell", "area"])
        return unassigned.append_column("cell", nearest["part"]).append_column(
            "area", nearest["area"]
        )

    completed_levels = []
    schema = df.schema.toNullable()
    is_splittable = F.coalesce(F.col("different") > 1, F.lit(False))
    while True:
        cell_stats = df.groupBy("cell").agg(
            F.count("*").alias("size"),
            F.approx_count_distinct(F.xxhash64("embeddings")).alias("different"),
            F.first("area").alias("area"),
        )
        oversized_cells = checkpoint(cell_stats.filter(F.col("size") > AREA_POINTS))
        n_oversized, n_splittable = oversized_cells.agg(
            F.count("*"), F.count_if(is_splittable)
        ).first()
        df = skew_join(
            df, broadcast_if_small(oversized_cells.drop("area"), n_oversized), "cell"
        )
        if not n_splittable or len(completed_levels) == _DEEPEST_LEVEL:
            break
        completed_levels.append(df.filter(~is_splittable))
        splittable_df = df.filter(is_splittable)
        centroids = sample_centroids(splittable_df, SUB_LANDMARKS / F.col("different"))
        centroids = centroids.join(oversized_cells.select("cell", "area"), "cell")
        centroids = centroids.groupBy("cell").applyInArrow(
            allocate_subareas, centroids.schema.toNullable()
        )
        reassigned = apply_with_centroids(
            splittable_df.select(schema.names),
            centroids,
            dimension,
            assign_subarea,
            schema,
        )
        df = checkpoint(reassigned)
    n_slices = F.coalesce(F.ceil(F.col("size") / AREA_POINTS), F.lit(1))
    return union_batches(*completed_levels, df).withColumn(
        "slice", F.pmod(F.xxhash64("uuid"), n_slices)
    )


def _assign_point_areas(
    unit_vectors: np.ndarray, parent_area: np.ndarray
) -> np.ndarray:
    """Assign an area to each distinct point in a task, recursing on landmarks for large inputs."""
    if len(unit_vectors) <= SUB_LANDMARKS:
        return _allocate_landmark_areas(unit_vectors, parent_area)
    sample_idx = np.random.default_rng(SEED).choice(
        len(unit_vectors), SUB_LANDMARKS // 4, replace=False
    )
    assignments = find_nearest_anchors(unit_vectors, unit_vectors[sample_idx])
    areas = np.empty((len(unit_vectors), 3))
    assignments[sample_idx] = np.arange(len(sample_idx))
    for landmark, subarea in enumerate(
        _allocate_landmark_areas(unit_vectors[sample_idx], parent_area)
    ):
        areas[assignments == landmark] = _assign_point_areas(
            unit_vectors[assignments == landmark], subarea
        )
    return areas


def _allocate_landmark_areas(
    landmarks: np.ndarray, parent_area: np.ndarray
) -> np.ndarray:
    """Allocate one non-overlapping disc (x, y, radius) per landmark inside the parent disc."""
    if len(landmarks) == 1:
        return parent_area[None].astype(float)
    positions = _compute_tsne_positions(landmarks)
    positions -= positions.mean(axis=0)
    distances = np.linalg.norm(positions[:, None] - positions, axis=2)
    np.fill_diagonal(distances, np.inf)
    radii = distances.min(axis=1) / 2
    scale = parent_area[2] / (np.linalg.norm(positions, axis=1) + radii).max()
    return np.column_stack([parent_area[:2] + scale * positions, scale * radii])


def _compute_tsne_positions(landmarks: np.ndarray) -> np.ndarray:
    """Compute t-SNE positions for the landmarks, with affinities that decay by neighbour rank."""
    n_landmarks = len(landmarks)
    rank = (-landmarks @ landmarks.T).argsort(axis=1).argsort(axis=1)
    affinity = np.exp(-rank / LANDMARK_NEIGHBOURS) * (rank > 0)
    affinity = ((affinity + affinity.T) / (2 * affinity.sum() or 1)).astype(np.float32)
    positions = (
        np.random.default_rng(SEED)
        .normal(scale=0.01, size=(n_landmarks, 2))
        .astype(np.float32)
    )
    velocity = np.zeros_like(positions)
    n_steps = min(LAYOUT_STEPS, 50 + n_landmarks)
    for step in range(n_steps):
        x, y = positions.T
        kernel = 1 / (1 + np.subtract.outer(x, x) ** 2 + np.subtract.outer(y, y) ** 2)
        np.fill_diagonal(kernel, 0)
        exaggeration = 4 if step < n_steps // 4 and n_landmarks > 50 else 1
        force = (exaggeration * affinity - kernel / (kernel.sum() or 1)) * kernel
        velocity = 0.8 * velocity + n_landmarks / 4 * (
            force @ positions - force.sum(axis=1, keepdims=True) * positions
        )
        positions += velocity
    return positions.astype(np.float64)
