"""Vector space partitioning for an inverted file (IVF) index.

Many small k-means cells model the data distribution. Neighbouring cells are grouped into regions,
the unit of storage, and regions into districts, the unit of shuffling. A query probes the regions
of its nearest cells; the number of probes is tuned on the data.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from litsieve.matrices import (
    MAX_SCORES,
    chunk_batches,
    normalise_rows,
    top_k_indices,
    to_unit_vectors,
)
from litsieve.primitives.cloud import Cloud
from litsieve.primitives.kmeans import fit_coarse_cells
from litsieve.schemas import INT, LONG, struct

# Caps the broadcast centroids at 50 MB for 768 dimensions. Finer cells are stored in a DataFrame.
MAX_CELLS = 16_384
MIN_REGION_POINTS, MAX_REGION_POINTS = 64, 2048

_MARGIN_STEPS = 500

# Number of nearest regions considered when merging a region into a district.
_LINKS_PER_DISTRICT = 32


class ProbeLimits(NamedTuple):
    """Limits a query to `visits` regions within `margin` of its nearest by cosine similarity."""

    visits: int
    margin: float = math.inf


@dataclass(frozen=True)
class Regions:
    """Cell centroids ordered by region, and the index of each region's first cell."""

    centres: np.ndarray
    starts: np.ndarray

    @classmethod
    def fit(cls, cloud: Cloud) -> "Regions":
        """Partition a point cloud's vector space into regions. An empty cloud gets a single region."""
        if cloud.size == 0:
            return cls(np.zeros((1, cloud.dimension), np.float32), np.array([0]))
        coarse_cells = fit_coarse_cells(
            cloud, min(4 * math.isqrt(cloud.size), MAX_CELLS)
        )
        capacity = np.clip(cloud.size // 8, MIN_REGION_POINTS, MAX_REGION_POINTS)
        cells_by_region = list(
            _partition_cells(coarse_cells.centres, coarse_cells.sizes, capacity)
        )
        starts = np.cumsum([0] + [len(cells) for cells in cells_by_region[:-1]])
        return cls(
            coarse_cells.centres[np.concatenate(cells_by_region)].astype(np.float32),
            starts,
        )

    @property
    def dimension(self) -> int:
        """The vector dimension."""
        return self.centres.shape[1]

    def closeness(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cosine similarity to the nearest centroid in each region."""
        return np.maximum.reduceat(
            unit_vectors.astype(np.float32) @ self.centres.T, self.starts, axis=1
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's `region` and a `direction` hash shared by parallel vectors."""

        def assign_batch(
            _: pa.RecordBatch, unit_vectors: np.ndarray, similarities: np.ndarray
        ) -> list[pa.Array]:
            return [
                pa.array(similarities.argmax(axis=1), pa.int32()),
                _hash_unit_vectors(unit_vectors),
            ]

        return self._extended(
            points, assign_batch, struct(region=INT, direction=BinaryType())
        )

    def sizes(self, assigned_df: DataFrame) -> np.ndarray:
        """Count the points assigned to each region."""
        sizes = np.zeros(len(self.starts), np.int64)
        counts = assigned_df.groupBy("region").count().toArrow()
        sizes[counts["region"].to_numpy()] = counts["count"].to_numpy()
        return sizes

    def districts(self, sizes: np.ndarray, capacity: int) -> np.ndarray:
        """Return each region's district, merging nearest regions first, up to `capacity` points."""
        region_means = np.nan_to_num(
            normalise_rows(np.add.reduceat(self.centres, self.starts))
        )
        edges = []
        chunk_size = max(1, MAX_SCORES // len(region_means))
        for start in range(0, len(region_means), chunk_size):
            similarities = region_means[start : start + chunk_size] @ region_means.T
            row, neighbour = top_k_indices(similarities, _LINKS_PER_DISTRICT)
            edges += zip(
                similarities[row, neighbour].tolist(),
                (start + row).tolist(),
                neighbour.tolist(),
            )
        district_ids = np.arange(len(region_means), dtype=np.int32)
        district_sizes = sizes.copy()
        for _, *region_pair in sorted(edges, reverse=True):
            current, neighbour = district_ids[region_pair]
            if (
                current != neighbour
                and district_sizes[current] + district_sizes[neighbour] <= capacity
            ):
                district_ids[district_ids == neighbour] = current
                district_sizes[current] += district_sizes[neighbour]
        return district_ids

    def reach_for(self, ground_truth: DataFrame, recall: float) -> ProbeLimits:
        """Return the probe limits that achieve `recall` on sample queries (embeddings, hits).

        Each hit holds the `region` of a true neighbour. A third of the allowed recall loss is
        allocated to the probe count limit, and the rest to the margin.
        """

        def compute_probe_costs(
            batch: pa.RecordBatch, _: np.ndarray, similarities: np.ndarray
        ) -> list[pa.Array]:
            hits = batch["hits"]
            hit_idx = hits.value_parent_indices(), hits.flatten().field("region")
            probe_ranks = (-similarities).argsort(axis=1).argsort(axis=1)[hit_idx] + 1
            similarity_gap = (similarities.max(axis=1, keepdims=True) - similarities)[
                hit_idx
            ]
            margin_bins = np.ceil(similarity_gap * _MARGIN_STEPS).astype(np.int64)
            costs = pa.StructArray.from_arrays(
                [probe_ranks, margin_bins], ["turn", "steps"]
            )
            return [
                pa.ListArray.from_arrays(
                    pc.subtract(hits.offsets, hits.offsets[0]), costs
                )
            ]

        cost_schema = struct(efforts=ArrayType(struct(turn=LONG, steps=LONG)))
        probe_costs = self._extended(
            ground_truth, compute_probe_costs, cost_schema
        ).select(F.inline("efforts"))
        histogram = probe_costs.groupBy("turn", "steps").count().toArrow()
        if histogram.num_rows == 0:
            return ProbeLimits(1)
        probe_ranks, margin_bins, weights = (
            column.to_numpy() for column in histogram.columns
        )
        quantile = partial(np.quantile, weights=weights, method="inverted_cdf")
        num_probes = quantile(probe_ranks, 1 - (1 - recall) / 3)
        margin = quantile(
            np.where(probe_ranks <= num_probes, margin_bins / _MARGIN_STEPS, np.inf),
            recall,
        )
        return ProbeLimits(int(num_probes), float(margin))

    def route(
        self,
        queries: DataFrame,
        limits: ProbeLimits,
        sizes: np.ndarray,
        min_points: int,
    ) -> DataFrame:
        """Add the `regions` to probe: those within `limits`, plus any needed to cover `min_points`."""

        def select_regions(
            _: pa.RecordBatch, __: np.ndarray, similarities: np.ndarray
        ) -> list[pa.Array]:
            order = (-similarities).argsort(axis=1).astype(np.int32)
            sorted_similarities = np.take_along_axis(similarities, order, axis=1)
            probe_mask = (
                sorted_similarities[:, :1] - sorted_similarities <= limits.margin
            )
            probe_mask[:, limits.visits :] = False
            probe_mask |= sizes[order].cumsum(axis=1) - sizes[order] < min_points
            offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
            return [pa.ListArray.from_arrays(offsets, order[probe_mask])]

        return self._extended(queries, select_regions, struct(regions=ArrayType(INT)))

    def _extended(
        self,
        df: DataFrame,
        derive_columns: Callable[
            [pa.RecordBatch, np.ndarray, np.ndarray], list[pa.Array]
        ],
        added_schema: StructType,
    ) -> DataFrame:
        """Append the columns returned by `derive_columns(batch, unit_vectors, similarities)`."""
        regions_bc = df.sparkSession.sparkContext.broadcast((self.centres, self.starts))
        schema = StructType([*df.schema.toNullable(), *added_schema])

        def append_columns(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            regions = Regions(*regions_bc.value)
            for batch in chunk_batches(batches, len(regions.centres)):
                unit_vectors = to_unit_vectors(batch["embeddings"], regions.dimension)
                columns = derive_columns(
                    batch, unit_vectors, regions.closeness(unit_vectors)
                )
                yield pa.record_batch([*batch.columns, *columns], schema.names)

        return df.mapInArrow(append_columns, schema)


def _partition_cells(
    centroids: np.ndarray, sizes: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Bisect cells on their principal component until each group fits `capacity` or is one cell."""
    stack = [np.arange(len(centroids))]
    while stack:
        cells = stack.pop()
        if len(cells) == 1 or sizes[cells].sum() <= capacity:
            yield cells
            continue
        centred = centroids[cells] - centroids[cells].mean(axis=0)
        projection = centred @ centred[0]
        for _ in range(8):
            projection = (
                centred @ (projection @ centred) / (np.linalg.norm(projection) or 1)
            )
        split_idx = np.clip((projection < 0).sum(), 1, len(cells) - 1)
        stack += np.split(cells[projection.argsort()], [split_idx])


def _hash_unit_vectors(unit_vectors: np.ndarray) -> pa.Array:
    """Hash each unit vector, quantising first to tolerate float32 rounding error from scaling."""
    quantised = np.rint(unit_vectors * 2**14).astype(np.int16)
    return pa.array(
        [hashlib.blake2b(row, digest_size=16).digest() for row in quantised],
        pa.binary(),
    )
