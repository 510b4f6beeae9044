"""An approximate nearest-neighbour join of two large sets of vectors.

Vectors are stored in a two-level inverted file (IVF) index. Broadcast centroids assign each to a
region. Oversized regions are split into cells of about a thousand points, whose centroids are kept
in a DataFrame. The cost per query therefore grows sublinearly with the number of points.

Nearby regions are grouped into districts. A query is shuffled once per district, regardless of how
many cells it probes there.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from litsieve.functions.vectors import score_desc
from litsieve.matrices import SCORE_SCALE, chunk_batches, normalise_rows, top_k_indices
from litsieve.primitives.cells import sample_centroids, apply_with_centroids
from litsieve.primitives.cloud import Cloud
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.primitives.packing import pack_vector, unpack_vectors
from litsieve.primitives.ranking import top_k_per_group
from litsieve.primitives.regions import ProbeLimits, Regions
from litsieve.primitives.scoring import Scorer
from litsieve.schemas import LONG, struct
from litsieve.session import checkpoint

RECALL = 0.97
TRIAL_SEED = 7

# Regions with more than CROWDED_POINTS points are split into cells of about CELL_POINTS each.
CROWDED_POINTS = 8192
CELL_POINTS = 1024

# Approximate maximum number of points per district.
DISTRICT_POINTS = 32_768

# Approximate maximum number of packed vectors per task on each side (queries and candidates).
MAX_SIDE = 65_536

_PAIRS = pa.schema(
    [("uuid", pa.string()), ("neighbour", pa.string()), ("cos_sim", pa.float64())]
)


def find_nearest_neighbours(
    queries: Cloud, candidates: Cloud, k: int, recall: float = RECALL
) -> DataFrame:
    """Return (uuid, rank, neighbour, cos_sim) for each query's top `k` candidates, or all if fewer.

    Cosine similarities are exact, and about `recall` of the true neighbours are found. If both
    clouds are the same object, self-matches are excluded. Each query is compared only with the
    candidates in the few cells it probes.
    """
    search_k = k + 1 if queries is candidates else k
    regions = Regions.fit(candidates)
    # Ties are broken by lowest id, so only the first `search_k` parallel vectors can be returned.
    index = InvertedFile.of(
        regions.assign(candidates.rows), regions, per_direction=search_k
    )
    index = index.tuned(
        queries.sample(recall_sample_size(queries), TRIAL_SEED), search_k, recall
    )
    pairs = index.compare(queries.rows, search_k)
    if queries is candidates:
        pairs = pairs.filter(F.col("uuid") != F.col("neighbour"))
    return top_k_per_group(pairs, ["uuid"], [score_desc(), "neighbour"], k).select(
        "uuid", "rank", "neighbour", "cos_sim"
    )


def recall_sample_size(cloud: Cloud) -> int:
    """Return the number of queries sampled to measure recall. Each requires an exact search."""
    return 512 + math.isqrt(cloud.size)


@dataclass(frozen=True)
class InvertedFile:
    """An IVF index of vectors (uuid, embeddings, region, cell) and its query routing metadata.

    An unsplit region is a single cell whose id is the region id. For split regions, `centres` holds
    (cell, part, centre, size), where `cell` is the region id and `part` identifies a cell within it.
    """

    vectors: DataFrame
    regions: Regions
    sizes: np.ndarray
    divided: tuple[int, ...] = ()
    centres: DataFrame | None = None
    reach: ProbeLimits = ProbeLimits(1)
    cell_visits: int = 1

    @classmethod
    def of(
        cls, assigned_df: DataFrame, regions: Regions, per_direction: int | None = None
    ) -> "InvertedFile":
        """Build an index from vectors already assigned a `region`, splitting oversized regions.

        If `per_direction` is set, index at most that many parallel vectors, keeping the lowest ids.
        """
        vectors = checkpoint(assigned_df)
        if per_direction is not None:
            vectors = _limit_per_direction(vectors, per_direction)
        vectors = _with_region_as_cell(vectors.select("uuid", "embeddings", "region"))
        sizes = regions.sizes(vectors)
        if not (
            split_regions := tuple(np.flatnonzero(sizes > CROWDED_POINTS).tolist())
        ):
            return cls(vectors, regions, sizes)

        def assign_nearest_cell(
            batch: pa.RecordBatch, region_centroids: pa.Table, similarities: np.ndarray
        ):
            return _reassign_cells(
                batch,
                region_centroids,
                np.arange(len(batch)),
                similarities.argmax(axis=1),
            )

        in_split_region = F.col("region").isin(*split_regions)
        split_vectors = vectors.filter(in_split_region)
        centroids = sample_centroids(split_vectors, F.lit(1 / CELL_POINTS))
        schema = vectors.schema.toNullable()
        reassigned = checkpoint(
            apply_with_centroids(
                split_vectors, centroids, regions.dimension, assign_nearest_cell, schema
            )
        )
        counts = reassigned.groupBy(F.col("cell").alias("part")).agg(
            F.count("*").alias("size")
        )
        centroids = checkpoint(centroids.join(counts, "part"))
        return cls(
            vectors.filter(~in_split_region).union(reassigned),
            regions,
            sizes,
            split_regions,
            centroids,
        )

    def tuned(self, sample_queries: DataFrame, k: int, recall: float) -> "InvertedFile":
        """Return a copy with probe limits tuned to achieve `recall` at `k` on the sample queries."""
        sample_queries = checkpoint(sample_queries.select("uuid", "embeddings"))
        scorer = Scorer(
            sample_queries.withColumnRenamed("uuid", "trial"),
            "trial",
            self.regions.dimension,
        )
        ground_truth = (
            top_k_per_group(
                scorer.contenders(self.vectors, k), ["trial"], [score_desc(), "uuid"], k
            )
            .groupBy(F.col("trial").alias("uuid"))
            .agg(
                F.collect_list(F.struct("region", F.col("cell").alias("part"))).alias(
                    "hits"
                )
            )
            .join(sample_queries, "uuid")
        )
        if not self.divided:
            return replace(self, reach=self.regions.reach_for(ground_truth, recall))

        def rank_hit_cells(
            batch: pa.RecordBatch, region_centroids: pa.Table, similarities: np.ndarray
        ):
            hit_idx = (
                region_centroids["part"]
                .to_numpy()
                .searchsorted(batch["part"].to_numpy())
            )
            at_least_as_close = (
                similarities >= similarities[np.arange(len(batch)), hit_idx, None]
            )
            return pa.record_batch({"turn": at_least_as_close.sum(axis=1)})

        # Split the allowed recall loss evenly between the two index levels.
        ground_truth = checkpoint(ground_truth)
        recall = (1 + recall) / 2
        hits = _with_region_as_cell(
            ground_truth.select("uuid", "embeddings", F.inline("hits"))
        )
        probe_ranks = apply_with_centroids(
            hits,
            self.centres,
            self.regions.dimension,
            rank_hit_cells,
            struct(turn=LONG),
        )
        num_probes = math.ceil(
            probe_ranks.agg(F.percentile("turn", recall)).first()[0] or 1
        )
        return replace(
            self,
            reach=self.regions.reach_for(ground_truth, recall),
            cell_visits=num_probes,
        )

    def compare(self, queries: DataFrame, k: int) -> DataFrame:
        """Return (uuid, neighbour, cos_sim) rows including each query's top `k` in its probed cells.

        Only probed regions are read, and each query's result is independent of the other queries.
        Districts with many candidates or queries are split on both sides into tiles of bounded size.
        """
        routes = self.regions.route(
            queries.select("uuid", "embeddings"), self.reach, self.sizes, k
        )
        routes = checkpoint(routes)
        dimension = self.regions.dimension
        probe_counts = self.regions.sizes(
            routes.select(F.explode("regions").alias("region"))
        )

        # Use smaller districts for a small index to keep all cores busy.
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        capacity = np.clip(self.sizes.sum() // parallelism, 1, DISTRICT_POINTS)
        district_by_region = F.lit(self.regions.districts(self.sizes, capacity))
        shards_per_region = F.lit(
            np.ceil(self.sizes / capacity).clip(min=1).astype(np.int32)
        )

        def get_district(region: Column, cell: Column) -> Column:
            return F.get(district_by_region, region) + len(self.sizes) * F.pmod(
                cell, F.get(shards_per_region, region)
            )

        candidates = self.vectors.filter(
            F.col("region").isin(np.flatnonzero(probe_counts).tolist())
        )
        candidates = candidates.withColumn(
            "districts", F.array(get_district(F.col("region"), F.col("cell")))
        )
        probed_districts = F.transform(
            "visits", lambda probe: get_district(probe.region, probe.cell)
        )
        routed_queries = self._into_cells(routes, k).withColumns(
            {
                "districts": F.array_distinct(probed_districts),
                "cells": F.col("visits.cell"),
            }
        )
        exploded_district = F.explode("districts").alias("district")

        def count_splits(df: DataFrame, output_col: str) -> DataFrame:
            num_splits = F.ceil(F.count("*") / MAX_SIDE).alias(output_col)
            return df.select(exploded_district).groupBy("district").agg(num_splits)

        splits = count_splits(routed_queries, "query_part").join(
            count_splits(candidates, "own_part"), "district"
        )
        splits = checkpoint(splits)
        splits = broadcast_if_small(splits, splits.count())

        def group_by_tile(
            df: DataFrame, cell_col: str, salt_col: str, replica_col: str
        ) -> GroupedData:
            df = df.withColumn("vector", pack_vector("embeddings", dimension))
            df = df.select("uuid", "vector", cell_col, exploded_district)
            return (
                skew_join(df, splits, "district", "inner")
                .withColumn(salt_col, F.pmod(F.xxhash64("uuid"), salt_col))
                .withColumn(
                    replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
                )
                .groupBy(splits.columns)
            )

        return (
            group_by_tile(routed_queries, "cells", "query_part", "own_part")
            .cogroup(group_by_tile(candidates, "cell", "own_part", "query_part"))
            .applyInArrow(
                lambda left, right: _top_k_pairs(left, right, k, dimension),
                "uuid string, neighbour string, cos_sim double",
            )
        )

    def _into_cells(self, routes: DataFrame, min_points: int) -> DataFrame:
        """Return (uuid, embeddings, visits), where `visits` lists the (region, cell) pairs to probe.

        In a split region, a query probes enough of the nearest cells to cover `min_points` points.
        Each such region produces an additional row for the query.
        """

        def select_probes(
            df: DataFrame, cells: Column, region: Column | None = None
        ) -> DataFrame:
            def build_probe(cell: Column) -> Column:
                region_id = cell if region is None else region
                return F.struct(
                    region_id.alias("region"), cell.cast("long").alias("cell")
                )

            return df.select(
                "uuid", "embeddings", F.transform(cells, build_probe).alias("visits")
            )

        if not self.divided:
            return select_probes(routes, F.col("regions"))
        num_probes = self.cell_visits

        def add_nearest_cells(
            batch: pa.RecordBatch, region_centroids: pa.Table, similarities: np.ndarray
        ):
            order = (-similarities).argsort(axis=1, kind="stable")
            sizes = region_centroids["size"].to_numpy()[order]
            probe_mask = sizes.cumsum(axis=1) - sizes < min_points
            probe_mask[:, :num_probes] = True
            offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
            cells = pa.ListArray.from_arrays(
                offsets, region_centroids["part"].to_numpy()[order[probe_mask]]
            )
            return batch.append_column("cells", cells)

        split_regions = F.lit(np.array(self.divided, np.int32))
        split_routes = routes.withColumn(
            "region", F.explode(F.array_intersect("regions", split_regions))
        )
        split_routes = _with_region_as_cell(split_routes.drop("regions"))
        schema = StructType(
            [*split_routes.schema.toNullable(), *struct(cells=ArrayType(LONG))]
        )
        cell_routes = apply_with_centroids(
            split_routes,
            self.centres,
            self.regions.dimension,
            add_nearest_cells,
            schema,
        )
        return select_probes(routes, F.array_except("regions", split_regions)).union(
            select_probes(checkpoint(cell_routes), F.col("cells"), F.col("region"))
        )


def _limit_per_direction(points: DataFrame, max_points: int) -> DataFrame:
    """Keep the `max_points` points with the lowest ids per `direction`, ranking without the vectors."""
    ranked = top_k_per_group(
        points.select("direction", "uuid"), ["direction"], ["uuid"], max_points + 1
    )
    cutoffs = ranked.filter(F.col("rank") > max_points).select(
        "direction", F.col("uuid").alias("limit")
    )
    cutoffs = checkpoint(cutoffs)
    joined = skew_join(
        points, broadcast_if_small(cutoffs, cutoffs.count()), "direction"
    )
    return joined.filter(F.isnull("limit") | (F.col("uuid") < F.col("limit"))).drop(
        "limit"
    )


def _with_region_as_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.col("region").cast("long"))


def _reassign_cells(
    batch: pa.RecordBatch, centroids: pa.Table, row: np.ndarray, centre: np.ndarray
):
    """Take the rows at indices `row` and set their `cell` from the centroids at indices `centre`."""
    cells = pa.array(centroids["part"].to_numpy()[centre])
    return batch.take(row).set_column(
        batch.schema.get_field_index("cell"), "cell", cells
    )


def _top_k_pairs(
    queries: pa.Table, candidates: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return each query's top `k` candidates within a tile, searching only its `cells`."""
    if not (queries.num_rows and candidates.num_rows):
        return _PAIRS.empty_table()
    candidates = candidates.sort_by("uuid")
    shape = (queries.num_rows, min(k, candidates.num_rows))
    top_idx = np.zeros(shape, np.int64)
    top_scores = np.full(shape, -np.inf)
    for query_idx, candidate_idx, scores in _top_k_by_cell(
        queries, candidates, k, dimension
    ):
        candidate_idx = np.hstack([top_idx[query_idx], candidate_idx])
        scores = np.hstack([top_scores[query_idx], scores])
        order = np.lexsort((candidate_idx, -np.floor(scores * SCORE_SCALE + 0.5)))[
            :, : shape[1]
        ]
        top_idx[query_idx] = np.take_along_axis(candidate_idx, order, axis=1)
        top_scores[query_idx] = np.take_along_axis(scores, order, axis=1)
    has_match = top_scores > -np.inf
    ids = [
        queries["uuid"].take(has_match.nonzero()[0]),
        candidates["uuid"].take(top_idx[has_match]),
    ]
    return pa.table([*ids, top_scores[has_match]], schema=_PAIRS)


def _top_k_by_cell(
    queries: pa.Table, candidates: pa.Table, k: int, dimension: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, top `k` candidate indices, cosine similarities) per chunk of each cell."""
    routes = queries["cells"].combine_chunks()
    cells = candidates["cell"].to_numpy()
    probe_query_idx = routes.value_parent_indices().to_numpy()
    probed_cells = routes.flatten().to_numpy()

    def unpack_unit_vectors(table: pa.Table, indices: np.ndarray) -> np.ndarray:
        return normalise_rows(
            unpack_vectors(table["vector"].take(indices).to_pylist(), dimension)
        )

    for cell in np.intersect1d(probed_cells, cells):
        candidate_idx = np.flatnonzero(cells == cell)
        cell_queries = pa.record_batch({"row": probe_query_idx[probed_cells == cell]})
        for chunk in np.array_split(
            candidate_idx, math.ceil(len(candidate_idx) / CROWDED_POINTS)
        ):
            candidate_matrix = unpack_unit_vectors(candidates, chunk).T
            for batch in chunk_batches([cell_queries], len(chunk)):
                query_idx = batch["row"].to_numpy()
                scores = unpack_unit_vectors(queries, query_idx) @ candidate_matrix
                top_idx = top_k_indices(scores, k)[1].reshape(len(query_idx), -1)
                yield query_idx, chunk[top_idx], np.take_along_axis(
                    scores, top_idx, axis=1
                )
