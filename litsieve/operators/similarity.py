"""Similarity search and clustering over paper embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.functions.records import doi_key
from litsieve.functions.vectors import DIMENSION, score_desc
from litsieve.matrices import chunkwise, to_unit_vectors
from litsieve.operators.embeddings import points
from litsieve.operators.reshape import union_batches
from litsieve.primitives.cloud import Cloud
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.primitives.kmeans import find_nearest_anchors, fit_kmeans
from litsieve.primitives.neighbours import find_nearest_neighbours
from litsieve.primitives.ranking import top_k_per_group
from litsieve.primitives.scoring import Scorer
from litsieve.session import checkpoint

_MEMBERSHIP_SCHEMA = "cluster int, cluster_size long, cos_sim double"


def find_similar_papers(
    papers: DataFrame, vectors: DataFrame, k: int = 10, dimension: int = DIMENSION
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each embedded paper, excluding itself."""
    cloud = Cloud(points(papers, vectors, dimension), dimension)
    return find_nearest_neighbours(cloud, cloud, k).withColumnRenamed(
        "neighbour", "similar_uuid"
    )


def recommend_from_bibliography(
    bibliography: DataFrame,
    bib_vectors: DataFrame,
    papers: DataFrame,
    paper_vectors: DataFrame,
    k: int = 5,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Recommend `k` similar papers per embedded entry, excluding DOIs in the bibliography."""
    join_key = doi_key("doi").alias("doi_key")
    bib_dois = bibliography.select(join_key).distinct().withColumn("held", F.lit(True))
    unmatched_papers = (
        skew_join(papers.select("uuid", join_key), bib_dois, "doi_key")
        .groupBy("uuid")
        .agg(F.count("held").alias("held"))
        .filter(F.col("held") == 0)
    )
    entries = Cloud(points(bibliography, bib_vectors, dimension), dimension)
    candidates = Cloud(points(unmatched_papers, paper_vectors, dimension), dimension)
    return find_nearest_neighbours(entries, candidates, k).toDF(
        "entry_id", "rank", "uuid", "cos_sim"
    )


def snowball_search(
    papers: DataFrame,
    vectors: DataFrame,
    questions: DataFrame,
    k: int = 5,
    max_hops: int = 4,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Search the similarity graph breadth-first, starting from each question's top `k` papers.

    Returns (question_id, uuid, hops). Each hop follows a paper's exact `k` nearest neighbours and
    costs one scan of the vectors: the frontiers of all questions are scored together, and each
    paper is expanded only once.
    """
    cloud = Cloud(points(papers, vectors, dimension), dimension)
    scorer = Scorer(questions, "question_id", dimension)
    seeds = _select_nearest(scorer.contenders(cloud.rows, k), "question_id", k)
    visited = seeds.withColumn("hops", F.lit(0))

    edge_batches, n_edges = [], scorer.size * k
    for _ in range(max_hops):
        last_hop = broadcast_if_small(
            edge_batches[-1] if edge_batches else seeds, n_edges
        )
        frontier = cloud.rows.join(last_hop, "uuid", "left_semi").withColumnRenamed(
            "uuid", "origin"
        )
        if edge_batches:
            known_edges = broadcast_if_small(union_batches(*edge_batches), n_edges)
            frontier = frontier.join(known_edges, "origin", "left_anti")
        scorer = Scorer(frontier, "origin", dimension)
        if scorer.size == 0:
            break
        candidates = scorer.contenders(cloud.rows, k + 1).filter(
            F.col("origin") != F.col("uuid")
        )
        edge_batches.append(_select_nearest(candidates, "origin", k))
        n_edges += scorer.size * k
    if not edge_batches:
        return visited

    graph = (
        union_batches(*edge_batches)
        .groupBy("origin")
        .agg(F.collect_list("uuid").alias("next"))
    )
    for hop in range(1, max_hops + 1):
        visited = _expand_one_hop(visited, broadcast_if_small(graph, n_edges), hop)
    return visited


def _select_nearest(scored: DataFrame, key: str, k: int) -> DataFrame:
    nearest = top_k_per_group(scored, [key], [score_desc(), "uuid"], k)
    return checkpoint(nearest.select(key, "uuid"))


def _expand_one_hop(visited: DataFrame, graph: DataFrame, hop: int) -> DataFrame:
    """Add the visited papers' neighbours, keeping the minimum hop count per question and paper."""
    self_and_neighbours = F.array_prepend(F.coalesce("next", F.array()), F.col("uuid"))
    return (
        visited.join(graph.withColumnRenamed("origin", "uuid"), "uuid", "left")
        .select(
            "question_id",
            "hops",
            F.posexplode(self_and_neighbours).alias("link", "uuid"),
        )
        .groupBy("question_id", "uuid")
        .agg(
            F.min(F.when(F.col("link") == 0, F.col("hops")).otherwise(hop)).alias(
                "hops"
            )
        )
    )


def cluster_papers(
    papers: DataFrame, vectors: DataFrame, k: int = 12, dimension: int = DIMENSION
) -> DataFrame:
    """Assign each embedded paper to one of `k` clusters using k-means.

    Each row includes the cluster size and the paper's cosine similarity to the centroid.
    """
    cloud = Cloud(points(papers, vectors, dimension), dimension)
    if cloud.size == 0:
        return papers.sparkSession.createDataFrame(
            [], f"uuid string, {_MEMBERSHIP_SCHEMA}"
        )
    model = fit_kmeans(cloud, k)

    @F.arrow_udf(_MEMBERSHIP_SCHEMA)
    @chunkwise
    def assign_clusters(embeddings: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(embeddings, dimension)
        cluster_ids = find_nearest_anchors(unit_vectors, model.anchors).astype(np.int32)
        cos_sim = np.vecdot(unit_vectors, model.centres[cluster_ids])
        return pa.StructArray.from_arrays(
            [cluster_ids, model.sizes[cluster_ids], cos_sim],
            ["cluster", "cluster_size", "cos_sim"],
        )

    return cloud.rows.select("uuid", assign_clusters("embeddings").alias("own")).select(
        "uuid", "own.*"
    )
