"""Tests comparing vector search and clustering with brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from litsieve.jobs.search import build_index, search_index
from litsieve.operators import similarity
from litsieve.plans import search, topics
from litsieve.plans.common_sql import DOI_KEY
from litsieve.primitives import kmeans, neighbours
from litsieve.schemas import EMBEDDING
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    frame,
    collect_rows,
    stored,
    load_unit_vectors,
    get_unit_vectors,
)


def load_question_vectors(folder):
    questions = stored(folder, "questions", "question_id", "embeddings")
    return get_unit_vectors([key for key, _ in questions], questions)


def make_corpus(spark, matrix):
    """Build paper and vector DataFrames and an (ids, unit vectors) pair from the matrix rows."""
    matrix = np.asarray(matrix, np.float32).astype(float)
    ids = [f"{n:05}" for n in range(len(matrix))]
    vectors = frame(spark, EMBEDDING, *zip(ids, matrix.tolist()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return vectors.selectExpr("id AS uuid"), vectors, (ids, unit_vectors)


def assert_near_neighbours(rows, queries, candidates, k):
    """Assert complete, sorted top-k lists with correct cosine similarities and recall >= 90%."""
    scores = queries[1] @ candidates[1].T
    candidate_index = {key: n for n, key in enumerate(candidates[0])}
    if queries is candidates:
        np.fill_diagonal(scores, -2)
    k = min(k, len(candidate_index) - (queries is candidates))
    neighbours_by_query = defaultdict(list)
    true_positives = 0
    for query_id, *entry in sorted(rows):
        neighbours_by_query[query_id].append(entry)
    assert list(neighbours_by_query) == queries[0]
    for exact_scores, entries in zip(scores, neighbours_by_query.values()):
        ranks, neighbour_ids, similarities = zip(*entries)
        assert ranks == tuple(range(1, k + 1)) and len(set(neighbour_ids)) == k
        assert similarities == pytest.approx(
            exact_scores[[candidate_index[key] for key in neighbour_ids]], abs=1e-12
        )
        assert entries == sorted(
            entries, key=lambda entry: (-round(entry[2], 9), entry[1])
        )
        true_positives += (
            np.array(similarities) >= np.sort(exact_scores)[-k] - 1e-6
        ).sum()
    assert true_positives >= 0.9 * len(rows)


def test_similar_papers(spark, folder):
    papers = load_unit_vectors(folder)
    assert_near_neighbours(
        collect_rows(search.similar_papers(spark, folder)), papers, papers, 10
    )


def test_similar_papers_on_unclustered_data_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_SIDE", 60)
    matrix = np.random.default_rng(1).normal(size=(900, 24))
    matrix[::3] = matrix[0] * 2.0 ** (np.arange(300)[:, None] % 3)
    papers, vectors, points = make_corpus(spark, matrix)
    result = similarity.find_similar_papers(papers, vectors, dimension=24)
    assert_near_neighbours(collect_rows(result), points, points, 10)


def test_similar_papers_with_fewer_than_k_candidates(spark):
    papers, vectors, points = make_corpus(spark, [[1, 0], [-1, 0], [1, 0]])
    result = similarity.find_similar_papers(papers, vectors, dimension=2)
    assert_near_neighbours(collect_rows(result), points, points, 10)


def test_recommendations_are_near_neighbours_not_in_bibliography(spark, folder):
    with connect_duckdb(folder) as connection:
        candidate_rows = connection.sql(
            f"""SELECT uuid FROM papers EXCEPT
                SELECT uuid FROM papers WHERE {DOI_KEY} IN (SELECT {DOI_KEY} FROM bibliography)"""
        ).fetchall()
    vectors = stored(folder, "paper_vectors", "id", "embeddings")
    candidates = get_unit_vectors([key for (key,) in candidate_rows], vectors)
    entries = load_unit_vectors(folder, "bibliography", "bib_vectors")
    result = search.recommend_from_bibliography(spark, folder)
    assert_near_neighbours(collect_rows(result), entries, candidates, 5)


def test_approx_search(spark, folder):
    rows = collect_rows(search.approx_search(spark, folder))
    assert_near_neighbours(
        rows, load_question_vectors(folder), load_unit_vectors(folder), 30
    )


def test_index_serves_new_queries_by_probing_a_subset_of_regions(spark, store):
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.normal(size=(12, 16)), 150, axis=0)
    matrix = centroids + rng.normal(size=(1800, 16)) / 4
    papers, vectors, points = make_corpus(spark, matrix)
    build_index(store, papers, vectors, dimension=16)
    index_metadata = store.properties("paper_index")
    assert index_metadata["visits"] < len(index_metadata["sizes"]) / 2
    for row_index in (0, 1000):
        _, query_df, query_points = make_corpus(spark, matrix[[row_index]] + 0.1)
        result = search_index(store, query_df.withColumnRenamed("id", "question_id"))
        assert_near_neighbours(collect_rows(result), query_points, points, 30)


def test_oversized_regions_are_split_and_hits_are_independent_of_query_batch(
    spark, store, monkeypatch
):
    monkeypatch.setattr("litsieve.primitives.regions.MAX_CELLS", 2)
    monkeypatch.setattr("litsieve.primitives.cells.SLICE_ROWS", 400)
    monkeypatch.setattr(neighbours, "CROWDED_POINTS", 200)
    monkeypatch.setattr(neighbours, "CELL_POINTS", 25)
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(size=(2000, 16)) / 4
    )
    papers, vectors, points = make_corpus(spark, matrix)
    result = similarity.find_similar_papers(papers, vectors, dimension=16)
    assert_near_neighbours(collect_rows(result), points, points, 10)

    build_index(store, papers, vectors, dimension=16)
    cell_counts = store.read("paper_index_vectors").groupBy("cell").count().collect()
    assert max(cell["count"] for cell in cell_counts) < 400
    assert 2 * store.properties("paper_index")["cell_visits"] < 0.75 * len(cell_counts)
    _, query_df, query_points = make_corpus(spark, matrix[::100] + 0.1)
    query_df = query_df.withColumnRenamed("id", "question_id")
    batch_hits = sorted(collect_rows(search_index(store, query_df)))
    assert_near_neighbours(batch_hits, query_points, points, 30)
    single_query_hits = search_index(store, query_df.filter("question_id = '00000'"))
    assert_same_rows(collect_rows(single_query_hits), batch_hits[:30])


def test_snowball_search_matches_brute_force(spark, folder):
    ids, unit_vectors = load_unit_vectors(folder)

    def find_nearest(vector, exclude_index=None):
        order = np.argsort(-np.round(unit_vectors @ vector, 9), kind="stable")
        return [index for index in order if index != exclude_index][:5]

    expected = []
    for question_id, vector in zip(*load_question_vectors(folder)):
        hops_by_index = dict.fromkeys(find_nearest(vector), 0)
        for hop in range(1, 5):
            for index in [
                index for index, hops in hops_by_index.items() if hops == hop - 1
            ]:
                hops_by_index = (
                    dict.fromkeys(find_nearest(unit_vectors[index], index), hop)
                    | hops_by_index
                )
        expected += [
            (question_id, ids[index], hops) for index, hops in hops_by_index.items()
        ]
    assert sorted(collect_rows(search.snowball_search(spark, folder))) == sorted(
        expected
    )


def assert_clusters_converged(result, points, k):
    ids, clusters, sizes, similarities = map(
        np.array, zip(*sorted(collect_rows(result)))
    )
    assert list(ids) == points[0] and set(clusters) == set(range(k))
    centroids = np.array(
        [points[1][clusters == cluster].mean(axis=0) for cluster in range(k)]
    )
    scores = points[1] @ centroids.T / np.linalg.norm(centroids, axis=1)
    assert similarities == pytest.approx(
        scores[np.arange(len(ids)), clusters], abs=1e-9
    )
    assert list(sizes) == list(np.bincount(clusters)[clusters])
    assert np.mean(scores.max(axis=1) <= similarities + 0.001) >= 0.98
    assert len(
        {(tuple(vector), cluster) for vector, cluster in zip(points[1], clusters)}
    ) == len({tuple(vector) for vector in points[1]})


def test_clusters_converge(spark, folder):
    assert_clusters_converged(
        topics.topic_clusters(spark, folder), load_unit_vectors(folder), 12
    )


@pytest.mark.parametrize("k, directions", [(4, 4), (6, 4)])
def test_outlier_vectors_form_separate_clusters(spark, monkeypatch, k, directions):
    monkeypatch.setattr(kmeans, "OVERSAMPLING", 1)
    monkeypatch.setattr(kmeans, "SEEDING_PASSES", 1)
    papers, vectors, points = make_corpus(
        spark, [*np.eye(directions), *[np.eye(directions)[0]] * 200]
    )
    assert_clusters_converged(
        similarity.cluster_papers(papers, vectors, k, directions), points, directions
    )
