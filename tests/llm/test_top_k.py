import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from litsieve.llm import queries, top_k
from litsieve.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from litsieve.llm.queries_sql import TOP_INNER_PRODUCTS
from litsieve.llm.top_k import quantise, top_k_search
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, frame, collect_rows


def brute_force(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        candidates = [
            (i, v) for i, v in corpus_rows if i != query_id and len(v) == len(query)
        ]
        hits = sorted(
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in candidates
        )[:k]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(hits, start=1)
        )


def vectors(spark, rows, element_type="long"):
    return with_conflicting_columns(
        frame(spark, f"vec_id long, embedding array<{element_type}>", *rows)
    )


def make_clustered_vectors(n, seed):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(30, 8)) * 1000
    return (centres[rng.integers(30, size=n)] + rng.normal(size=(n, 8)) * 20).astype(
        np.int64
    )


def test_query_matches_sql(spark, given):
    assert_matches_sql(
        queries.exact_neighbours(spark, given), given, TOP_INNER_PRODUCTS
    )


def test_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.build(np.arange(3000), make_clustered_vectors(3000, 1))
    assert sorted(tree.ids) == list(range(3000))
    for node in np.arange(len(tree.first))[:, None]:
        centre = tree.points[tree.first[node]]
        children = tree.children(node)
        radius = np.linalg.norm(tree.points[tree.members(node)] - centre, axis=1).max()
        assert radius == pytest.approx(tree.radius[node][0])
        if len(children):
            assert tree.members(children).tolist() == tree.members(node).tolist()
            centres = tree.points[tree.first[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert distances[~np.eye(len(children), dtype=bool)].min() > radius / BASE


def test_dual_tree_search_prunes_and_returns_exact_results():
    query_vectors = make_clustered_vectors(600, 2)
    corpus_vectors = make_clustered_vectors(6000, 3)
    trees = CoverTree.build(np.arange(600), query_vectors), CoverTree.build(
        np.arange(6000), corpus_vectors
    )
    search = DualTreeSearch(*trees, k=5, exclude_own_id=False)
    query_ids, hit_ids, _ = search.run()
    expected = np.argsort(-query_vectors @ corpus_vectors.T, axis=1, kind="stable")[
        :, :5
    ]
    assert (
        hit_ids[np.argsort(query_ids, kind="stable")].tolist()
        == expected.ravel().tolist()
    )
    assert search.n_scored < 0.25 * 600 * 6000


def test_handles_many_blocks_with_ties_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 60)
    points = np.random.default_rng(4).integers(-2, 3, size=(900, 4)).tolist()
    rows = list(
        enumerate(points + [[2, 1, 0, -1]] * 450 + [[0, 0, 0, 0]] * 20, start=-50)
    )
    result = top_k_search(vectors(spark, rows[::9]), vectors(spark, rows), k=7)
    assert_same_rows(collect_rows(result), brute_force(rows[::9], rows, 7))


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [2**30, n % 5, 1]) for n in range(80)]
    result = top_k_search(vectors(spark, rows[:6]), vectors(spark, rows), k=3)
    assert_same_rows(collect_rows(result), brute_force(rows[:6], rows, 3))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.25]),
        (2, [1.0, 2.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0]),
        (5, []),
        (6, []),
    ]
    edge_cases = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
        valid_rows[0],
    ]
    df = vectors(
        spark, [*valid_rows, *edge_cases, (None, [9.0, 9.0]), (2, [3.0, 0.0])], "float"
    )
    assert_same_rows(
        collect_rows(top_k_search(df, df)), brute_force(valid_rows, valid_rows, 10)
    )
    quantised = collect_rows(df.select(quantise(F.col("embedding"), 3)))
    assert quantised[0] == ([1, -1],) and quantised[6:10] == [(None,)] * 4


def test_handles_empty_queries_or_corpus(spark):
    df = vectors(spark, [(1, [1]), (2, [2])])
    empty_df = vectors(spark, [])
    assert top_k_search(df, empty_df).count() == top_k_search(empty_df, df).count() == 0
