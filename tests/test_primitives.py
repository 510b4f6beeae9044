import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from litsieve.functions.text import has_all_keywords
from litsieve.operators import questions as keyword_questions
from litsieve.plans import corpus, corpus_sql, search, search_sql, topics, topics_sql
from litsieve.primitives import components, joins, panel, ranking, scoring, sums
from litsieve.session import checkpoint
from tests.support import assert_matches_sql, frame, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are identical."""
    is_hot_key = F.col("id") % 3 == 0
    return spark.range(0, 30_000, numPartitions=12).select(
        F.when(is_hot_key, None).otherwise(F.col("id") % 4).alias("group"),
        F.when(is_hot_key, 7).otherwise(F.xxhash64("id") % 1000).alias("value"),
    )


def test_row_number_is_consecutive_and_spreads_duplicates_across_partitions(
    skewed, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = ranking.with_row_number(skewed, ["group"], [F.desc("value")])
    rows = collect_rows(result.withColumn("task", F.spark_partition_id()))
    for group in (None, 0, 1, 2, 3):
        ranks, values = zip(
            *sorted(
                (rank, value)
                for row_group, value, rank, _ in rows
                if row_group == group
            )
        )
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert list(values) == sorted(values, reverse=True)
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 4
    )


def test_top_k_per_group_is_unchanged_above_window_group_limit_threshold(
    skewed, configure
):
    expected = Counter(
        collect_rows(ranking.top_k_per_group(skewed, ["group"], ["value"], 40))
    )
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert (
        Counter(collect_rows(ranking.top_k_per_group(skewed, ["group"], ["value"], 40)))
        == expected
    )


def test_skew_join_splits_hot_key(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = skewed.withColumn("payload", F.sha2(F.rand(1).cast("string"), 256))
    joined_df = joins.skew_join(df, skewed.groupBy("value").count(), "value")
    aggregated_df = joined_df.groupBy("value", "payload").agg(F.max("count"))
    assert len(aggregated_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_broadcast_if_small_respects_row_limit(skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_rows, expected in ((10, True), (joins.MAX_BROADCAST_ROWS + 1, False)):
        joined_df = skewed.join(
            joins.broadcast_if_small(skewed, max_rows), "value", "left_semi"
        )
        assert ("BroadcastExchange" in get_physical_plan(joined_df)) == expected


@pytest.mark.parametrize(
    "query, sql",
    [
        (search.select_top_hits, search_sql.SELECT_TOP_HITS),
        (search.search_by_text, search_sql.SEARCH_BY_TEXT),
        (search.filtered_search, search_sql.FILTERED_SEARCH),
        (corpus.corpora_by_question, corpus_sql.CORPORA_BY_QUESTION),
        (topics.nearest_topic, topics_sql.NEAREST_TOPIC),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_sql_when_panel_is_too_large_to_broadcast(
    spark, odd, monkeypatch, query, sql
):
    monkeypatch.setattr(scoring, "MAX_PANEL_VECTORS", 2)
    monkeypatch.setattr(keyword_questions, "MAX_INLINE_QUESTIONS", 2)
    monkeypatch.setattr(panel, "ROWS_PER_SLICE", 80)
    assert_matches_sql(query(spark, odd), odd, sql)


@pytest.mark.parametrize("inline_questions", [1, 64])
def test_invalid_keyword_regex_matches_nothing_without_raising(
    spark, monkeypatch, inline_questions
):
    monkeypatch.setattr(keyword_questions, "MAX_INLINE_QUESTIONS", inline_questions)
    keyword_lists = [["("], ["a", "[z-a]"], ["A"], [], ["*"], ["?a"], ["a\\"]]
    questions = frame(
        spark, "question_id long, keywords array<string>", *enumerate(keyword_lists)
    )
    df = frame(spark, "abstract string", ("(a",))
    matches = keyword_questions.KeywordMatcher(questions).match(df)
    assert sorted(collect_rows(matches, "question_id")) == [(2,), (3,)]


def test_literal_keyword_matching_agrees_with_regex_matching(spark):
    texts = ["SKI", "ſ\u212aİ", "skı", "sk i", "ßki", "skİs", "ski\u0307s"]
    df = frame(spark, "abstract string", *[(text,) for text in texts])
    for keyword in ("ski", "skis|sski"):
        questions = frame(
            spark, "question_id long, keywords array<string>", (1, [keyword])
        )
        matches = keyword_questions.KeywordMatcher(questions).match(df)
        expected = df.filter(has_all_keywords("abstract", keyword))
        assert collect_rows(matches, "abstract") == collect_rows(expected)


def test_sum_to_matrix_gives_same_totals_for_driver_and_shuffle_merge(
    spark, monkeypatch
):
    def compute_contributions(batch):
        ids = batch["id"].to_numpy()
        return ids % 3, np.column_stack([ids, np.ones(len(ids))])

    df = checkpoint(spark.range(0, 9, numPartitions=4))
    for max_bytes in (1 << 20, 0):
        monkeypatch.setattr(sums, "MAX_COLLECTED_BYTES", max_bytes)
        totals = sums.sum_to_matrix(df, compute_contributions, (4, 2))
        assert totals.tolist() == [[9, 3], [12, 3], [15, 3], [0, 0]]


def test_connected_components_of_chain_star_and_isolated_nodes(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(components, "MAX_EDGES", 100)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(500)]
    edges += [("hub", f"hub{n}") for n in range(300)] + [
        ("x", "x"),
        ("y", "y"),
        ("y", "y"),
    ]
    random.Random(1).shuffle(edges)
    nodes_by_component = defaultdict(list)
    for node, component_id in collect_rows(
        components.connected_components(frame(spark, "a string, b string", *edges))
    ):
        nodes_by_component[component_id].append(node.rstrip("0123456789"))
    assert sorted(nodes_by_component.values()) == [
        ["chain"] * 501,
        ["hub"] * 301,
        ["x"],
        ["y"],
    ]
