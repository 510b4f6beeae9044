import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from litsieve.llm import mixing, queries
from litsieve.llm.mixing import MarginalTarget, Mixture, topic_by_keywords, word_count
from tests.llm.support import corpus, with_conflicting_columns
from tests.support import frame, get_physical_plan, collect_rows

SCHEMA = "doc_id long, source string, lang string, topic string, size long"
TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 0.5, "de": 0.3, None: 0.2},
    "topic": {"a": 1, "b": 1},
}


def make_mixture(targets, **options):
    marginals = {
        name: MarginalTarget(name, weights) for name, weights in targets.items()
    }
    return Mixture(marginals, F.col("size"), **options)


def generate_skewed_rows():
    rng = random.Random(1)
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "code"], [6, 2, 2])[0]
        lang = rng.choices(
            ["en", "de", None], [8, 1, 1] if source == "code" else [2, 1, 1]
        )[0]
        yield doc_id, source, lang, rng.choice("aab"), rng.randint(1, 100)


def reference_raking_weights(rows, targets, token_share):
    cell_tokens = Counter()
    for _, *cell, size in rows:
        cell_tokens[tuple(cell[: len(targets)])] += size
    weights = dict.fromkeys(cell_tokens, token_share)
    for _ in range(200):
        for axis, target_weights in enumerate(targets.values()):
            marginal_totals = Counter()
            for cell in cell_tokens:
                marginal_totals[cell[axis]] += cell_tokens[cell] * min(1, weights[cell])
            budget = token_share * cell_tokens.total() / sum(target_weights.values())
            for cell in cell_tokens:
                weights[cell] *= (
                    budget * target_weights[cell[axis]] / marginal_totals[cell[axis]]
                )
    return {cell: min(1, value) for cell, value in weights.items()}


def test_probabilities_and_sample_match_target_marginals(spark):
    rows = list(generate_skewed_rows())
    decisions = collect_rows(
        make_mixture(TARGETS, token_share=0.4).decisions(frame(spark, SCHEMA, *rows))
    )
    assert {row[1:4]: row[5] for row in decisions} == pytest.approx(
        reference_raking_weights(rows, TARGETS, 0.4), abs=1e-5
    )
    budget = 0.4 * sum(row[4] for row in rows)
    for axis, target_weights in enumerate(TARGETS.values(), start=1):
        for value, weight in target_weights.items():
            target = budget * weight / sum(target_weights.values())
            stratum = [row[4:] for row in decisions if row[axis] == value]
            assert sum(size * prob for size, prob, _ in stratum) == pytest.approx(
                target, rel=1e-4
            )
            assert sum(
                size * selected for size, _, selected in stratum
            ) == pytest.approx(target, rel=0.08)


def test_distributed_raking_matches_single_task(spark, monkeypatch):
    docs = frame(spark, SCHEMA, *generate_skewed_rows())
    mixture = make_mixture(
        {name: TARGETS[name] for name in ("source", "lang")}, max_sweeps=4
    )
    single_task_rows = sorted(
        collect_rows(mixture.decisions(docs), "doc_id", "probability", "selected")
    )
    monkeypatch.setattr(mixing, "CELLS_IN_ONE_TASK", 0)
    distributed_df = mixture.decisions(docs.repartition(5))
    assert (
        sorted(collect_rows(distributed_df, "doc_id", "probability", "selected"))
        == single_task_rows
    )


def test_handles_rare_untargeted_and_null_values(spark):
    rows = [(n, "web", "en", "a", 10) for n in range(100)]
    rows += [(200, "books", "en", "a", 10)] * 2 + [(None, "books", "de", "b", -5)]
    rows += [(300, "spam", "en", "a", 180), (301, None, None, None, None)]
    docs = with_conflicting_columns(frame(spark, SCHEMA, *rows))
    mixture = make_mixture({"source": {"web": 1, "books": 1, "absent": 5}})
    probabilities = dict(collect_rows(mixture.decisions(docs), "source", "probability"))
    assert probabilities == {"web": 0.3, "books": 1.0, "spam": 0.0, None: 0.0}
    sample = mixture.sample(docs)
    assert sample.columns == docs.columns
    assert (
        collect_rows(sample.where("source != 'web'"), "probability") == [("extra",)] * 3
    )


def test_handles_empty_table(spark):
    assert make_mixture(TARGETS).sample(frame(spark, SCHEMA)).count() == 0


def test_word_count_and_topic_handle_edge_case_texts(spark):
    docs = corpus(spark, enumerate([None, "", " a\n b ", "w " * 300_000 + "cue"]))
    topic = topic_by_keywords(
        F.col("text"), {"first": ["cue", "zzz"], "second": [" "]}, "none"
    )
    actual = collect_rows(docs.select(word_count("text"), topic))
    assert actual == [(0, "none"), (0, "none"), (2, "second"), (300_001, "first")]


def test_query_samples_half_of_tokens_without_python_udfs(spark, given):
    decisions_df = queries.source_mixture(spark, given)
    assert not any(
        node in get_physical_plan(decisions_df)
        for node in ("Python", "Arrow", "Pandas")
    )
    rows = collect_rows(decisions_df, "n_tokens", "probability")
    assert len(rows) == spark.read.parquet(f"{given}/documents.parquet").count()
    assert sum(n * p for n, p in rows) == pytest.approx(
        sum(n for n, _ in rows) / 2, rel=1e-3
    )
