import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litsieve.jobs import learning as jobs
from litsieve.operators import learning, themes
from litsieve.plans import topics
from litsieve.plans.tables import tables
from litsieve.schemas import LABEL
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    stored,
    load_unit_vectors,
)


def latest(folder, label_column):
    label_rows = sorted(
        stored(folder, "paper_labels", "decided_at", "label_id", "uuid", label_column)
    )
    return {uuid: label for *_, uuid, label in label_rows if label is not None}


def exclude_holdout(labels_df):
    return labels_df.filter(~F.col("uuid").rlike("[0-3]$"))


def test_topic_classifier_accuracy_is_comparable_to_nearest_centroid(
    spark, store, given
):
    papers, vectors, labels_df = tables(
        spark, given, "papers", "paper_vectors", "paper_labels"
    )
    rows = sorted(collect_rows(jobs.classify_topics(store, papers, vectors, labels_df)))
    (ids, unit_vectors), labels = load_unit_vectors(given), latest(given, "topic")
    assert [row[:2] for row in rows] == [(key, key[-1] in "0123") for key in ids]

    y_true = np.array([labels.get(key, "") for key in ids])
    holdout_mask = np.array([row[1] for row in rows])
    classes = sorted(set(y_true[~holdout_mask]) - {""})
    centroids = np.array(
        [
            unit_vectors[~holdout_mask & (y_true == topic)].mean(axis=0)
            for topic in classes
        ]
    )
    baseline = np.array(classes)[
        (unit_vectors @ centroids.T / np.linalg.norm(centroids, axis=1)).argmax(axis=1)
    ]
    test_mask = holdout_mask & (y_true != "")
    accuracy = np.mean((np.array([row[2] for row in rows]) == y_true)[test_mask])
    assert (
        accuracy >= np.mean((baseline == y_true)[test_mask]) - 0.05 and accuracy > 0.7
    )
    assert_same_rows(
        collect_rows(store.read("paper_topics_quality")), [(test_mask.sum(), accuracy)]
    )

    without_holdout_labels = learning.classify_topics(
        papers, vectors, exclude_holdout(labels_df)
    )
    assert sorted(collect_rows(without_holdout_labels)) == rows


def test_causal_screening_auc_is_at_least_keyword_baseline(spark, store, given):
    papers, labels_df = tables(spark, given, "papers", "paper_labels")
    rows = collect_rows(jobs.run_causal_screening(store, papers, labels_df))
    abstracts = dict(sorted(stored(given, "papers", "uuid", "abstract"), reverse=True))
    labels = latest(given, "causal")
    scores = {uuid: score for uuid, _, score in rows}
    assert len(rows) == len(abstracts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert len({(abstracts[key], score) for key, score in scores.items()}) == len(
        set(abstracts.values())
    )

    def compute_auc(score_fn):
        test_ids = [key for key in abstracts if key[-1] in "0123" and key in labels]
        positive_scores, negative_scores = (
            [score_fn(key) for key in test_ids if labels[key] == label]
            for label in (True, False)
        )
        return (
            np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores))) / 2
            + 0.5
        )

    assert compute_auc(scores.get) >= compute_auc(
        lambda key: int(bool(re.search("(?i)causal|experiment", abstracts[key])))
    )
    assert store.read("causal_scores_quality").first().auc == pytest.approx(
        compute_auc(scores.get)
    )

    without_holdout_labels = learning.screen_for_causal_evidence(
        papers, exclude_holdout(labels_df)
    )
    assert_same_rows(collect_rows(without_holdout_labels), rows)


def test_predictions_are_null_without_usable_training_labels(spark, store, odd):
    papers, vectors, labels_df = tables(
        spark, odd, "papers", "paper_vectors", "paper_labels"
    )
    predictions = learning.classify_topics(
        papers, vectors, labels_df.filter("uuid RLIKE '[0-3]$'")
    )
    scores = jobs.run_causal_screening(store, papers, labels_df.filter("causal"))
    assert (
        set(collect_rows(predictions, "topic"))
        == set(collect_rows(scores, "score"))
        == {(None,)}
    )


def test_edge_case_papers_each_get_one_prediction(spark, odd):
    predictions = collect_rows(topics.topic_classifier(spark, odd), "uuid", "topic")
    assert sorted(uuid for uuid, _ in predictions) == load_unit_vectors(odd)[0]
    assert {topic for _, topic in predictions} <= set(latest(odd, "topic").values())
    scores = collect_rows(topics.causal_screening(spark, odd), "uuid", "score")
    assert sorted(row[:1] for row in scores) == sorted(
        set(stored(odd, "papers", "uuid"))
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_topic_model_groups_cooccurring_terms(spark, given):
    abstracts = set(stored(given, "papers", "abstract"))
    documents = [
        {term.lower() for term in re.findall("[A-Za-z0-9]+", text)}
        for (text,) in abstracts
    ]
    doc_freq = Counter(term for terms in documents for term in terms)
    rows = sorted(collect_rows(topics.abstract_topic_model(spark, given)))
    lifts = []
    assert [row[:2] for row in rows] == list(itertools.product(range(12), range(1, 11)))
    for start in range(0, 120, 10):
        _, _, terms, weights = zip(*rows[start : start + 10])
        assert len(set(terms)) == 10
        assert all(3 <= doc_freq[term] <= len(documents) / 2 for term in terms)
        assert list(weights) == sorted(weights, reverse=True)
        assert 0 <= weights[-1] <= sum(weights) <= 1
        for term_a, term_b in itertools.combinations(terms, 2):
            cooccurrences = sum(
                term_a in document and term_b in document for document in documents
            )
            lifts.append(
                cooccurrences * len(documents) / (doc_freq[term_a] * doc_freq[term_b])
            )
    assert (
        len({row[2] for row in rows}) >= 50 and np.mean(np.array(lifts) >= 1.5) >= 0.25
    )


@pytest.mark.parametrize(
    "shared, n_rows", [("a b c d e f g h i", 0), ("a b c d e f g h i j", 120)]
)
def test_topic_model_requires_ten_vocabulary_terms(spark, shared, n_rows):
    abstracts = [f"{shared} {n}" for n in range(3)] + ["", "気温", "rare"]
    papers = frame(spark, "abstract string", *[(text,) for text in abstracts * 2])
    weights = collect_rows(themes.fit_abstract_topic_model(papers, steps=2), "weight")
    assert len(weights) == n_rows and np.isfinite(weights).all()


def test_topic_model_does_not_truncate_large_vocabulary(spark):
    terms_expr = "array_join(transform(sequence(1, 30000), n -> concat('t', id % 9, 'x', n)), ' ')"
    papers = spark.range(27).selectExpr(f"concat(id, ' ', {terms_expr}) AS abstract")
    weights = collect_rows(
        themes.fit_abstract_topic_model(papers, n_topics=1, steps=1), "weight"
    )
    assert weights == [(pytest.approx(1 / 270_000),)] * 10


def test_causal_screening_does_not_truncate_discriminative_terms(spark):
    strong_terms = " ".join(f"t{n}" for n in range(11_000))
    abstracts = [
        f"{strong_terms} {'weak' * (n < 12)}" if n < 15 else "plain" for n in range(30)
    ]
    papers = [(f"{n}f", text) for n, text in enumerate([*abstracts, "weak", "unseen"])]
    labels = [{"label_id": n, "uuid": f"{n}f", "causal": n < 15} for n in range(30)]
    inputs = frame(spark, "uuid string, abstract string", *papers), frame(
        spark, LABEL, *labels
    )
    scores = dict(
        collect_rows(learning.screen_for_causal_evidence(*inputs), "uuid", "score")
    )
    assert scores["0f"] > 0.99 > 0.01 > scores["20f"]
    training_df = inputs[0].join(inputs[1], "uuid")
    training_df = training_df.selectExpr(
        "int(causal) AS label", "split(abstract, ' ') AS terms"
    )
    assert ("weak",) in collect_rows(
        learning._select_discriminative_terms(training_df, 30, 15), "term"
    )
