import random
import zlib

import pytest
from pyspark.sql import functions as F

from litsieve.llm import queries, toxicity
from tests.llm.support import corpus, apply_random_edits, prose
from tests.support import data_dir, frame, collect_rows, stored

# Made-up insults.
INSULTS = ["grubwit", "dolt", "snarfle", "blöckhead"]


def add_insults(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return frame(spark, "doc_id long, toxic int", *rows)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicate_base = add_insults(prose(150, 999), 0)
    texts = [
        add_insults(prose(100, n), n) if n < 60 else prose(100, n) for n in range(400)
    ]
    docs = [*enumerate(texts), (400, None), (401, ""), (None, "dolt"), (70, texts[70])]
    docs += [
        (500 + n, apply_random_edits(near_duplicate_base, 1, n)) for n in range(20)
    ]
    label_rows = [(d, int(d < 60 or d >= 500)) for d, _ in docs if d is not None]
    return toxicity.train(
        corpus(spark, docs), labels(spark, [*label_rows, (3, None), (None, 1)])
    )


def test_held_out_precision_and_recall(spark):
    folder = data_dir("sf0.1")
    true_labels = dict(stored(folder, "labels", "doc_id", "toxic"))
    rows = collect_rows(queries.toxicity_scores(spark, folder))
    assert len(rows) == len(stored(folder, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    outcomes = [
        (true_labels[d], pred)
        for d, held_out, _, pred in rows
        if held_out and d in true_labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, given, tmp_path):
    flipped = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("toxic")
    )
    labels_df = spark.read.parquet(f"{given}/labels.parquet")
    labels_df.withColumn("toxic", flipped.otherwise(F.col("toxic"))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{given}/documents.parquet")
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, given)


def test_scoring_uses_full_text_and_handles_edge_cases(spark, model):
    clean_text = prose(100_000, 1000)
    rows = [(1, None), (2, ""), (3, "?!"), (4, prose(100, 1001))]
    rows += [(None, add_insults(prose(99, 7), 1))]
    rows += [
        (5, clean_text),
        (6, f"{clean_text} DOLT, grubwit! Snarfle."),
        (4, prose(100, 1001)),
    ]
    scores = collect_rows(toxicity.score_documents(corpus(spark, rows), model))
    assert [(d, predicted) for d, _, predicted in scores] == [
        (d, d in (None, 6)) for d, _ in rows
    ]
    assert len({score for doc_id, score, _ in scores if doc_id in (1, 2, 3)}) == 1


def test_filtering_keeps_clean_rows_with_all_columns(spark, model):
    docs = corpus(
        spark, [(1, None), (2, add_insults(prose(80, 3), 3)), (3, prose(80, 1002))]
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert collect_rows(filtered_df, "doc_id", "score") == [(1, "extra"), (3, "extra")]
    assert toxicity.drop_toxic(corpus(spark, []), model).count() == 0


def test_toxic_dictionary_compresses_insults_better(model):
    gains = model.dictionaries.gains()
    assert all(gains[word.encode()] >= model.threshold for word in INSULTS)
    assert all(gains[word] < model.threshold for word in (b"kalo", b"mi", b"unseen"))


def test_learns_inflected_insult_from_two_documents(spark):
    inflections = " ".join(f"vrabbel{suffix}" for suffix in ("o", "as", "em", "ix"))
    texts = [
        add_insults(prose(100, n), n) if n < 40 else prose(100, n) for n in range(300)
    ]
    texts[:2] = [f"{prose(100, n)} {inflections}" for n in range(2)]
    labels_df = labels(spark, [(n, int(n < 40)) for n in range(300)])
    fitted = toxicity.train(corpus(spark, enumerate(texts)), labels_df)
    gains = fitted.dictionaries.gains()
    assert gains[b"vrabbelunt"] >= toxicity.THRESHOLDS[0] > gains[b"unrelated"]


@pytest.mark.parametrize(
    ("judged", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_training_without_both_classes(spark, judged, predicted):
    docs = corpus(spark, [(1, "some words"), (2, None)])
    fitted = toxicity.train(docs, labels(spark, judged))
    assert (
        collect_rows(toxicity.score_documents(docs, fitted), "predicted")
        == [(predicted,)] * 2
    )


def test_training_on_minimal_dataset(spark):
    docs = corpus(spark, [(1, "some words"), (2, None)])
    fitted = toxicity.train(docs, labels(spark, [(1, 1), (2, 0)]))
    assert all(
        0 < score < 1
        for _, score, _ in collect_rows(toxicity.score_documents(docs, fitted))
    )
