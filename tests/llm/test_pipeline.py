import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    apply_random_edits,
    prose,
    sha256,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages_individually(spark, docs, folder, output_dir):
    """Run each stage in order, write its output to Parquet and return the outputs by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert name == "bpe" or result.dtypes == docs.dtypes
        result.write.parquet(f"{output_dir}/{name}")
        docs = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


def test_each_stage_handles_synthetic_cases(spark, given, tmp_path, tokenizer):
    labels = dict(stored(given, "labels", "doc_id", "toxic"))
    source_docs = stored(given, "documents", "doc_id", "text", "lang")
    toxic_texts = (
        text for d, text, lang in source_docs if labels.get(d) and lang == "en"
    )
    toxic_text = max(toxic_texts, key=lambda text: len(set(text.split())))
    original, passage = prose(300, 1), prose(60, 2)
    texts = [
        toxic_text,
        original,
        original,
        apply_random_edits(original, 2, 3),
        None,
        "",
    ]
    texts += [f"{prose(200, n)}\n{passage}" for n in (4, 5)] + [
        prose(99, n) for n in range(6, 90)
    ]
    rows = [
        (d, text, "en", f"s{d % 2}", len(text or "")) for d, text in enumerate(texts)
    ]
    rows += [rows[8], (200, prose(50_000, 99), None, None, None)]
    outputs = run_stages_individually(
        spark, with_conflicting_columns(frame(spark, SCHEMA, *rows)), given, tmp_path
    )

    def get_ids(stage_name):
        return sorted(
            doc_id for (doc_id,) in collect_rows(outputs[stage_name], "doc_id")
        )

    assert get_ids("toxicity") == sorted(row[0] for row in rows[1:])
    assert (
        get_ids("near_duplicates")
        == get_ids("repeated_passages")
        == [1, *range(4, len(texts)), 200]
    )
    cleaned_texts = dict(collect_rows(outputs["repeated_passages"], "doc_id", "text"))
    assert (
        cleaned_texts[6] == texts[6]
        and cleaned_texts[1] == original
        and cleaned_texts[4] is None
    )
    assert (
        prose(200, 5).startswith(cleaned_texts[7])
        and len(cleaned_texts[7]) > len(prose(200, 5)) - 9
    )
    assert (
        outputs["repeated_passages"]
        .filter(F.length("text") != F.col("n_chars"))
        .isEmpty()
    )
    assert set() < set(get_ids("mixing")) < set(cleaned_texts) and get_ids(
        "bpe"
    ) == get_ids("mixing")
    for doc_id, tokens, digest in collect_rows(
        outputs["bpe"], "doc_id", "token_ids", "decoded_sha256"
    ):
        assert tokens == tokenizer.encode(cleaned_texts[doc_id] or "").ids
        assert digest == sha256(cleaned_texts[doc_id] or "")


def test_all_stages_handle_empty_table(spark, given, tmp_path):
    assert run_stages_individually(spark, frame(spark, SCHEMA), given, tmp_path)[
        "bpe"
    ].isEmpty()


def test_full_pipeline_retains_about_half_of_corpus(spark, given):
    n_documents = len(stored(given, "documents", "doc_id"))
    assert corpus_pipeline.run(spark, given).count() == pytest.approx(
        0.42 * n_documents, rel=0.25
    )
