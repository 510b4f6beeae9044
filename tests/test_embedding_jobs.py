from types import SimpleNamespace

import pytest

from litsieve.encoders import HashingEncoder
from litsieve.jobs import embedding, search
from litsieve.schemas import EMBEDDING, PAPER
from litsieve.sources.store import Store
from tests.support import assert_same_rows, frame, collect_rows


def make_length_encoder(run_id=1.0):
    """Return a stub encoder that outputs `[len(text), run_id]`, to trace each vector to its run."""
    return SimpleNamespace(
        name="length",
        dimension=2,
        encode=lambda texts: [[len(text), run_id] for text in texts],
    )


def test_supports_custom_encoder_and_columns(spark, store):
    store.replace(
        "notes", frame(spark, "`no.` int, body string", (1, "abc"), (2, None), (3, ""))
    )
    embedding.embed_abstracts(
        store, "notes", make_length_encoder(), key="no.", abstract="body"
    )
    vectors = store.read("notes_embed_abstracts")
    assert vectors.dtypes == [("id", "string"), ("embeddings", "array<float>")]
    assert sorted(collect_rows(vectors)) == [("1", [3, 1]), ("3", [0, 1])]


def test_rejects_mismatched_dimension_or_encoder(spark, store):
    store.replace("papers", frame(spark, PAPER, {"uuid": "a", "abstract": "x"}))
    embedding.embed_abstracts(store, "papers", make_length_encoder())
    with pytest.raises(Exception, match="must have 2 entries"):
        embedding.save_embeddings(
            store,
            "papers",
            frame(spark, EMBEDDING, ("a", [1.0])),
            make_length_encoder(),
        )
    with pytest.raises(ValueError, match="was made by"):
        search.search(store, "papers", "x", HashingEncoder(2))
    ranked = search.search(store, "papers", ["y", ""], make_length_encoder())
    assert_same_rows(
        collect_rows(ranked, "question_id", "cos_sim"), [(1, 1.0), (2, 0.5**0.5)]
    )


def test_interrupted_backfill_resumes_without_reencoding(spark, store, monkeypatch):
    papers = frame(
        spark,
        "uuid string, abstract string",
        ("ok", "x"),
        ("bad", "xx"),
        ("new", "xxx"),
    )
    unchanged_rows = [("ok", [5.0, 5.0]), ("ok", [0.0]), ("orphan", [7.0, 7.0])]
    store.replace("papers", papers)
    store.replace(
        "papers_embed_abstracts",
        frame(spark, EMBEDDING, *unchanged_rows, *[("bad", [0.0, 0.0])] * 2),
    )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "patch", raise_interrupted)
        embedding.embed_missing(
            store, "papers", make_length_encoder(1.0), papers_per_instalment=1
        )
    backfilled = embedding.embed_missing(store, "papers", make_length_encoder(2.0))

    assert sorted(collect_rows(backfilled)) == [
        ("bad", "unusable", [2, 1]),
        ("new", "missing", [3, 1]),
    ]
    merged = collect_rows(store.read("papers_embed_abstracts"))
    assert_same_rows(
        merged, [*unchanged_rows, ("bad", [2.0, 1.0]), ("new", [3.0, 1.0])]
    )
    assert store.versions("papers_embed_abstracts").read([1]).count() == 2
    assert embedding.embed_missing(store, "papers", make_length_encoder(3.0)).isEmpty()
