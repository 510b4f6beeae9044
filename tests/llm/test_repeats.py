import re

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from litsieve.llm import parcels, queries, repeats
from litsieve.llm.repeats import cut_repeats, remove_repeated_passages
from litsieve.llm.suffix_array import suffix_array
from tests.llm.support import corpus, apply_random_edits, prose, sha256
from tests.support import assert_same_rows, collect_rows, stored


def brute_force(docs, length=50):
    """Yield the expected (doc_id, n_bytes, n_removed, spans, kept) row for each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for i in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[i : i + length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[i : i + length]] < doc_id:
                removal_mask[i : i + length] = b"\1" * length
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), sum(removal_mask), spans, bytes(
            b for b, x in zip(data, removal_mask) if not x
        )


def assert_matches_brute_force(spark, docs, length=50):
    result = cut_repeats(corpus(spark, docs), length).drop("text")
    assert_same_rows(collect_rows(result), brute_force(docs, length))


@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff", b"abab" * 9]))
)
def test_suffix_array_matches_naive_sort(parts):
    text = b"".join(parts)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_suffix_array_matches_naive_sort_on_long_text():
    text = (prose(900, 1) * 2 + "z" * 700).encode()
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_query_matches_brute_force(spark, given):
    expected = brute_force(stored(given, "documents", "doc_id", "text"))
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, given)),
        [
            (*counts, len(spans), sha256(kept_bytes))
            for *counts, spans, kept_bytes in expected
        ],
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(60_000, 2)
    window = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    texts = [
        None,
        "",
        "short",
        "short",
        window,
        f"<{window}>",
        window[:49],
        window[:30],
        window[30:],
    ]
    texts += [
        "a" * 49,
        "a" * 5000,
        "a" * 60,
        "ab" * 900,
        "b" + "ab" * 40,
        "\0" * 70,
        "\0" * 51,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 300, 3),
        prose(30, 4) * 3,
        "é" * 40 + "à",
        "©" + "é" * 30 + "á",
    ]
    docs = list(enumerate(texts, start=-4))
    docs += [
        (None, window),
        *[(50, prose(40, 5))] * 2,
        (50, f"{window}!"),
        (2**62, long_text),
    ]
    assert_matches_brute_force(spark, docs)


@pytest.mark.parametrize("length", [1, 7, 50])
def test_handles_skewed_anchors_and_many_shards(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "CROWDED_PIECES", 16)
    monkeypatch.setattr(repeats, "PIECES_PER_SHARD", 2000)
    monkeypatch.setattr(repeats, "SORTED_BYTES", 2000)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    line, passage = prose(5, 6), prose(60, 7)
    texts = [f"{prose(2, n % 90)} {line} {prose(2, n % 70)}" for n in range(300)]
    texts += [f"{prose(9, n)} {passage} {prose(9, -n)}" for n in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    docs = corpus(
        spark, [(1, "é" * 30), (2, "x©" + "é" * 26 + "áy"), (3, None), (4, "clean")]
    )
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        collect_rows(result, "doc_id", "text", "marks"),
        [
            (1, "é" * 30, "extra"),
            (2, "xy", "extra"),
            (3, None, "extra"),
            (4, "clean", "extra"),
        ],
    )


def test_handles_empty_table_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, ""), (2, None), (3, "short")])
