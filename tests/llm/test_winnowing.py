import random

import pytest
import xxhash
from pyspark.sql import functions as F

from litsieve.llm import winnowing
from tests.llm.support import corpus, apply_random_edits, prose
from tests.support import frame, get_physical_plan, collect_rows

MASK = 2**64 - 1


def rotate_left(value, n_bits):
    return (value << n_bits | value >> 64 - n_bits) & MASK


def reference_rolling_hashes(words, k):
    """Yield the rolling hash of each k-gram, computed incrementally from the previous hash."""
    word_hashes = [xxhash.xxh64_intdigest(word, 42) for word in words]
    state = 0
    for index, word_hash in enumerate(word_hashes):
        state = (
            rotate_left(state, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[index - k], k) if index >= k else 0)
        )
        if index >= min(k, len(word_hashes)) - 1:
            yield state - (state >> 63 << 64)


def reference_winnowing(hashes, window):
    starts = range(max(1, len(hashes) - window + 1))
    spans = (range(start, min(start + window, len(hashes))) for start in starts)
    return sorted({min(span, key=lambda i: (hashes[i] >> 32, -i)) for span in spans})


def collect_fingerprints(spark, texts, **options):
    rows = collect_rows(
        winnowing.fingerprint_documents(corpus(spark, enumerate(texts)), **options)
    )
    return [
        [(fp["position"], fp["hash"]) for fp in fingerprints]
        for _, fingerprints in rows
    ]


@pytest.mark.parametrize(("k", "window"), [(3, 6), (1, 1), (5, 4), (2, 11)])
def test_fingerprints_match_rolling_hash_reference(spark, k, window):
    texts = [prose(n, n) for n in [*range(1, 16), 300, 40_000]] + [
        "same " * 30,
        "a b " * 20,
    ]
    expected = []
    for text in texts:
        hashes = list(reference_rolling_hashes(text.split(), k))
        expected.append(
            [
                (position, hashes[position])
                for position in reference_winnowing(hashes, window)
            ]
        )
    assert collect_fingerprints(spark, texts, k=k, window=window) == expected


def test_breaks_ties_by_rightmost_position(spark):
    rng = random.Random(1)
    rows = [([rng.randint(-2, 1) << 32 for _ in range(n)],) for n in range(1, 40)]
    result = frame(spark, "hashes array<long>", *rows).select(
        winnowing.winnow(F.col("hashes"), 4)
    )
    assert collect_rows(result) == [
        (reference_winnowing(hashes, 4),) for (hashes,) in rows
    ]


def test_detects_and_locates_match_at_guarantee_threshold(spark):
    match_length = winnowing.KGRAM_SIZE + winnowing.WINDOW_SIZE - 1
    texts = [
        f"{prose(prefix_length, prefix_length + n)} {prose(match_length, -n)} {prose(9, prefix_length * n)}"
        for n in range(1, 60)
        for prefix_length in (1000, 1020)
    ]
    fingerprints = collect_fingerprints(spark, texts)
    for first, second in zip(fingerprints[::2], fingerprints[1::2]):
        assert {(position + 20, value) for position, value in first} & set(second)


def test_handles_edge_case_texts(spark):
    texts = [
        None,
        "",
        "?!",
        "!?",
        "One, TWO;\nthree four",
        "one two three  four.",
        "日本語の文章",
    ]
    null, empty, punctuation, other_punctuation, mixed_case, lowercase, cjk = (
        collect_fingerprints(spark, texts)
    )
    assert (
        null == empty == []
        and punctuation != other_punctuation
        and mixed_case == lowercase
    )
    assert cjk == collect_fingerprints(spark, ["日 本 語 の 文 章"])[0]


def test_jaccard_similarity(spark):
    text = prose(2000, 1)
    pairs = [(text, text), (None, ""), (text, "")]
    pairs += [(text, prose(2000, 2)), (text, apply_random_edits(text, 99, 3))]
    left, right = (winnowing.fingerprints(F.col(name)) for name in "ab")
    result = frame(spark, "a string, b string", *pairs).select(
        winnowing.jaccard_similarity(left, right)
    )
    identical, both_empty, one_empty, unrelated, near_duplicate = (
        value for (value,) in collect_rows(result)
    )
    assert (
        identical == both_empty == 1
        and one_empty == 0
        and unrelated < 0.02
        and 0.6 < near_duplicate < 0.85
    )


def test_preserves_rows_without_python_udfs_or_shuffle(spark):
    result = winnowing.fingerprint_documents(
        corpus(spark, [(1, "a"), (1, "a"), (None, "a")])
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
    assert collect_rows(result, "doc_id") == [(1,), (1,), (None,)]
    assert winnowing.fingerprint_documents(corpus(spark, [])).count() == 0
