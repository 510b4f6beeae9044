import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from litsieve.llm import minhash, near_duplicates, queries
from litsieve.llm.batches import flatten_to_bytes
from litsieve.llm.minhash import SimilarityConfig
from litsieve.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import corpus, apply_random_edits, prose
from tests.support import assert_same_rows, collect_rows, stored


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            d for shingle in doc_shingles for d in inverted_index[shingle]
        ).items():
            is_similar = 100 * n_shared >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            )
            if is_similar and groups[other_id] is not groups[doc_id]:
                merged = groups[other_id] | groups[doc_id]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (d, len(shingle_sets[d]), min(groups[d]), d == min(groups[d]))
        for d in shingle_sets
    ]


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_query_matches_brute_force(spark, given):
    expected = brute_force(stored(given, "documents", "doc_id", "text"))
    assert_same_rows(collect_rows(queries.near_duplicates(spark, given)), expected)
    assert 0 < sum(not is_kept for *_, is_kept in expected) < len(expected) / 2


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = prose(150_000, 1)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE",
        "Éa",
        "éa",
        "a b",
        "a b",
        "a\x0b\x0cb ",
    ]
    texts += ["a\x1cb", "a\x85b", "\r a\tB\n"]
    texts += [
        "a b c d",
        "a b c d e",
        "x " * 50,
        "x " * 5,
        long_text,
        apply_random_edits(long_text, 900, 2),
    ]
    # Pairs sharing 75 and 74 of 100 shingles, then a transitive chain with dissimilar endpoints.
    texts += [make_numbered_words(0, 104), make_numbered_words(0, 79)]
    texts += [make_numbered_words(200, 104), make_numbered_words(200, 78)]
    texts += [make_numbered_words(1000 + 10 * step, 104) for step in range(15)]
    docs = list(enumerate(texts, start=-3))
    assert_same_rows(
        collect_rows(near_duplicate_groups(corpus(spark, docs))), brute_force(docs)
    )


def test_skewed_buckets_do_not_lose_matches(spark, monkeypatch, configure):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 4)
    monkeypatch.setattr(near_duplicates, "WIDE_TILE_SIDE", 16)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    base, passage = prose(100, 3), prose(80, 4)
    texts = [base] * 100 + [
        apply_random_edits(base, 1 + seed % 4, seed) for seed in range(120)
    ]
    for seed in range(50):
        texts += [
            f"{passage} {prose(25, 100 + seed)}{suffix}" for suffix in ("", " end")
        ]
    docs = list(enumerate(reversed(texts)))
    assert_same_rows(
        collect_rows(near_duplicate_groups(corpus(spark, docs))), brute_force(docs)
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text, other_text = prose(200, 5), prose(200, 6)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 1, 7)),
        (3, other_text),
        (None, text),
        (4, None),
    ]
    docs = corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "kept"),
        [(d, "extra") for d in (1, 3, None, 4)],
    )


def test_handles_empty_table(spark):
    assert near_duplicate_groups(corpus(spark, [])).count() == 0


def test_pruning_bounds_respect_miss_probability():
    config = SimilarityConfig()
    miss_bound = (1 - 0.75**minhash.ROWS_PER_BAND) ** config.n_bands
    for n_batches, min_matches in enumerate(config.least_matches, start=1):
        n = n_batches * minhash.HASHES_PER_BATCH
        miss_bound += sum(
            math.comb(n, m) * 0.75**m * 0.25 ** (n - m) for m in range(min_matches)
        )
    assert miss_bound <= config.miss_probability


@pytest.mark.parametrize(("n_shared", "survivors"), [(75, 300), (35, 0)])
def test_sequential_pruning_separates_similar_and_dissimilar_pairs(n_shared, survivors):
    texts = [
        make_numbered_words(200 * n, size + 4)
        for n in range(300)
        for size in (100, n_shared)
    ]
    hashes, counts = minhash.shingle_hashes(*flatten_to_bytes(pa.array(texts)), 5)
    signatures = minhash.compute_signatures(hashes, counts, SimilarityConfig().n_hashes)
    left = np.arange(0, 600, 2)
    assert (
        len(
            minhash.prune_candidate_pairs(
                signatures, left, left + 1, SimilarityConfig()
            )[0]
        )
        == survivors
    )
    agreement = (signatures[left] == signatures[left + 1]).mean(axis=1)
    expected = n_shared / 100
    assert abs(agreement.mean() - expected) < 0.01
    assert agreement.std() < 1.2 * math.sqrt(
        expected * (1 - expected) / signatures.shape[1]
    )


def test_documents_sharing_only_a_passage_skip_cross_tile_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    original_crossing_tiles = near_duplicates._crossing_tiles
    captured_inputs = []

    def spy_crossing_tiles(members):
        captured_inputs.append(members)
        return original_crossing_tiles(members)

    monkeypatch.setattr(near_duplicates, "_crossing_tiles", spy_crossing_tiles)
    docs = [(n, f"{prose(100, 0)} {prose(45, n)}") for n in range(1, 300)]
    assert_same_rows(
        collect_rows(near_duplicate_groups(corpus(spark, docs))), brute_force(docs)
    )
    assert [members.count() for members in captured_inputs] == [0]
