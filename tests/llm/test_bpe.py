import os
import random

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from litsieve.llm import bpe, queries
from litsieve.llm.automaton import Automaton
from litsieve.llm.words import word_splitter
from tests.llm.support import corpus, prose, sha256, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_rows,
    stored,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b \n\n c\t\r\n ",
    "it's we'LL '''s",
    "x<|endoftext|> y <|endoftext|><|endoftext|",
    "\0\x1c\x1f\x85\xa0 　 z",
    "日本語 🙂 é ½ ٣",
    "a" * 20_001,
    "=" * 3001 + "0" * 999,
    "".join(random.Random(1).choices("abcdefgh", k=30_000)),
    prose(100_000, 2),
]


def apply_merges_in_order(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_compiled_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    labels = [bytes([b]) for b in range(256)]
    merges = []
    token_ids = [97, 98]
    for _ in range(25):
        left, right = rng.choices(
            token_ids, [1 / len(labels[t]) ** 2 for t in token_ids], k=2
        )
        if (label := labels[left] + labels[right]) not in labels:
            merges.append((left, right, len(labels)))
            token_ids.append(len(labels))
            labels.append(label)
    encode_word = Automaton.compile(labels, merges, {}).walker()
    for _ in range(200):
        word = bytes(rng.choices(b"aab", k=rng.randrange(30)))
        assert encode_word(word) == apply_merges_in_order(word, merges)


@pytest.fixture(scope="module")
def codec(automaton):
    return bpe.Codec(automaton, word_splitter())


@settings(deadline=None, max_examples=500)
@for_all(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n's1e")))
def test_encode_matches_reference_tokenizer(codec, tokenizer, text):
    assert (
        codec.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14, 16])
def test_word_splitter_matches_reference_tokenizer_for_all_code_points(
    tokenizer, plane
):
    code_points = (
        cp for cp in range(plane << 16, plane + 1 << 16) if cp >> 11 != 0xD800 >> 11
    )
    text = "".join(
        f"a{character}1{character}!{character}" for character in map(chr, code_points)
    )
    spans = (span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text))
    assert word_splitter()(text) == [text[start:end] for start, end in spans]


def test_round_trip_query_matches_reference_tokenizer(spark, given, tokenizer):
    expected = []
    for doc_id, text in stored(given, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(collect_rows(queries.bpe_round_trip(spark, given)), expected)


def test_edge_cases_round_trip_without_shuffle(spark, automaton, tokenizer):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, EDGE_CASE_TEXTS[3])]
    tokens_df = bpe.encode(corpus(spark, docs), automaton)
    assert "Exchange" not in get_physical_plan(tokens_df)
    assert_same_rows(
        collect_rows(tokens_df, "doc_id", "token_ids"),
        [
            (d, tokenizer.encode(text or "", add_special_tokens=False).ids)
            for d, text in docs
        ],
    )
    assert_same_rows(
        collect_rows(bpe.decode(tokens_df, automaton)),
        [(d, text or "") for d, text in docs],
    )


def test_special_token_matching_can_be_disabled(codec):
    assert codec.encode("<|endoftext|>").tolist() == [50256]
    assert 50256 not in codec.encode("<|endoftext|>", match_special=False)


def test_decode_handles_nulls_invalid_ids_and_partial_characters(
    spark, automaton, tokenizer
):
    partial_char_ids = tokenizer.encode("🙂").ids[:1]
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65]), (4, partial_char_ids)]
    tokens_df = with_conflicting_columns(
        frame(spark, "doc_id long, token_ids array<int>", *rows)
    )
    expected = [(1, ""), (2, ""), (3, "ab"), (4, tokenizer.decode(partial_char_ids))]
    assert_same_rows(collect_rows(bpe.decode(tokens_df, automaton)), expected)


def test_handles_empty_input(spark, automaton):
    assert bpe.decode(bpe.encode(corpus(spark, []), automaton), automaton).count() == 0


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Automaton.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
