"""Byte-level BPE encoding and decoding using a compiled automaton."""

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.llm.automaton import Automaton
from litsieve.llm.batches import (
    MemoCache,
    select_id_and_text,
    list_column,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from litsieve.llm.words import WordSplitter, word_splitter


def encode(
    docs: DataFrame,
    automaton: Automaton,
    round_trip: bool = False,
    match_special: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row into (doc_id, n_tokens, token_ids) without a shuffle.

    `round_trip` adds a `decoded` column with the text decoded from the ids. Special token strings
    map to their token ids unless `match_special` is False. Null or empty text produces no tokens,
    long text is never truncated, and duplicate rows and null ids are preserved.
    """
    create_codec = broadcast_codec(docs.sparkSession, automaton)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        for batch in slice_by_text_bytes(batches):
            token_ids = codec.encode_all(batch["text"].to_pylist(), match_special)
            n_tokens = token_ids.value_lengths().cast(pa.int64())
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "token_ids": token_ids,
            }
            if round_trip:
                columns["decoded"] = codec.decode_all(token_ids)
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_tokens long, token_ids array<int>"
        + ", decoded string" * round_trip
    )
    return select_id_and_text(docs, id_col, text_col).mapInArrow(encode_batches, schema)


def decode(
    tokens: DataFrame,
    automaton: Automaton,
    id_col: str = "doc_id",
    tokens_col: str = "token_ids",
) -> DataFrame:
    """Decode each row of token ids into (doc_id, text).

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    create_codec = broadcast_codec(tokens.sparkSession, automaton)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        for batch in batches:
            texts = codec.decode_all(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    return tokens.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(tokens_col), F.array()).cast("array<int>").alias("ids"),
    ).mapInArrow(decode_batches, "doc_id long, text string")


class Codec:
    """Per-task encoder and decoder backed by an automaton. Caches the token ids of each word."""

    def __init__(self, automaton: Automaton, splitter: WordSplitter):
        encode_word = automaton.walker()
        self._words_of = splitter
        self._path_of = MemoCache(
            lambda word: array("i", encode_word(word.encode())).tobytes()
        ).__getitem__
        self._labels = pa.array([*automaton.labels, b""], pa.binary())
        self._special = {
            name: array("i", [token]) for name, token in automaton.special.items()
        }
        patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(f"({'|'.join(patterns) or '(?!)'})").split

    def encode(self, text: str, match_special: bool = True) -> np.ndarray:
        """Encode a text as token ids."""
        encoded_parts = []
        for index, part in enumerate(
            self._around_special(text) if match_special else [text]
        ):
            if index % 2:
                encoded_parts.append(self._special[part])
            else:
                encoded_parts += map(self._path_of, self._words_of(part))
        return np.frombuffer(b"".join(encoded_parts), np.int32)

    def encode_all(self, texts: list[str], match_special: bool = True) -> pa.ListArray:
        """Encode one or more texts as lists of token ids."""
        token_ids = [self.encode(text, match_special) for text in texts]
        return list_column(
            np.concatenate(token_ids),
            lengths_to_offsets([len(row) for row in token_ids]),
        )

    def decode_all(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into a string."""
        empty_token_id = len(self._labels) - 1
        flat_ids = (
            token_ids.flatten().fill_null(empty_token_id).to_numpy().view(np.uint32)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        text_bytes = pc.binary_join(
            list_column(self._labels.take(flat_ids.clip(max=empty_token_id)), offsets),
            b"",
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
            pa.string(),
        )


def broadcast_codec(spark: SparkSession, automaton: Automaton) -> Callable[[], Codec]:
    """Broadcast the automaton's tables and return a factory that creates a `Codec` in each task.

    The broadcast size depends only on the vocabulary.
    """
    tables = spark.sparkContext.broadcast(vars(automaton))
    splitter = word_splitter()
    return lambda: Codec(Automaton(**tables.value), splitter)
