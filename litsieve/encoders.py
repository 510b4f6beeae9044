"""Text encoders and their Spark UDF wrappers.

Every job that encodes text takes an `Encoder`, so sentence-transformers models and the built-in
hashing encoder are interchangeable.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from litsieve.functions.text import normalize_ascii_text
from litsieve.functions.vectors import DIMENSION
from litsieve.matrices import MAX_ROWS

# Default sentence-transformers model.
DEFAULT_MODEL = "all-mpnet-base-v1"

# Soft limit on bytes of text per encoder call. A single longer text is passed without splitting.
MAX_TEXT_BYTES = 1 << 19


class Encoder(Protocol):
    """A picklable object that encodes texts as fixed-length vectors."""

    name: str
    dimension: int

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""


@dataclass(frozen=True)
class HashingEncoder:
    """Feature-hashing encoder that buckets term counts by SHA-256. Needs no model files."""

    dimension: int = DIMENSION
    name: str = "hashing"

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return unnormalized term counts. A text with no terms yields a zero vector."""
        normalized = pa.array(
            [normalize_ascii_text(text) for text in texts], pa.large_string()
        )
        tokens = pc.ascii_split_whitespace(normalized)
        is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
        row_indices = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
        terms = tokens.flatten().filter(is_term).dictionary_encode()
        buckets = np.array(
            [self._slot(term) for term in terms.dictionary.to_pylist()], np.int64
        )
        flat_indices = row_indices * self.dimension + buckets[terms.indices.to_numpy()]
        counts = np.bincount(flat_indices, minlength=len(texts) * self.dimension)
        return counts.astype(np.float32).reshape(len(texts), self.dimension)

    def _slot(self, term: str) -> int:
        return (
            int.from_bytes(hashlib.sha256(term.encode()).digest()[:4]) % self.dimension
        )


class SentenceModelEncoder:
    """Encoder backed by a sentence-transformers model, loaded once per Python worker.

    To avoid truncation, texts that exceed the model's maximum sequence length are split into
    windows, and the window embeddings are combined in a length-weighted average.
    """

    def __init__(self, name: str = DEFAULT_MODEL):
        self.name = name
        self.dimension = self._model().get_sentence_embedding_dimension()

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return the model's embedding for each text."""
        model = self._model()
        windows_per_text = [self._windows(model, text) for text in texts]
        all_windows = [window for windows in windows_per_text for window in windows]
        offsets = np.cumsum([0] + [len(windows) for windows in windows_per_text[:-1]])
        weights = np.array([[len(window) + 1] for window in all_windows])
        weighted_sums = np.add.reduceat(model.encode(all_windows) * weights, offsets)
        return (weighted_sums / np.add.reduceat(weights, offsets)).astype(np.float32)

    @staticmethod
    def _windows(model, text: str) -> list[str]:
        tokens = model.tokenizer(
            text, add_special_tokens=False, return_offsets_mapping=True
        )
        window_size = model.max_seq_length - model.tokenizer.num_special_tokens_to_add()
        boundaries = [
            start for start, _ in tokens["offset_mapping"][window_size::window_size]
        ]
        return [
            text[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, len(text)])
        ]

    def _model(self):
        from pyspark.ml.model_cache import ModelCache
        from sentence_transformers import SentenceTransformer

        key = uuid.uuid5(uuid.NAMESPACE_URL, self.name)
        if ModelCache.get(key) is None:
            ModelCache.add(key, SentenceTransformer(self.name))
        return ModelCache.get(key)


def encoder_properties(encoder: Encoder) -> dict:
    """Return the table properties that record which encoder produced the vectors."""
    return {"encoder": encoder.name, "dimension": encoder.dimension}


def encode_texts(encoder: Encoder, texts: pa.Array) -> pa.Array:
    """Encode each distinct text in a batch once and validate the output shape. Nulls stay null."""
    dict_array = texts.dictionary_encode()
    indices = dict_array.indices.drop_null().to_numpy()
    vectors = np.empty((len(indices), encoder.dimension), np.float32)
    for start, end in _batch_ranges(dict_array.dictionary):
        matrix = np.asarray(
            encoder.encode(dict_array.dictionary[start:end].to_pylist()), np.float32
        )
        if matrix.shape != (expected := (end - start, encoder.dimension)):
            raise ValueError(
                f"encoder {encoder.name} gave shape {matrix.shape}, not {expected}"
            )
        for row in np.flatnonzero((start <= indices) & (indices < end)):
            vectors[row] = matrix[indices[row] - start]
    lengths = texts.is_valid().to_numpy(zero_copy_only=False) * encoder.dimension
    offsets = pa.array(np.append(0, lengths.cumsum()), pa.int32())
    return pa.ListArray.from_arrays(offsets, vectors.ravel(), mask=texts.is_null())


def make_encoder_udf(encoder: Encoder) -> Callable[..., Column]:
    """The encoder as a function from a text column to an `array<float>` column.

    Vectors are far larger than short texts, so they are handed back `MAX_ROWS` at a time.
    """

    @F.arrow_udf("array<float>")
    def embed_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start in range(0, len(texts), MAX_ROWS):
                yield encode_texts(encoder, texts.slice(start, MAX_ROWS))

    return embed_text


def register_encoder(
    spark: SparkSession, encoder: Encoder, name: str = "embed_text"
) -> None:
    """Register the encoder as a SQL UDF: `SELECT embed_text(title) FROM papers`."""
    spark.udf.register(name, make_encoder_udf(encoder))


def _batch_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges limited to `MAX_ROWS` texts and about `MAX_TEXT_BYTES`."""
    sizes = pc.binary_length(texts).to_numpy()
    batch_ids = (sizes.cumsum() - sizes) // MAX_TEXT_BYTES + np.arange(
        len(texts)
    ) // MAX_ROWS
    return pairwise([*np.unique(batch_ids, return_index=True)[1].tolist(), len(texts)])
