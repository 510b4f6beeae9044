"""Utilities for processing texts and ragged arrays in size-bounded batches within a task."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate bytes of text per slice, small enough for the derived arrays to stay in CPU cache.
SLICE_BYTES = 1 << 18

# Maximum number of entries in a task's memoization cache.
MAX_CACHE_SIZE = 340_000


class MemoCache(dict):
    """Memoization cache for a function. It is cleared when full, so a hit costs only one lookup."""

    def __init__(self, func: Callable):
        self._answer = func

    def __missing__(self, key: Hashable):
        if len(self) >= MAX_CACHE_SIZE:
            self.clear()
        self[key] = value = self._answer(key)
        return value


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select (doc_id, text), replacing null text with an empty string."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))


def chunk_ranges(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges that exceed `budget` by at most their last item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // budget)
    return pairwise([*starts.tolist(), len(sizes)])


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `budget` bytes of text, never splitting a single text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in chunk_ranges(sizes + 1, budget):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Combine consecutive batches into batches of about `budget` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= budget:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans two batches."""
    buffer = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        last_run_start = run_starts(combined[key].to_numpy())[-1]
        if last_run_start:
            yield combined.slice(0, last_run_start)
        buffer = [combined.slice(last_run_start)]
    yield from buffer


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at the given offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    np.not_equal(keys[0][1:], keys[0][:-1], out=is_run_start[1:])
    for key in keys[1:]:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start.nonzero()[0]


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = run_starts(*keys)
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(keys[0])
    return starts, ends - starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mix to 64-bit values, using the SplitMix64 constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd 64-bit multipliers that are deterministic across machines."""
    return mix64(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(
        1
    )
