"""Word shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs.

Text is tokenised on ASCII whitespace, and A-Z is lowercased. Pruning uses the test from
BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from litsieve.llm.batches import (
    binary_column,
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Signatures keep 16 bits per MinHash value, so a band of four fits in one 64-bit integer.
ROWS_PER_BAND = 4
BAND_BYTES = 2 * ROWS_PER_BAND
# Number of hashes compared between pruning checks.
HASHES_PER_BATCH = 32

_ALL_BYTES = bytes(range(256))
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in _ALL_BYTES])
_BYTE_HASH = hash_multipliers(256, seed=1)[list(_ALL_BYTES.lower())]
_HASH_BASE = int(hash_multipliers(1, seed=2)[0])


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and false negative rate for near-duplicate detection.

    `miss_probability` applies to a pair exactly at the threshold; more similar pairs are far less
    likely to be missed. This error budget is split evenly between LSH banding and pruning.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0.5 <= self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "need a threshold in [0.5, 1) and a miss probability in (0, 1)"
            )

    @cached_property
    def n_bands(self) -> int:
        """Number of bands needed for a pair at the threshold to collide within the error budget."""
        log_miss_per_band = math.log1p(-(self.threshold**ROWS_PER_BAND))
        return math.ceil(math.log(self.miss_probability / 2) / log_miss_per_band)

    @cached_property
    def n_hashes(self) -> int:
        """Signature length. The LSH bands are a prefix of the signature."""
        return HASHES_PER_BATCH * max(
            8, math.ceil(self.n_bands * ROWS_PER_BAND / HASHES_PER_BATCH)
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative matches a pair needs after each batch to avoid being pruned.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior, whose mass above t is P(Binomial(n + 1, t) <= m). Pruning when that is below e
        drops a pair of similarity t with probability at most e / (1 - t) per batch.
        """
        t = self.threshold
        n_batches = self.n_hashes // HASHES_PER_BATCH
        bound = self.miss_probability / 2 * (1 - t) / n_batches
        binomial_pmf = np.array([1 - t, t])
        min_matches = []
        for n in range(1, self.n_hashes + 1):
            binomial_pmf = np.convolve(binomial_pmf, [1 - t, t])
            if n % HASHES_PER_BATCH == 0:
                min_matches.append(int(binomial_pmf.cumsum().searchsorted(bound)))
        return min_matches

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def is_reached(self, overlap: int, size_a: int, size_b: int) -> bool:
        """Return whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return overlap > 0 and denominator * overlap >= numerator * (
            size_a + size_b - overlap
        )


def shingle_hashes(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all shingles, including duplicates, and the count per text."""
    padded, starts, counts = _pad_words(*_word_hashes(data, offsets), width)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position, multiplier in enumerate(hash_multipliers(width, seed=3)):
        hashes += padded[position : position + len(hashes)] * multiplier
    return mix64(hashes[starts]), counts


def count_distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the distinct hashes in each text."""
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    )
    return counts - np.array([np.count_nonzero(h[1:] == h[:-1]) for h in sorted_hashes])


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute one row of 16-bit MinHash values per text. Texts without shingles get zeros."""
    values = (hashes >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    minima = np.empty((n_hashes, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(
        minima, hash_multipliers(n_hashes, seed=4).astype(np.uint32)
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(counts), n_hashes), np.uint16)
    signatures[counts > 0] = minima.T >> 1
    return signatures


def first_shared_band(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray, n_bands: int
) -> np.ndarray:
    """Return the index of the first matching LSH band for each pair of rows."""
    bands = signatures.view(np.uint64)[:, :n_bands]
    return (bands[a] == bands[b]).argmax(axis=1)


def prune_candidate_pairs(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures in batches, dropping each pair as soon as the posterior rules it out."""
    matches = np.zeros(len(a), np.int32)
    for i, min_matches in enumerate(similarity.least_matches):
        batch = signatures[:, i * HASHES_PER_BATCH : (i + 1) * HASHES_PER_BATCH]
        matches += np.bitwise_count(np.packbits(batch[a] == batch[b]).view(np.uint32))
        is_candidate = matches >= min_matches
        a = a[is_candidate]
        b = b[is_candidate]
        matches = matches[is_candidate]
    return a, b


def shingle_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], int]:
    """Return each text's exact set of dictionary-encoded shingles, and the dictionary size."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    n_words = words.value_lengths().fill_null(0).to_numpy()
    padded, starts, counts = _pad_words(word_ids, n_words, width)
    windows = sliding_window_view(padded, width)[starts]
    shingles = binary_column(
        windows, np.arange(len(windows) + 1) * 4 * width
    ).dictionary_encode()
    ids_per_text = np.split(shingles.indices.to_numpy(), np.cumsum(counts)[:-1])
    return [np.unique(ids) for ids in ids_per_text], len(shingles.dictionary)


def _pad_words(
    words: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad each text; return the padded words, shingle offsets and shingle count per text.

    The padding completes the single shingle of a text with fewer than `width` words.
    """
    counts = np.where(n_words > 0, np.maximum(1, n_words - width + 1), 0)
    offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(offsets[-1] + width, words.dtype)
    padded[concat_ranges(offsets[:-1], n_words)] = words
    return padded, concat_ranges(offsets[:-1], counts), counts


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's polynomial hash, computed from prefix sums, and each text's word count."""
    delimited = np.insert(data, offsets, ord(" "))
    in_word = _IS_WORD_BYTE.take(delimited)
    boundaries = (in_word[1:] != in_word[:-1]).nonzero()[0]
    before_start = boundaries[::2]
    last_byte = boundaries[1::2]
    powers = np.full(len(delimited), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = (_BYTE_HASH.take(delimited) * powers).cumsum()
    # Make hashes position-independent: shift each word to the end of the buffer, then back to 0.
    inverse_power = np.uint64(pow(_HASH_BASE, -len(delimited), 1 << 64))
    hashes = (
        (prefix_sums[last_byte] - prefix_sums[before_start])
        * powers[-1 - before_start]
        * inverse_power
    )
    return mix64(hashes), np.diff(
        before_start.searchsorted(offsets + np.arange(len(offsets)))
    )
