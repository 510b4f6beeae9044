"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each k-gram of words is hashed with a cyclic-polynomial rolling hash. From every `window`
consecutive hashes, the minimum and its position are selected, taking the rightmost on ties. Two
texts that share `k + window - 1` consecutive words therefore share a fingerprint, and no match is
shorter than `k` words. Only built-in, row-level expressions are used, so there is no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of letters, marks and digits, or one kana or ideograph (U+3040 to U+9FFF), since
# those scripts are written without spaces.
WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}&&[^\u3040-\u9fff]]+|[\u3040-\u9fff]"

KGRAM_SIZE = 3
WINDOW_SIZE = 6

_LOW_32_MASK = (1 << 32) - 1


def fingerprint_documents(
    docs_df: DataFrame,
    k: int = KGRAM_SIZE,
    window: int = WINDOW_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprints) for every row, including duplicate and null ids.

    See `fingerprints` for details.
    """
    fingerprint_array = fingerprints(F.col(text_col), k, window)
    return docs_df.select(
        F.col(id_col).alias("doc_id"), fingerprint_array.alias("fingerprints")
    )


def fingerprints(
    text: Column, k: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return a text's winnowing fingerprints as an array of (position, hash), sorted by position.

    Positions are zero-based word offsets. Case, whitespace and punctuation are ignored. A text with
    fewer than `k` words forms one k-gram, and one with fewer than `window` k-grams forms one window.
    A text with no words is hashed as a single word, and a null or empty text has no fingerprints.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")

    def hash_words(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.when(F.size(words) > 0, hashes).otherwise(F.array(F.xxhash64(text)))

    def select_fingerprints(kgram_hashes: Column) -> Column:
        return F.transform(
            winnow(kgram_hashes, window),
            lambda position: F.struct(
                position.alias("position"), kgram_hashes[position].alias("hash")
            ),
        )

    word_hashes = _let(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), hash_words
    )
    return F.when(
        text != "", _let(rolling_hashes(word_hashes, k), select_fingerprints)
    ).otherwise(F.array())


def rolling_hashes(values: Column, k: int) -> Column:
    """Return the rolling hash of every `k` consecutive longs, or of all of them if there are fewer.

    The hash satisfies H' = rot(H, 1) ^ rot(leaving, k) ^ entering. Array functions keep no state
    between elements, so the hashes at all positions are updated together.
    """

    def compute_hashes(values: Column) -> Column:
        count = F.greatest(F.size(values) - (k - 1), F.lit(1))
        hashes = F.slice(values, 1, count)
        for step in range(1, k):
            hashes = F.zip_with(
                hashes, F.slice(values, 1 + step, count), _update_rolling_hash
            )
        return hashes

    return _let(values, compute_hashes)


def winnow(hashes: Column, window: int) -> Column:
    """Return the ascending positions of each window's minimum hash, taking the rightmost on ties.

    Hashes are compared by their high 32 bits. The low 32 bits are replaced with the inverted
    position, so a plain minimum both breaks ties and identifies the position.
    """
    min_keys = F.transform(
        hashes, lambda value, position: value.bitwiseOR(_LOW_32_MASK) - position
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        min_keys = _let(min_keys, lambda keys: _min_with_shifted(keys, step))
        width += step
    return F.transform(
        F.array_distinct(min_keys),
        lambda key: (_LOW_32_MASK - key.bitwiseAND(_LOW_32_MASK)).cast("int"),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprint arrays' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprints(fingerprint_array: Column) -> Column:
    """Format fingerprints as space-separated hexadecimal 'position:hash' pairs."""
    pairs = F.transform(
        fingerprint_array,
        lambda fp: F.concat_ws(":", F.hex(fp.position), F.hex(fp.hash)),
    )
    return F.array_join(pairs, " ")


def _update_rolling_hash(so_far: Column, entering: Column) -> Column:
    rotated = F.shiftleft(so_far, 1).bitwiseOR(F.shiftrightunsigned(so_far, 63))
    return F.coalesce(rotated.bitwiseXOR(entering), so_far)


def _min_with_shifted(keys: Column, step: int) -> Column:
    """Widen each sliding-minimum window by `step`. If none fits, use one window over all keys."""
    count = F.greatest(F.size(keys) - step, F.lit(1))
    shifted = F.slice(keys, F.size(keys) - count + 1, count)
    return F.zip_with(F.slice(keys, 1, count), shifted, lambda a, b: F.least(a, b))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` references it repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
