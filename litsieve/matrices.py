"""Convert batches of vectors between Arrow and NumPy within a task."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores equal to nine decimal places are treated as ties, so summation order does not affect ranking.
SCORE_SCALE = 1e9

# Maximum number of rows and scores that a task processes at once.
MAX_ROWS = 1024
MAX_SCORES = 4_000_000


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return equal_length_lists(pa.array(matrix.ravel()), *matrix.shape)


def equal_length_lists(values: pa.Array, n_rows: int, list_size: int) -> pa.ListArray:
    """Split `values` into `n_rows` lists of `list_size` elements."""
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * list_size, values
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the L2-normalised rows as float64. Zero or non-finite rows become all NaN."""
    unit_vectors = matrix.astype(np.float64)
    norms = np.sqrt(np.vecdot(unit_vectors, unit_vectors))
    norms[(norms == 0) | ~np.isfinite(norms)] = np.nan
    unit_vectors /= norms[:, None]
    return unit_vectors


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a vector column to float64 unit vectors, with a NaN row for each invalid vector."""
    matches_dimension = (
        pc.list_value_length(vectors).to_numpy(zero_copy_only=False) == dimension
    )
    if matches_dimension.all():
        elements = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
        return normalise_rows(elements.reshape(len(vectors), dimension))
    unit_vectors = np.full((len(vectors), dimension), np.nan)
    unit_vectors[matches_dimension] = to_unit_vectors(
        vectors.filter(matches_dimension), dimension
    )
    return unit_vectors


def chunk_batches(
    batches: Iterable[pa.RecordBatch], scores_per_row: int = 1
) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit each chunk's row count and its score count, given `scores_per_row`."""
    chunk_size = int(np.clip(MAX_SCORES // max(1, scores_per_row), 1, MAX_ROWS))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)


def chunkwise(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a row-wise function of Arrow columns to process at most `MAX_ROWS` rows at a time."""

    @wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(columns[0])), MAX_ROWS)
        return pa.concat_arrays(
            [
                function(*[column.slice(start, MAX_ROWS) for column in columns])
                for start in starts
            ]
        )

    return wrapper


def sum_rows_by_key(
    keys: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the matrix rows for each key."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    if len(distinct_keys) == len(keys):
        return keys, matrix
    return distinct_keys, np.stack(
        [matrix[rows].sum(axis=0) for rows in np.split(order, starts[1:])]
    )


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` cosine similarities.

    Ties are broken by ascending column index.
    """
    n_rows, n_cols = scores.shape
    k = min(k, n_cols)
    # Pack the rounded score and column index into one exact key, so a single partial sort suffices.
    keys = np.rint(scores * SCORE_SCALE)
    keys *= -n_cols
    keys += np.arange(n_cols, dtype=np.float64)
    keys.partition(k - 1, axis=1)
    col_indices = np.mod(keys[:, :k], n_cols).astype(np.int64)
    return np.repeat(np.arange(n_rows), k), col_indices.ravel()
