"""Checks and measures on `array<float>` columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from litsieve.functions import ColumnOrName, as_column
from litsieve.matrices import SCORE_SCALE, chunkwise, to_unit_vectors

# Embedding dimension of the default sentence-transformers model.
DIMENSION = 768


def score_sort_key(score: ColumnOrName) -> Column:
    """Quantize a score to an integer sort key with nine decimal places of precision."""
    return F.floor(as_column(score) * SCORE_SCALE + 0.5)


def score_desc(score: ColumnOrName = "cos_sim") -> Column:
    """Return the sort order used by all rankings: descending score, nulls last."""
    return score_sort_key(score).desc_nulls_last()


def vector_defect_checks(
    vector: ColumnOrName, dimension: int = DIMENSION
) -> dict[str, Column]:
    """Return named predicates that flag invalid vectors, most severe first."""
    min_val = F.array_min(vector)
    max_val = F.array_max(vector)
    return {
        "wrong_length": F.array_size(vector) != dimension,
        "not_finite": _has_null_or_nan(vector)
        | (min_val == -math.inf)
        | (max_val == math.inf),
        "zero": (min_val == 0) & (max_val == 0),
    }


def is_valid_vector(vector: ColumnOrName, dimension: int = DIMENSION) -> Column:
    """Check whether the vector has `dimension` finite elements that are not all zero."""
    # Filters get no subexpression elimination, so reference each array scan only once. The log of
    # the largest magnitude covers two checks: it is null for zero and infinite for infinity.
    max_abs = F.greatest(-F.array_min(vector), F.array_max(vector))
    is_finite_nonzero = F.coalesce(F.log(max_abs) < math.inf, F.lit(False))
    return (
        (F.array_size(vector) == dimension)
        & ~_has_null_or_nan(vector)
        & is_finite_nonzero
    )


def _has_null_or_nan(vector: ColumnOrName) -> Column:
    # array_contains returns null, not false, if the array has a null element but no NaN.
    return F.coalesce(
        F.array_contains(vector, F.lit(math.nan).cast("float")), F.lit(True)
    )


def validate_vector(vector: ColumnOrName, dimension: int) -> Column:
    """Cast the vector to `array<float>`, failing the job on a dimension mismatch."""
    return F.when(
        F.array_size(vector) == dimension, as_column(vector).cast("array<float>")
    ).otherwise(F.raise_error(f"every vector must have {dimension} entries"))


def cosine_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the row-wise cosine similarity of two vector columns in double precision.

    Returns null if the lengths differ or either vector is zero or non-finite. NumPy does this about
    twice as fast as Spark's interpreted higher-order array functions.
    """

    @F.arrow_udf("double")
    @chunkwise
    def cosine(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        lengths = lhs.value_lengths().fill_null(0).to_numpy()
        similarities = np.full(len(lhs), np.nan)
        for length in np.unique(lengths[lengths > 0]):
            mask = lengths == length
            unit_vectors = [
                to_unit_vectors(vectors.filter(mask), length) for vectors in (lhs, rhs)
            ]
            similarities[mask] = np.vecdot(*unit_vectors)
        return pa.array(similarities, from_pandas=True)

    return cosine(left, right)
