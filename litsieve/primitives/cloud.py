"""Checkpointed vectors for iterative algorithms."""

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.matrices import to_unit_vectors
from litsieve.session import checkpoint


class Cloud:
    """A checkpointed DataFrame with one row per point, with a `uuid` and valid `embeddings`."""

    def __init__(self, points: DataFrame, dimension: int):
        self.rows = checkpoint(points)
        self.dimension = dimension

    @cached_property
    def size(self) -> int:
        """The number of points."""
        return self.rows.count()

    def sample(self, count: int, seed: int) -> DataFrame:
        """Return a deterministic sample of about `count` rows, or all rows if there are fewer."""
        fraction = count / max(self.size, 1)
        return self.rows.filter(
            F.xxhash64(F.lit(seed), "uuid") / 2.0**64 + 0.5 <= fraction
        )

    def draw(self, count: int, seed: int, weight: Column | None = None) -> np.ndarray:
        """Sample up to `count` points as unit-length centroids, optionally weighted by `weight`."""
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "uuid"), 12) + 1
        ) / 2.0**52
        # When unweighted, presample to save work; this almost always leaves over `count` points.
        candidates = self.sample(2 * count + 100, seed) if weight is None else self.rows
        sort_key = uniform if weight is None else F.try_divide(-F.log(uniform), weight)
        sampled = candidates.select("embeddings", sort_key.alias("waiting"))
        sampled = (
            sampled.orderBy(F.asc_nulls_last("waiting"))
            .limit(count)
            .toArrow()
            .drop_null()
        )
        return to_unit_vectors(sampled["embeddings"], self.dimension)
