"""Exact cosine similarity between a large table and a panel of query vectors.

Scores are computed as double-precision matrix products in the task that reads the rows, so only
ids and scores are shuffled, not vectors.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from litsieve.encoders import Encoder, encode_texts
from litsieve.functions.vectors import DIMENSION
from litsieve.matrices import (
    SCORE_SCALE,
    equal_length_lists,
    chunk_batches,
    to_unit_vectors,
)
from litsieve.primitives.panel import BlockCrossJoin

# Maximum number of vectors to broadcast: 25 MB at 768 floats each.
MAX_PANEL_VECTORS = 8192


class Scorer:
    """Scores rows against the `embeddings` of a panel of vectors identified by `key`.

    Input rows provide a vector in `embeddings` or, if an encoder is given, the text to encode in
    `text`. That column is dropped and all others pass through. The cosine similarity is null
    unless both vectors are nonzero and have `dimension` finite elements.
    """

    def __init__(self, panel_df: DataFrame, key: str, dimension: int = DIMENSION):
        self.key, self.dimension = key, dimension
        vector = F.when(F.array_size("embeddings") == dimension, F.col("embeddings"))
        self._panel = BlockCrossJoin(
            panel_df.select(key, vector.alias("vector")), key, MAX_PANEL_VECTORS
        )
        self._score_fields = [
            StructField(key, panel_df.schema[key].dataType),
            StructField("cos_sim", DoubleType()),
        ]

    @property
    def size(self) -> int:
        """The number of vectors in the panel."""
        return self._panel.size

    def all_scores(self, rows: DataFrame, encoder: Encoder | None = None) -> DataFrame:
        """Add `scores`, an array of (key, cos_sim) that should be exploded after any join.

        If the panel is too large to broadcast, each row appears once per panel block.
        """
        scores_field = StructField("scores", ArrayType(StructType(self._score_fields)))
        return self._apply(rows, encoder, _append_scores, [scores_field])

    def contenders(
        self, rows: DataFrame, k: int, encoder: Encoder | None = None
    ) -> DataFrame:
        """Return candidate rows with key and cos_sim, a superset of each key's top `k` uuids.

        A pair is dropped only if it has no score, or if `k` other uuids in the same batch score
        strictly higher. The caller applies the final top-k filter.
        """
        return self._apply(
            rows, encoder, partial(_prune_to_top_k, k=k), self._score_fields
        )

    def score_of(self, panel_key: Column) -> Column:
        """Look up the cosine similarity for `panel_key` in the `scores` column."""
        return F.get(F.filter("scores", lambda score: score[self.key] == panel_key), 0)[
            "cos_sim"
        ]

    def _apply(
        self,
        rows: DataFrame,
        encoder: Encoder | None,
        build_output: Callable[
            [pa.RecordBatch, pa.RecordBatch, np.ndarray], pa.RecordBatch
        ],
        added_fields: list[StructField],
    ) -> DataFrame:
        input_col = "text" if encoder else "embeddings"
        key, dimension = self.key, self.dimension

        def score_batches(
            batches: Iterable[pa.RecordBatch], panel: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            keys = pa.record_batch({key: panel[key].combine_chunks()})
            panel_matrix = to_unit_vectors(panel["vector"], dimension).T
            for batch in chunk_batches(batches, panel.num_rows):
                vectors = (
                    encode_texts(encoder, batch[input_col])
                    if encoder
                    else batch[input_col]
                )
                similarities = to_unit_vectors(vectors, dimension) @ panel_matrix
                yield build_output(batch.drop_columns(input_col), keys, similarities)

        schema = StructType([*rows.drop(input_col).schema.toNullable(), *added_fields])
        return self._panel.apply(rows, score_batches, schema)


def _append_scores(
    rows: pa.RecordBatch, keys: pa.RecordBatch, scores: np.ndarray
) -> pa.RecordBatch:
    num_rows, num_keys = scores.shape
    pairs = keys.take(np.tile(np.arange(num_keys), num_rows))
    pairs = pairs.append_column("cos_sim", pa.array(scores.ravel(), from_pandas=True))
    return rows.append_column(
        "scores", equal_length_lists(pairs.to_struct_array(), num_rows, num_keys)
    )


def _prune_to_top_k(
    rows: pa.RecordBatch, keys: pa.RecordBatch, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    scores[np.isnan(scores)] = -np.inf
    # One row per uuid is enough to guarantee that k distinct uuids reach the threshold.
    _, unique_idx = np.unique(
        rows["uuid"].dictionary_encode("encode").indices, return_index=True
    )
    thresholds = np.full(keys.num_rows, -np.inf)
    if len(unique_idx) >= k:
        thresholds = (
            np.partition(scores[unique_idx].T.copy(), -k, axis=1)[:, -k]
            - 2 / SCORE_SCALE
        )
    row_idx, key_idx = np.nonzero(scores > thresholds)
    candidates = rows.take(row_idx).append_column(keys.schema[0], keys[0].take(key_idx))
    return candidates.append_column("cos_sim", pa.array(scores[row_idx, key_idx]))
