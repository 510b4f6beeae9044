"""Lossless vector compression to reduce shuffle size.

Vectors use byte stream split encoding: the first byte of every element, then the second, and so on.
This makes the sign and exponent bytes contiguous, so they compress well.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from litsieve.functions import ColumnOrName


def pack_vector(vector: ColumnOrName, dimension: int) -> Column:
    """Compress vectors of length `dimension` into a binary column."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        if values.dtype != np.float32:
            values = values.astype(np.float64, copy=False)
        header = bytes([values.itemsize])
        byte_rows = values.view(np.uint8).reshape(
            len(vectors), dimension, values.itemsize
        )
        return pa.array(
            [
                header + codec.compress(row.T.tobytes(), asbytes=True)
                for row in byte_rows
            ],
            pa.binary(),
        )

    return pack(vector)


def unpack_vectors(vectors: list[bytes], dimension: int) -> np.ndarray:
    """Decompress one or more values produced by `pack_vector` into a matrix."""
    codec, itemsize = pa.Codec("zstd"), vectors[0][0]
    buffer = b"".join(
        codec.decompress(vector[1:], itemsize * dimension) for vector in vectors
    )
    byte_planes = np.frombuffer(buffer, np.uint8).reshape(
        len(vectors), itemsize, dimension
    )
    return np.stack(list(byte_planes.swapaxes(0, 1)), axis=2).view(f"f{itemsize}")[
        :, :, 0
    ]
