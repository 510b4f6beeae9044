"""Tests for neighbour join shuffle volume and lossless vector serialisation."""

import numpy as np
import pytest

from litsieve.operators import similarity
from litsieve.primitives.packing import pack_vector, unpack_vectors
from litsieve.primitives.regions import Regions
from tests.support import frame, collect_rows
from tests.test_similarity import assert_near_neighbours, make_corpus


def get_shuffle_write_bytes(spark):
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_vectors_are_not_shuffled_once_per_probed_region(spark):
    # With unclustered data, every point has to probe nearly every region.
    matrix = np.random.default_rng(3).normal(size=(1500, 256)).astype(np.float32)
    papers, vectors, points = make_corpus(spark, matrix)
    bytes_before = get_shuffle_write_bytes(spark)
    rows = collect_rows(similarity.find_similar_papers(papers, vectors, dimension=256))
    assert get_shuffle_write_bytes(spark) - bytes_before < 8 * matrix.nbytes
    assert_near_neighbours(rows, points, points, 10)


def test_nearby_regions_are_grouped_up_to_size_limit():
    centroids = np.array([[1, 0], [0, 1], [1, 0.1], [0.1, 1], [1, 0.05]], np.float32)
    group_ids = Regions(centroids, np.arange(5)).districts(
        np.array([5, 5, 5, 5, 11]), 10
    )
    assert (
        group_ids[0] == group_ids[2]
        and group_ids[1] == group_ids[3]
        and len(set(group_ids)) == 3
    )


@pytest.mark.parametrize("kind, dtype", [("float", np.float32), ("double", np.float64)])
def test_vector_packing_round_trip_is_lossless(spark, kind, dtype):
    matrix = np.random.default_rng(4).normal(size=(7, 3)).astype(dtype)
    matrix[0] = -0.0, np.finfo(dtype).max, np.finfo(dtype).smallest_subnormal
    df = frame(spark, f"vector array<{kind}>", *[(row,) for row in matrix.tolist()])
    packed_vectors = [
        value for (value,) in collect_rows(df.select(pack_vector("vector", 3)))
    ]
    assert unpack_vectors(packed_vectors, 3).tobytes() == matrix.tobytes()
