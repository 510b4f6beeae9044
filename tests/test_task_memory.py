"""A task needs little memory beyond its batch, however large Spark makes the batches."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from litsieve.encoders import HashingEncoder, encode_texts, register_encoder
from litsieve.functions.vectors import cosine_similarity
from litsieve.matrices import to_list_array, normalise_rows
from litsieve.operators import maps
from litsieve.primitives.cloud import Cloud
from litsieve.session import checkpoint_in_small_batches
from tests.support import frame, get_physical_plan


@pytest.fixture
def kernels(spark, monkeypatch):
    """The Python functions behind the Arrow UDFs that a test makes, by name."""
    made, arrow_udf = {}, F.arrow_udf

    def recording(kind):
        def record(function):
            made[function.__name__] = function
            return arrow_udf(kind)(function)

        return record

    monkeypatch.setattr(F, "arrow_udf", recording)
    return made


def measure_peak_memory(function, *arguments):
    tracemalloc.start()
    try:
        return function(*arguments), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_small_batches_hold_every_row_and_leave_the_session_as_it_was(spark):
    @F.arrow_udf("long")
    def batch_size(ids: pa.Array) -> pa.Array:
        return pa.repeat(len(ids), len(ids))

    before = spark.conf.getAll
    sizes = checkpoint_in_small_batches(
        spark.range(0, 3000, numPartitions=1).select(batch_size("id"))
    )
    assert sorted(size for (size,) in sizes.collect()) == [952] * 952 + [1024] * 2048
    assert spark.conf.getAll == before


def test_cosines_take_less_memory_than_their_vectors(kernels):
    ones, others = (
        np.random.default_rng(1).normal(size=(2, 10_000, 256)).astype(np.float32)
    )
    cosine_similarity("ones", "others")
    cosines, peak = measure_peak_memory(
        kernels["cosine"], to_list_array(ones), to_list_array(others)
    )
    assert peak < ones.nbytes
    assert (
        cosines.to_pylist()
        == np.vecdot(normalise_rows(ones), normalise_rows(others)).tolist()
    )


def test_map_finds_the_areas_of_a_batch_once_and_in_little_memory(
    spark, kernels, monkeypatch
):
    for name, value in {"TOP_LANDMARKS": 2, "AREA_POINTS": 100}.items():
        monkeypatch.setattr(maps, name, value)
    matrix = np.random.default_rng(1).normal(size=(10_000, 256)).astype(np.float32)
    rows = [(str(n), vector) for n, vector in enumerate(matrix[:300].tolist())]
    cloud = Cloud(frame(spark, "uuid string, embeddings array<float>", *rows), 256)
    assert (
        get_physical_plan(maps.compute_neighbourhood_layout(cloud)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    homes, peak = measure_peak_memory(kernels["home"], to_list_array(matrix))
    assert peak < matrix.nbytes
    assert homes[-5:] == kernels["home"](to_list_array(matrix[-5:]))


@pytest.mark.parametrize("count, words", [(10_000, 3), (500, 5000)])
def test_encoding_takes_little_memory_beyond_its_result(count, words):
    texts = [f"term{n} " * words for n in range(count)]
    texts += [None, texts[0], ""]
    encoder = HashingEncoder()
    vectors, peak = measure_peak_memory(encode_texts, encoder, pa.array(texts))
    assert peak < vectors.nbytes + (16 << 20)
    assert vectors.null_count == 1 and not vectors[count].is_valid
    for row in (*range(0, count, 97), count - 1, count + 1, count + 2):
        assert vectors[row].as_py() == encoder.encode([texts[row]])[0].tolist()


def test_sql_encoder_hands_back_few_vectors_at_a_time(spark, kernels):
    encoder = HashingEncoder(8)
    texts = [f"term{n}" for n in range(2500)]
    register_encoder(spark, encoder, "embed_short")
    assert list(map(len, kernels["embed_text"](iter([pa.array(texts)])))) == [
        1024,
        1024,
        452,
    ]
    calls = "embed_short(concat('term', id)), embed_short(concat('term', 2499 - id))"
    rows = spark.sql(f"SELECT {calls} FROM range(0, 2500, 1, 1)").collect()
    expected = encoder.encode(texts).tolist()
    assert rows == list(zip(expected, expected[::-1]))


def test_no_step_of_a_crowded_map_finds_the_areas_twice(spark, monkeypatch):
    for name, value in {"TOP_LANDMARKS": 1, "AREA_POINTS": 100}.items():
        monkeypatch.setattr(maps, name, value)
    matrix = np.random.default_rng(1).normal(size=(150, 4))
    rows = [(str(n), vector) for n, vector in enumerate(matrix.tolist())]
    cloud = Cloud(frame(spark, "uuid string, embeddings array<float>", *rows), 4)
    plans = []
    checkpoint = type(cloud.rows).checkpoint

    def recording(step):
        plans.append(get_physical_plan(step))
        return checkpoint(step)

    monkeypatch.setattr(type(cloud.rows), "checkpoint", recording)
    maps.compute_neighbourhood_layout(cloud)
    branches = [branch for plan in plans for branch in plan.split("Scan ExistingRDD")]
    assert max(branch.count("ArrowEvalPython") for branch in branches) == 1
