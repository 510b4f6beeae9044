from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from litsieve.session import split_into_chunks, get_checkpoint_dir
from tests.support import frame, collect_rows


def test_replace_accepts_dataframe_derived_from_same_table(spark, store):
    store.replace("numbers", spark.range(2))
    store.replace(
        "numbers", store.read("numbers").select((F.col("id") + 10).alias("n"))
    )
    store.register("numbers")
    assert sorted(collect_rows(spark.sql("SELECT n FROM numbers"))) == [(10,), (11,)]


def test_patch_upserts_by_key_and_compacts_periodically(spark, store, monkeypatch):
    monkeypatch.setattr("litsieve.sources.store.MAX_PATCHES", 2)
    expected = dict.fromkeys(range(40), -1)
    write_stats = []
    store.replace("numbers", frame(spark, "key int, step int", *expected.items()))
    for step, keys in enumerate([[1, 2], [2, 50], [3], range(20), [4]]):
        updates = dict.fromkeys(keys, step)
        patched_df = store.patch(
            "numbers", frame(spark, "key int, step int", *updates.items()), "key"
        )
        expected |= updates
        assert sorted(collect_rows(patched_df)) == sorted(expected.items())
        latest_version_df = store.versions("numbers").read([step + 1])
        write_stats.append(
            (latest_version_df.count(), len(store.superseded("numbers")))
        )
    assert write_stats == [(2, 0), (2, 0), (4, 2), (20, 2), (41, 5)]

    store.patch("numbers", frame(spark, "key int, step int", (99, 0)), "key")
    store.publish("numbers", "default.patched_numbers")
    assert spark.table("patched_numbers").count() == 42


def test_published_view_reflects_latest_table_version(spark, store):
    for size in (1, 2):
        store.replace("numbers", spark.range(size))
        store.publish("numbers", "default.published_numbers")
        assert spark.newSession().table("published_numbers").count() == size


def test_failed_write_preserves_existing_table(spark, store):
    store.replace("numbers", spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            "numbers",
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull()),
        )
    assert collect_rows(store.read("numbers")) == [(0,)]


def test_partitioned_table_preserves_schema_even_when_empty(spark, store):
    for rows in ([], [("a", 1)]):
        store.replace(
            "parts",
            frame(spark, "name string, part long", *rows),
            partition_by=["part"],
        )
        assert store.read("parts").dtypes == [("name", "string"), ("part", "bigint")]
        assert collect_rows(store.read("parts")) == rows


def test_ensure_rebuilds_table_only_when_config_changes(spark, store):
    counts = [
        store.ensure(
            "numbers", {"recipe": config_value}, lambda: spark.range(size)
        ).count()
        for config_value, size in (("a", 1), ("a", 2), ("b", 3))
    ]
    assert counts == [1, 1, 3]


def test_read_raises_for_missing_table_or_path_as_name(store):
    with pytest.raises(FileNotFoundError):
        store.read("absent")
    with pytest.raises(ValueError, match="not a table name"):
        store.read("../elsewhere")


def test_chunks_contain_every_row_exactly_once(spark):
    chunks = [
        collect_rows(chunk_df)
        for chunk_df in split_into_chunks(spark.range(50), "id", 3)
    ]
    assert all(chunks) and sorted(sum(chunks, [])) == [(n,) for n in range(50)]


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
