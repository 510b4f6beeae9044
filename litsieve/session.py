"""Spark session setup and checkpointing of intermediate results to a shared directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.matrices import MAX_ROWS

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, a streaming query launches one listing task per new file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Capturing the Python call site of each column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("litsieve").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="litsieve-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/litsieve-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def settled(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` and have Spark clean up its shuffle files immediately.

    A job with several large steps then only needs enough disk for the largest one.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(frame.sparkSession, cleanup_conf):
        # A query plan captures this setting when it is created.
        replanned_df = frame.select("*")
    return checkpoint(replanned_df)


def checkpoint_in_small_batches(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` with the Arrow batch size capped at `MAX_ROWS` rows.

    Intended for narrow results computed from vectors. At Spark's default size, a batch with two
    vector columns takes 60 MB, and each task holds several copies.
    """
    spark = frame.sparkSession
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    batch_size = int(spark.conf.get(conf_key))
    with configured(
        spark, {conf_key: str(batch_size if 0 < batch_size < MAX_ROWS else MAX_ROWS)}
    ):
        return checkpoint(frame.select("*"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    A scan that already has enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def split_into_chunks(df: DataFrame, key: str, num_chunks: int) -> Iterator[DataFrame]:
    """Split `df` by the hash of `key` into `num_chunks` chunks, to be written one at a time."""
    for i in range(num_chunks):
        yield (
            df
            if num_chunks == 1
            else df.filter(F.pmod(F.xxhash64(key), F.lit(num_chunks)) == i)
        )
