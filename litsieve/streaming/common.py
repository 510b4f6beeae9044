"""Source readers and query startup helpers shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.sources.files import is_file
from litsieve.sources.store import Store

FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a streaming DataFrame."""
    if is_file(spark, path):
        # The file source only accepts a single file as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, Spark skips files more than a week older than the latest one it has seen.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="365000d",
        recursiveFileLookup=True,
    )
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    store: Store,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query. On restart, the last batch may be replayed to `write_batch`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{store.folder(table)}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across writes, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def find_matching_keys(
    batch: DataFrame, static_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Return the distinct keys of a large static table that also occur in a cached micro-batch.

    Unless the batch is also large, its keys are broadcast to avoid shuffling the table.
    """
    keys_df = broadcast_if_small(batch.select(*join_keys).distinct(), batch.count())
    return skew_join(
        static_df.select(*join_keys), keys_df, list(join_keys), "left_semi"
    ).distinct()
