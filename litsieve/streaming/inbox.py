"""Read a dump folder as a stream of parsed shards.

Spark's file source skips empty files and names starting with '_' or '.', truncates timestamps to
milliseconds and tracks every path on the driver. To avoid this, tasks list the folder and append
new shards to a Parquet manifest, which Structured Streaming reads instead.
"""

import math
from collections.abc import Callable
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from litsieve.operators.reshape import union_batches
from litsieve.schemas import INSTANT, LISTED_FILE, TEXT, struct
from litsieve.session import checkpoint
from litsieve.sources import dump
from litsieve.sources.files import list_files, read_texts
from litsieve.sources.series import FolderSeries
from litsieve.sources.store import Store, log, warn_skipped_files
from litsieve.streaming.common import cached, read_parquet_stream, start

# Returns (path, length, modified_at) for each file currently in a dump folder.
Inventory = Callable[[], DataFrame]

LISTINGS_PER_DIGEST = 32


def stream_dump_shards(
    store: Store,
    folder: str,
    table: str,
    write_records: Callable[[DataFrame, int], None],
    files_per_batch: int,
    interval: str | None,
    inventory: Inventory | None,
) -> StreamingQuery:
    """Pass the records of incoming shards to `write_records`, and report unreadable shards.

    Each shard is read only once, so write it under a temporary name and rename it when complete.
    The folder is listed unless an `inventory`, such as an object store inventory, is provided.
    """
    spark = store.spark
    manifest = FolderSeries(spark, f"{store.folder(table)}/arrivals", "listing")
    digests = FolderSeries(
        spark, f"{store.folder(table)}/_known_shards", "through_listing"
    )

    def register_new_shards() -> None:
        shards_df = (inventory() if inventory else list_files(spark, folder)).filter(
            dump.is_shard()
        )
        if listing_ids := manifest.numbers():
            shards_df = shards_df.join(
                _load_known_paths(manifest, listing_ids, digests), "path", "left_anti"
            )
        shards_df = checkpoint(shards_df.select(LISTED_FILE.names))
        n_files = math.ceil(shards_df.count() / files_per_batch)
        if n_files or not listing_ids:
            manifest.write(shards_df.repartition(max(1, n_files)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as shards_df:
            write_records(dump.extract_records(shards_df), batch_id)
            report = unreadable_shards(store, table)
            warn_skipped_files(
                report.read([report.write(dump.unreadable(shards_df), batch_id)]),
                report.root,
            )

    register_new_shards()
    manifest_df = read_parquet_stream(
        spark, manifest.root, LISTED_FILE, files_per_batch=1
    )
    manifest_df = manifest_df.repartition(spark.sparkContext.defaultParallelism, "path")
    parsed_df = dump.parse_shards(read_texts(manifest_df, folder, dump.SHARD_SUFFIX))
    query = start(parsed_df, store, table, write_batch, interval)
    if interval:
        trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            interval
        )
        poll_args = query, register_new_shards, trigger.intervalMs() / 1000
        Thread(target=_repeat_while_running, args=poll_args, daemon=True).start()
    return query


def unreadable_shards(store: Store, table: str) -> FolderSeries:
    """Return the report of shards (path, modified_at) that a table's stream could not read."""
    folder = f"{store.folder(table)}/_unreadable_shards"
    return FolderSeries(
        store.spark, folder, "batch", struct(path=TEXT, modified_at=INSTANT)
    )


def _load_known_paths(
    manifest: FolderSeries, listing_ids: list[int], digests: FolderSeries
) -> DataFrame:
    """Load the manifest's paths, compacting old listings into a digest to limit folder reads."""
    digest_ids = digests.numbers()[-1:]
    recent_ids = [n for n in listing_ids if n > max(digest_ids, default=-1)]
    dfs = [
        series.read(ids)
        for series, ids in ((digests, digest_ids), (manifest, recent_ids))
        if ids
    ]
    paths_df = union_batches(*(df.select("path") for df in dfs))
    if len(recent_ids) < LISTINGS_PER_DIGEST:
        return paths_df
    return digests.read([digests.write(paths_df, recent_ids[-1])])


def _repeat_while_running(
    query: StreamingQuery, step: Callable[[], None], seconds: float
) -> None:
    """Call `step` periodically until the query ends. Failures are retried at the next interval."""
    try:
        while not query.awaitTermination(max(seconds, 0.1)):
            try:
                step()
            except Exception:
                log.exception("could not look for new shards")
    except StreamingQueryException:
        log.error("the stream failed, so no more shards are looked for")
