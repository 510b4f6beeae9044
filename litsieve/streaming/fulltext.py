"""Daily counts of incoming full-text files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from litsieve.operators.fulltext import daily_arrivals, daily_totals, pdfs
from litsieve.schemas import LISTED_FILE
from litsieve.sources.store import Store
from litsieve.streaming.common import (
    FILES_PER_BATCH,
    cached,
    read_parquet_stream,
    start,
    find_matching_keys,
)


def stream_fulltext_progress(
    store: Store,
    listing_folder: str,
    papers_df: DataFrame,
    table: str = "fulltext_progress",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the `daily_arrivals` counts as parts of a file listing arrive.

    Each micro-batch adds its counts to the stored totals and uses its batch ID as the table
    version, so a replayed batch is only counted once.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(pdfs(batch_df)) as pdfs_df:
            counts_df = daily_arrivals(
                pdfs_df, find_matching_keys(pdfs_df, papers_df, "uuid")
            )
            if store.exists(table):
                counts_df = daily_totals(counts_df, store.read(table))
            store.versions(table).write(counts_df, batch_id)

    listing_df = read_parquet_stream(
        store.spark, listing_folder, LISTED_FILE, files_per_batch
    )
    return start(listing_df, store, table, write_batch, interval)
