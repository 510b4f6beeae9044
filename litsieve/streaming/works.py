"""Maintain a works table with the latest record for each DOI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from litsieve.schemas import LONG, PROVENANCE, WORK, struct
from litsieve.sources.journal import Journal, get_latest_records
from litsieve.sources.store import Store
from litsieve.streaming.common import FILES_PER_BATCH
from litsieve.streaming.inbox import Inventory, stream_dump_shards

_SCHEMA = StructType([*WORK, *struct(**PROVENANCE, n_received=LONG)])


def stream_works(
    store: Store,
    dump_folder: str,
    table: str = "live_works",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    inventory: Inventory | None = None,
) -> StreamingQuery:
    """Upsert records from incoming shards. Late-arriving older records never replace newer ones."""
    journal = Journal(store.spark, store.folder(table))

    def write_batch(records_df: DataFrame, batch_id: int) -> None:
        journal.add(
            get_latest_records(records_df.withColumn("n_received", F.lit(1))), batch_id
        )

    return stream_dump_shards(
        store, dump_folder, table, write_batch, files_per_batch, interval, inventory
    )


def read_current_works(store: Store, table: str = "live_works") -> DataFrame:
    """Read the latest records in the nested layout, with their provenance and `n_received`."""
    return Journal(store.spark, store.folder(table), _SCHEMA).read()
