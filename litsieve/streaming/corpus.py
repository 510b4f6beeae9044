"""Maintain a corpus and its vectors from the latest record of each DOI.

A paper and its vector are stored in the same row, so they are always in sync. A record that fails
the filter is stored as a tombstone, so that a late-arriving older record cannot restore the paper.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from litsieve.encoders import Encoder, make_encoder_udf, encoder_properties
from litsieve.functions.text import has_all_keywords, keyword_list
from litsieve.operators.corpus import PAPER_SOURCE_COLUMNS, is_eligible, paper_columns
from litsieve.operators.layouts import conform
from litsieve.operators.updates import get_latest_per_doi
from litsieve.schemas import EMBEDDING, PAPER, PROVENANCE
from litsieve.sources.journal import Journal
from litsieve.sources.store import VECTORS_SUFFIX, Store
from litsieve.streaming.common import FILES_PER_BATCH
from litsieve.streaming.inbox import Inventory, stream_dump_shards


def stream_corpus(
    store: Store,
    dump_folder: str,
    keywords: str | Sequence[str],
    encoder: Encoder,
    table: str = "live_papers",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    inventory: Inventory | None = None,
) -> StreamingQuery:
    """Insert, update and delete papers and their vectors as shards arrive.

    The table can be read and searched by name like any other corpus in the store.
    """
    journal = Journal(store.spark, store.folder(table))
    build_config = {"keywords": keyword_list(keywords), **encoder_properties(encoder)}
    journal.require(build_config)

    def write_batch(records_df: DataFrame, batch_id: int) -> None:
        records_df = conform(records_df, *PAPER_SOURCE_COLUMNS, keep=PROVENANCE)
        is_selected = is_eligible() & has_all_keywords("abstract", keywords)
        paper = F.when(is_selected, F.struct(*paper_columns())).alias("paper")
        latest_df = get_latest_per_doi(records_df.select("doi", *PROVENANCE, paper))
        embedding = make_encoder_udf(encoder)("paper.abstract")
        journal.add(
            latest_df.withColumn("embeddings", embedding), batch_id, build_config
        )

    return stream_dump_shards(
        store, dump_folder, table, write_batch, files_per_batch, interval, inventory
    )


def read_current_corpus(store: Store, table: str = "live_papers") -> DataFrame:
    """Read the papers whose latest record passes the filter. Empty before the first batch."""
    return store.read(table, default=store.spark.createDataFrame([], PAPER))


def read_current_vectors(store: Store, table: str = "live_papers") -> DataFrame:
    """Read the vector table (id, embeddings) for the papers in `read_current_corpus`."""
    return store.read(
        table + VECTORS_SUFFIX, default=store.spark.createDataFrame([], EMBEDDING)
    )
