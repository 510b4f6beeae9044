"""Jobs that compute text embeddings and store them alongside the source table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.encoders import Encoder, make_encoder_udf, encoder_properties
from litsieve.functions.vectors import validate_vector
from litsieve.jobs.corpus import import_bibliography
from litsieve.operators import embeddings
from litsieve.operators.reshape import union_batches
from litsieve.operators.sections import methods_and_tables
from litsieve.primitives.joins import broadcast_if_small
from litsieve.session import checkpoint, split_into_chunks, ensure_parallelism
from litsieve.sources.files import FileSource
from litsieve.sources.series import FolderSeries
from litsieve.sources.store import VECTORS_SUFFIX, Store

PAPERS_PER_BATCH = 5_000_000


def vector_table_name(table: str) -> str:
    """Return the name of the table that holds the abstract embeddings for `table`."""
    return table + VECTORS_SUFFIX


def require_matching_encoder(store: Store, table: str, encoder: Encoder) -> None:
    """Raise `ValueError` if the vector table's properties record a different encoder."""
    properties = store.properties(vector_table_name(table))
    if any(
        properties.get(name, value) != value
        for name, value in encoder_properties(encoder).items()
    ):
        raise ValueError(
            f"{vector_table_name(table)} was made by {properties}, not {encoder_properties(encoder)}"
        )


def save_embeddings(
    store: Store, table: str, vectors: DataFrame, encoder: Encoder
) -> DataFrame:
    """Overwrite the vector table with float32 embeddings. A dimension mismatch aborts the write."""
    validated = vectors.withColumn(
        "embeddings", validate_vector("embeddings", encoder.dimension)
    )
    return store.replace(
        vector_table_name(table), validated, properties=encoder_properties(encoder)
    )


def embed_abstracts(
    store: Store,
    table: str,
    encoder: Encoder,
    key: str = "uuid",
    abstract: str = "abstract",
    initial: DataFrame | None = None,
) -> DataFrame:
    """Embed every non-null abstract in a table, falling back to `initial` if it does not exist."""
    source_df = ensure_parallelism(store.read(table, default=initial))
    vectors = embeddings.embed_abstracts(source_df, encoder, key, abstract)
    return save_embeddings(store, table, vectors, encoder)


def embed_bibliography(
    store: Store,
    source: FileSource,
    table: str,
    encoder: Encoder,
    key: str = "Key",
    abstract: str = "Abstract Note",
) -> DataFrame:
    """Import CSV exports as a table and embed its abstracts, keeping the source file `path`."""
    entries = ensure_parallelism(
        import_bibliography(store, source, table, key, abstract)
    )
    vectors = embeddings.embed_abstracts(entries, encoder, keep=["path"])
    return save_embeddings(store, table, vectors, encoder)


def embed_missing(
    store: Store,
    table: str,
    encoder: Encoder,
    initial_papers: DataFrame | None = None,
    initial_vectors: DataFrame | None = None,
    papers_per_instalment: int = PAPERS_PER_BATCH,
) -> DataFrame:
    """Backfill missing or invalid embeddings, upsert them, and return the new vectors.

    New vectors are staged in batches under the version of the table being backfilled, so an
    interrupted run resumes without encoding any paper twice. Existing vectors are not rewritten.
    """
    require_matching_encoder(store, table, encoder)
    vector_table = vector_table_name(table)
    papers = store.read(table, initial_papers)
    existing = store.read(vector_table, initial_vectors)
    staging = FolderSeries(
        store.spark,
        f"{store.folder(vector_table)}/repair-of-{store.version(vector_table)}",
        "part",
    )

    pending = embeddings.unembedded_papers(papers, existing, encoder.dimension)
    batch_ids = [
        batch_id
        for batch_id in staging.numbers()
        if staging.properties(batch_id) == encoder_properties(encoder)
    ]
    if batch_ids:
        pending = pending.join(
            staging.read(batch_ids), F.col("uuid") == F.col("id"), "left_anti"
        )
    pending = checkpoint(pending)
    for batch in split_into_chunks(
        pending, "uuid", max(1, math.ceil(pending.count() / papers_per_instalment))
    ):
        vectors = embeddings.embed_abstracts(
            ensure_parallelism(batch), encoder, keep=["reason"]
        )
        batch_ids.append(staging.write(vectors, properties=encoder_properties(encoder)))

    updates = staging.read(batch_ids)
    if store.exists(vector_table):
        store.patch(
            vector_table,
            updates.drop("reason"),
            "id",
            properties=encoder_properties(encoder),
        )
    else:
        unchanged = existing.join(
            broadcast_if_small(updates.select("id"), updates.count()), "id", "left_anti"
        )
        store.replace(
            vector_table,
            union_batches(unchanged, updates.drop("reason")),
            properties=encoder_properties(encoder),
        )
    return updates.select("id", "reason", "embeddings")


def embed_methods_and_tables(
    store: Store, blocks: DataFrame, encoder: Encoder, table: str = "methods_and_tables"
) -> DataFrame:
    """Embed the methods sections and tables of full texts and overwrite `table` with the result."""
    passages = ensure_parallelism(checkpoint(methods_and_tables(blocks)))
    embedded = passages.withColumn("embeddings", make_encoder_udf(encoder)("text"))
    return store.replace(table, embedded, properties=encoder_properties(encoder))
