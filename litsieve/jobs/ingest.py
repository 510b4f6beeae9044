"""Jobs that ingest registry dumps as works and update stored works tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litsieve.functions.records import publication_year
from litsieve.operators import bibliography, quality, updates
from litsieve.operators.authors import cap_authors, widen_authors
from litsieve.operators.reshape import flatten_structs, standardize_headers
from litsieve.primitives.joins import broadcast_if_small
from litsieve.schemas import LISTED_FILE
from litsieve.session import checkpoint
from litsieve.sources import dump, subfields
from litsieve.sources.files import (
    BYTES_PER_LOAD,
    FileSource,
    resolve_hadoop_path,
    split_into_batches,
    list_files,
    read_texts,
)
from litsieve.sources.series import FolderSeries
from litsieve.sources.store import Store

# Default row limits per Parquet file and per row group for works tables.
ROWS_PER_FILE = 1_000_000
ROWS_PER_GROUP = 100_000

UNREADABLE_SHARDS = "unreadable_shards"


def ingest_works(
    spark: SparkSession,
    dump_folder: str,
    output_folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    rows_per_group: int = ROWS_PER_GROUP,
    flatten_authors: bool = False,
    bytes_per_load: int = BYTES_PER_LOAD,
    further_fields: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest the `*.json.gz` shards under a folder into Parquet and return the written works.

    The output uses the flat layout, or the wide layout with `flatten_authors`, which also drops
    records without an author list. Files are sorted by year so that year filters can skip row
    groups. See `ingest_all_subfields` for `further_fields`.

    Ingestion is incremental: each load appends a `load=<n>` folder with a manifest of its shards,
    and each row records its source `shard`. Reruns read only the manifests of earlier loads and add
    new and repaired shards, so no rows are duplicated and an interruption loses at most one load.
    The job fails if the size or modification time of a loaded shard has changed. Unreadable shards
    are reported in the store returned by `get_ingest_report_store`.
    """
    loads = FolderSeries(spark, output_folder, "load")
    # Shard names repeat across dumps, so each output folder is tied to a single dump.
    dump_uri = resolve_hadoop_path(spark, dump_folder)[1].toString()
    ingest_config = {"dump": dump_uri, "flatten_authors": flatten_authors}
    if further_fields is not None:
        ingest_config["further_fields"] = sorted(further_fields)
    loads.require(ingest_config)
    existing_loads = loads.numbers()

    pending_shards = checkpoint(list_files(spark, dump_folder).filter(dump.is_shard()))
    if existing_loads:
        pending_shards = _find_pending_shards(
            pending_shards, loads.manifests(LISTED_FILE)
        )
    read_shards = partial(read_texts, folder=dump_folder, suffix=dump.SHARD_SUFFIX)
    schema = (
        StructType.fromJson(loads.notes(existing_loads[-1])["sent"])
        if existing_loads
        else dump.source_schema()
    )
    if further_fields is not None:
        schema = subfields.infer_schema(
            read_shards(*split_into_batches(pending_shards)), schema, further_fields
        )

    for shards in split_into_batches(pending_shards, bytes_per_load):
        records = dump.extract_records(dump.parse_shards(read_shards(shards), schema))
        records = records.drop("modified_at", "position").withColumnRenamed(
            "path", "shard"
        )
        # Skip empty incremental loads so that downstream stages see their input as unchanged.
        if not (existing_loads and records.isEmpty()):
            loads.write(
                flatten_records(records, flatten_authors).sortWithinPartitions("year"),
                options=parquet_size_options(rows_per_file, rows_per_group),
                properties=ingest_config,
                notes={"sent": schema.jsonValue()},
                manifest=partial(_filter_nonempty_shards, shards),
            )

    # Reread only the few shards that produced no rows, to distinguish corrupt from empty ones.
    unloaded_shards = pending_shards.join(
        loads.manifests(LISTED_FILE), "path", "left_anti"
    )
    unreadable_shards = dump.unreadable(dump.parse_shards(read_shards(unloaded_shards)))
    get_ingest_report_store(spark, output_folder).report(
        UNREADABLE_SHARDS, unreadable_shards
    )
    return loads.read()


def ingest_all_subfields(
    spark: SparkSession,
    dump_folder: str,
    output_folder: str,
    further_fields: Sequence[str] = (),
) -> DataFrame:
    """Run `ingest_works`, keeping every subfield of the 16 default fields and `further_fields`.

    A schema inference pass over the shards finds all subfields and their types, even those present
    in only one record. Later runs add any new subfields to the schema.
    """
    return ingest_works(
        spark, dump_folder, output_folder, further_fields=further_fields
    )


def _filter_nonempty_shards(shards: DataFrame, works: DataFrame) -> DataFrame:
    return shards.join(
        works.select(F.col("shard").alias("path")).distinct(), "path", "left_semi"
    )


def _find_pending_shards(shards: DataFrame, loaded_shards: DataFrame) -> DataFrame:
    """Return the shards not in any manifest. Raise ValueError if a loaded shard has changed."""
    unmatched_shards = checkpoint(
        shards.join(loaded_shards, LISTED_FILE.names, "left_anti")
    )
    if changed_paths := [
        row.path
        for row in unmatched_shards.join(loaded_shards, "path", "left_semi").take(5)
    ]:
        raise ValueError(
            f"shards such as {changed_paths} changed after loading; use a new output folder"
        )
    return unmatched_shards


def get_ingest_report_store(spark: SparkSession, output_folder: str) -> Store:
    """Return the store for an ingest's `unreadable_shards` report, hidden from Parquet readers."""
    return Store(spark, f"{output_folder.rstrip('/')}/_reports")


def flatten_records(records: DataFrame, flatten_authors: bool = False) -> DataFrame:
    """Convert nested records to the flat or wide layout, preserving any extra columns."""
    flattened = standardize_headers(flatten_structs(records))
    works = flattened.withColumn("year", publication_year("published_date_parts"))
    return widen_authors(cap_authors(works)) if flatten_authors else works


def parquet_size_options(
    rows_per_file: int = ROWS_PER_FILE, rows_per_group: int = ROWS_PER_GROUP
) -> dict:
    """Return writer options that limit the rows per Parquet file and per row group."""
    if min(rows_per_file, rows_per_group) < 1:
        raise ValueError("rows per file and rows per row group must be positive")
    return {
        "maxRecordsPerFile": rows_per_file,
        "parquet.block.row.count.limit": rows_per_group,
    }


def write_works(
    store: Store,
    works: DataFrame,
    table: str = "works",
    rows_per_file: int = ROWS_PER_FILE,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Overwrite a table with `works`, limiting the size of files and row groups."""
    return store.replace(
        table, works, options=parquet_size_options(rows_per_file, rows_per_group)
    )


def check_dump(
    store: Store, source: FileSource, table: str = "shard_manifest"
) -> DataFrame:
    """Build and save the shard manifest for a dump folder or a table of its files."""
    return store.replace(
        table, dump.build_manifest(dump.read_dump(store.spark, source))
    )


def validate_works(
    store: Store, works: DataFrame, table: str = "works_problems"
) -> DataFrame:
    """Save a data quality report on missing metadata in `works`."""
    return store.replace(table, quality.validate_works(works))


def upsert_works(
    store: Store,
    source: FileSource,
    table: str = "works",
    initial: DataFrame | None = None,
) -> DataFrame:
    """Upsert a newer dump into a works table and return the result with each row's `action`.

    The table is initialized from `initial` if it does not exist yet. After that, only the incoming
    records are written. `action` is not persisted, so the upsert is idempotent.
    """
    existing = store.read(table, default=initial)
    shards = checkpoint(dump.read_dump(store.spark, source))
    store.report(f"{table}_{UNREADABLE_SHARDS}", dump.unreadable(shards))
    upsert = updates.Upsert(updates.get_latest_per_doi(dump.extract_records(shards)))
    aligned_existing, aligned_updates = upsert.in_layout_of(existing)
    if store.exists(table) and dict(aligned_existing.dtypes) == dict(existing.dtypes):
        merged = store.patch(
            table, aligned_updates, "doi", options=parquet_size_options()
        )
    else:
        merged = write_works(store, upsert.into_works(existing), table)
    return upsert.with_actions(merged, existing)


def fill_missing_abstracts(
    store: Store,
    entries: DataFrame,
    table: str = "works",
    initial: DataFrame | None = None,
) -> DataFrame:
    """Backfill null abstracts from a bibliography, initializing the table from `initial` if needed.

    If the table already exists, only the rows for DOIs that receive an abstract are written.
    """
    existing = store.read(table, default=initial)
    if not store.exists(table):
        return write_works(
            store, bibliography.fill_missing_abstracts(existing, entries), table
        )
    missing_abstracts = existing.filter(F.col("abstract").isNull()).select(
        "doi", "abstract"
    )
    fillable_dois = bibliography.fill_missing_abstracts(
        missing_abstracts, entries
    ).dropna()
    fillable_dois = checkpoint(fillable_dois.select("doi"))
    affected_works = existing.join(
        broadcast_if_small(fillable_dois, fillable_dois.count()), "doi", "left_semi"
    )
    filled = bibliography.fill_missing_abstracts(affected_works, entries)
    patched = store.patch(table, filled, "doi", options=parquet_size_options())
    return bibliography.with_abstract_source(patched)
