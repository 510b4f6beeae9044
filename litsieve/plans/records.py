"""Queries that read, reshape, update and validate registry records."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.jobs import ingest
from litsieve.operators import layouts, quality, reshape
from litsieve.plans.tables import table, table_path, tables
from litsieve.sources import dump
from litsieve.sources import works as stored_works
from litsieve.sources.store import Store


def scan_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the dump's readable shards, with its file path and position."""
    records = dump.extract_records(
        dump.read_dump(spark, table(spark, data_dir, "dump_shards"))
    )
    return records.select("path", "position", "doi", "title", "type", "abstract")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read status and record counts of each dump file."""
    return ingest.check_dump(
        Store.scratch(spark), table(spark, data_dir, "dump_shards")
    )


def scan_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested and flat works as one table, resolving schema drift in the flat layout."""
    paths = [table_path(data_dir, name) for name in ("works", "works_flat")]
    return stored_works.scan_works(spark, *paths).select(
        "doi",
        "title",
        "type",
        "language",
        "is_referenced_by_count",
        "created_timestamp",
        "year",
        "given_1",
        "family_1",
        "family_4",
        "affiliation_1",
        "abstract",
    )


def write_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the works in the flat layout to size-limited files and read them back."""
    flat = ingest.flatten_records(table(spark, data_dir, "works"))
    return ingest.write_works(Store.scratch(spark), flat).select(
        "doi",
        "title",
        "type",
        "year",
        "created_timestamp",
        "journal_issue_issue",
        "abstract",
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar columns of the flat works' 16 projected fields; missing ones are null."""
    projected = layouts.project_fields(table(spark, data_dir, "works_flat"))
    return projected.drop("published", "created", "journal_issue", "author", "link")


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the works' date and issue structs into top-level columns."""
    nested = table(spark, data_dir, "works").select(
        "doi", "published", "created", "journal_issue"
    )
    return reshape.standardize_headers(reshape.flatten_structs(nested))


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works' creation timestamps as strings, with standardized column names."""
    timestamps = reshape.flatten_structs(
        table(spark, data_dir, "works").select("doi", "created")
    )
    return reshape.standardize_headers(
        timestamps, lambda column: column.cast("string")
    ).drop("created_date_parts")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both works tables by column name, filling missing columns with nulls."""
    nested, flat = tables(spark, data_dir, "works", "works_flat")
    return reshape.union_batches(
        nested.select("doi", "title", "language"),
        flat.select("family_1", "title", "doi"),
    )


def works_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer dump into the works and return each row with its merge action."""
    works, shards = tables(spark, data_dir, "works", "dump_shards")
    merged = ingest.upsert_works(Store.scratch(spark), shards, initial=works)
    cols = ["title", "type", "year", "is_referenced_by_count", "abstract"]
    return layouts.conform(merged, "doi", *cols, keep=["action"]).select(
        "doi", "action", *cols
    )


def fill_missing_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works' abstracts after backfilling missing ones from the bibliography."""
    works, entries = tables(spark, data_dir, "works", "bibliography")
    filled = ingest.fill_missing_abstracts(Store.scratch(spark), entries, initial=works)
    return filled.select("doi", "abstract", "abstract_source")


def validate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing metadata that excludes articles from a corpus or leaves them incomplete."""
    return ingest.validate_works(Store.scratch(spark), table(spark, data_dir, "works"))


def repeated_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate DOIs, distinguishing exact duplicates from changed versions."""
    return quality.find_duplicate_dois(table(spark, data_dir, "works"))


def paper_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct DOIs that hash to the same paper id."""
    return quality.find_paper_id_collisions(table(spark, data_dir, "works"))
