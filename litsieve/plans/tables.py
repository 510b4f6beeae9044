"""Readers for a review's tables, stored in one directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from litsieve import schemas

SCHEMAS = {
    "works": schemas.WORK,
    "dump_shards": schemas.TEXT_FILE,
    "papers": schemas.PAPER,
    "paper_vectors": schemas.EMBEDDING,
    "bibliography": schemas.BIBLIOGRAPHY_ENTRY,
    "bib_vectors": schemas.EMBEDDING,
    "bib_files": schemas.struct(path=schemas.TEXT, content=schemas.TEXT),
    "questions": schemas.QUESTION,
    "pdf_files": schemas.LISTED_FILE,
    "doc_blocks": schemas.BLOCK,
    "paper_labels": schemas.LABEL,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [table(spark, data_dir, name) for name in names]
