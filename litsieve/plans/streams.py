"""Queries that read a table as a stream and return the stored output once it terminates."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.plans.tables import table, table_path, tables
from litsieve.sources.store import Store
from litsieve.streaming import fulltext, hits


def stream_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all paper embeddings and return the final top 30 papers per question."""
    store = Store.scratch(spark)
    vectors_path = table_path(data_dir, "paper_vectors")
    papers, questions = tables(spark, data_dir, "papers", "questions")
    hits.stream_top_hits(
        store, vectors_path, papers, questions, "hits"
    ).awaitTermination()
    return store.read("hits")


def stream_fulltext_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire PDF listing and return the final daily full-text counts."""
    store = Store.scratch(spark)
    listing_path = table_path(data_dir, "pdf_files")
    papers = table(spark, data_dir, "papers")
    fulltext.stream_fulltext_progress(
        store, listing_path, papers, "progress"
    ).awaitTermination()
    return store.read("progress")
