"""Queries that rank papers against the review questions or against each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.encoders import HashingEncoder
from litsieve.jobs.search import build_index, search_index
from litsieve.operators import search, similarity
from litsieve.plans.tables import table, tables
from litsieve.primitives import ranking
from litsieve.sources.store import Store

SEARCH_TABLES = ("papers", "paper_vectors", "questions")


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every embedded paper against each question."""
    return search.semantic_search(*tables(spark, data_dir, *SEARCH_TABLES))


def select_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus papers in each question's top 30 hits."""
    return search.select_top_hits(*tables(spark, data_dir, *SEARCH_TABLES))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most cited registry records."""
    works = table(spark, data_dir, "works").select(
        "doi", "title", "is_referenced_by_count"
    )
    sort_order = [
        F.desc_nulls_last("is_referenced_by_count"),
        *ranking.ascending("doi", "title"),
    ]
    return ranking.top_k(works, sort_order, search.TOP_HITS)


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 papers per question, using the same encoder for questions and abstracts."""
    return search.search_by_text(
        *tables(spark, data_dir, "papers", "questions"), HashingEncoder()
    )


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's top 30 papers among those that match its keywords."""
    return search.filtered_search(*tables(spark, data_dir, *SEARCH_TABLES))


def approx_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a vector index, then query it for the top 30 papers per question."""
    papers, vectors, questions = tables(spark, data_dir, *SEARCH_TABLES)
    store = Store.scratch(spark)
    build_index(store, papers, vectors)
    return search_index(store, questions)


def snowball_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each question's top five hits by four hops through the five nearest neighbours."""
    return similarity.snowball_search(*tables(spark, data_dir, *SEARCH_TABLES))


def similar_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar papers for each corpus paper."""
    return similarity.find_similar_papers(
        *tables(spark, data_dir, "papers", "paper_vectors")
    )


def recommend_from_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five similar corpus papers per bibliography entry, excluding existing entries."""
    inputs = tables(
        spark, data_dir, "bibliography", "bib_vectors", "papers", "paper_vectors"
    )
    return similarity.recommend_from_bibliography(*inputs)
