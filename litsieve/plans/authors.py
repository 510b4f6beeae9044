"""Queries about authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.operators import authors
from litsieve.operators.layouts import AUTHOR_SLOT_TYPES
from litsieve.plans.tables import table


def cap_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the family names of the first four authors of each work that has an author list."""
    capped = authors.cap_authors(table(spark, data_dir, "works"))
    return capped.select("doi", F.col("author.family").alias("families"))


def widen_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first four authors of each work into name and affiliation columns."""
    return authors.widen_authors(table(spark, data_dir, "works")).select(
        "doi", *AUTHOR_SLOT_TYPES
    )


def explode_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per work and author, with author position and affiliation names."""
    return authors.explode_authors(table(spark, data_dir, "works"))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's work and first-author counts, active years, citations and h-index."""
    return authors.author_profiles(table(spark, data_dir, "works"))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each author to a research community based on co-authorship."""
    return authors.coauthor_groups(table(spark, data_dir, "works"))


def approx_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of authors and institutions per venue."""
    return authors.approx_author_counts(table(spark, data_dir, "works"))
