"""Search queries and descriptive statistics for works."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.operators import descriptives
from litsieve.plans.tables import table, tables

# Title and year filters for the predefined reports.
TITLE_PATTERN = "climate adaptation|adaptation to climate change"
REPORT_YEAR = 2020


def works_by_first_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that have an abstract and list Ilvara Tessomund as first author."""
    works = table(spark, data_dir, "works")
    return descriptives.works_by_first_author(works, "Ilvara", "Tessomund")


def title_matches_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles on climate adaptation by title, oldest first."""
    return descriptives.title_matches_by_year(
        table(spark, data_dir, "works"), TITLE_PATTERN
    )


def title_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bibliographic details of the articles on climate adaptation, ordered by URL."""
    return descriptives.title_match_details(
        table(spark, data_dir, "works"), TITLE_PATTERN
    )


def title_match_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw abstracts of the articles on climate adaptation, oldest first."""
    return descriptives.title_match_abstracts(
        table(spark, data_dir, "works"), TITLE_PATTERN
    )


def title_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and share of articles on climate adaptation in each year."""
    return descriptives.title_match_counts(
        table(spark, data_dir, "works"), TITLE_PATTERN
    )


def works_in_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report year's articles from venues whose name contains 'development'."""
    return descriptives.works_in_venue(
        table(spark, data_dir, "works"), "development", REPORT_YEAR
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works from 2023 onward that contain the phrase 'generative ai'."""
    works = table(spark, data_dir, "works")
    return descriptives.phrase_search(works, "generative ai", from_year=2023)


def affiliation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report year's works by the first author's first affiliation, highest count first."""
    return descriptives.affiliation_counts(table(spark, data_dir, "works"), REPORT_YEAR)


def affiliation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten first-author institutions per year, with a year-over-year comparison."""
    return descriptives.affiliation_trends(table(spark, data_dir, "works"))


def most_cited_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most cited corpus papers per year."""
    return descriptives.most_cited_by_year(*tables(spark, data_dir, "papers", "works"))


def citation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of citation counts per year."""
    return descriptives.citation_percentiles(table(spark, data_dir, "works"))
