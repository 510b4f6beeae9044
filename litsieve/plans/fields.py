"""Queries that expose a derived field of each work for inspection before downstream use."""

from pyspark.sql import Column, DataFrame, SparkSession

from litsieve.functions import records, text
from litsieve.plans.tables import table


def publication_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's publication year."""
    return _select_work_columns(
        spark, data_dir, year=records.publication_year("published.date_parts")
    )


def first_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first author's family name and the first link URL for each work."""
    return _select_work_columns(
        spark,
        data_dir,
        first_family=records.first_element("author.family"),
        first_url=records.first_element("link.url"),
    )


def affiliation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affiliation names of each work's first author."""
    affiliations = records.first_element("author")["affiliation"]
    return _select_work_columns(
        spark, data_dir, affiliations=records.affiliation_names(affiliations)
    )


def paper_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paper id each work would be assigned in a corpus."""
    return _select_work_columns(spark, data_dir, uuid=records.paper_id("doi"))


def author_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's first author in family-name-first and given-name-first formats."""
    first_author = records.first_element("author")
    return _select_work_columns(
        spark,
        data_dir,
        first_author=records.author_name(first_author["given"], first_author["family"]),
        name=records.author_name(
            first_author["given"], first_author["family"], family_first=False
        ),
    )


def clean_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's abstract as plain text."""
    return _select_work_columns(
        spark, data_dir, abstract=text.clean_abstract("abstract")
    )


def _select_work_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return table(spark, data_dir, "works").withColumns(columns).select("doi", *columns)
