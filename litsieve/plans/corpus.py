"""Queries that build a corpus, look up its papers and evaluate the selection criteria."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.jobs import corpus as jobs
from litsieve.operators import bibliography, corpus, screening
from litsieve.operators.corpus import DEFAULT_KEYWORDS
from litsieve.plans.tables import table, table_path, tables
from litsieve.sources.store import Store


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned articles on adaptation, mortality and temperature."""
    works_path = table_path(data_dir, "works")
    return jobs.build_corpus(spark, works_path, DEFAULT_KEYWORDS, Store.scratch(spark))


def corpus_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new selection into the stored corpus and return each paper with its merge action."""
    works, papers = tables(spark, data_dir, "works", "papers")
    return jobs.refresh_corpus(Store.scratch(spark), works, initial=papers)


def corpora_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a corpus for each review question, selected by that question's keywords."""
    inputs = tables(spark, data_dir, "works", "questions")
    return jobs.build_corpora(Store.scratch(spark), *inputs).select(
        "question_id", "uuid", "doi", "title", "first_author", "year"
    )


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the corpus as a named table and read it back."""
    return Store.scratch(spark).replace("papers", table(spark, data_dir, "papers"))


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works of any type whose raw abstract contains all the keywords."""
    matches = corpus.filter_keywords(table(spark, data_dir, "works"), DEFAULT_KEYWORDS)
    return matches.select("doi", "title", "type", "abstract")


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works that are eligible for a corpus, before keyword filtering."""
    works = table(spark, data_dir, "works")
    return corpus.filter_eligible(works, "doi", "title", "family_1", "year")


def filter_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus papers whose title contains 'Valuing' or 'Fluct'."""
    return corpus.filter_title(table(spark, data_dir, "papers"), "Valuing|Fluct")


def lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus papers that readers have labelled."""
    return corpus.lookup_ids(*tables(spark, data_dir, "papers", "paper_labels"))


def sort_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the corpus by first author."""
    return corpus.sort_papers(table(spark, data_dir, "papers").drop("abstract"))


def corpus_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records retained and dropped at each selection stage."""
    return screening.corpus_funnel(table(spark, data_dir, "works"))


def keyword_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus size for each subset of the keywords."""
    return screening.count_keyword_combinations(table(spark, data_dir, "works"))


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 terms that best distinguish selected abstracts from the rest."""
    return screening.suggest_keywords(table(spark, data_dir, "works"))


def abstract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abstract and PDF link coverage by publisher and year."""
    return screening.compute_abstract_coverage(table(spark, data_dir, "works"))


def venue_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected paper count and selection rate of each contributing venue."""
    return screening.compute_venue_yield(table(spark, data_dir, "works"))


def bibliography_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bibliography entry to its registry record."""
    return bibliography.match_bibliography(
        *tables(spark, data_dir, "bibliography", "works")
    )


def bibliography_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bibliography papers the selection misses, and at which stage."""
    return bibliography.bibliography_recall(
        *tables(spark, data_dir, "bibliography", "works")
    )
