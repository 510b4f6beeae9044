"""Queries that group the literature by topic and project it onto a 2D map."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.jobs import learning
from litsieve.operators import maps, similarity, themes, topics
from litsieve.operators.search import top_hits
from litsieve.plans.search import SEARCH_TABLES
from litsieve.plans.tables import table, tables
from litsieve.sources.store import Store

CORPUS_AND_BIBLIOGRAPHY_TABLES = (
    "papers",
    "paper_vectors",
    "bibliography",
    "bib_vectors",
)


def label_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bibliography entry with a topic using title-matching rules."""
    return topics.label_topics(
        table(spark, data_dir, "bibliography").select("uuid", "title")
    )


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly distribution of corpus papers across the rule-based topics."""
    return topics.compute_topic_trends(table(spark, data_dir, "papers"))


def nearest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each corpus paper to its nearest bibliography topic."""
    return topics.assign_nearest_topic(
        *tables(spark, data_dir, *CORPUS_AND_BIBLIOGRAPHY_TABLES)
    )


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus into twelve clusters by embedding similarity."""
    return similarity.cluster_papers(
        *tables(spark, data_dir, "papers", "paper_vectors")
    )


def abstract_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a twelve-topic model to the corpus abstracts and return each topic's top ten terms."""
    return themes.fit_abstract_topic_model(table(spark, data_dir, "papers"))


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each embedded paper's topic with a classifier trained on reviewer labels."""
    inputs = tables(spark, data_dir, "papers", "paper_vectors", "paper_labels")
    return learning.classify_topics(Store.scratch(spark), *inputs)


def causal_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score papers for causal or experimental evidence with a model trained on reviewer labels."""
    inputs = tables(spark, data_dir, "papers", "paper_labels")
    return learning.run_causal_screening(Store.scratch(spark), *inputs)


def project_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the combined corpus and bibliography onto the first two principal components."""
    return maps.project_2d(
        maps.build_combined_point_cloud(
            *tables(spark, data_dir, *CORPUS_AND_BIBLIOGRAPHY_TABLES)
        )
    )


def literature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map of the corpus and bibliography, marking topics and the questions' top hits."""
    cloud = maps.build_combined_point_cloud(
        *tables(spark, data_dir, *CORPUS_AND_BIBLIOGRAPHY_TABLES)
    )
    hits = top_hits(*tables(spark, data_dir, *SEARCH_TABLES))
    return maps.build_literature_map(
        cloud, table(spark, data_dir, "bibliography"), hits
    )
