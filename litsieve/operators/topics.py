"""Rule-based topic labelling of titles and nearest-centroid classification of other papers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsieve.functions.text import DEFAULT_TOPIC, TOPIC_RULES, TopicRules, topic_of
from litsieve.functions.vectors import DIMENSION, score_sort_key
from litsieve.matrices import to_unit_vectors
from litsieve.operators.embeddings import points
from litsieve.primitives.scoring import Scorer
from litsieve.primitives.sums import sum_by_key


def label_topics(entries: DataFrame, rules: TopicRules = TOPIC_RULES) -> DataFrame:
    """Add a `topic` column from the first rule that matches the title, defaulting to 'other'."""
    return entries.withColumn("topic", topic_of("title", rules))


def compute_topic_trends(
    papers: DataFrame, rules: TopicRules = TOPIC_RULES
) -> DataFrame:
    """Count distinct papers by year and topic, with each topic's share of the yearly total."""
    counts = (
        label_topics(papers, rules)
        .groupBy("year", "topic")
        .agg(F.count_distinct("uuid").alias("n_papers"))
    )
    year_total = F.sum("n_papers").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("n_papers") / year_total)


def assign_nearest_topic(
    papers: DataFrame,
    paper_vectors: DataFrame,
    bibliography: DataFrame,
    bib_vectors: DataFrame,
    rules: TopicRules = TOPIC_RULES,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Assign each embedded paper to the nearest topic centroid of the rule-labelled bibliography."""
    labels = label_topics(bibliography, rules).filter(F.col("topic") != DEFAULT_TOPIC)
    labels = labels.select("uuid", "topic").distinct()
    labelled_vectors = points(labels, bib_vectors, dimension).join(labels, "uuid")
    centroids = compute_topic_centroids(labelled_vectors, dimension)
    return assign_nearest_centroid(
        points(papers, paper_vectors, dimension), centroids, dimension
    )


def compute_topic_centroids(
    labelled_vectors: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Return (topic, embeddings) with the sum of each topic's unit vectors.

    The sum serves as the centroid because it has the same direction as the mean.
    """

    def to_keyed_unit_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        topics = batch["topic"].to_numpy(zero_copy_only=False)
        return topics, to_unit_vectors(batch["embeddings"], dimension)

    sums = sum_by_key(
        labelled_vectors.select("topic", "embeddings"), to_keyed_unit_vectors
    )
    return sums.toDF("topic", "embeddings")


def assign_nearest_centroid(
    vectors: DataFrame, centroids: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Return (uuid, topic, cos_sim) for each vector's nearest centroid, breaking ties by topic name."""
    scored = Scorer(centroids, "topic", dimension).all_scores(
        vectors.select("uuid", "embeddings")
    )

    def with_sort_key(score: Column) -> Column:
        return F.struct(
            (-score_sort_key(score["cos_sim"])).alias("order"), score.alias("score")
        )

    candidates = F.transform(
        F.filter("scores", lambda score: score["cos_sim"].isNotNull()), with_sort_key
    )
    nearest = scored.groupBy("uuid").agg(
        F.min(F.array_min(candidates)).alias("closest")
    )
    return nearest.dropna().select("uuid", "closest.score.*")
