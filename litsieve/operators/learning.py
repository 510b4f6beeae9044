"""Train and evaluate models on reviewer judgements (label_id, uuid, decided_at, topic, causal).

A quarter of the papers, selected by id, form the holdout set: their labels are used for evaluation
and never for training.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.text import distinct_terms, has_keyword
from litsieve.functions.vectors import DIMENSION
from litsieve.operators.embeddings import min_abstract_per_paper, points
from litsieve.operators.topics import assign_nearest_centroid, compute_topic_centroids
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.session import checkpoint

HELD_OUT_SUFFIXES = ("0", "1", "2", "3")

# The keyword pattern reviewers screen by. It is always a feature, even with very few judgements.
CAUSAL_PATTERN = "causal|experiment"
_CAUSAL_MARKER_TERM = "<wording>"

# A term becomes a feature if its chi-squared statistic is significant at 0.1%. Selected terms stay
# in a DataFrame and are feature-hashed, so there is no limit on vocabulary size.
MIN_CHI_SQUARED = 10.83


def is_holdout() -> Column:
    """Return a predicate that is true when `uuid` belongs to the holdout set."""
    return F.right("uuid", F.lit(1)).isin(*HELD_OUT_SUFFIXES)


def get_latest_labels(judgements: DataFrame, label_col: str) -> DataFrame:
    """Return (uuid, label) with each paper's latest non-null value of `label_col`."""
    return (
        judgements.filter(F.col(label_col).isNotNull())
        .groupBy("uuid")
        .agg(F.max_by(label_col, F.struct("decided_at", "label_id")).alias("label"))
    )


def classify_topics(
    papers: DataFrame,
    vectors: DataFrame,
    judgements: DataFrame,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return (uuid, held_out, topic) for each embedded paper; topic is null without training data.

    Uses a nearest-centroid classifier, which trains in one pass and is robust to label noise.
    """
    embeddings = checkpoint(points(papers, vectors, dimension))
    training = (
        get_latest_labels(judgements, "topic")
        .filter(~is_holdout())
        .toDF("uuid", "topic")
    )
    centroids = compute_topic_centroids(embeddings.join(training, "uuid"), dimension)
    return embeddings.join(
        assign_nearest_centroid(embeddings, centroids, dimension), "uuid", "left"
    ).select("uuid", is_holdout().alias("held_out"), "topic")


def compute_topic_accuracy(predictions: DataFrame, judgements: DataFrame) -> DataFrame:
    """Return one row with the number of labelled holdout papers and the holdout accuracy."""
    holdout = predictions.join(
        get_latest_labels(judgements, "topic").filter(is_holdout()), "uuid"
    )
    is_correct = F.col("topic").eqNullSafe(F.col("label")).cast("int")
    return holdout.agg(
        F.count("*").alias("n_held_out"), F.avg(is_correct).alias("accuracy")
    )


def screen_for_causal_evidence(papers: DataFrame, judgements: DataFrame) -> DataFrame:
    """Return (uuid, held_out, score) with each paper's probability of reporting causal evidence.

    Fits a logistic regression on terms chosen by chi-squared feature selection. The score is null
    unless the training set contains both classes.
    """
    causal_marker = F.when(
        has_keyword("abstract", CAUSAL_PATTERN), F.lit([_CAUSAL_MARKER_TERM])
    )
    terms = F.concat(distinct_terms("abstract"), F.coalesce(causal_marker, F.array()))
    documents = checkpoint(
        min_abstract_per_paper(papers)
        .join(
            get_latest_labels(judgements, "causal").filter(~is_holdout()),
            "uuid",
            "left",
        )
        .select("uuid", terms.alias("terms"), F.col("label").cast("double"))
    )
    training = documents.dropna(subset="label")
    n_train, n_causal = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    held_out = is_holdout().alias("held_out")
    if n_causal in (0, n_train):
        return documents.select(
            "uuid", held_out, F.lit(None).cast("double").alias("score")
        )

    selected_terms = checkpoint(
        _select_discriminative_terms(training, n_train, n_causal)
    )
    occurrences = documents.select(
        "uuid", "label", F.explode_outer("terms").alias("term")
    )
    features = checkpoint(
        skew_join(
            occurrences,
            broadcast_if_small(selected_terms, selected_terms.count()),
            "term",
        )
        .groupBy("uuid", "label")
        .agg(F.collect_list(F.when(F.col("telling"), F.col("term"))).alias("terms"))
        .transform(HashingTF(inputCol="terms", outputCol="features").transform)
    )
    model = LogisticRegression(maxIter=15, regParam=0.02).fit(
        features.dropna(subset="label")
    )
    # Round off floating-point noise caused by the order in which task gradients are summed.
    score = F.round(vector_to_array("probability")[1], 6).alias("score")
    return model.transform(features).select("uuid", held_out, score)


def compute_screening_auc(scores: DataFrame, judgements: DataFrame) -> DataFrame:
    """Return one row with the holdout paper count for each class and the holdout ROC AUC."""
    labels = get_latest_labels(judgements, "causal").filter(is_holdout())
    holdout = checkpoint(
        scores.dropna()
        .join(labels, "uuid")
        .select("score", F.col("label").cast("double"))
    )
    class_counts = holdout.agg(
        F.count_if(F.col("label") == 1).alias("n_causal"),
        F.count_if(F.col("label") == 0).alias("n_other"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(holdout) if all(class_counts.first()) else None
    return class_counts.withColumn("auc", F.lit(auc).cast("double"))


def _select_discriminative_terms(
    training: DataFrame, n_train: int, n_causal: int
) -> DataFrame:
    positive_rate = n_causal / n_train
    doc_freq = F.count("*")
    variance = doc_freq * (1 - doc_freq / n_train) * positive_rate * (1 - positive_rate)
    chi_squared = F.try_divide(
        (F.sum("label") - doc_freq * positive_rate) ** 2, variance
    )
    is_selected = (chi_squared >= MIN_CHI_SQUARED) | (
        F.col("term") == _CAUSAL_MARKER_TERM
    )
    return (
        training.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(is_selected.alias("telling"))
        .filter("telling")
    )
