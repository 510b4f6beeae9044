"""Jobs that train models on readers' judgements and save predictions and holdout metrics."""

from pyspark.sql import DataFrame

from litsieve.functions.vectors import DIMENSION
from litsieve.operators import learning
from litsieve.sources.store import Store, log


def classify_topics(
    store: Store,
    papers: DataFrame,
    vectors: DataFrame,
    judgements: DataFrame,
    table: str = "paper_topics",
    dimension: int = DIMENSION,
) -> DataFrame:
    """Save a predicted topic for each embedded paper, and the accuracy in `<table>_quality`."""
    topics = store.replace(
        table, learning.classify_topics(papers, vectors, judgements, dimension)
    )
    _save_quality_metrics(
        store, table, learning.compute_topic_accuracy(topics, judgements)
    )
    return topics


def run_causal_screening(
    store: Store, papers: DataFrame, judgements: DataFrame, table: str = "causal_scores"
) -> DataFrame:
    """Save a causal-evidence score for each paper, and the ROC AUC in `<table>_quality`."""
    scores = store.replace(
        table, learning.screen_for_causal_evidence(papers, judgements)
    )
    _save_quality_metrics(
        store, table, learning.compute_screening_auc(scores, judgements)
    )
    return scores


def _save_quality_metrics(store: Store, table: str, metrics: DataFrame) -> None:
    saved_metrics = store.replace(f"{table}_quality", metrics)
    log.info("%s on the held-out labels: %s", table, saved_metrics.first().asDict())
