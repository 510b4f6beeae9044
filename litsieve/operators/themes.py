"""Unsupervised topic modelling of abstracts.

The model is probabilistic latent semantic analysis (PLSA), fitted by expectation maximisation (EM).
Each iteration scans all documents: tasks infer each document's topic mixture and accumulate
expected term-topic counts. Terms are weighted by inverse document frequency (IDF) so that
boilerplate phrases do not dominate the topics.

The model is a DataFrame with one row per term, so the vocabulary size is unbounded. Documents are
processed in blocks, and each block is joined only to the model rows for the terms it contains.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.text import distinct_terms
from litsieve.matrices import to_list_array, chunk_batches
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.primitives.ranking import top_k_per_group
from litsieve.session import checkpoint, ensure_parallelism

# Minimum document frequency of a vocabulary term. Terms in over half the documents are also dropped.
MIN_DOCUMENTS = 3
DOCUMENTS_PER_BLOCK = 20_000

IDF_EXPONENT = 1.5
SMOOTHING = 0.01
MIXTURE_STEPS = 8


def fit_abstract_topic_model(
    papers: DataFrame, n_topics: int = 12, n_terms: int = 10, steps: int = 8
) -> DataFrame:
    """Fit a topic model to the deduplicated abstracts and return each topic's top terms.

    The result has columns (topic, rank, term, weight). It is empty if the vocabulary has fewer
    than `n_terms` terms.
    """
    spark = papers.sparkSession
    abstracts = checkpoint(papers.select("abstract").dropna().distinct())
    n_documents = abstracts.count()
    parallelism = spark.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(n_documents / DOCUMENTS_PER_BLOCK))
    block_id = F.pmod(F.xxhash64("abstract"), F.lit(n_blocks))
    documents = checkpoint(
        ensure_parallelism(abstracts).select(block_id, distinct_terms("abstract"))
    )
    documents = documents.toDF("block", "terms")
    occurrences = documents.select("block", F.explode("terms")).toDF("block", "term")
    block_terms = checkpoint(occurrences.groupBy("block", "term").count())

    doc_freq = F.col("count")
    idf_weight = F.log(n_documents / doc_freq) ** IDF_EXPONENT
    initial_mass = F.array(
        [_exponential_noise(topic) * doc_freq * idf_weight for topic in range(n_topics)]
    )
    model = checkpoint(
        block_terms.groupBy("term")
        .agg(F.sum("count").alias("count"))
        .filter(doc_freq.between(MIN_DOCUMENTS, n_documents / 2))
        .select("term", idf_weight.alias("rarity"), initial_mass.alias("mass"))
    )
    vocab_size = model.count()
    if vocab_size < n_terms:
        return spark.createDataFrame(
            [], "topic int, rank int, term string, weight double"
        )

    for _ in range(steps):
        term_probs = broadcast_if_small(
            _normalize_topics(model, n_topics), vocab_size * n_topics
        )
        model = checkpoint(
            documents.groupBy("block")
            .cogroup(
                skew_join(block_terms, term_probs, "term", "inner").groupBy("block")
            )
            .applyInArrow(
                _compute_expected_counts,
                "term string, rarity double, mass array<double>",
            )
            .groupBy("term", "rarity")
            .agg(
                F.array([total + SMOOTHING for total in _topic_totals(n_topics)]).alias(
                    "mass"
                )
            )
        )
    weights = _normalize_topics(model, n_topics).select(
        "term", F.posexplode("mass").alias("topic", "weight")
    )
    top_terms = top_k_per_group(weights, ["topic"], [F.desc("weight"), "term"], n_terms)
    return top_terms.select("topic", "rank", "term", "weight")


def _exponential_noise(topic: int) -> Column:
    """Return a deterministic exponential variate derived from a hash of the topic and term."""
    return -F.log(
        (F.shiftrightunsigned(F.xxhash64(F.lit(topic), "term"), 12) + 1) / 2.0**52
    )


def _topic_totals(n_topics: int) -> list[Column]:
    return [F.sum(F.col("mass")[topic]) for topic in range(n_topics)]


def _normalize_topics(model: DataFrame, n_topics: int) -> DataFrame:
    """Normalize the model so that each topic's mass sums to 1."""
    totals = F.lit(list(model.agg(*_topic_totals(n_topics)).first()))
    return model.withColumn(
        "mass", F.zip_with("mass", totals, lambda mass, total: mass / total)
    )


def _compute_expected_counts(documents: pa.Table, model: pa.Table) -> pa.Table:
    """Compute the IDF-weighted expected term-topic counts for one block (the E-step)."""
    if model.num_rows == 0:
        return model.select(["term", "rarity", "mass"])
    term_probs = (
        pc.list_flatten(model["mass"]).to_numpy().reshape(model.num_rows, -1).T.copy()
    )
    terms = documents["terms"].combine_chunks()
    indexed_terms = pa.ListArray.from_arrays(
        terms.offsets, pc.index_in(terms.values, model["term"])
    )
    idf_weights = model["rarity"].to_numpy()
    expected_counts = np.zeros_like(term_probs)
    for batch in chunk_batches([pa.record_batch({"terms": indexed_terms})]):
        nullable_ids = batch["terms"].flatten()
        term_ids = nullable_ids.drop_null().to_numpy()
        doc_ids = (
            pc.list_parent_indices(batch["terms"])
            .filter(nullable_ids.is_valid())
            .to_numpy()
        )
        _, doc_offsets, doc_lengths = np.unique(
            doc_ids, return_index=True, return_counts=True
        )
        token_probs = term_probs.take(term_ids, axis=1)
        token_weights = idf_weights[term_ids]
        soft_counts = token_probs * (token_weights / token_probs.sum(axis=0))
        for _ in range(MIXTURE_STEPS):
            soft_counts = np.repeat(
                np.add.reduceat(soft_counts, doc_offsets, axis=1) + SMOOTHING,
                doc_lengths,
                axis=1,
            )
            soft_counts *= token_probs
            soft_counts *= token_weights / soft_counts.sum(axis=0)
        for topic_counts, contributions in zip(expected_counts, soft_counts):
            topic_counts += np.bincount(term_ids, contributions, model.num_rows)
    return model.select(["term", "rarity"]).append_column(
        "mass", to_list_array(expected_counts.T)
    )
