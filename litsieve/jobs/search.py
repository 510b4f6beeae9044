"""Jobs for exact and index-based approximate search over a stored corpus."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.encoders import Encoder
from litsieve.functions.vectors import DIMENSION, score_desc, is_valid_vector
from litsieve.jobs.embedding import require_matching_encoder, vector_table_name
from litsieve.jobs.fulltext import hits_with_fulltext
from litsieve.matrices import to_list_array, to_unit_vectors
from litsieve.operators.embeddings import points
from litsieve.operators.fulltext import READING_LIST_HITS
from litsieve.operators.search import TOP_HITS, create_questions_df, semantic_search
from litsieve.primitives.cloud import Cloud
from litsieve.primitives.neighbours import (
    RECALL,
    TRIAL_SEED,
    InvertedFile,
    recall_sample_size,
)
from litsieve.primitives.ranking import sort_balanced, top_k_per_group
from litsieve.primitives.regions import ProbeLimits, Regions
from litsieve.primitives.sums import sum_by_key
from litsieve.sources.store import Store

INDEX_ROWS_PER_GROUP = 2048


def search(
    store: Store, table: str, questions: str | Sequence[str], encoder: Encoder
) -> DataFrame:
    """Rank all embedded papers in a stored corpus against plain-text questions."""
    questions_df = create_questions_df(store.spark, questions, encoder)
    return semantic_search(
        *_read_corpus_and_vectors(store, table, encoder),
        questions_df,
        encoder.dimension,
    )


def reading_list(
    store: Store,
    table: str,
    questions: str | Sequence[str],
    encoder: Encoder,
    files: str | DataFrame,
    k: int = READING_LIST_HITS,
) -> DataFrame:
    """Filter each question's top `k` hits to those with a PDF and save `<table>_reading_list`."""
    inputs = *_read_corpus_and_vectors(store, table, encoder), create_questions_df(
        store.spark, questions, encoder
    )
    fulltext_hits = hits_with_fulltext(*inputs, files, k, encoder.dimension)
    return store.replace(f"{table}_reading_list", fulltext_hits)


def build_index(
    store: Store,
    papers: DataFrame,
    vectors: DataFrame,
    index: str = "paper_index",
    dimension: int = DIMENSION,
) -> None:
    """Build and save a reusable inverted-file (IVF) index for a corpus.

    Vectors are sorted by region, so Parquet statistics let a search skip the row groups of regions
    it does not probe. The cell table is written last and references a specific version of the
    vector table, so an interrupted rebuild leaves the previous index usable.
    """
    cloud = Cloud(points(papers, vectors, dimension), dimension)
    regions = Regions.fit(cloud)
    ivf_index = InvertedFile.of(regions.assign(cloud.rows), regions)
    ivf_index = ivf_index.tuned(_generate_tuning_queries(cloud), TOP_HITS, RECALL)
    store.replace(
        f"{index}_vectors",
        sort_balanced(ivf_index.vectors, ["region", "cell", "uuid"]),
        options={"parquet.block.row.count.limit": INDEX_ROWS_PER_GROUP},
    )
    if ivf_index.divided:
        store.replace(f"{index}_centres", ivf_index.centres)
    cells = pa.table(
        {
            "cell": np.arange(len(regions.centres)),
            "centre": to_list_array(regions.centres),
        }
    )
    metadata = {
        "vectors_version": store.version(f"{index}_vectors"),
        "centres_version": store.version(f"{index}_centres"),
        "starts": regions.starts.tolist(),
        "sizes": ivf_index.sizes.tolist(),
        "divided": ivf_index.divided,
        "visits": ivf_index.reach.visits,
        "cell_visits": ivf_index.cell_visits,
    }
    store.replace(index, store.spark.createDataFrame(cells), properties=metadata)


def search_index(
    store: Store,
    questions: DataFrame,
    index: str = "paper_index",
    k: int = TOP_HITS,
    n_probes: int | None = None,
) -> DataFrame:
    """Return each question's top `k` papers from a stored index, with exact cosine similarities.

    Each question is compared only with the regions it probes, so its hits do not depend on the
    other questions. Raising `n_probes` above the tuned value improves recall but reads more data.
    """
    metadata = store.properties(index)

    def read_index_table(name: str) -> DataFrame:
        return store.versions(f"{index}_{name}").read([metadata[f"{name}_version"]])

    cells = store.read(index).toArrow().sort_by("cell")
    ivf_index = InvertedFile(
        read_index_table("vectors"),
        Regions(np.stack(cells["centre"].to_numpy()), np.array(metadata["starts"])),
        np.array(metadata["sizes"]),
        tuple(metadata["divided"]),
        read_index_table("centres") if metadata["divided"] else None,
        ProbeLimits(n_probes or metadata["visits"]),
        metadata["cell_visits"],
    )
    valid_questions = questions.filter(
        is_valid_vector("embeddings", ivf_index.regions.dimension)
    )
    queries = valid_questions.select(
        F.col("question_id").cast("string").alias("uuid"), "embeddings"
    )
    scored = ivf_index.compare(queries, k).select(
        F.col("uuid")
        .cast(questions.schema["question_id"].dataType)
        .alias("question_id"),
        F.col("neighbour").alias("uuid"),
        "cos_sim",
    )
    return top_k_per_group(scored, ["question_id"], [score_desc(), "uuid"], k).select(
        "question_id", "rank", "uuid", "cos_sim"
    )


def _generate_tuning_queries(cloud: Cloud) -> DataFrame:
    """Sum a few paper vectors per tuning query so that, like real ones, it lies between papers."""
    n_queries = max(1, min(cloud.size, recall_sample_size(cloud)))
    dimension = cloud.dimension
    query_ids = [
        F.pmod(F.xxhash64("uuid", F.lit(salt)), F.lit(n_queries)) for salt in range(3)
    ]
    assignments = cloud.sample(n_queries, TRIAL_SEED).withColumn(
        "blend", F.explode(F.array(query_ids))
    )

    def extract_keyed_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch["blend"].to_numpy().astype(str), to_unit_vectors(
            batch["embeddings"], dimension
        )

    return sum_by_key(assignments, extract_keyed_vectors).toDF("uuid", "embeddings")


def _read_corpus_and_vectors(
    store: Store, table: str, encoder: Encoder
) -> tuple[DataFrame, DataFrame]:
    require_matching_encoder(store, table, encoder)
    return store.read(table), store.read(vector_table_name(table))
