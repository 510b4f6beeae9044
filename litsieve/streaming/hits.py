"""Maintain the top-k papers for each question as vectors arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from litsieve.functions.vectors import DIMENSION
from litsieve.operators.corpus import lookup_ids
from litsieve.operators.embeddings import key_by_uuid
from litsieve.operators.search import TOP_HITS, select_top_papers
from litsieve.primitives.scoring import Scorer
from litsieve.schemas import EMBEDDING
from litsieve.sources.store import Store
from litsieve.streaming.common import (
    FILES_PER_BATCH,
    cached,
    read_parquet_stream,
    start,
    find_matching_keys,
)


def stream_top_hits(
    store: Store,
    vector_folder: str,
    papers_df: DataFrame,
    questions_df: DataFrame,
    table: str = "top_hits",
    k: int = TOP_HITS,
    dimension: int = DIMENSION,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table (question_id, rank, uuid, cos_sim) of the top `k` papers per question.

    A paper's score can only increase, so the stored rankings are the only state needed and
    replaying a micro-batch is idempotent.
    """
    scorer = Scorer(questions_df, "question_id", dimension)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(scorer.all_scores(key_by_uuid(batch_df))) as scores_df:
            matched_df = lookup_ids(
                scores_df, find_matching_keys(scores_df, papers_df, "uuid")
            )
            candidates_df = matched_df.select("uuid", F.inline("scores"))
            if store.exists(table):
                candidates_df = candidates_df.unionByName(
                    store.read(table).drop("rank")
                )
            store.replace(table, select_top_papers(candidates_df, k))

    vectors_df = read_parquet_stream(
        store.spark, vector_folder, EMBEDDING, files_per_batch
    )
    return start(vectors_df, store, table, write_batch, interval)
