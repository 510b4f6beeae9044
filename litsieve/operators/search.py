"""Exact search of a corpus by cosine similarity.

Questions are a DataFrame with `question_id` and, depending on the search, `embeddings`, `question`
and `keywords`. Results are ranked by descending cosine similarity to nine decimal places, with ties
broken by uuid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litsieve.encoders import Encoder, make_encoder_udf
from litsieve.functions.vectors import DIMENSION, score_desc
from litsieve.operators.corpus import lookup_ids
from litsieve.operators.embeddings import key_by_uuid
from litsieve.operators.questions import KeywordMatcher
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.primitives.ranking import ascending, with_row_number, top_k_per_group
from litsieve.primitives.scoring import Scorer
from litsieve.session import checkpoint, ensure_parallelism

# Default number of hits per question, and the columns returned for each hit.
TOP_HITS = 30
HIT_COLUMNS = ("uuid", "title", "first_author", "year")


def create_questions_df(
    spark: SparkSession, questions: str | Sequence[str], encoder: Encoder
) -> DataFrame:
    """Create a DataFrame of encoded questions from one or more strings, with ids starting at 1."""
    texts = F.lit([questions] if isinstance(questions, str) else list(questions))
    questions_df = spark.tvf.posexplode(texts).selectExpr(
        "pos + 1L AS question_id", "col AS question"
    )
    return encode_questions(questions_df, encoder)


def encode_questions(questions: DataFrame, encoder: Encoder) -> DataFrame:
    """Add an `embeddings` column computed from the question text."""
    return questions.withColumn("embeddings", make_encoder_udf(encoder)("question"))


def semantic_search(
    papers: DataFrame,
    vectors: DataFrame,
    questions: DataFrame,
    dimension: int = DIMENSION,
    on: str = "uuid",
) -> DataFrame:
    """Rank every joined (paper, vector) pair for each question, with no top-k limit.

    Invalid vectors get a null similarity and rank last. Papers and vectors are joined by id,
    unless `on` names another shared column as the join key.
    """
    scorer = Scorer(questions, "question_id", dimension)
    keyed_vectors = vectors.withColumnRenamed("id", "uuid").select(on, "embeddings")
    # The sort reads its input twice, so checkpoint to avoid recomputing the scores.
    scores = checkpoint(scorer.all_scores(keyed_vectors))
    scored = skew_join(papers, scores, on, "inner").select(
        *HIT_COLUMNS, F.inline("scores")
    )
    order = [score_desc(), *ascending(*HIT_COLUMNS)]
    ranked = with_row_number(scored, ["question_id"], order, at_most_groups=scorer.size)
    return ranked.select("question_id", "rank", *HIT_COLUMNS, "cos_sim")


def top_hits(
    papers: DataFrame,
    vectors: DataFrame,
    questions: DataFrame,
    k: int = TOP_HITS,
    dimension: int = DIMENSION,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return (question_id, uuid, rank, cos_sim) for ids in the top `k` rows of `semantic_search`.

    Duplicate papers occupy ranks as they do there, but are counted to avoid join fan-out.
    If `among` is given, hits whose uuid is not in it are dropped after the top-k limit.
    """
    scorer = Scorer(questions, "question_id", dimension)
    uuid_counts = papers.groupBy("uuid").agg(F.count("*").alias("copies"))
    scored = skew_join(
        scorer.all_scores(key_by_uuid(vectors)), uuid_counts, "uuid", "inner"
    )
    order = [score_desc(), "uuid"]
    top_ranked = top_k_per_group(
        scored.select("uuid", "copies", F.inline("scores")), ["question_id"], order, k
    )
    cumulative_window = Window.partitionBy("question_id").orderBy("rank")
    hits = (
        top_ranked.withColumn(
            "rank", F.sum("copies").over(cumulative_window) - F.col("copies") + 1
        )
        .filter(F.col("rank") <= k)
        .groupBy("question_id", "uuid")
        .agg(
            F.min("rank").cast("int").alias("rank"),
            F.min_by("cos_sim", "rank").alias("cos_sim"),
        )
    )
    if among is not None:
        hits = lookup_ids(hits, among)
    return broadcast_if_small(hits, scorer.size * k)


def select_top_hits(
    papers: DataFrame,
    vectors: DataFrame,
    questions: DataFrame,
    k: int = TOP_HITS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the corpus rows for each question's top `k` hits."""
    hits = top_hits(papers, vectors, questions, k, dimension)
    return papers.join(hits, "uuid").select(
        "question_id", "rank", *HIT_COLUMNS, "cos_sim"
    )


def select_top_papers(scored: DataFrame, k: int = TOP_HITS) -> DataFrame:
    """Return the top `k` distinct uuids per question from (question_id, uuid, cos_sim) rows."""
    per_paper = (
        scored.filter(F.col("cos_sim").isNotNull())
        .groupBy("question_id", "uuid")
        .agg(F.max("cos_sim").alias("cos_sim"))
    )
    top_ranked = top_k_per_group(per_paper, ["question_id"], [score_desc(), "uuid"], k)
    return top_ranked.select("question_id", "rank", "uuid", "cos_sim")


def search_by_text(
    papers: DataFrame, questions: DataFrame, encoder: Encoder, k: int = TOP_HITS
) -> DataFrame:
    """Return the top `k` papers per question, encoding questions and abstracts on the fly.

    Each task encodes, scores and prunes its abstracts in one pass, so no vectors are shuffled. To
    use the same encoder on any text column in SQL, see `encoders.register_encoder`.
    """
    scorer = Scorer(
        encode_questions(questions, encoder), "question_id", encoder.dimension
    )
    abstracts = ensure_parallelism(
        papers.select("uuid", F.col("abstract").alias("text"))
    )
    return select_top_papers(scorer.contenders(abstracts, k, encoder), k)


def filtered_search(
    papers: DataFrame,
    vectors: DataFrame,
    questions: DataFrame,
    k: int = TOP_HITS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the top `k` papers per question among those that match all its keywords."""
    scorer = Scorer(questions, "question_id", dimension)
    matches = KeywordMatcher(questions).match(
        ensure_parallelism(papers.select("uuid", "abstract"))
    )
    questions_per_paper = matches.groupBy("uuid").agg(
        F.collect_set("question_id").alias("askers")
    )
    matched_scores = F.filter(
        "scores", lambda score: F.array_contains("askers", score.question_id)
    )
    scored = skew_join(
        scorer.all_scores(key_by_uuid(vectors)), questions_per_paper, "uuid", "inner"
    )
    return select_top_papers(scored.select("uuid", F.inline(matched_scores)), k)
