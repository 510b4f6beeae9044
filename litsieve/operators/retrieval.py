"""Section and passage retrieval over parsed full texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.encoders import Encoder
from litsieve.functions.vectors import score_desc, score_sort_key
from litsieve.operators.corpus import lookup_ids
from litsieve.operators.search import TOP_HITS, encode_questions
from litsieve.operators.sections import methods_sections, extract_passages
from litsieve.primitives.joins import broadcast_if_small
from litsieve.primitives.ranking import top_k_per_group
from litsieve.primitives.scoring import Scorer
from litsieve.session import checkpoint

PASSAGES_PER_QUESTION = 5


def search_methods_sections(
    blocks: DataFrame,
    papers: DataFrame,
    questions: DataFrame,
    encoder: Encoder,
    k: int = TOP_HITS,
) -> DataFrame:
    """Return the top `k` corpus papers per question, ranked by best-matching methods section."""
    scorer = Scorer(
        encode_questions(questions, encoder), "question_id", encoder.dimension
    )
    sections = scorer.contenders(
        lookup_ids(methods_sections(blocks), papers), k, encoder
    )
    sort_key = F.struct(
        -score_sort_key("cos_sim"), F.col("pos").alias("section_pos"), "cos_sim"
    )
    per_paper = (
        sections.groupBy("question_id", "uuid")
        .agg(F.min(sort_key).alias("best"))
        .select("question_id", "uuid", "best.section_pos", "best.cos_sim")
    )
    return top_k_per_group(
        per_paper, ["question_id"], [score_desc(), "uuid"], k
    ).select("question_id", "rank", "uuid", "section_pos", "cos_sim")


def retrieve_passages(
    blocks: DataFrame,
    hits: DataFrame,
    questions: DataFrame,
    encoder: Encoder,
    k: int = PASSAGES_PER_QUESTION,
) -> DataFrame:
    """Return the top `k` passages per question from the full texts of its hits (question_id, uuid).

    Other documents are filtered out at the scan, and passages are encoded once for all questions.
    """
    hits = checkpoint(hits.select("question_id", "uuid").distinct())
    hits = broadcast_if_small(hits, hits.count())
    passages = extract_passages(checkpoint(blocks.join(hits, "uuid", "left_semi")))
    scorer = Scorer(
        encode_questions(questions, encoder), "question_id", encoder.dimension
    )
    scored = (
        scorer.all_scores(passages.withColumn("passage", F.col("text")), encoder)
        .join(hits, "uuid")
        .withColumn("cos_sim", scorer.score_of(F.col("question_id")))
        .dropna(subset="cos_sim")
    )
    return top_k_per_group(
        scored, ["question_id"], [score_desc(), "uuid", "pos"], k
    ).select(
        "question_id",
        "rank",
        "uuid",
        "pos",
        "heading",
        F.col("passage").alias("text"),
        "cos_sim",
    )
