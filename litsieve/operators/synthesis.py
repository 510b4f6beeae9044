"""Question answering and evidence summaries based on full texts.

Both are extractive: every statement is a quotation or a count, so a reader can verify it.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.encoders import Encoder, make_encoder_udf
from litsieve.functions import ColumnOrName, findings
from litsieve.functions.findings import DIRECTIONS
from litsieve.functions.text import ascii_lower, distinct_terms
from litsieve.functions.vectors import score_desc, cosine_similarity
from litsieve.operators.learning import get_latest_labels
from litsieve.operators.sections import TABLE_TAG, explode_section_blocks
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.primitives.ranking import top_k_per_group
from litsieve.session import checkpoint, checkpoint_in_small_batches

NO_ANSWER = "The collected full texts hold no passage on this question."
NO_FINDINGS = "The collected full texts state no finding on a subject of this topic."

FINDINGS_HEADING = "(?i)result|finding|discussion|conclusion"
UNLABELLED = "unlabelled"

# Papers agree on a subject if at least this fraction report one direction and none the opposite.
AGREEMENT_THRESHOLD = 2 / 3
MAX_SUMMARY_SUBJECTS = 5


def answer_questions(
    passages: DataFrame, papers: DataFrame, questions: DataFrame, encoder: Encoder
) -> DataFrame:
    """Build (question_id, question, answer, cited) from the output of `retrieve_passages`.

    An answer quotes the sentence most similar to the question from each passage, in passage rank
    order and with citations. Sentences that share only stop words with the question are excluded,
    and a fragment is used only if no complete sentence matches. `cited` lists the quoted papers.
    """
    question_texts = questions.select("question_id", "question")
    encode = make_encoder_udf(encoder)
    content_words = F.array_except(distinct_terms("question"), _stop_words())
    sentences = checkpoint_in_small_batches(
        passages.join(question_texts, "question_id")
        .withColumn("sentence", F.explode(findings.split_sentences("text")))
        .filter(F.arrays_overlap(content_words, distinct_terms("sentence")))
        .select(
            "question_id",
            F.col("rank").alias("place"),
            "uuid",
            "sentence",
            cosine_similarity(encode("sentence"), encode("question")).alias("cos_sim"),
        )
    )
    is_fragment = ~F.col("sentence").rlike(f"{findings.SENTENCE_END}$")
    sort_order = [is_fragment, score_desc(), "sentence"]
    quotes = top_k_per_group(sentences, ["question_id", "place"], sort_order, 1)
    family_name = F.substring_index("first_author", ",", 1)
    citation = F.concat_ws(
        " ", family_name, F.col("year").cast("string"), F.format_string("[%s]", "uuid")
    )
    source_ids = broadcast_if_small(sentences.select("uuid"), sentences.count())
    source_papers = papers.join(source_ids, "uuid", "left_semi")
    citations = source_papers.groupBy("uuid").agg(F.min(citation).alias("citation"))
    statement = F.format_string("%s (%s)", "sentence", "citation").alias("statement")
    answers = (
        quotes.join(citations, "uuid")
        .groupBy("question_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", statement, "uuid"))).alias(
                "parts"
            )
        )
    )
    return question_texts.join(answers, "question_id", "left").select(
        "question_id",
        "question",
        F.coalesce(F.array_join("parts.statement", " "), F.lit(NO_ANSWER)).alias(
            "answer"
        ),
        F.coalesce(F.array_distinct("parts.uuid"), F.array()).alias("cited"),
    )


def build_evidence_table(
    papers: DataFrame, blocks: DataFrame, judgements: DataFrame
) -> DataFrame:
    """Count papers by topic, subject and reported effect (increase, decrease, none or mixed).

    A finding is a clause that states an effect direction in a results, discussion or conclusion
    section. Its subjects are the bigrams it shares with any title in the same topic. Each paper has
    one vote per subject, and papers without a reader-assigned topic are grouped as 'unlabelled'.
    `verdict` is 'agree', 'differ' or, if there is only one paper, 'single'.
    """
    return _aggregate_votes(
        _compute_votes(_titles_by_topic(papers, judgements), blocks)
    )


def summarize_evidence(
    papers: DataFrame,
    blocks: DataFrame,
    judgements: DataFrame,
    max_subjects: int = MAX_SUMMARY_SUBJECTS,
) -> DataFrame:
    """Return one row per corpus topic, summarizing the subjects with the most papers.

    To make sparse evidence visible, each row counts the topic's papers, those with parsed full
    text, and those with a vote in `build_evidence_table`.
    """
    titles = _titles_by_topic(papers, judgements)
    votes = checkpoint(_compute_votes(titles, blocks))
    evidence = checkpoint(_aggregate_votes(votes))
    is_agreed = F.col("verdict") == "agree"
    is_disputed = F.col("verdict") == "differ"
    count_labels = [
        F.when(F.col(f"n_{name}") > 0, F.format_string(f"{name} %d", f"n_{name}"))
        for name in DIRECTIONS
    ]
    note = F.format_string(
        "%s (%s)", "subject", F.concat_ws(", ", *count_labels)
    ).alias("note")

    def concat_notes(condition: Column) -> Column:
        sorted_notes = F.sort_array(
            F.collect_list(F.when(condition, F.struct("rank", note)))
        )["note"]
        return F.coalesce(
            F.nullif(F.array_join(sorted_notes, "; "), F.lit("")), F.lit("no subject")
        )

    def flag_ids(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select("uuid").distinct().withColumn(flag_col, F.lit(True))

    coverage = (
        titles.select("uuid", "topic")
        .distinct()
        .join(flag_ids(blocks, "read"), "uuid", "left")
        .join(flag_ids(votes, "voted"), "uuid", "left")
        .groupBy("topic")
        .agg(F.count("*"), F.count("read"), F.count("voted"))
        .toDF("topic", "n_papers", "n_read", "n_with_findings")
    )
    subject_counts = evidence.groupBy("topic").agg(
        F.count("*").alias("n_subjects"),
        F.count_if(is_agreed).alias("n_agreed"),
        F.count_if(is_disputed).alias("n_disputed"),
    )
    top_subjects = top_k_per_group(
        evidence, ["topic", "verdict"], [F.desc("n_papers"), "subject"], max_subjects
    )
    summary = F.format_string(
        "Papers agree on %s. They differ on %s.",
        concat_notes(is_agreed),
        concat_notes(is_disputed),
    )
    summaries = subject_counts.join(
        top_subjects.groupBy("topic").agg(summary.alias("summary")), "topic"
    )
    return (
        coverage.join(summaries, "topic", "left")
        .fillna(0)
        .fillna({"summary": NO_FINDINGS})
    )


def _titles_by_topic(papers: DataFrame, judgements: DataFrame) -> DataFrame:
    topics = get_latest_labels(judgements, "topic").toDF("uuid", "topic")
    titles = skew_join(papers.select("uuid", "title").distinct(), topics, "uuid")
    return checkpoint(titles.fillna({"topic": UNLABELLED}))


def _compute_votes(titles: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return (topic, subject, uuid, direction), using 'mixed' if a paper's directions conflict."""
    subjects = titles.select(
        "topic", _explode_bigrams("title").alias("subject")
    ).distinct()
    has_stop_word = F.arrays_overlap(F.split("subject", " "), _stop_words())
    subjects = subjects.filter(
        ~has_stop_word & findings.direction(F.col("subject")).isNull()
    )

    mentions = skew_join(
        _extract_findings(blocks),
        titles.select("uuid", "topic").distinct(),
        "uuid",
        "inner",
    )
    mentions = mentions.withColumn("subject", _explode_bigrams("clause"))
    has_single_direction = F.min("direction") == F.max("direction")
    return (
        skew_join(mentions, subjects, ["topic", "subject"], "left_semi")
        .groupBy("topic", "subject", "uuid")
        .agg(
            F.when(has_single_direction, F.min("direction"))
            .otherwise("mixed")
            .alias("direction")
        )
    )


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    vote_counts = votes.groupBy("topic", "subject").agg(
        F.count("*").alias("n_papers"),
        *[
            F.count_if(F.col("direction") == name).alias(f"n_{name}")
            for name in DIRECTIONS
        ],
    )
    top_direction = F.greatest(
        *[
            F.struct(F.col(f"n_{name}").alias("n"), F.lit(name).alias("name"))
            for name in DIRECTIONS
        ]
    )
    is_unopposed = (F.least("n_increase", "n_decrease") == 0) & (
        top_direction["name"] != "mixed"
    )
    is_agreed = is_unopposed & (
        top_direction["n"] / F.col("n_papers") >= AGREEMENT_THRESHOLD
    )
    verdict = (
        F.when(F.col("n_papers") == 1, "single")
        .when(is_agreed, "agree")
        .otherwise("differ")
    )
    return vote_counts.withColumns(
        {"leading": top_direction["name"], "verdict": verdict}
    )


def _extract_findings(blocks: DataFrame) -> DataFrame:
    is_body_text = F.col("level").isNull() & ~F.col("tag").eqNullSafe(TABLE_TAG)
    clauses = F.flatten(F.transform(findings.split_sentences("text"), findings.clauses))
    return (
        explode_section_blocks(blocks, FINDINGS_HEADING)
        .filter(is_body_text)
        .select("uuid", F.explode(clauses).alias("clause"))
        .withColumn("direction", findings.direction(F.col("clause")))
        .dropna()
    )


def _stop_words() -> Column:
    return F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )


def _explode_bigrams(text: ColumnOrName) -> Column:
    """Explode text into one row per lowercase word bigram."""
    bigrams = F.regexp_extract_all(
        ascii_lower(text), F.lit(r"(?<![\w-])(?=([a-z-]+ [a-z-]+))"), 1
    )
    return F.explode(bigrams)
