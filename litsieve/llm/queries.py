"""Predefined queries over a directory with the documents, labels, embeddings and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.llm import bpe, toxicity
from litsieve.llm.automaton import Automaton
from litsieve.llm.extraction import extract_main_text
from litsieve.llm.mixing import MarginalTarget, Mixture, topic_by_keywords, word_count
from litsieve.llm.near_duplicates import near_duplicate_groups
from litsieve.llm.repeats import cut_repeats
from litsieve.llm.top_k import quantise, top_k_search
from litsieve.plans.tables import table
from litsieve.session import ensure_parallelism

# Keywords used to assign coarse topics when the corpus has no topic column.
TOPIC_KEYWORDS = {
    "legal": ["License", "Copyright"],
    "web": ["://", "@"],
    "tabular": [" | "],
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(documents(spark, data_dir))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th vector, with vectors quantised to 1/1024."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 1024).alias("embedding")
    )
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 50+ bytes and return per-document stats and a digest of the kept bytes."""
    return cut_repeats(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode(
        documents(spark, data_dir), Automaton.from_file(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = toxicity.score_documents(
        documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and decision under `balanced_mixture`."""
    return balanced_mixture().decisions(table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(prepare_text_scan(table(spark, data_dir, "pages")))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table and apply `prepare_text_scan`."""
    return prepare_text_scan(table(spark, data_dir, "documents"))


def prepare_text_scan(df: DataFrame) -> DataFrame:
    """Distribute a text scan across all cores and limit the size of Arrow batches sent to Python.

    Each task holds several copies of a batch (64 MB by default) in both the JVM and Python. This
    sets a smaller batch size on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, None) or "2m")
    return ensure_parallelism(df)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels table, holding out 20% for evaluation."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(table(spark, data_dir, "documents"), labels)


def balanced_mixture() -> Mixture:
    """Build a mixture of half the tokens that downweights large sources, languages and topics."""
    topic = topic_by_keywords(F.col("text"), TOPIC_KEYWORDS, "prose")
    marginals = {
        "source": MarginalTarget("source", exponent=0.5),
        "lang": MarginalTarget("lang", exponent=0.7),
        "topic": MarginalTarget(topic, exponent=0.9),
    }
    return Mixture(marginals, word_count("text"), token_share=0.5)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
