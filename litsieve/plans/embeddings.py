"""Queries that generate, store and validate embeddings using the hashing encoder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.encoders import HashingEncoder, make_encoder_udf, register_encoder
from litsieve.functions import vectors
from litsieve.jobs import embedding as jobs
from litsieve.operators import embeddings
from litsieve.plans.tables import table, tables
from litsieve.session import checkpoint_in_small_batches, ensure_parallelism
from litsieve.sources.store import Store


def embed_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every corpus abstract and return the stored embeddings."""
    papers = table(spark, data_dir, "papers")
    return jobs.embed_abstracts(
        Store.scratch(spark), "papers", HashingEncoder(), initial=papers
    )


def embed_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill embeddings for papers without a valid one and return the added rows."""
    inputs = tables(spark, data_dir, "papers", "paper_vectors")
    return jobs.embed_missing(Store.scratch(spark), "papers", HashingEncoder(), *inputs)


def save_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the bibliography titles, validate the embedding dimension and store the result."""
    encoder = HashingEncoder()
    entries = ensure_parallelism(table(spark, data_dir, "bibliography"))
    encoded = embeddings.embed_abstracts(entries, encoder, abstract="title")
    return jobs.save_embeddings(Store.scratch(spark), "titles", encoded, encoder)


def embed_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every corpus title by calling the encoder as a SQL UDF."""
    register_encoder(spark, HashingEncoder())
    return spark.sql(
        "SELECT uuid, embed_text(title) AS embeddings FROM {papers} WHERE title IS NOT NULL",
        papers=table(spark, data_dir, "papers"),
    )


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's title-abstract cosine similarity; a low score suggests a mismatch."""
    papers = ensure_parallelism(table(spark, data_dir, "papers"))
    encode = make_encoder_udf(HashingEncoder())
    similarity = vectors.cosine_similarity(encode("title"), encode("abstract"))
    return checkpoint_in_small_batches(
        papers.select("uuid", similarity.alias("cos_sim"))
    )


def embedding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the corpus for missing, orphaned, malformed and conflicting embeddings."""
    return embeddings.audit_embeddings(
        *tables(spark, data_dir, "papers", "paper_vectors")
    )


def attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the corpus and the bibliography to their stored embeddings and union the results."""

    def join_embeddings(source: str, vector_table: str, author_col: str) -> DataFrame:
        joined = embeddings.attach_embeddings(
            *tables(spark, data_dir, source, vector_table)
        )
        tagged = joined.withColumns(
            {"source": F.lit(source), "author": F.col(author_col)}
        )
        return tagged.select("source", "uuid", "title", "author", "embeddings")

    corpus = join_embeddings("papers", "paper_vectors", "first_author")
    return corpus.union(join_embeddings("bibliography", "bib_vectors", "author"))
