"""Build, join and validate vector tables (id, embeddings)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.encoders import Encoder, make_encoder_udf
from litsieve.functions.vectors import DIMENSION, is_valid_vector, vector_defect_checks
from litsieve.operators.reshape import column_at
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.session import checkpoint


def embed_abstracts(
    df: DataFrame,
    encoder: Encoder,
    key: str = "uuid",
    abstract: str = "abstract",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Embed each non-null abstract, returning the `keep` columns followed by (id, embeddings)."""
    text = column_at(abstract)
    vector = make_encoder_udf(encoder)(text)
    return df.filter(text.isNotNull()).select(
        *keep, column_at(key).cast("string").alias("id"), vector.alias("embeddings")
    )


def key_by_uuid(vectors: DataFrame) -> DataFrame:
    """Select (uuid, embeddings) from a vector table, renaming `id` to `uuid`."""
    return vectors.select(F.col("id").alias("uuid"), "embeddings")


def attach_embeddings(entries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Inner join entries to all vectors with the same id. Entries without a vector are dropped."""
    return skew_join(entries, key_by_uuid(vectors), "uuid", "inner")


def points(
    entries: DataFrame, vectors: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Return one (uuid, embeddings) row for each id in `entries` that has a valid vector.

    Deduplication keeps the lexicographically smallest valid vector, so the result is deterministic.
    Duplicate and orphan ids are detected from the id columns alone. If they are few enough to
    broadcast, all other vectors pass through without a shuffle or a sort.
    """
    entry_ids = entries.select("uuid").distinct().withColumn("known", F.lit(True))
    id_counts = (
        key_by_uuid(vectors).groupBy("uuid").count().join(entry_ids, "uuid", "left")
    )
    flagged_ids = checkpoint(id_counts.filter((F.col("count") > 1) | F.isnull("known")))
    n_flagged, n_duplicate_ids = flagged_ids.agg(F.count("*"), F.count("known")).first()

    keyed = key_by_uuid(vectors).filter(F.isnotnull("uuid"))
    is_valid = is_valid_vector("embeddings", dimension)
    unique = skew_join(
        keyed.filter(is_valid),
        broadcast_if_small(flagged_ids, n_flagged),
        "uuid",
        "anti",
    )
    if not n_duplicate_ids:
        return unique
    duplicate_ids = broadcast_if_small(flagged_ids.filter("known"), n_duplicate_ids)
    # Validate inside the aggregate: a filter would be pushed below the join and recheck every vector.
    min_valid_vector = F.min(F.when(is_valid, F.col("embeddings"))).alias("embeddings")
    deduplicated = (
        skew_join(keyed, duplicate_ids, "uuid", "semi")
        .groupBy("uuid")
        .agg(min_valid_vector)
    )
    return unique.union(deduplicated.filter(F.isnotnull("embeddings")))


def unembedded_papers(
    papers: DataFrame, vectors: DataFrame, dimension: int
) -> DataFrame:
    """Return (uuid, reason, abstract) for each paper whose vector is 'missing' or 'unusable'."""
    has_valid_vector = F.bool_or(is_valid_vector("embeddings", dimension)).alias(
        "usable"
    )
    vector_status = key_by_uuid(vectors).groupBy("uuid").agg(has_valid_vector)
    reason = F.when(F.col("usable").isNull(), "missing").when(
        ~F.col("usable"), "unusable"
    )
    return (
        min_abstract_per_paper(papers)
        .join(vector_status, "uuid", "left")
        .select("uuid", reason.alias("reason"), "abstract")
        .dropna()
    )


def min_abstract_per_paper(papers: DataFrame) -> DataFrame:
    """Return one (uuid, abstract) row per id, keeping the lexicographically smallest abstract."""
    return papers.groupBy("uuid").agg(F.min("abstract").alias("abstract"))


def audit_embeddings(
    papers: DataFrame, vectors: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Report each id's row counts in both tables and the most severe issue with its vectors.

    Each vector is reduced to a defect code and a hash before the shuffle.
    """
    defect_checks = vector_defect_checks("embeddings", dimension)
    defect_code = F.coalesce(
        *[F.when(condition, i) for i, condition in enumerate(defect_checks.values())]
    )
    vector_stats = (
        vectors.select(
            "id", defect_code.alias("defect"), F.xxhash64("embeddings").alias("hash")
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("n_vectors"),
            F.min("defect").alias("defect"),
            (F.min("hash") != F.max("hash")).alias("differ"),
        )
    )
    paper_counts = papers.groupBy(F.col("uuid").alias("id")).agg(
        F.count("*").alias("n_papers")
    )
    status = F.coalesce(
        F.when(F.col("n_papers").isNull(), "orphan").when(
            F.col("n_vectors").isNull(), "missing"
        ),
        F.get(F.lit(list(defect_checks)), "defect"),
        F.when(F.col("differ"), "conflicting").otherwise("ok"),
    )
    return (
        paper_counts.join(vector_stats, "id", "full")
        .select("id", "n_papers", "n_vectors", status.alias("status"))
        .fillna(0)
    )
