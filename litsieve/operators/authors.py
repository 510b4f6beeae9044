"""Author lists, author profiles and co-authorship communities.

In aggregations, an author is identified by a pair of non-null given and family names.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsieve.functions.records import affiliation_names
from litsieve.operators.layouts import (
    AUTHOR_SLOTS,
    AUTHOR_SLOT_TYPES,
    author_slot,
    conform,
)
from litsieve.primitives.components import connected_components
from litsieve.primitives.joins import skew_join
from litsieve.session import checkpoint

# Sketches keep 2 ** 13 hashes: exact up to that many values, with a 1.1% standard error beyond.
SKETCH_BITS = 13

# Hash buckets per shuffle partition. Row counts per bucket are used to detect skewed author names.
BUCKETS_PER_PARTITION = 16
# Buckets up to this size are too small to cause stragglers, however small the other buckets are.
SMALL_BUCKET_ROWS = 5_000
# A task buffers its authorships in two sorts at once, so scale the task count, not the task size.
ROWS_PER_TASK = 100_000


def cap_authors(works: DataFrame, limit: int = AUTHOR_SLOTS) -> DataFrame:
    """Truncate author lists to `limit` entries, and drop works whose author list is null."""
    with_authors = works.filter(F.col("author").isNotNull())
    return with_authors.withColumn("author", F.slice("author", 1, limit))


def widen_authors(works: DataFrame) -> DataFrame:
    """Add `given_k`, `family_k` and `affiliation_k` for the first four authors of each row."""
    return works.withColumns(
        {name: author_slot(F.col("author"), name) for name in AUTHOR_SLOT_TYPES}
    )


def explode_authors(works: DataFrame) -> DataFrame:
    """Return one row per authorship with its position. Works without authors get one null author."""
    exploded = conform(works, "doi", "author").select(
        "doi", F.posexplode_outer("author").alias("offset", "entry")
    )
    return exploded.select(
        "doi",
        (F.coalesce("offset", F.lit(0)) + 1).alias("auth_num"),
        *[
            f"entry.{field}"
            for field in ("given", "family", "name", "sequence", "orcid")
        ],
        affiliation_names("entry.affiliation").alias("affiliation"),
    )


def author_profiles(works: DataFrame) -> DataFrame:
    """Compute each author's distinct works, first authorships, active years, citations and h-index.

    Authorships are shuffled once, by author. This call eagerly scans the names to detect skew, and
    only skewed buckets use the more expensive aggregation that spreads them across tasks.
    """
    author_cols = ["given", "family"]
    df = conform(works, "doi", "year", "is_referenced_by_count", "author")
    authorships = (
        df.select("*", F.posexplode(_author_names()).alias("offset", "name"))
        .select("name.*", "doi", "year", "is_referenced_by_count", "offset")
        .dropna(subset=author_cols)
    )
    unskewed, skewed = _split_skewed_buckets(authorships, author_cols)
    return _profiles_by_ranking(unskewed, author_cols).union(
        _profiles_by_histogram(skewed, author_cols)
    )


def coauthor_groups(works: DataFrame) -> DataFrame:
    """Assign each author to a community: a connected component of the co-authorship graph.

    A community is labelled with its minimum (family, given) name. A list of n authors becomes a
    star of n edges, which yields the same components as generating all pairs.
    """
    # The length prefix makes the node name unambiguous; concat gives null if a part is missing.
    nodes = F.transform(
        _author_names(),
        lambda name: F.concat(
            F.length(name["family"]).cast("string"),
            F.lit(":"),
            name["family"],
            name["given"],
        ),
    )
    author_lists = conform(works, "author").select(
        F.array_compact(nodes).alias("byline")
    )
    edges = (
        author_lists.withColumn("a", F.get("byline", 0))
        .select("a", F.explode_outer("byline").alias("b"))
        .dropna(subset="b")
    )

    family_start = F.instr("node", ":") + 1
    family_len = F.substring_index("node", ":", 1).cast("int")
    members = checkpoint(
        connected_components(edges).select(
            F.substr("node", family_start + family_len).alias("given"),
            F.substr("node", family_start, family_len).alias("family"),
            "component",
        )
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct("family", "given")).alias("least"),
        F.count("*").alias("group_size"),
    )
    return skew_join(members, groups, "component").select(
        "given",
        "family",
        F.col("least.given").alias("group_given"),
        F.col("least.family").alias("group_family"),
        "group_size",
    )


def approx_author_counts(works: DataFrame) -> DataFrame:
    """Return each venue's exact work count and approximate distinct author and institution counts.

    Theta sketches have a fixed size and depend only on the set of values, so they are robust to
    very large venues and duplicate rows.
    """
    author_hashes = F.transform(
        F.filter(
            _author_names(),
            lambda name: name["given"].isNotNull() & name["family"].isNotNull(),
        ),
        lambda name: F.xxhash64(name),
    )
    affiliations = F.flatten(F.array_compact("author.affiliation"))
    institution_hashes = F.transform(
        F.array_compact(affiliations["name"]), lambda name: F.xxhash64(name)
    )
    zipped_hashes = F.arrays_zip(
        author_hashes.alias("author"), institution_hashes.alias("institution")
    )
    mentions = conform(works, "container_title", "author").select(
        "container_title", F.posexplode_outer(zipped_hashes).alias("offset", "mention")
    )

    def estimate_distinct(hash_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(hash_col, SKETCH_BITS))

    return mentions.groupBy("container_title").agg(
        F.count_if(F.coalesce("offset", F.lit(0)) == 0).alias("n_works"),
        estimate_distinct("mention.author").alias("n_authors"),
        estimate_distinct("mention.institution").alias("n_affiliations"),
    )


def _split_skewed_buckets(
    df: DataFrame, key_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in unskewed hash buckets, repartitioned by key, and those in skewed ones.

    A bucket is skewed if it exceeds both twice the mean size and `SMALL_BUCKET_ROWS`. If none does,
    Spark prunes the second DataFrame and its scan from the plan.
    """
    spark = df.sparkSession
    n_buckets = BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())

    threshold = max(2 * n_rows / n_buckets, SMALL_BUCKET_ROWS)
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return df.filter(~is_skewed).repartition(n_partitions, *key_cols), df.filter(
        is_skewed
    )


def _profiles_by_ranking(authorships: DataFrame, author_cols: list[str]) -> DataFrame:
    """Compute profiles from authorships already partitioned by author, without another shuffle.

    The window functions share two sorts, whereas each groupBy would add two hash tables per task.
    """
    version_window = Window.partitionBy(*author_cols, "doi").orderBy(
        F.desc("is_referenced_by_count")
    )
    work_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_work = authorships.select(
        *author_cols,
        (F.min("offset").over(work_window) == 0).alias("is_first"),
        F.min("year").over(work_window).alias("first_year"),
        F.max("year").over(work_window).alias("last_year"),
        F.coalesce("is_referenced_by_count", F.lit(0)).alias("cited"),
        F.row_number().over(version_window).alias("version"),
    ).filter(F.col("version") == 1)

    author_window = Window.partitionBy(*author_cols)
    ranked = per_work.withColumn(
        "place", F.row_number().over(author_window.orderBy(F.desc("cited")))
    )
    profiles = ranked.select(
        *author_cols,
        F.count("*").over(author_window).alias("n_works"),
        F.count_if("is_first").over(author_window).alias("n_first"),
        F.min("first_year").over(author_window).alias("first_year"),
        F.max("last_year").over(author_window).alias("last_year"),
        F.sum("cited").over(author_window).alias("citations"),
        F.count_if(F.col("cited") >= F.col("place"))
        .over(author_window)
        .cast("int")
        .alias("h_index"),
        "place",
    )
    return profiles.filter(F.col("place") == 1).drop("place")


def _profiles_by_histogram(authorships: DataFrame, author_cols: list[str]) -> DataFrame:
    """Compute profiles for skewed authors, using three shuffles to spread their works across tasks.

    The h-index is derived from each author's histogram of citation counts, so window partitions
    stay small even for the most prolific author.
    """
    per_work = authorships.groupBy(*author_cols, "doi").agg(
        (F.min("offset") == 0).alias("is_first"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.coalesce(F.max("is_referenced_by_count"), F.lit(0)).alias("cited"),
    )
    year_aggs = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    histogram = per_work.groupBy(*author_cols, "cited").agg(
        F.count("*").alias("n_works"),
        F.count_if("is_first").alias("n_first"),
        *year_aggs,
    )
    cumulative_works = F.sum("n_works").over(
        Window.partitionBy(*author_cols).orderBy(F.desc("cited"))
    )
    return (
        histogram.withColumn("h", F.least("cited", cumulative_works))
        .groupBy(*author_cols)
        .agg(
            F.sum("n_works").alias("n_works"),
            F.sum("n_first").alias("n_first"),
            *year_aggs,
            F.sum(F.col("cited") * F.col("n_works")).alias("citations"),
            F.greatest(F.max("h"), F.lit(0)).cast("int").alias("h_index"),
        )
    )


def _author_names() -> Column:
    """The byline as (given, family), so that no other field of an author is read."""
    given = F.col("author.given").alias("given")
    family = F.col("author.family").alias("family")
    return F.arrays_zip(given, family)
