"""Reconcile a manually curated bibliography with the registry.

Lookup tables are aggregated to one row per join key first, so duplicates never cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.functions.records import JOURNAL_ARTICLE, doi_key, title_key
from litsieve.functions.text import ascii_lower, has_all_keywords
from litsieve.operators.corpus import DEFAULT_KEYWORDS, ELIGIBILITY_COLUMNS
from litsieve.operators.layouts import conform
from litsieve.primitives.joins import skew_join


def match_bibliography(bibliography: DataFrame, works: DataFrame) -> DataFrame:
    """Match each entry to a registry record by DOI, falling back to a title unique to one work."""
    # Non-nullable join keys avoid a pushed-down null filter that would compute the keys twice.
    records = conform(works, "doi", "title").select(
        "doi",
        ascii_lower("doi").alias("folded"),
        F.coalesce(doi_key("doi"), F.lit("")).alias("doi_key"),
        F.coalesce(title_key("title"), F.lit("")).alias("title_key"),
    )
    doi_lookup = records.groupBy("doi_key").agg(F.min("doi").alias("by_doi"))
    title_lookup = records.groupBy("title_key").agg(
        F.min("doi").alias("by_title"),
        (F.min("folded") == F.max("folded")).alias("is_unique"),
    )
    entries = bibliography.select(
        "uuid",
        "doi",
        "title",
        doi_key("doi").alias("doi_key"),
        title_key("title").alias("title_key"),
    )
    is_unique = F.col("is_unique")
    matched_by = (
        F.when(F.col("by_doi").isNotNull(), "doi")
        .when(is_unique, "title")
        .when(~is_unique, "ambiguous")
        .otherwise("none")
    )
    work_doi = F.coalesce("by_doi", F.when(is_unique, F.col("by_title")))
    return skew_join(
        skew_join(entries, doi_lookup, "doi_key"), title_lookup, "title_key"
    ).select(
        "uuid",
        "doi",
        "title",
        matched_by.alias("matched_by"),
        work_doi.alias("work_doi"),
    )


def bibliography_recall(
    bibliography: DataFrame,
    works: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Report the furthest corpus selection step reached by any record of each bibliography DOI."""
    outcomes = {
        "not_article": ~F.col("type").eqNullSafe(JOURNAL_ARTICLE),
        "no_abstract": F.col("abstract").isNull(),
        "no_first_author": F.col("family_1").isNull(),
        "keyword_missing": ~has_all_keywords("abstract", keywords),
        "selected": F.lit(True),
    }
    step = F.coalesce(
        *[F.when(condition, i) for i, condition in enumerate(outcomes.values())]
    )
    join_key = doi_key("doi").alias("doi_key")
    max_steps = (
        conform(works, "doi", *ELIGIBILITY_COLUMNS)
        .groupBy(join_key)
        .agg(F.max(step).alias("step"))
    )
    entry_counts = (
        bibliography.groupBy(join_key).agg(F.count("*").alias("n_entries")).dropna()
    )
    outcome = F.coalesce(F.get(F.lit(list(outcomes)), "step"), F.lit("not_in_works"))
    return entry_counts.join(max_steps, "doi_key", "left").select(
        "doi_key", "n_entries", outcome.alias("outcome")
    )


def fill_missing_abstracts(works: DataFrame, bibliography: DataFrame) -> DataFrame:
    """Backfill null abstracts from bibliography entries with the same DOI, keeping the input layout.

    `abstract_source` records where each abstract came from and is preserved on reruns.
    Works that have an abstract bypass the join.
    """
    abstract_lookup = (
        bibliography.select(doi_key("doi").alias("doi_key"), "abstract")
        .dropna()
        .groupBy("doi_key")
        .agg(F.min("abstract").alias("abstract"))
    )
    complete = with_abstract_source(works.filter(F.col("abstract").isNotNull()))
    missing = works.filter(F.col("abstract").isNull()).drop("abstract")
    filled = skew_join(
        missing.withColumn("doi_key", doi_key("doi")), abstract_lookup, "doi_key"
    ).withColumn(
        "abstract_source", F.when(F.col("abstract").isNotNull(), "bibliography")
    )
    return complete.unionByName(filled.drop("doi_key"))


def with_abstract_source(works: DataFrame) -> DataFrame:
    """Set `abstract_source` to 'registry' for each abstract whose source is not recorded."""
    source = F.when(F.col("abstract").isNotNull(), "registry")
    if "abstract_source" in works.columns:
        source = F.coalesce("abstract_source", source)
    return works.withColumn("abstract_source", source)
