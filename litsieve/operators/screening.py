"""Screening reports on what a keyword filter includes and excludes, and how to broaden it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.records import is_article, pdf_urls
from litsieve.functions.text import (
    MARKUP_TAG,
    distinct_terms,
    has_all_keywords,
    has_keyword,
)
from litsieve.functions.vectors import score_desc
from litsieve.operators.corpus import (
    DEFAULT_KEYWORDS,
    ELIGIBILITY_COLUMNS,
    filter_eligible,
)
from litsieve.operators.layouts import conform
from litsieve.primitives.ranking import rank_by_low_cardinality, top_k
from litsieve.session import checkpoint, ensure_parallelism

# The report on keyword subsets has 2 ** n rows.
MAX_COMBINED_KEYWORDS = 12


def corpus_funnel(
    works: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Count the rows and DOIs remaining after each filter stage, for a screening diagram.

    A single scan finds the last stage that each row reaches; all counts are derived from that.
    """
    filters = [
        ("journal_article", is_article()),
        ("has_abstract", F.col("abstract").isNotNull()),
        ("has_first_author", F.col("family_1").isNotNull()),
        *[(keyword, has_keyword("abstract", keyword)) for keyword in keywords],
    ]
    stages = dict(enumerate(["all", *[name for name, _ in filters]], start=1))
    exit_stages = [
        F.when(~condition.eqNullSafe(True), n)
        for n, (_, condition) in enumerate(filters, start=1)
    ]
    row_stages = conform(works, "doi", *ELIGIBILITY_COLUMNS).select(
        "doi", F.coalesce(*exit_stages, F.lit(len(stages))).alias("reached")
    )
    per_doi = row_stages.groupBy("doi").agg(
        *[F.count_if(F.col("reached") >= n).alias(f"rows_{n}") for n in stages]
    )
    totals = per_doi.agg(
        *[F.zeroifnull(F.sum(f"rows_{n}")).alias(f"rows_{n}") for n in stages],
        *[F.count_if(F.col(f"rows_{n}") > 0).alias(f"dois_{n}") for n in stages],
    )
    report_rows = [
        F.struct(
            F.lit(n).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.col(f"rows_{n}").alias("n_rows"),
            F.col(f"dois_{n}").alias("n_dois"),
            (F.col(f"rows_{max(n - 1, 1)}") - F.col(f"rows_{n}")).alias("n_dropped"),
        )
        for n, name in stages.items()
    ]
    return totals.select(F.inline(F.array(*report_rows)))


def count_keyword_combinations(
    works: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Count the eligible rows that match exactly, and at least, each subset of the keywords."""
    if len(keywords) > MAX_COMBINED_KEYWORDS:
        raise ValueError(f"at most {MAX_COMBINED_KEYWORDS} keywords can be combined")
    keyword_bits = {
        keyword: 1 << n for n, keyword in enumerate(dict.fromkeys(keywords))
    }
    matched_bits = [
        has_keyword("abstract", keyword).cast("int") * bit
        for keyword, bit in keyword_bits.items()
    ]
    counts = (
        filter_eligible(works, "abstract")
        .groupBy(sum(matched_bits, F.lit(0)).alias("found"))
        .count()
        .agg(F.collect_list(F.struct("found", "count")).alias("counts"))
    )
    subset_mask = F.col("subset")

    def count_rows_where(predicate) -> Column:
        matching_counts = F.filter("counts", lambda entry: predicate(entry["found"]))[
            "count"
        ]
        return F.aggregate(
            matching_counts, F.lit(0).cast("long"), lambda total, n: total + n
        )

    subsets = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(keyword_bits) - 1)))
    return counts.withColumn("subset", subsets).select(
        *[
            (subset_mask.bitwiseAND(bit) != 0).alias(keyword)
            for keyword, bit in keyword_bits.items()
        ],
        count_rows_where(lambda mask: mask == subset_mask).alias("n_exactly"),
        count_rows_where(
            lambda mask: mask.bitwiseAND(subset_mask) == subset_mask
        ).alias("n_selected"),
    )


def suggest_keywords(
    works: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, k: int = 100
) -> DataFrame:
    """Return the `k` new terms that are most overrepresented in the selected abstracts.

    The score is a term's relative document frequency in selected abstracts minus that in the rest.
    """
    abstracts = ensure_parallelism(filter_eligible(works, "abstract")).select(
        has_all_keywords("abstract", keywords).alias("selected"),
        distinct_terms(F.regexp_replace("abstract", MARKUP_TAG, " ")).alias("terms"),
    )
    # Append an empty sentinel term to every abstract so that its counts give the two group sizes.
    exploded_terms = abstracts.select(
        "selected", F.explode(F.array_append("terms", "")).alias("term")
    )
    counts = checkpoint(
        exploded_terms.groupBy("term").agg(
            F.count_if("selected").alias("n_selected"),
            F.count_if(~F.col("selected")).alias("n_other"),
        )
    )
    _, total_selected, total_other = counts.filter(F.col("term") == "").first() or (
        "",
        0,
        0,
    )
    score = F.col("n_selected") / max(total_selected, 1) - F.col("n_other") / max(
        total_other, 1
    )
    is_new = ~F.col("term").isin("", *[keyword.lower() for keyword in keywords])
    candidates = counts.filter(is_new & (F.col("n_selected") > 0)).withColumn(
        "score", score
    )
    return top_k(candidates, [score_desc("score"), "term"], k).select(
        "rank", *candidates.columns
    )


def compute_abstract_coverage(works: DataFrame) -> DataFrame:
    """Compute the abstract and PDF link coverage of articles by publisher and year."""
    articles = conform(works, "type", "publisher", "year", "abstract", "link").filter(
        is_article()
    )
    return articles.groupBy("publisher", "year").agg(
        F.count("*").alias("n_works"),
        F.count("abstract").alias("n_abstracts"),
        F.count_if(F.array_size(pdf_urls("link")) > 0).alias("n_pdf_links"),
        (F.count("abstract") / F.count("*")).alias("abstract_share"),
    )


def compute_venue_yield(
    works: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Rank venues with selected papers by distinct selected DOIs and report their hit rate."""
    per_doi = (
        filter_eligible(works, "container_title", "doi", "abstract")
        .groupBy("container_title", "doi")
        .agg(F.bool_or(has_all_keywords("abstract", keywords)).alias("selected"))
    )
    venues = per_doi.groupBy("container_title").agg(
        F.count("*").alias("n_eligible"),
        F.count_if("selected").alias("n_selected"),
        (F.count_if("selected") / F.count("*")).alias("share"),
    )
    return rank_by_low_cardinality(
        venues.filter(F.col("n_selected") > 0), "n_selected", descending=True
    )
