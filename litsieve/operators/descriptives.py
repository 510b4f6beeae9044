"""Search and aggregate works by author, title, venue, institution and citations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litsieve.functions.records import author_name, first_element, is_article, pdf_urls
from litsieve.functions.text import has_phrase
from litsieve.operators.corpus import filter_eligible, filter_title
from litsieve.operators.layouts import conform
from litsieve.primitives.joins import skew_join
from litsieve.primitives.ranking import (
    rank_by,
    rank_by_low_cardinality,
    top_k_per_group,
)

PHRASE_FIELDS = ("doi", "title", "url", "type", "publication_date", "pdf_url")


def works_by_first_author(works: DataFrame, given: str, family: str) -> DataFrame:
    """Return the given first author's articles that have an abstract. `id` is a hash of the DOI."""
    articles = filter_eligible(
        works, "doi", "title", "given_1", "family_1", "year", "type", "link"
    )
    return articles.filter(
        (F.col("given_1") == given) & (F.col("family_1") == family)
    ).select(
        F.xxhash64("doi").alias("id"),
        "doi",
        "title",
        author_name("given_1", "family_1", family_first=False).alias("name"),
        "year",
        "type",
        F.col("link.url").alias("link_urls"),
    )


def title_matches_by_year(works: DataFrame, pattern: str) -> DataFrame:
    """Return articles whose title matches a case-sensitive regex, ranked oldest first."""
    matches = _title_matches(works, pattern, "title", "type", "url", "year")
    return rank_by_low_cardinality(matches, "year").select("rank", *matches.columns)


def title_match_details(works: DataFrame, pattern: str) -> DataFrame:
    """Return the bibliographic details of articles whose title matches, ranked by URL."""
    columns = ("title", "container_title", "doi", "url", "family_1", "year")
    return rank_by(_title_matches(works, pattern, *columns), "url").select(
        "rank", *columns
    )


def title_match_abstracts(works: DataFrame, pattern: str) -> DataFrame:
    """Return the raw abstracts of articles whose title matches, ranked oldest first."""
    columns = ("title", "type", "url", "abstract", "year")
    matches = _title_matches(works, pattern, *columns).filter(
        F.col("abstract").isNotNull()
    )
    return rank_by_low_cardinality(matches, "year").select("rank", *columns)


def title_match_counts(works: DataFrame, pattern: str) -> DataFrame:
    """Count distinct articles per year, with the number and share whose title matches."""
    per_doi = (
        _select_articles(works, "year", "doi", "title")
        .groupBy("year", "doi")
        .agg(F.bool_or(F.col("title").rlike(pattern)).alias("matches"))
    )
    return per_doi.groupBy("year").agg(
        F.count("*").alias("n_articles"),
        F.count_if("matches").alias("n_matches"),
        (F.count_if("matches") / F.count("*")).alias("share"),
    )


def works_in_venue(works: DataFrame, substring: str, year: int) -> DataFrame:
    """Return the given year's articles whose venue name contains a case-sensitive substring."""
    articles = _select_articles(
        works, "container_title", "title", "type", "url", "year"
    )
    return articles.filter(
        F.col("container_title").contains(substring) & (F.col("year") == year)
    )


def phrase_search(
    works: DataFrame,
    phrase: str,
    from_year: int | None = None,
    to_year: int | None = None,
    fields: Sequence[str] = PHRASE_FIELDS,
) -> DataFrame:
    """Find works with an exact phrase in their title or raw abstract, in an optional year range.

    `fields` may include `publication_date`, `pdf_url` and any column of the wide layout.
    """
    derived_cols = {
        "publication_date": first_element("published_date_parts"),
        "pdf_url": first_element(pdf_urls("link")),
    }
    source_cols = [field for field in fields if field not in derived_cols]
    df = conform(
        works, "title", "abstract", "year", "published_date_parts", "link", *source_cols
    )
    if from_year is not None:
        df = df.filter(F.col("year") >= from_year)
    if to_year is not None:
        df = df.filter(F.col("year") <= to_year)
    matches = df.filter(has_phrase("title", phrase) | has_phrase("abstract", phrase))
    return matches.withColumns(derived_cols).select(*fields)


def affiliation_counts(works: DataFrame, year: int) -> DataFrame:
    """Count the given year's works by the first author's first affiliation, ranked largest first."""
    counts = (
        _first_affiliations(works)
        .filter(F.col("year") == year)
        .groupBy(F.col("affiliation").alias("first_author_affiliation"))
        .count()
    )
    return rank_by_low_cardinality(counts, "count", descending=True)


def affiliation_trends(works: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top `k` first-author institutions with their prior-year work counts."""
    counts = (
        _first_affiliations(works)
        .groupBy("year", "affiliation")
        .agg(F.count("*").alias("n_works"))
    )
    year_window = Window.partitionBy("affiliation").orderBy(F.col("year").cast("long"))
    prior_year_count = F.zeroifnull(
        F.sum("n_works").over(year_window.rangeBetween(-1, -1))
    )
    trends = counts.withColumn("n_year_before", prior_year_count)
    top_affiliations = top_k_per_group(
        trends, ["year"], [F.desc("n_works"), "affiliation"], k
    )
    return top_affiliations.select(
        "year", "rank", "affiliation", "n_works", "n_year_before"
    )


def most_cited_by_year(papers: DataFrame, works: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's `k` most cited corpus papers, using the maximum citation count per DOI."""
    dated_papers = (
        papers.dropna(subset="year")
        .groupBy("year", "doi")
        .agg(F.min("title").alias("title"))
    )
    citation_counts = (
        conform(works, "doi", "is_referenced_by_count")
        .filter(F.col("is_referenced_by_count").isNotNull())
        .groupBy("doi")
        .agg(F.max("is_referenced_by_count").alias("citations"))
    )
    with_citations = skew_join(dated_papers, citation_counts, "doi", "inner")
    top_papers = top_k_per_group(
        with_citations, ["year"], [F.desc("citations"), "doi"], k
    )
    return top_papers.select("year", "rank", "doi", "title", "citations")


def citation_percentiles(
    works: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate citation percentiles for each year's articles, with a 0.01% rank error."""
    articles = _select_articles(works, "year", "is_referenced_by_count").filter(
        F.col("is_referenced_by_count").isNotNull()
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    values = F.percentile_approx("is_referenced_by_count", quantiles, 10_000)
    return articles.groupBy("year").agg(
        F.count("*").alias("n_works"),
        *[
            values[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ],
    )


def _select_articles(works: DataFrame, *columns: str) -> DataFrame:
    return conform(works, "type", *columns).filter(is_article()).select(*columns)


def _title_matches(works: DataFrame, pattern: str, *columns: str) -> DataFrame:
    return filter_title(_select_articles(works, *columns), pattern)


def _first_affiliations(works: DataFrame) -> DataFrame:
    df = conform(works, "year", "affiliation_1")
    return df.select(
        "year", first_element("affiliation_1").alias("affiliation")
    ).dropna()
