"""Tests that compare coauthor groups and approximate aggregates with exact results."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from litsieve.operators.authors import approx_author_counts, coauthor_groups
from litsieve.plans import authors, descriptives
from litsieve.plans.common_sql import ARTICLE, YEAR
from litsieve.plans.tables import table
from tests.support import connect_duckdb, collect_rows, stored


def get_author_names(author_list):
    names = [
        (author["family"], author["given"]) for author in author_list or () if author
    ]
    return {name for name in names if None not in name}


def test_coauthor_groups(spark, folder):
    components = {}
    for (author_list,) in stored(folder, "works", "author"):
        merged = set().union(
            *[components.get(name, {name}) for name in get_author_names(author_list)]
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (*name[::-1], *min(group)[::-1], len(group))
        for name, group in components.items()
    ]
    assert sorted(collect_rows(authors.coauthor_groups(spark, folder))) == sorted(
        expected
    )
    repartitioned = table(spark, folder, "works").repartition(16)
    assert sorted(collect_rows(coauthor_groups(repartitioned))) == sorted(expected)


def test_small_venues_are_counted_exactly(spark, folder):
    venues = defaultdict(list)
    for venue, author_list in stored(folder, "works", "container_title", "author"):
        venues[venue].append([author for author in author_list or () if author])
    expected = {}
    for venue, author_lists in venues.items():
        all_authors = sum(author_lists, [])
        affiliations = {
            aff["name"]
            for author in all_authors
            for aff in author["affiliation"] or ()
            if aff
        }
        expected[venue] = [
            len(author_lists),
            len(get_author_names(all_authors)),
            len(affiliations - {None}),
        ]
    actual = collect_rows(authors.approx_author_counts(spark, folder))
    assert {venue: counts for venue, *counts in actual} == expected


def test_large_venue_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    author = F.struct(
        F.lit("A").alias("given"), F.col("id").cast("string").alias("family")
    )
    works = spark.range(200_000).select(F.array(author).alias("author"))
    baseline = approx_author_counts(works).first()
    with_duplicates = approx_author_counts(works.union(works).repartition(3)).first()
    assert abs(baseline.n_authors - 200_000) < 10_000 and baseline.n_affiliations == 0
    assert (with_duplicates.n_works, with_duplicates.n_authors) == (
        400_000,
        baseline.n_authors,
    )


def test_citation_percentiles(spark, folder):
    with connect_duckdb(folder) as connection:
        citations_by_year = connection.sql(
            f"""SELECT {YEAR}, list(is_referenced_by_count) FROM works
                WHERE {ARTICLE} AND is_referenced_by_count IS NOT NULL GROUP BY 1"""
        ).fetchall()
    estimates = {
        year: stats
        for year, *stats in collect_rows(
            descriptives.citation_percentiles(spark, folder)
        )
    }
    assert len(estimates) == len(citations_by_year)
    for year, counts in citations_by_year:
        n_works, *percentiles = estimates[year]
        assert n_works == len(counts) and set(percentiles) <= set(counts)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert np.mean(np.less(counts, value)) <= quantile + 0.005
            assert np.mean(np.less_equal(counts, value)) >= quantile - 0.005
