"""Tests for author profile edge cases and shuffle behavior. All names and DOIs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from litsieve.operators.authors import author_profiles
from litsieve.plans.tables import table
from tests.support import assert_same_rows, frame, get_physical_plan, collect_rows

WORKS_SCHEMA = """doi string, year int, is_referenced_by_count bigint,
    author array<struct<given: string, family: string>>"""
ADA = ("Ada", "Ng")
BO = ("Bo", "Li")
CY = ("Cy", "Oh")
BLANK = ("", "")
# Enough rows for an author name to be treated as a skewed key.
LARGE_COUNT = 10_000

EDGE_CASE_WORKS = [
    # The most cited version of this work is neither the oldest nor the one with Ada as first author.
    ("10.1/a", 2020, 9, [BO, ADA]),
    ("10.1/a", 2020, 9, [BO, ADA]),
    ("10.1/a", 2018, 1, [ADA, CY, ADA]),
    ("10.1/a", 2023, None, [BO]),
    ("10.1/A", None, 2, [None, ADA]),
    # Rows with a null DOI count as one work.
    (None, 2019, 2, [("Ada", None), (None, "Ng"), ADA]),
    (None, 2021, 1, [BO, ADA]),
    ("10.1/b", None, None, [BLANK]),
    ("10.1/c", None, None, [BLANK]),
    ("10.1/c", None, -3, [BLANK]),
    ("10.1/d", 2020, 5, []),
    ("10.1/e", 2020, 5, None),
]
EDGE_CASE_PROFILES = [
    (*ADA, 3, 1, 2018, 2021, 13, 2),
    (*BO, 2, 2, 2020, 2023, 10, 1),
    (*CY, 1, 0, 2018, 2018, 1, 1),
    (*BLANK, 2, 2, None, None, -3, 0),
]


def name(given, family):
    return F.struct(
        F.lit(given).alias("given"), F.lit(family).cast("string").alias("family")
    )


def get_shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_authorships_are_shuffled_once(spark, given):
    assert get_shuffle_keys(author_profiles(table(spark, given, "works"))) == [
        "given, family"
    ]


def test_shuffle_partitions_scale_with_authorship_count(spark):
    def get_partition_count(n_works):
        works = spark.range(n_works).select(
            F.array(name("Bo", F.col("id"))).alias("author")
        )
        return int(
            re.search(
                r"hashpartitioning\(.*?, (\d+)\)",
                get_physical_plan(author_profiles(works)),
            )[1]
        )

    assert get_partition_count(1_000_000) == 2 * get_partition_count(500_000)


@pytest.mark.parametrize("copies", [1, LARGE_COUNT])
def test_edge_case_profiles_match_with_and_without_skew(spark, copies):
    works = frame(spark, WORKS_SCHEMA, *EDGE_CASE_WORKS).crossJoin(spark.range(copies))
    assert_same_rows(collect_rows(author_profiles(works)), EDGE_CASE_PROFILES)


def test_empty_input_returns_no_profiles(spark):
    assert collect_rows(author_profiles(frame(spark, WORKS_SCHEMA))) == []


def test_skewed_author_is_split_across_partitions(spark):
    works = spark.range(LARGE_COUNT).select(
        F.col("id").cast("string").alias("doi"),
        F.col("id").alias("is_referenced_by_count"),
        F.array(name("Bo", F.col("id")), name(*ADA)).alias("author"),
    )
    profiles = author_profiles(works)
    assert "given, family, doi" in get_shuffle_keys(profiles)

    skewed_profile = (
        *ADA,
        LARGE_COUNT,
        0,
        None,
        None,
        sum(range(LARGE_COUNT)),
        LARGE_COUNT // 2,
    )
    other_profiles = [
        ("Bo", str(n), 1, 1, None, None, n, min(n, 1)) for n in range(LARGE_COUNT)
    ]
    assert_same_rows(collect_rows(profiles), [skewed_profile, *other_profiles])
