"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from litsieve.jobs.corpus import build_corpora
from litsieve.jobs.ingest import flatten_records
from litsieve.operators import (
    authors,
    corpus,
    descriptives,
    embeddings,
    search,
    sections,
)
from litsieve.operators.fulltext import missing_fulltext
from litsieve.plans.tables import table, tables
from litsieve.sources import dump
from litsieve.sources.files import list_files
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )


def get_read_schema(df):
    return " ".join(re.findall("ReadSchema: (.*)", get_physical_plan(df)))


def test_corpus_selection_uses_column_pruning_and_pushdown_without_shuffle(
    spark, given
):
    papers = corpus.select_corpus(table(spark, given, "works"))
    plan = get_physical_plan(papers)
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(type,journal-article)" in plan
    assert "author:array<struct<given:string,family:string>>" in get_read_schema(papers)
    assert "link" not in get_read_schema(papers)


def test_shards_are_parsed_once_and_flattened_without_shuffle(spark, given):
    records = dump.extract_records(
        dump.read_dump(spark, table(spark, given, "dump_shards"))
    )
    plan = get_physical_plan(flatten_records(records, flatten_authors=True))
    assert "Exchange" not in plan and plan.count("from_json(") == 1


def test_author_queries_prune_unused_nested_fields(spark, given):
    works = table(spark, given, "works")
    assert "affiliation" not in get_read_schema(authors.author_profiles(works))
    assert "orcid" not in get_read_schema(authors.approx_author_counts(works))
    assert "family" not in get_read_schema(descriptives.affiliation_trends(works))


def test_search_avoids_vector_shuffle_and_applies_partial_group_limit(spark, given):
    plan = get_physical_plan(
        search.top_hits(*tables(spark, given, "papers", "paper_vectors", "questions"))
    )
    scoring_subplan = plan[plan.index("MapInArrow") :].split("FileScan")[0]
    assert "Exchange" not in scoring_subplan
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "operator",
    [sections.section_text, sections.section_html, sections.methods_sections],
)
def test_section_operators_use_two_scans(spark, given, operator):
    plan = get_physical_plan(operator(table(spark, given, "doc_blocks")))
    assert plan.count("FileScan") == 2 and plan.count("Exchange") <= 5


def test_only_vectors_with_duplicate_ids_are_shuffled(spark, given):
    plan = get_physical_plan(
        embeddings.points(*tables(spark, given, "papers", "paper_vectors"))
    )
    unique_plan, duplicate_plan = plan.split("SortAggregate", 1)
    assert (
        "FileScan" in unique_plan
        and "hashpartitioning" not in unique_plan
        and "Sort" not in unique_plan
    )
    assert "LeftSemi" in duplicate_plan


def test_file_listing_is_not_auto_broadcast(spark, given, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    missing_df = missing_fulltext(
        table(spark, given, "papers"), list_files(spark, given)
    )
    assert "Broadcast" not in get_physical_plan(missing_df)


def test_question_filter_prunes_corpus_partitions(spark, store, given):
    corpora = build_corpora(store, *tables(spark, given, "works", "questions"))
    question_corpus = corpora.filter("question_id = 1")
    assert re.search(
        r"PartitionFilters: \[[^\]]*question_id", get_physical_plan(question_corpus)
    )
    assert sorted(question_corpus.drop("question_id").collect(), key=str) == sorted(
        corpus.select_corpus(table(spark, given, "works")).collect(), key=str
    )
