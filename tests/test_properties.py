"""Tests for invariants that must hold between operators for any input."""

from collections import Counter

import pytest

from litsieve.operators import authors, corpus, descriptives, search, sections
from litsieve.plans.tables import table, tables
from tests.support import assert_same_rows, collect_rows


def test_adding_a_keyword_never_adds_rows(spark, odd):
    works = table(spark, odd, "works")
    keywords = ["a", "mortality", "<p>", "smoke|trees"]
    corpora = [
        Counter(collect_rows(corpus.select_corpus(works, keywords[:n])))
        for n in range(5)
    ]
    assert all(superset >= subset for superset, subset in zip(corpora, corpora[1:]))
    assert corpora[0] > corpora[-1] > Counter()


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_top_hits_are_a_prefix_of_the_full_ranking(spark, given, k):
    inputs = tables(spark, given, "papers", "paper_vectors", "questions")
    top_k_df = search.semantic_search(*inputs).filter(f"rank <= {k}")
    expected = collect_rows(top_k_df.groupBy("question_id", "uuid").min("rank"))
    assert_same_rows(
        collect_rows(search.top_hits(*inputs, k).drop("cos_sim")), expected
    )


def test_wide_and_long_author_formats_match(spark, odd):
    works = table(spark, odd, "works")
    long_df = authors.explode_authors(works).filter("auth_num = 3")
    wide_df = authors.widen_authors(works).filter("array_size(author) >= 3")
    assert_same_rows(
        collect_rows(long_df, "doi", "given", "family", "affiliation"),
        collect_rows(wide_df, "doi", "given_3", "family_3", "affiliation_3"),
    )


def test_section_text_is_independent_of_page_size_and_partitioning(
    spark, odd, monkeypatch
):
    blocks = table(spark, odd, "doc_blocks")
    expected = collect_rows(sections.section_text(blocks))
    monkeypatch.setattr("litsieve.primitives.running.PAGE_BITS", 1)
    assert_same_rows(
        collect_rows(sections.section_text(blocks.repartition(7))), expected
    )


def test_adjacent_year_ranges_add_up_to_unbounded_phrase_search(spark, odd):
    def count_by_year(**year_bounds):
        matches = descriptives.phrase_search(
            table(spark, odd, "works"), "heat waves", fields=["year"], **year_bounds
        )
        return Counter(collect_rows(matches.dropna()))

    assert (
        count_by_year(to_year=2020) + count_by_year(from_year=2021)
        == count_by_year()
        > count_by_year(from_year=2021)
    )
