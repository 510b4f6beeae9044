"""Tests that each query with reference SQL returns the same rows and types as that SQL in DuckDB."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from litsieve import plans
from litsieve.plans import corpus, descriptives, descriptives_sql
from tests.support import assert_matches_sql, collect_rows


def queries_with_sql():
    for module in pkgutil.iter_modules(plans.__path__):
        if module.name.endswith("_sql") and module.name != "common_sql":
            sql_module = importlib.import_module(f"litsieve.plans.{module.name}")
            query_module = importlib.import_module(
                sql_module.__name__.removesuffix("_sql")
            )
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.fixture(scope="module")
def comparisons(request, spark, given, odd):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, sql, tables):
        folder = {"given": given, "odd": odd}[tables]
        assert_matches_sql(query(spark, folder), folder, sql)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize("query, sql", list(queries_with_sql()))
def test_query_matches_reference_sql(request, comparisons, query, sql, tables):
    comparisons[request.node.nodeid].result()


def test_first_authored_works_have_one_id_per_doi(spark, folder):
    result = descriptives.works_by_first_author(spark, folder)
    assert_matches_sql(result.drop("id"), folder, descriptives_sql.FIRST_AUTHORED_WORKS)
    pairs = set(collect_rows(result, "id", "doi"))
    assert pairs and len(pairs) == len({doi for _, doi in pairs}) == len(dict(pairs))


@pytest.mark.parametrize(
    "query",
    [
        descriptives.title_matches_by_year,
        descriptives.title_match_details,
        descriptives.affiliation_counts,
    ],
)
def test_ranked_reports_are_sorted_by_rank(spark, odd, query):
    ranks = [row["rank"] for row in query(spark, odd).collect()]
    assert len(set(ranks)) > 1 and ranks == sorted(ranks)


def test_papers_are_sorted_with_nulls_last(spark, odd):
    authors = [row.first_author for row in corpus.sort_papers(spark, odd).collect()]
    assert authors == sorted(authors, key=lambda author: (author is None, author))
