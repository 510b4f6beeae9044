"""Check that results stay correct when shuffle output is lost mid-job, as on executor failure."""

import pytest

from litsieve.llm.near_duplicates import near_duplicate_groups
from litsieve.llm.repeats import cut_repeats
from tests.llm import test_near_duplicates, test_repeats
from tests.llm.support import corpus, apply_random_edits, prose
from tests.support import assert_same_rows, collect_rows
from tests.test_recovery import ShuffleFailureInjector


@pytest.mark.parametrize(
    ("operator", "brute_force"),
    [
        (near_duplicate_groups, test_near_duplicates.brute_force),
        (cut_repeats, test_repeats.brute_force),
    ],
)
def test_recovers_from_lost_shuffle_output(spark, monkeypatch, operator, brute_force):
    docs = [(n, apply_random_edits(prose(150, n % 20), n % 3, n)) for n in range(80)]
    docs_df = corpus(spark, docs).repartition(4)
    injector = ShuffleFailureInjector(spark)
    checkpoint = type(docs_df).checkpoint
    monkeypatch.setattr(
        type(docs_df), "checkpoint", lambda df: checkpoint(injector.strike(df))
    )
    assert_same_rows(collect_rows(operator(docs_df).drop("text")), brute_force(docs))
    assert injector.losses > 4
