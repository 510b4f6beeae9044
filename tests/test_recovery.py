"""Tests that results stay correct when shuffle output is lost mid-job, as on executor failure."""

import pytest

from litsieve.operators.authors import coauthor_groups
from litsieve.operators.search import semantic_search
from litsieve.operators.sections import section_text
from litsieve.plans.tables import tables
from tests.support import assert_same_rows


class ShuffleFailureInjector:
    """Executes a plan, then unregisters one map output from each of its shuffles."""

    def __init__(self, spark):
        self.tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
        self.losses = 0

    def strike(self, df):
        existing_shuffle_ids = self.shuffles()
        df._jdf.queryExecution().executedPlan().execute().count()
        for shuffle_id in self.shuffles() - existing_shuffle_ids:
            status = self.tracker.shuffleStatuses().get(shuffle_id)
            if (
                status.isDefined()
                and (map_status := status.get().mapStatuses()[0]) is not None
            ):
                self.tracker.unregisterMapOutput(shuffle_id, 0, map_status.location())
                self.losses += 1
        return df

    def shuffles(self):
        return set(
            map(int, self.tracker.shuffleStatuses().keys().mkString(" ").split())
        )


@pytest.mark.parametrize(
    "operator, names",
    [
        (semantic_search, ["papers", "paper_vectors", "questions"]),
        (coauthor_groups, ["works"]),
        (section_text, ["doc_blocks"]),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, odd, monkeypatch, configure, operator, names
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = [df.repartition(4) for df in tables(spark, odd, *names)]
    expected = operator(*inputs).collect()

    injector = ShuffleFailureInjector(spark)
    dataframe_cls = type(inputs[0])
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(injector.strike(df))
    )
    recovered = injector.strike(operator(*inputs)).collect()
    assert injector.losses > 2
    assert_same_rows(recovered, expected)
