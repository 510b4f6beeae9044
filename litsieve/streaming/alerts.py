"""Alerts for newly registered articles that match a saved question's keywords."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from litsieve.functions.records import paper_id
from litsieve.operators.corpus import filter_eligible
from litsieve.operators.questions import KeywordMatcher
from litsieve.schemas import LONG, TEXT, struct
from litsieve.sources.journal import Journal
from litsieve.sources.store import Store
from litsieve.streaming.common import FILES_PER_BATCH, cached, find_matching_keys
from litsieve.streaming.inbox import Inventory, stream_dump_shards

_ALERT_KEYS = ["question_id", "doi"]
_SCHEMA = struct(question_id=LONG, doi=TEXT, uuid=TEXT)


def stream_alerts(
    store: Store,
    dump_folder: str,
    questions_df: DataFrame,
    works_df: DataFrame,
    table: str = "alerts",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    inventory: Inventory | None = None,
) -> StreamingQuery:
    """Append one alert per question and matching DOI that is not already in `works_df`.

    Alerts are deduplicated against the output table, so there is no streaming state to exhaust
    executor memory. The few matches in each micro-batch are looked up in the works and in previous
    alerts, without shuffling either table.
    """
    matcher = KeywordMatcher(questions_df)
    journal = _open_alert_journal(store, table)

    def get_new_alerts(matches_df: DataFrame) -> DataFrame:
        new_df = matches_df.distinct().join(
            find_matching_keys(matches_df, works_df, "doi"), "doi", "left_anti"
        )
        if journal.exists():
            new_df = new_df.join(
                find_matching_keys(matches_df, journal.read(), *_ALERT_KEYS),
                _ALERT_KEYS,
                "left_anti",
            )
        return new_df.select(*_ALERT_KEYS, paper_id("doi").alias("uuid"))

    def write_batch(records_df: DataFrame, batch_id: int) -> None:
        articles_df = filter_eligible(records_df, "doi", "abstract").dropna()
        with cached(matcher.match(articles_df).select(_ALERT_KEYS)) as matches_df:
            journal.add(get_new_alerts(matches_df), batch_id)

    return stream_dump_shards(
        store, dump_folder, table, write_batch, files_per_batch, interval, inventory
    )


def read_sent_alerts(store: Store, table: str = "alerts") -> DataFrame:
    """Read all alerts emitted so far as (question_id, doi, uuid)."""
    return _open_alert_journal(store, table).read()


def _open_alert_journal(store: Store, table: str) -> Journal:
    return Journal(store.spark, store.folder(table), _SCHEMA)
