"""Tests for incremental stream processing and recovery after a restart."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from litsieve.encoders import HashingEncoder
from litsieve.operators import questions as keyword_questions
from litsieve.plans import streams_sql
from litsieve.plans.tables import table, table_path, tables
from litsieve.sources import journal
from litsieve.sources.series import FolderSeries
from litsieve.streaming import alerts, corpus, fulltext, hits, inbox, works
from tests.support import assert_matches_sql, frame, record, collect_rows, write_shard

SECONDS_PER_DAY = 86_400


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a helper that runs a stream and fails it between the write and the batch commit."""

    def run_until_failure(start_query):
        original_write = FolderSeries.write

        def write_then_fail(series, *args, **kwargs):
            original_write(series, *args, **kwargs)
            if series.label != "listing":
                raise InterruptedError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(FolderSeries, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_query().awaitTermination()

    return run_until_failure


def test_stream_works_keeps_latest_record_without_double_counting(
    store, tmp_path, monkeypatch, stop_after_writing
):
    monkeypatch.setattr(journal, "BATCHES_PER_SNAPSHOT", 2)
    dump_dir = tmp_path / "new dump"

    def start_query():
        return works.stream_works(store, str(dump_dir), files_per_batch=2)

    def make_work(doi, title):
        return record(doi, title=[title])

    write_shard(
        dump_dir / "1.json.gz",
        [make_work("a", "1"), make_work("b", "1"), make_work(None, "1")],
        99 * SECONDS_PER_DAY,
    )
    write_shard(
        dump_dir / "x/2.json.gz",
        [make_work("a", "2"), make_work("a", None)],
        99 * SECONDS_PER_DAY,
    )
    write_shard(dump_dir / "3.json.gz", "made-up error page", 99 * SECONDS_PER_DAY)
    stop_after_writing(start_query)
    start_query().awaitTermination()
    write_shard(
        dump_dir / "z-late.json.gz",
        [make_work("a", "old"), make_work("c", "old")],
        SECONDS_PER_DAY,
    )
    start_query().awaitTermination()

    assert sorted(
        collect_rows(
            works.read_current_works(store), "doi", "path", "title", "n_received"
        )
    ) == [
        ("a", "x/2.json.gz", None, 4),
        ("b", "1.json.gz", "1", 1),
        ("c", "z-late.json.gz", "old", 1),
    ]
    assert collect_rows(
        inbox.unreadable_shards(store, "live_works").read(), "path"
    ) == [("3.json.gz",)]


def test_discovers_hidden_and_empty_shards_and_preserves_mtime_precision(
    store, tmp_path
):
    dump_dir = tmp_path / "dump"
    for name in ("_3.json.gz", "_late/4.json.gz", ".5.json.gz"):
        write_shard(dump_dir / name, [record(name)])
    write_shard(dump_dir / "newer.json.gz", [record("a")], SECONDS_PER_DAY + 0.0009)
    write_shard(dump_dir / "older.json.gz", [record("a")], SECONDS_PER_DAY + 0.0001)
    (dump_dir / "nothing.json.gz").touch()
    works.stream_works(store, str(dump_dir)).awaitTermination()
    paths = sorted(
        path for (path,) in collect_rows(works.read_current_works(store), "path")
    )
    assert paths == [".5.json.gz", "_3.json.gz", "_late/4.json.gz", "newer.json.gz"]
    unreadable_df = inbox.unreadable_shards(store, "live_works").read()
    assert collect_rows(unreadable_df, "path") == [("nothing.json.gz",)]


def test_shards_are_not_reprocessed_after_arrival_log_compaction(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(inbox, "LISTINGS_PER_DIGEST", 2)
    for shard_id in range(4):
        write_shard(tmp_path / "dump" / f"{shard_id}.json.gz", [record(str(shard_id))])
        works.stream_works(store, str(tmp_path / "dump")).awaitTermination()
    known_shards = FolderSeries(
        store.spark, f"{store.folder('live_works')}/_known_shards", "through_listing"
    )
    assert sorted(collect_rows(known_shards.read())) == [("0.json.gz",), ("1.json.gz",)]
    received_counts = collect_rows(works.read_current_works(store), "doi", "n_received")
    assert sorted(received_counts) == [(str(shard_id), 1) for shard_id in range(4)]


def test_stream_corpus_upserts_and_deletes_papers_and_vectors(request, store, tmp_path):
    batches = [
        (20, {"a": "heat", "b": "heat"}, {"a": 1, "b": 1}),
        (30, {"a": "cold", "b": "more heat", "c": "cold"}, {"b": 2}),
        (10, {"a": "heat", "c": "heat", "d": "a b heat"}, {"b": 2, "d": 3}),
    ]
    (tmp_path / "dump").mkdir()
    query = corpus.stream_corpus(
        store,
        str(tmp_path / "dump"),
        "heat",
        HashingEncoder(1),
        interval="100 milliseconds",
    )
    request.addfinalizer(query.stop)
    arrival_log = FolderSeries(
        store.spark, f"{store.folder('live_papers')}/arrivals", "listing"
    )
    for day, abstracts, expected_word_counts in batches:
        records = [
            record(doi, abstract=abstract) for doi, abstract in abstracts.items()
        ]
        write_shard(tmp_path / "next.tmp", records, day * SECONDS_PER_DAY)
        (tmp_path / "next.tmp").rename(tmp_path / f"dump/{day}.json.gz")
        deadline = time.monotonic() + 60
        while arrival_log.read().filter(f"path = '{day}.json.gz'").isEmpty():
            assert time.monotonic() < deadline
        # Wait twice: the first call may return after a poll that began before the shard was logged.
        query.processAllAvailable()
        query.processAllAvailable()
        doi_by_uuid = dict(
            collect_rows(corpus.read_current_corpus(store), "uuid", "doi")
        )
        vectors = collect_rows(corpus.read_current_vectors(store))
        assert len(doi_by_uuid) == len(vectors)
        assert {
            doi_by_uuid[uuid]: vector[0] for uuid, vector in vectors
        } == expected_word_counts
    with pytest.raises(ValueError, match="was written with"):
        corpus.stream_corpus(store, str(tmp_path / "dump"), "cold", HashingEncoder(1))


def test_each_alert_is_sent_once(
    spark, store, tmp_path, monkeypatch, stop_after_writing
):
    questions_df = frame(
        spark, "question_id long, keywords array<string>", (1, ["heat"]), (2, ["cold"])
    )
    monkeypatch.setattr(journal, "BATCHES_PER_SNAPSHOT", 1)
    known_dois_df = frame(spark, "doi string", ("known",), ("known",))

    def start_query():
        return alerts.stream_alerts(
            store, str(tmp_path / "dump"), questions_df, known_dois_df
        )

    first_batch = [
        record(doi, abstract="heat") for doi in ("a", "a", "b", "known", None)
    ]
    write_shard(tmp_path / "dump/1.json.gz", first_batch, 50 * SECONDS_PER_DAY)
    stop_after_writing(start_query)
    second_batch = [
        record("a", abstract="heat and cold"),
        record("b", type="book"),
        record("KNOWN", abstract="cold"),
    ]
    write_shard(tmp_path / "dump/2.json.gz", second_batch, SECONDS_PER_DAY)
    monkeypatch.setattr(keyword_questions, "MAX_INLINE_QUESTIONS", 1)
    start_query().awaitTermination()
    sent_alerts = collect_rows(alerts.read_sent_alerts(store), "question_id", "doi")
    assert sorted(sent_alerts) == [(1, "a"), (1, "b"), (2, "KNOWN"), (2, "a")]


def stream_in_two_parts(source_path, folder, start_query, stop_after_writing):
    source_table = pq.read_table(source_path)
    folder.mkdir()
    pq.write_table(source_table.slice(source_table.num_rows // 2), folder / "0.parquet")
    stop_after_writing(start_query)
    pq.write_table(
        source_table.slice(0, source_table.num_rows // 2), folder / "1.parquet"
    )
    start_query().awaitTermination()


def test_top_hits_are_unaffected_by_batching_and_restarts(
    spark, store, odd, tmp_path, stop_after_writing
):
    input_dir = tmp_path / "inbox"
    static_dfs = tables(spark, odd, "papers", "questions")

    def start_query():
        return hits.stream_top_hits(store, str(input_dir), *static_dfs)

    stream_in_two_parts(
        table_path(odd, "paper_vectors"), input_dir, start_query, stop_after_writing
    )
    assert_matches_sql(store.read("top_hits"), odd, streams_sql.STREAM_TOP_HITS)


def test_daily_counts_are_unaffected_by_batching_and_restarts(
    spark, store, odd, tmp_path, stop_after_writing
):
    input_dir = tmp_path / "inbox"
    papers_df = table(spark, odd, "papers")

    def start_query():
        return fulltext.stream_fulltext_progress(store, str(input_dir), papers_df)

    stream_in_two_parts(
        table_path(odd, "pdf_files"), input_dir, start_query, stop_after_writing
    )
    assert_matches_sql(
        store.read("fulltext_progress"), odd, streams_sql.STREAM_FULLTEXT_PROGRESS
    )
