"""Tests for ingesting dumps from disk. The corrupt shards are synthetic."""

import gzip
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from litsieve.encoders import HashingEncoder
from litsieve.jobs import corpus, ingest, review
from litsieve.operators.corpus import DEFAULT_KEYWORDS
from litsieve.operators.quality import profile_fields
from litsieve.plans.tables import table, tables
from litsieve.sources import dump, files
from litsieve.sources.series import FolderSeries
from litsieve.sources.works import scan_works
from tests.support import assert_same_rows, frame, record, collect_rows, write_shard


@pytest.fixture
def shards(tmp_path):
    folder = tmp_path / "the dump"
    write_shard(
        folder / "0.json.gz", [record("10.5555/a"), record("10.5555/b", author=None)]
    )
    write_shard(folder / "x/y/z/_1.json.gz", [record("10.5555/a", author=[])])
    write_shard(folder / "empty.json.gz", [])
    write_shard(folder / "late.json.gz.tmp", [record("10.5555/never")])
    write_shard(
        folder / "cut.json.gz", json.dumps({"items": [record("10.5555/c")] * 2})[:-9]
    )
    (folder / "cut-gzip.json.gz").write_bytes(gzip.compress(b'{"items": []}')[:-6])
    (folder / "plain.json.gz").write_text('{"items": []}')
    (folder / "nothing.json.gz").touch()
    return folder


CORRUPT_SHARDS = ["cut-gzip.json.gz", "cut.json.gz", "nothing.json.gz", "plain.json.gz"]


def unreadable(spark, output_dir):
    report = ingest.get_ingest_report_store(spark, output_dir).read(
        ingest.UNREADABLE_SHARDS
    )
    return sorted(row.path for row in report.collect())


def test_manifest_reports_status_of_each_shard(store, shards):
    assert_same_rows(
        collect_rows(ingest.check_dump(store, str(shards))),
        [
            ("0.json.gz", "ok", 2, 2, 2),
            ("x/y/z/_1.json.gz", "ok", 1, 1, 1),
            ("empty.json.gz", "ok", 0, 0, 0),
            ("late.json.gz.tmp", "ignored", None, None, None),
            *[(path, "unreadable", None, None, None) for path in CORRUPT_SHARDS],
        ],
    )


def test_rerun_ingests_repaired_shards_without_duplicating_rows(
    spark, shards, tmp_path
):
    output_dir = str(tmp_path / "works")
    assert ingest.ingest_works(spark, str(shards), output_dir).count() == 3
    assert unreadable(spark, output_dir) == CORRUPT_SHARDS

    write_shard(shards / "cut.json.gz", [record("10.5555/c")])
    works = ingest.ingest_works(spark, str(shards), output_dir)
    assert Counter(doi[-1] for (doi,) in collect_rows(works, "doi")) == {
        "a": 2,
        "b": 1,
        "c": 1,
    }
    assert unreadable(spark, output_dir) == [
        path for path in CORRUPT_SHARDS if path != "cut.json.gz"
    ]
    assert spark.read.parquet(output_dir).count() == 4

    papers = corpus.build_corpus(spark, output_dir, "mortality")
    assert min(collect_rows(papers)) == (
        "2948d23a2d",
        "10.5555/a",
        "Heat alert systems",
        "Ng, Ada",
        2020,
        "Adaptation cuts temperature mortality.",
    )
    with pytest.raises(ValueError, match="'flatten_authors': False"):
        ingest.ingest_works(spark, str(shards), output_dir, flatten_authors=True)
    with pytest.raises(ValueError, match="the dump"):
        ingest.ingest_works(spark, str(tmp_path / "another"), output_dir)


def test_resume_reads_manifests_and_rejects_modified_shard(spark, shards, tmp_path):
    folders = str(shards), str(tmp_path / "works")
    ingest.ingest_works(spark, *folders)
    for part_file in tmp_path.glob("works/load=0/*.parquet"):
        part_file.write_text("reading this would fail")
    write_shard(shards / "new.json.gz", [record("10.5555/new")])
    ingest.ingest_works(spark, *folders)
    assert collect_rows(FolderSeries(spark, folders[1], "load").read([1]), "doi") == [
        ("10.5555/new",)
    ]

    write_shard(shards / "0.json.gz", [record("10.5555/a"), record("10.5555/more")] * 2)
    with pytest.raises(ValueError, match=r"\['0.json.gz'\] changed"):
        ingest.ingest_works(spark, *folders)


def test_flat_directory_listing_is_paginated_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "ENTRIES_PER_PAGE", 7)
    for i in range(50):
        (tmp_path / f"{i}.pdf").write_bytes(b"x" * i)
    listing = collect_rows(
        files.list_files(spark, str(tmp_path)).selectExpr("*", "spark_partition_id()")
    )
    assert sorted(row[:2] for row in listing) == sorted(
        (f"{n}.pdf", n) for n in range(50)
    )
    assert len({row[-1] for row in listing}) > 1


def test_undeclared_subfields_are_inferred_and_profiled(spark, shards, tmp_path):
    author = {
        "family": "Ng",
        "suffix": "Jr",
        "affiliation": [{"id": [{"id-type": "ROR"}]}, {}],
    }
    extra_fields = {
        "reference": [{"key": "r", "it's `odd`": 1.5}, {"key": "r", "void": None}],
        "x": 1,
    }
    drifted_record = record(
        "c",
        author=[author, author],
        created={"Date.Time": "2", "mixed": 1},
        **extra_fields,
    )
    write_shard(
        shards / "odd.json.gz",
        [drifted_record, record("d", created={"mixed": [True], "none": {}})],
    )
    ingest_args = spark, str(shards), str(tmp_path / "works"), ["reference", "absent"]

    works = ingest.ingest_all_subfields(*ingest_args)
    assert unreadable(spark, ingest_args[2]) == CORRUPT_SHARDS
    assert works.filter("doi = 'c'").first().reference == [(1.5, "r"), (None, "r")]
    field_stats = {
        field: counts for field, *counts in collect_rows(profile_fields(works))
    }
    assert field_stats["doi"] == [5, 5, 4] and field_stats["created_mixed"] == [2, 2, 2]
    for field in ("author_suffix", "author_affiliation_id_id_type", "reference_key"):
        assert field_stats[field] == [1, 2, 1]
    assert field_stats.keys().isdisjoint(
        {"x", "absent", "created_none", "reference_void"}
    )

    write_shard(shards / "later.json.gz", [record("e", absent={"now": True})])
    updated_works = ingest.ingest_all_subfields(*ingest_args)
    assert Counter(collect_rows(updated_works, "absent_now")) == {
        (None,): 5,
        (True,): 1,
    }


def test_incremental_merges_write_only_changed_rows(spark, store, given, tmp_path):
    works = ingest.write_works(store, table(spark, given, "works"))
    rows = collect_rows(works, "doi", "abstract")
    doi_counts = Counter(doi.lower() for doi, _ in rows)
    backfill_doi, upsert_doi, *_ = (
        doi for doi, text in rows if text is None and doi_counts[doi.lower()] == 1
    )
    write_shard(
        tmp_path / "dump/0.json.gz", [record(upsert_doi), record("10.5555/new")]
    )
    ingest.upsert_works(store, str(tmp_path / "dump"))
    entries = frame(spark, "doi string, abstract string", (backfill_doi, "Found."))
    backfilled = ingest.fill_missing_abstracts(store, entries)

    assert [store.versions("works").read([n]).count() for n in (1, 2)] == [2, 1]
    assert scan_works(spark, store.folder("works")).count() == works.count() + 1
    n_abstracts = works.filter("abstract IS NOT NULL").count() + 2
    source_counts = Counter(
        source for (source,) in collect_rows(backfilled, "abstract_source") if source
    )
    assert source_counts == {"registry": n_abstracts, "bibliography": 1}


def test_interrupted_ingest_preserves_committed_loads(spark, tmp_path, monkeypatch):
    for i in range(12):
        write_shard(tmp_path / f"dump/{i}.json.gz", [record(f"10.5555/{i}")])
    folders = (str(tmp_path / "dump"), str(tmp_path / "works"))
    original_write = FolderSeries.write

    def fail_after_first_write(series, *args, **kwargs):
        if series.numbers():
            raise InterruptedError
        return original_write(series, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderSeries, "write", fail_after_first_write)
        ingest.ingest_works(spark, *folders, bytes_per_load=1500)
    assert 0 < spark.read.parquet(folders[1]).count() < 12
    works = ingest.ingest_works(spark, *folders)
    assert_same_rows(collect_rows(works, "doi"), [(f"10.5555/{i}",) for i in range(12)])


def test_wide_output_respects_row_limits_and_preserves_nested_fields(spark, tmp_path):
    authors = [{"family": f"F{n}", "ORCID": "o", "affiliation": [{}]} for n in range(6)]
    links = [{"URL": "u", "content-type": "application/pdf"}]
    items = [record(str(n), author=authors, link=links) for n in range(25)]
    write_shard(tmp_path / "dump/0.json.gz", [*items, record("unsigned", author=None)])
    ingest.ingest_works(
        spark, str(tmp_path / "dump"), str(tmp_path / "works"), 10, 4, True
    )

    output_files = [
        pq.ParquetFile(path) for path in tmp_path.glob("works/load=*/*.parquet")
    ]
    row_groups = [
        file.metadata.row_group(n)
        for file in output_files
        for n in range(file.num_row_groups)
    ]
    assert max(file.metadata.num_rows for file in output_files) == 10
    assert max(group.num_rows for group in row_groups) == 4
    rows = [row for file in output_files for row in file.read().to_pylist()]
    assert len(rows) == 25
    assert [author["orcid"] for author in rows[0]["author"]] == ["o"] * 4
    assert rows[0]["link"][0]["content_type"] == "application/pdf"
    assert (rows[0]["family_4"], rows[0]["affiliation_4"]) == ("F3", [])


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    malformed_record = record(
        "a", title="no list", published={"date-parts": [["soon"]]}
    )
    write_shard(tmp_path / "0.json.gz", [malformed_record, 5, record("b")])
    records = dump.extract_records(dump.read_dump(spark, str(tmp_path / "0.json.gz")))
    assert collect_rows(records, "position", "doi", "title") == [
        (0, "a", None),
        (1, None, None),
        (2, "b", "Heat alert systems"),
    ]


def test_upsert_merges_full_records_and_is_idempotent(spark, store, odd):
    works, dump_shards = tables(spark, odd, "works", "dump_shards")
    ingest.upsert_works(store, dump_shards, initial=works)
    first_run_rows = collect_rows(store.read("works"))
    actions = {
        action
        for (action,) in collect_rows(ingest.upsert_works(store, dump_shards), "action")
    }
    assert actions == {"updated", "kept"}
    assert store.read("works").dtypes == works.dtypes
    assert_same_rows(collect_rows(store.read("works")), first_run_rows)
    assert not store.read("works_unreadable_shards").isEmpty()
    assert scan_works(spark, store.folder("works")).count() == len(first_run_rows)


def test_upsert_into_the_wide_layout(spark, store, odd, shards):
    works_with_note = table(spark, odd, "works_flat").selectExpr(
        "*", "'checked' AS note"
    )
    merged = ingest.upsert_works(store, str(shards), initial=works_with_note)
    inserted = merged.filter("action = 'inserted'").orderBy("doi")
    assert collect_rows(inserted, "doi", "year") == [
        ("10.5555/a", 2020),
        ("10.5555/b", 2020),
    ]
    assert "family_4" in merged.columns
    assert set(collect_rows(merged, "action", "note")) == {
        ("kept", "checked"),
        ("inserted", None),
    }


def test_corpus_refresh_and_abstract_backfill_are_idempotent(spark, store, odd):
    works, papers, entries = tables(spark, odd, "works", "papers", "bibliography")
    snapshots = []
    for _ in range(2):
        corpus.refresh_corpus(store, works, initial=papers)
        ingest.fill_missing_abstracts(store, entries, initial=works)
        snapshots.append(
            collect_rows(store.read("papers")) + collect_rows(store.read("works"))
        )
    assert_same_rows(*snapshots)
    expected = works.drop("abstract")
    assert_same_rows(
        collect_rows(store.read("works"), *expected.columns), collect_rows(expected)
    )


def test_review_recomputes_only_changed_stages(store, tmp_path):
    records = [record("10.5555/a")] * 2 + [
        record(doi, abstract=" ".join(DEFAULT_KEYWORDS)) for doi in ("10.5555/a", None)
    ]
    write_shard(tmp_path / "dump/0.json.gz", records)
    write_shard(tmp_path / "dump/1.json.gz", "")

    def run_review(keywords):
        review_args = str(tmp_path / "dump"), keywords, HashingEncoder(), "cuts"
        return sorted(
            collect_rows(
                review.review_from_dump(store, *review_args), "rank", "cos_sim"
            )
        )

    assert (
        run_review(DEFAULT_KEYWORDS)
        == run_review(DEFAULT_KEYWORDS)
        == [(1, 0.5), (2, 0.5), (3, 0), (4, 0)]
    )
    assert store.version("papers") == store.version("papers_embed_abstracts") == 0
    assert run_review("cuts") == [(1, 0.5), (2, 0.5)]
    assert store.version("papers") == store.version("papers_embed_abstracts") == 1
