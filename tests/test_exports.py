"""Tests for reading CSV exports. All entries and malformed files are synthetic."""

import csv
import io
import random

from litsieve.encoders import HashingEncoder
from litsieve.jobs.corpus import import_bibliography
from litsieve.jobs.embedding import embed_bibliography
from litsieve.sources import exports
from litsieve.sources.files import read_text_files
from tests.support import assert_same_rows, frame, collect_rows


def entries(spark, *contents):
    files = frame(
        spark,
        "path string, content string",
        *[(str(n), c) for n, c in enumerate(contents)],
    )
    return exports.Exports(files).entries()


def test_special_characters_round_trip(spark):
    rng, contents, expected = random.Random(1), [], []
    for file_index in range(60):
        header = rng.sample(["Key", "ABSTRACT NOTE", "title", "Manual.Tags"], 4)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(
            buffer, header, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        for _ in range(rng.randrange(5)):
            tokens = ['"', ",", "\n", "\r\n", "\r", " ", "\\", "NA", "é", "\ufeff", "#"]
            row = {
                name: "".join(rng.choices(tokens, k=rng.randrange(4)))
                for name in header
            }
            writer.writerow(row)
            buffer.write(rng.choice(["", "\n", "\r\n"]))
            expected.append(
                (str(file_index), *[row[name] or None for name in sorted(header)])
            )
        body = rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
        contents.append(rng.choice(["", "\ufeff", "\ufeff\r\n"]) + body)
    columns = "path", "abstract", "uuid", "other_fields.`manual.tags`", "title"
    assert_same_rows(collect_rows(entries(spark, *contents), *columns), expected)


def test_parses_ragged_rows_and_large_fields(spark):
    large_field = 'say ""x"", ' * 20_000
    content = (
        f'key,abstract_note,doi\na\nb,5" disk,c,surplus\n ,x\ry\nd,"{large_field}"'
    )
    assert sorted(collect_rows(entries(spark, content), "uuid", "abstract", "doi")) == [
        (" ", "x\ry", None),
        ("a", None, None),
        ("b", '5" disk', "c"),
        ("d", large_field.replace('""', '"'), None),
    ]


def test_extra_columns_are_preserved_in_map_column(spark):
    for names in (["url"], ["uuid", "path", *[f"c{n}" for n in range(600)], "url"]):
        names_csv = ",".join(names)
        row = entries(
            spark, f"key,abstract_note,{names_csv.upper()}\n1,2,{names_csv}"
        ).first()
        assert (row.uuid, row.path, row.other_fields) == (
            "1",
            "0",
            dict(zip(names, names)),
        )


def test_large_file_is_chunked_at_record_boundaries(store, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "PIECE_BYTES", 37)
    rng = random.Random(2)
    rows = [
        (str(n), "x" + "".join(rng.choices('",\n\ré ', k=n % 30))) for n in range(300)
    ]
    with open(tmp_path / "large.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("Key", "Abstract Note"), *rows])
        file.write('inch,5" disk\nlast,no line end')
    (tmp_path / "torn.csv").write_bytes((tmp_path / "large.csv").read_bytes() + b"\xff")
    paths = [str(tmp_path / name) for name in ("large.csv", "torn.csv")]

    chunks = collect_rows(
        read_text_files(store.spark, paths[0], read=exports.read_pieces), "content"
    )
    assert max(len(content) for (content,) in chunks) < 150
    imported = collect_rows(import_bibliography(store, paths), "uuid", "abstract")
    assert_same_rows(imported, [*rows, ("inch", '5" disk'), ("last", "no line end")])
    assert collect_rows(store.read("bibliography_rejected_files"), "path") == [
        ("torn.csv",)
    ]


def test_directory_import_reports_rejected_files(store, tmp_path):
    files = {
        "a.csv": b"Key,Abstract Note,Pages\nK1,heat heat,9\nK2,,\n",
        "b.csv": b"Title,Key\nT,K3\n",
        "c.csv": b"",
        "d.csv": b"\xff\xfe",
    }
    (tmp_path / "exports").mkdir()
    for name, content in files.items():
        (tmp_path / "exports" / name).write_bytes(content)

    vectors = embed_bibliography(
        store, str(tmp_path / "exports"), "library", HashingEncoder(1)
    )
    assert (
        collect_rows(vectors)
        == collect_rows(store.read("library_embed_abstracts"))
        == [("a.csv", "K1", [2.0])]
    )
    pages = collect_rows(store.read("library"), "uuid", "other_fields.pages")
    assert sorted(pages) == [("K1", "9"), ("K2", None)]
    assert sorted(collect_rows(store.read("library_rejected_files"))) == [
        ("b.csv", "no column abstract_note"),
        ("c.csv", "no column key or abstract_note"),
        ("d.csv", "not a readable CSV file"),
    ]


def test_imports_file_list_with_custom_column_names(store, tmp_path):
    (tmp_path / "1.csv").write_text("Entry ID,Summary,Key\n1,text,k")
    (tmp_path / "2.csv").write_text("summary,ENTRY ID\nmore,2")
    paths = [str(tmp_path / name) for name in ("1.csv", "2.csv")]
    imported = import_bibliography(store, paths, "library", "entry id", "SUMMARY")
    expected = [("1", "text", "k"), ("2", "more", None)]
    assert (
        sorted(collect_rows(imported, "uuid", "abstract", "other_fields.key"))
        == expected
    )
