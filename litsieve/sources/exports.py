"""Read CSV exports from citation managers, using each file's own header.

Spark's CSV source applies one header to all files and rewrites line breaks inside quotes, so the
files are parsed with built-in expressions instead. Only empty fields are null; values are not
trimmed and types are not inferred.
"""

import codecs
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.schemas import BIBLIOGRAPHY_ENTRY, TEXT_FILE
from litsieve.sources.files import Folder, append_content

# Files are read and emitted in chunks of about this size.
PIECE_BYTES = 4 << 20

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
# A record cannot start with a line ending, so blank lines are skipped.
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"

# When splitting a file, a record is complete only if its quotes are closed and it ends in a newline.
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'
_CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\n"
_HEADER = re.compile(rf"\ufeff?+(?:\r?\n)*+{_CLOSED_RECORD}")
_CLOSED_RECORDS = re.compile(rf"(?:{_CLOSED_RECORD})*+")

_ACCEPTED = "array_size(lacking) <=> 0"


class Exports:
    """Parses a DataFrame of CSV files (path, content), given the key and abstract column headers.

    Headers are matched in lowercase, with spaces replaced by '_'. A file may span several rows
    that each start with its header, as produced by `read_pieces`.
    """

    def __init__(
        self, files: DataFrame, key: str = "key", abstract: str = "abstract_note"
    ):
        required = {
            "uuid": _normalize_header(F.lit(key)),
            "abstract": _normalize_header(F.lit(abstract)),
        }
        self._headers = {
            name: F.lit(name) for name in BIBLIOGRAPHY_ENTRY.names
        } | required
        text = F.regexp_replace("content", "\\A\ufeff", "")
        header = F.transform(
            _parse_fields(F.regexp_extract("text", _RECORD, 0)), _normalize_header
        )
        self._files = (
            files.select("path", text.alias("text"))
            .withColumn("header", header)
            .withColumn(
                "lacking", F.array_except(F.array(*required.values()), "header")
            )
        )

    def rejected(self) -> DataFrame:
        """Return (path, problem) for files that cannot be decoded or lack a required column."""
        reason = F.concat(F.lit("no column "), F.array_join("lacking", " or "))
        reason = F.coalesce(reason, F.lit("not a readable CSV file")).alias("problem")
        return (
            self._files.filter(f"NOT ({_ACCEPTED})").select("path", reason).distinct()
        )

    def entries(self) -> DataFrame:
        """Return one row per record in the valid files, with extra columns in `other_fields`."""
        lines = F.regexp_extract_all("text", F.lit(_RECORD), 0)
        records = (
            self._files.filter(_ACCEPTED)
            .hint("rebalance")
            .select("path", "header", F.posexplode(lines).alias("line", "record"))
            .filter(F.col("line") > 0)
            .select("path", "header", _parse_fields(F.col("record")).alias("values"))
        )
        columns = [
            _get_value_by_header(header).alias(name)
            for name, header in self._headers.items()
        ]
        extra_headers = F.array_except(
            F.array_compact("header"), F.array(*self._headers.values())
        )
        other_fields = F.map_from_arrays(
            extra_headers, F.transform(extra_headers, _get_value_by_header)
        )
        return records.select("path", *columns, other_fields.alias("other_fields"))


def read_pieces(listing: DataFrame, folder: str, suffix: str = "") -> DataFrame:
    """Stream the listed CSV files into (path, modified_at, content), split at record boundaries.

    Each split starts with its file's header. A non-UTF-8 file yields one row with null content.
    """
    source = Folder.at(listing.sparkSession, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = source.open()

        def read_chunks(path: str) -> Iterator[str]:
            with filesystem.open_input_stream(prefix + path) as stream:
                yield from codecs.iterdecode(
                    iter(lambda: stream.read(PIECE_BYTES), b""), "utf-8"
                )

        def split_file(path: str) -> Iterable[str | None]:
            # Files are accepted or rejected whole, so validate the encoding before splitting.
            try:
                tail = deque(read_chunks(path), maxlen=2)
            except UnicodeDecodeError:
                return [None]
            return (
                _split_csv_records(read_chunks(path))
                if len(tail) > 1
                else ["".join(tail)]
            )

        for batch in batches:
            paths = enumerate(batch["path"].to_pylist())
            yield from append_content(
                batch, ((i, text) for i, path in paths for text in split_file(path))
            )

    files = listing.filter(F.col("path").endswith(suffix))
    return files.select("path", "modified_at").mapInArrow(read_partition, TEXT_FILE)


def _split_csv_records(chunks: Iterable[str]) -> Iterator[str]:
    buffer = ""
    for chunk in chunks:
        buffer += chunk
        if header := _HEADER.match(buffer):
            end = _CLOSED_RECORDS.match(buffer, header.end()).end()
            yield buffer[:end]
            buffer = header[0] + buffer[end:]
    yield buffer


def _normalize_header(header: Column) -> Column:
    return F.replace(F.lower(header), F.lit(" "), F.lit("_"))


def _parse_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, converting empty fields to null."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            F.when(field.isin("", '""'), None).when(is_quoted, inner).otherwise(field)
        )

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(fields, unquote)


def _get_value_by_header(header: Column) -> Column:
    return F.get("values", (F.array_position("header", header) - 1).cast("int"))
