"""Extract text and its page coordinates from PDF files using a pluggable extractor."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from litsieve.schemas import INT, TEXT, struct
from litsieve.sources.files import Folder


class TextRun(NamedTuple):
    """A span of text with its font size and page position, in points from the bottom left."""

    page: int
    x: float
    y: float
    size: float
    text: str


# Returns a file's text runs in reading order, or raises if extraction fails.
Extractor = Callable[[bytes], Iterable[TextRun]]

_LAYOUT_FIELDS = dict.fromkeys(("x", "y", "size"), DoubleType())
_TEXT_RUN_SCHEMA = struct(
    uuid=TEXT, path=TEXT, problem=TEXT, seq=INT, page=INT, **_LAYOUT_FIELDS, text=TEXT
)


def read_text_runs(files: DataFrame, folder: str, extractor: Extractor) -> DataFrame:
    """Extract text runs, numbered by `seq`, from the files (uuid, path) under `folder`.

    A file with no extractable text yields one row with the reason in `problem`.
    """
    source = Folder.at(files.sparkSession, folder)
    schema = to_arrow_schema(_TEXT_RUN_SCHEMA)

    def extract_rows(pdf_bytes: bytes) -> list[dict]:
        try:
            runs = [
                {"seq": seq, **run._asdict()}
                for seq, run in enumerate(extractor(pdf_bytes))
            ]
        except Exception as error:
            return [{"problem": f"{type(error).__name__}: {error}"}]
        return runs or [{"problem": "no text"}]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = source.open()
        buffer = []
        for file in (file for batch in batches for file in batch.to_pylist()):
            with filesystem.open_input_stream(prefix + file["path"]) as stream:
                buffer += [file | row for row in extract_rows(stream.read())]
            if len(buffer) >= 10_000:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return files.select("uuid", "path").mapInArrow(read_partition, _TEXT_RUN_SCHEMA)
