"""Distributed file listing and reading, with directories represented as DataFrames of files.

Spark's file sources skip empty files, fail the whole job on one corrupt gzip file and hold the
listing on the driver. A listing stored as a DataFrame has none of these limitations, and it can be
joined against already processed files before any file is opened.
"""

import gzip
import math
import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.schemas import TEXT_FILE
from litsieve.session import checkpoint, split_into_chunks

# One or more file or directory paths, or a DataFrame of file paths and contents.
FileSource = str | Sequence[str] | DataFrame

# Input bytes committed per load, read per task, and buffered in memory by a task.
BYTES_PER_LOAD = 1 << 40
BYTES_PER_TASK = 256 << 20
BYTES_PER_BATCH = 16 << 20
ENTRIES_PER_PAGE = 10_000

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_ENTRY = "path string, is_folder boolean, length long, modified_micros long"
_ENTRY_BATCH = pa.schema(
    {
        "path": "string",
        "is_folder": "bool",
        "length": "int64",
        "modified_micros": "int64",
    }
)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is a file. Raise FileNotFoundError if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"no such file or folder: {path}")
    return filesystem.getFileStatus(hadoop_path).isFile()


@dataclass(frozen=True)
class Folder:
    """A serializable directory reference, resolved by Spark's rules, that executors can open."""

    scheme: str
    authority: str
    path: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Folder":
        """Resolve a path or URI against the session's default file system."""
        uri = resolve_hadoop_path(spark, folder)[1].toUri()
        return cls(uri.getScheme(), uri.getAuthority() or "", uri.getPath())

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and the path prefix for files in this directory."""
        if self.scheme == "file":
            filesystem = arrow_fs.LocalFileSystem()
            root = self.path
        else:
            scheme = _ARROW_SCHEMES.get(self.scheme, self.scheme)
            uri = f"{scheme}://{self.authority}{quote(self.path)}"
            filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        return filesystem, root.rstrip("/") + "/"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files as (path, length, modified_at), with paths relative to `folder`.

    Entries in the first two levels are distributed across tasks in pages, so file metadata is
    fetched in parallel even for a flat directory. No files are opened.
    """
    if is_file(spark, folder):
        raise NotADirectoryError(folder)
    expand = partial(_expand_listing, folder=Folder.at(spark, folder))
    parallelism = spark.sparkContext.defaultParallelism
    root_df = _hide_size_estimate(
        spark.sql("SELECT '' path, true is_folder, 0L length, 0L modified_micros")
    )
    return (
        root_df.mapInArrow(partial(expand, recursive=False), _ENTRY)
        .repartition(parallelism, "path")
        .mapInArrow(partial(expand, recursive=False), _ENTRY)
        .repartition(parallelism, "path")
        .mapInArrow(partial(expand, recursive=True), _ENTRY)
        .selectExpr(
            "path", "length", "timestamp_micros(modified_micros) AS modified_at"
        )
    )


def split_into_batches(
    listing: DataFrame, bytes_per_load: float = math.inf, together: str = "path"
) -> list[DataFrame]:
    """Split a checkpointed listing into batches, each repartitioned for reading its files.

    Files with the same value in the column named by `together` go into the same batch.
    """
    total_bytes = listing.agg(F.sum("length")).first()[0] or 0
    num_batches = max(1, math.ceil(total_bytes / bytes_per_load))
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(total_bytes / num_batches / BYTES_PER_TASK)
    )
    return [
        df.repartition(num_partitions, "path")
        for df in split_into_chunks(listing, together, num_batches)
    ]


def read_texts(listing: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Read the listed files into (path, modified_at, content), decompressing '.gz' files.

    Content is null for files without the suffix, which are not opened, and for invalid gzip or
    UTF-8. I/O errors fail the task so that Spark retries it.
    """
    source = Folder.at(listing.sparkSession, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = source.open()

        def read_file(path: str) -> str | None:
            if not path.endswith(suffix):
                return None
            with filesystem.open_input_stream(
                prefix + path, compression=None
            ) as stream:
                return _decode_text(path, stream.read())

        for batch in batches:
            yield from append_content(
                batch, enumerate(map(read_file, batch["path"].to_pylist()))
            )

    return listing.select("path", "modified_at").mapInArrow(read_partition, TEXT_FILE)


def read_text_files(
    spark: SparkSession,
    source: FileSource,
    suffix: str = "",
    read: Callable[[DataFrame, str, str], DataFrame] = read_texts,
) -> DataFrame:
    """Load a file source into (path, modified_at, content) using the `read` function."""
    if isinstance(source, DataFrame):
        return source
    if not isinstance(source, str):
        return reduce(
            DataFrame.union,
            [read_text_files(spark, path, suffix, read) for path in source],
        )
    if is_file(spark, source):
        filesystem, hadoop_path = resolve_hadoop_path(spark, source)
        listing = spark.sql(
            "SELECT ? AS path, timestamp_millis(?) AS modified_at",
            [
                hadoop_path.getName(),
                filesystem.getFileStatus(hadoop_path).getModificationTime(),
            ],
        )
        return read(
            _hide_size_estimate(listing), hadoop_path.getParent().toString(), suffix
        )
    [listing] = split_into_batches(checkpoint(list_files(spark, source)))
    return read(listing, source, suffix)


def append_content(
    batch: pa.RecordBatch, texts: Iterable[tuple[int, str | None]]
) -> Iterator[pa.RecordBatch]:
    """Add a `content` column from (row index, text) pairs, buffering a bounded amount of text."""
    row_indices, buffer, buffer_size = [], [], 0
    for row_idx, text in texts:
        if buffer_size >= BYTES_PER_BATCH:
            yield batch.take(row_indices).append_column(
                "content", pa.array(buffer, pa.string())
            )
            row_indices, buffer, buffer_size = [], [], 0
        row_indices.append(row_idx)
        buffer.append(text)
        buffer_size += len(text or "")
    if row_indices:
        yield batch.take(row_indices).append_column(
            "content", pa.array(buffer, pa.string())
        )


def _hide_size_estimate(start: DataFrame) -> DataFrame:
    """Return the same rows with their size hidden from the optimizer.

    Otherwise Spark estimates anything derived from a single literal row as tiny and broadcasts it.
    """
    spark = start.sparkSession
    return start.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), start.schema)
    )


def _expand_listing(
    batches: Iterable[pa.RecordBatch], folder: Folder, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory with its children and fetch any missing file metadata."""
    filesystem, prefix = folder.open()

    def to_entry(info: arrow_fs.FileInfo) -> tuple:
        modified_micros = (info.mtime_ns or 0) // 1000
        return (
            info.path.removeprefix(prefix),
            not info.is_file,
            info.size,
            modified_micros,
        )

    def list_children(path: str) -> Iterator[tuple]:
        if folder.scheme != "file":
            # Arrow cannot paginate remote listings, so one directory level at a time is in memory.
            yield from map(
                to_entry, filesystem.get_file_info(arrow_fs.FileSelector(prefix + path))
            )
            return
        with os.scandir(prefix + path) as children:
            for child in children:
                yield child.path.removeprefix(prefix), child.is_dir(), None, None

    def expand_entries(entries: Iterable[tuple]) -> Iterator[tuple]:
        for path, is_folder, length, modified_micros in entries:
            if is_folder:
                yield from (
                    expand_entries(list_children(path))
                    if recursive
                    else list_children(path)
                )
            elif length is not None:
                yield path, is_folder, length, modified_micros
            elif (info := filesystem.get_file_info(prefix + path)).is_file:
                yield to_entry(info)

    for batch in batches:
        entries = expand_entries(zip(*batch.to_pydict().values()))
        while page := list(islice(entries, ENTRIES_PER_PAGE)):
            yield pa.record_batch(list(zip(*page)), _ENTRY_BATCH)


def _decode_text(path: str, data: bytes) -> str | None:
    try:
        return (gzip.decompress(data) if path.endswith(".gz") else data).decode()
    except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError):
        return None
