"""Read works from Parquet files that may differ in layout, columns and types."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from litsieve.operators.layouts import conform
from litsieve.operators.reshape import union_batches
from litsieve.session import checkpoint
from litsieve.sources.files import Folder, is_file, list_files
from litsieve.sources.store import read_table

# Each distinct schema adds one scan to the query plan.
MAX_SCHEMAS = 1000
# Maximum number of paths passed to Spark's reader. Above this, tasks open the files directly.
MAX_NAMED_FILES = 200_000


def scan_works(
    spark: SparkSession, *paths: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet files and folders of works into the wide layout, optionally only `columns`.

    Spark's schema merging handles different columns but not conflicting types, so files are grouped
    by schema and each group is read and conformed separately. Predicate pushdown and column pruning
    apply to every group's scan. Files not named `*.parquet` are skipped. For store tables,
    including those maintained by a stream, only the current rows are read.
    """
    scans = [scan for path in paths for scan in _scan_by_schema(spark, path)]
    if not scans:
        raise FileNotFoundError(f"no Parquet files in {', '.join(paths)}")
    return union_batches(*[conform(scan, *columns) for scan in scans])


def _scan_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    if is_file(spark, path):
        return [spark.read.parquet(path)]

    if (table_df := read_table(spark, path)) is not None:
        return [table_df]

    digests_df = checkpoint(_read_schema_digests(spark, path))
    is_partitioned = F.bool_and(F.col("path").rlike("^([^/=]+=[^/]*/)+[^/]+$"))
    groups = (
        digests_df.groupBy("schema")
        .agg(is_partitioned.alias("partitioned"))
        .take(MAX_SCHEMAS + 1)
    )
    if len(groups) > MAX_SCHEMAS:
        raise ValueError(
            f"{path} holds over {MAX_SCHEMAS} schemas; read its subfolders one by one"
        )

    def read_paths(*locations: str) -> DataFrame:
        reader = spark.read.option("pathGlobFilter", "*.parquet")
        if all(group.partitioned for group in groups):
            return reader.option("basePath", path).parquet(*locations)
        return reader.option("recursiveFileLookup", True).parquet(*locations)

    def read_group(schema_digest: str) -> DataFrame:
        # Spark's reader needs an explicit list of paths to read a subset of a folder.
        files_df = digests_df.where(F.col("schema") == schema_digest).select("path")
        paths = [
            f"{path}/{row.path}"
            for row in files_df.take(MAX_NAMED_FILES // len(groups) + 1)
        ]
        if len(paths) <= MAX_NAMED_FILES // len(groups):
            return read_paths(*paths)
        return _read_in_tasks(files_df, path, read_paths(paths[0]).schema)

    return (
        [read_paths(path)]
        if len(groups) == 1
        else [read_group(g["schema"]) for g in groups]
    )


def _read_in_tasks(files_df: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Read files that share a schema without collecting their paths to the driver."""
    source = Folder.at(files_df.sparkSession, folder)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, prefix = source.open()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            dataset = ds.dataset(
                [prefix + path], arrow_schema, "parquet", fs, "hive", prefix
            )
            yield from dataset.to_batches(batch_size=10_000, use_threads=False)

    n_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files_df.repartition(n_partitions, "path").mapInArrow(read_files, schema)


def _read_schema_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return (path, schema) for each non-hidden Parquet file, with the schema as a SHA-256 hash."""
    source = Folder.at(spark, folder)

    def hash_schemas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, prefix = source.open()
        for batch in batches:
            schemas = (
                pq.read_schema(prefix + path, filesystem=fs).remove_metadata()
                for path in batch["path"].to_pylist()
            )
            digests = [
                hashlib.sha256(schema.serialize()).hexdigest() for schema in schemas
            ]
            yield batch.append_column("schema", pa.array(digests, pa.string()))

    is_data_file = F.col("path").endswith(".parquet") & ~F.col("path").rlike(
        "(^|/)[._]"
    )
    files_df = list_files(spark, folder).where(is_data_file).select("path")
    return files_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(hash_schemas, "path string, schema string")
