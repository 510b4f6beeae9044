"""Assertion helpers and test data builders. All records, names and DOIs are synthetic."""

import gzip
import json
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def frame(spark: SparkSession, schema: StructType | str, *rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    return spark.createDataFrame(list(rows), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns or "*").toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order, with a float tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert _approx_equal(
            got, wanted
        ), f"{str(got)[:600]} is not {str(wanted)[:600]}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [_to_spark_type(str(dtype)) for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(collect_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record(doi: str | None, **fields) -> dict:
    """Build a dump record that passes the default filters, with `fields` as overrides."""
    return {
        "DOI": doi,
        "type": "journal-article",
        "title": ["Heat alert systems"],
        "published": {"date-parts": [[2020, 1]]},
        "author": [
            {"given": "Ada", "family": "Ng", "affiliation": [{"name": "Inst 1"}]}
        ],
        "abstract": "<h>Abstract</h>\n<p>Adaptation cuts temperature mortality.</p>",
    } | fields


def write_shard(
    path: Path, content: list | str, modified_at: float | None = None
) -> None:
    """Write a gzipped shard from a list of records or from raw text."""
    text = content if isinstance(content, str) else json.dumps({"items": content})
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    if modified_at is not None:
        os.utime(path, (modified_at, modified_at))


def get_unit_vectors(
    entry_ids: Iterable[str], vectors: Iterable[tuple]
) -> tuple[list[str], np.ndarray]:
    """Return the sorted ids that have a valid vector, and their L2-normalized vectors.

    If an id has several valid vectors, the lexicographically smallest is used.
    """
    known_ids = set(entry_ids) - {None}
    min_vectors = {}
    for key, vector in vectors:
        is_well_formed = (
            len(vector or ()) == 768
            and None not in vector
            and np.isfinite(vector).all()
        )
        if key in known_ids and is_well_formed and any(vector):
            min_vectors[key] = min(min_vectors.get(key, vector), vector)
    ids = sorted(min_vectors)
    matrix = np.array([min_vectors[key] for key in ids]).reshape(len(ids), 768)
    return ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 7) + 0.0 if isinstance(value, float) else value for value in row]
    )


def _approx_equal(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return abs(got - wanted) < 1e-9 or (math.isnan(got) and math.isnan(wanted))
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    return False


def stored(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def load_unit_vectors(
    folder: str, entry_table: str = "papers", vector_table: str = "paper_vectors"
):
    """Read a table's ids and embeddings and pass them to `get_unit_vectors`."""
    ids = [key for (key,) in stored(folder, entry_table, "uuid")]
    return get_unit_vectors(ids, stored(folder, vector_table, "id", "embeddings"))
