"""Generic helpers for reshaping DataFrames."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

FieldPath = tuple[str, ...]


def iter_leaf_fields(
    schema: StructType, parent_path: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    """Recursively yield the path and data type of every non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType


def column_at(*path: str) -> Column:
    """Return the column at a nested field path, escaping special characters in its names."""
    return F.col(".".join("`" + name.replace("`", "``") + "`" for name in path))


def standardize_name(name: str) -> str:
    """Lowercase a column name and replace each '.' and '-' with '_'."""
    return re.sub("[.-]", "_", name).lower()


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into `parent.child` columns, leaving arrays intact."""
    return df.select(
        [
            column_at(*path).alias(".".join(path))
            for path, _ in iter_leaf_fields(df.schema)
        ]
    )


def standardize_headers(
    df: DataFrame, transform_fn: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Standardize all column names and optionally apply `transform_fn` to each column."""
    names = [standardize_name(name) for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    renamed = df.toDF(*names)
    if transform_fn is None:
        return renamed
    return renamed.select([transform_fn(column_at(name)).alias(name) for name in names])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
