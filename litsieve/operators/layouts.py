"""The three storage layouts for works, and a projection that conforms them to a common schema.

- nested: the 16 fields of a record, with dates and the journal issue as structs;
- flat: those structs flattened into `parent_child` columns, plus `year`;
- wide: flat, plus `given_k`, `family_k` and `affiliation_k` for the first four authors.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from litsieve.functions.records import (
    affiliation_names,
    first_element,
    publication_year,
)
from litsieve.operators.reshape import column_at, iter_leaf_fields, standardize_name
from litsieve.schemas import INT, TEXT, WORK

AUTHOR_SLOTS = 4

FLAT_COLUMN_TYPES = {
    "_".join(path): dtype for path, dtype in iter_leaf_fields(WORK)
} | {"year": INT}
AUTHOR_SLOT_TYPES = {
    f"{field}_{slot}": dtype
    for slot in range(1, AUTHOR_SLOTS + 1)
    for field, dtype in {
        "given": TEXT,
        "family": TEXT,
        "affiliation": ArrayType(TEXT),
    }.items()
}
WIDE_COLUMN_TYPES = FLAT_COLUMN_TYPES | AUTHOR_SLOT_TYPES


def conform(works: DataFrame, *columns: str, keep: Iterable[str] = ()) -> DataFrame:
    """Select the given wide-layout columns (all by default) from works in any layout.

    Source columns take precedence. `year` is derived if it is missing, and the author columns are
    derived if all of them are missing. Any other missing column is null. This is a single
    projection, so column pruning still applies. The `keep` columns pass through unchanged.
    """
    source_fields = {
        standardize_name("_".join(path)): (path, dtype)
        for path, dtype in iter_leaf_fields(works.schema)
    }

    def resolve_column(name: str) -> Column:
        if name in source_fields:
            path, dtype = source_fields[name]
            return _cast_to_declared_type(
                column_at(*path), dtype, WIDE_COLUMN_TYPES[name]
            )
        if name == "year":
            return publication_year(resolve_column("published_date_parts"))
        if name in AUTHOR_SLOT_TYPES and source_fields.keys().isdisjoint(
            AUTHOR_SLOT_TYPES
        ):
            return author_slot(resolve_column("author"), name)
        return F.lit(None).cast(WIDE_COLUMN_TYPES[name])

    def project_column(name: str) -> Column | str:
        already_conforms = source_fields.get(name) == ((name,), WIDE_COLUMN_TYPES[name])
        return name if already_conforms else resolve_column(name).alias(name)

    return works.select(
        *map(project_column, dict.fromkeys(columns or WIDE_COLUMN_TYPES)), *keep
    )


def get_extra_columns(works: DataFrame) -> list[str]:
    """Return the columns that are not part of any layout, such as a row's source `shard`."""
    return [
        name
        for name in works.columns
        if standardize_name(name) not in {*WIDE_COLUMN_TYPES, *WORK.names}
    ]


def author_slot(authors: Column, name: str) -> Column:
    """Extract the value of a column such as `family_2` from the author array."""
    field, slot = name.split("_")
    value = F.get(authors, int(slot) - 1)[field]
    return affiliation_names(value) if field == "affiliation" else value


def project_fields(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Project raw records onto the 16 fields of the nested layout, with null for missing fields."""
    return records.select(*_fields_by_name(column_at, records.schema, WORK), *keep)


def _fields_by_name(
    get_field: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
) -> list[Column]:
    source_fields = {standardize_name(field.name): field for field in source_schema}

    def resolve_field(name: str, dtype: DataType) -> Column:
        if name not in source_fields:
            return F.lit(None).cast(dtype)
        return _cast_to_declared_type(
            get_field(source_fields[name].name), source_fields[name].dataType, dtype
        )

    return [
        resolve_field(field.name, field.dataType).alias(field.name)
        for field in target_schema
    ]


def _cast_to_declared_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Recursively cast a value to its declared type to handle schema drift."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    match source_type, target_type:
        case FractionalType(), IntegralType():
            return F.when(
                (value == F.rint(value)) & (value < 2.0**63),
                value.try_cast(target_type),
            )
        case AtomicType(), AtomicType():
            return value.try_cast(target_type)
        case ArrayType(), ArrayType():
            element_types = source_type.elementType, target_type.elementType
            return F.transform(
                value, lambda element: _cast_to_declared_type(element, *element_types)
            )
        case ArrayType(), AtomicType():
            return _cast_to_declared_type(
                first_element(value), source_type.elementType, target_type
            )
        case StructType(), StructType():
            fields = _fields_by_name(value.getField, source_type, target_type)
            return F.when(value.isNotNull(), F.struct(*fields))
    # An all-null column can be stored with any type. Fail on non-null values to avoid silent data loss.
    error_message = f"cannot read a stored {source_type.simpleString()} as {target_type.simpleString()}"
    return F.when(value.isNull(), F.lit(None).cast(target_type)).otherwise(
        F.raise_error(error_message)
    )
