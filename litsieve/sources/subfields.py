"""Schema inference for nested dump fields that no schema declares."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StructType,
    VariantType,
)

from litsieve.schemas import TEXT, struct
from litsieve.session import configured
from litsieve.sources import dump


def infer_schema(
    files_df: DataFrame, schema: StructType, extra_fields: Sequence[str]
) -> StructType:
    """Extend a record schema with the fields found in the given shards (path, content).

    Only the fields in `schema` and `extra_fields` are inspected, at any depth and in every record.
    Declared types are preserved. Mixed-type fields become strings, and always-null fields are
    omitted. Each task merges the types it sees, so only schemas are shuffled.
    """
    keys = list(dict.fromkeys([*schema.names, *extra_fields]))
    records_df = files_df.select(F.explode(dump.parse_untyped_items()).alias("record"))
    ddl_df = records_df.agg(
        *[F.schema_of_variant_agg(F.col("record")[key]) for key in keys]
    )
    with configured(
        files_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        inferred = struct(**dict(zip(keys, map(_parse_ddl, ddl_df.first()))))
    return _widen_type(schema, _to_storable_type(inferred))


def _parse_ddl(description: str) -> DataType:
    quoted_or_object = r"(`(?:[^`]|``)*`)|OBJECT<"
    return DataType.fromDDL(
        re.sub(quoted_or_object, lambda m: m[1] or "STRUCT<", description)
    )


def _to_storable_type(data_type: DataType) -> DataType | None:
    match data_type:
        case StructType():
            fields = {
                field.name: _to_storable_type(field.dataType) for field in data_type
            }
            return (
                struct(**{name: t for name, t in fields.items() if t is not None})
                or None
            )
        case ArrayType():
            element_type = _to_storable_type(data_type.elementType)
            return None if element_type is None else ArrayType(element_type)
        case DecimalType():
            return DoubleType() if data_type.scale else DecimalType(38, 0)
        case VariantType():
            return TEXT
        case NullType():
            return None
    return data_type


def _widen_type(declared: DataType, inferred: DataType | None) -> DataType:
    match declared, inferred:
        case StructType(), StructType():
            added = {field.name: field.dataType for field in inferred}
            existing = {
                f.name: _widen_type(f.dataType, added.pop(f.name, None))
                for f in declared
            }
            return struct(**existing, **added)
        case ArrayType(), ArrayType():
            return ArrayType(_widen_type(declared.elementType, inferred.elementType))
    return declared
