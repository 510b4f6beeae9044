"""Read registry dumps: directories of `*.json.gz` shards, each a JSON object with `items`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from litsieve.operators.reshape import standardize_name
from litsieve.schemas import PROVENANCE, WORK, struct
from litsieve.sources.files import FileSource, read_text_files

SHARD_SUFFIX = ".json.gz"
OK = "ok"
UNREADABLE = "unreadable"
IGNORED = "ignored"

# Differences between the registry's JSON and the stored schema, besides using '-' for '_'.
_UPPERCASE_KEYS = ("doi", "url", "orcid")
_ARRAY_WRAPPED_FIELDS = ("title", "container_title")
_RESERVED_COLUMNS = (*PROVENANCE, "status", "shard", "year")

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'rejected')"""
_WRAPPED = """concat('{"shards":[', content, '],"closed":true}')"""
_UNWRAP = "parsed -> if(parsed.closed AND size(parsed.shards) = 1, parsed.shards[0].items, NULL)"


def read_dump(spark: SparkSession, source: FileSource) -> DataFrame:
    """Apply `parse_shards` to a dump directory or a DataFrame of (path, modified_at, content)."""
    return parse_shards(read_text_files(spark, source, SHARD_SUFFIX))


def source_schema() -> StructType:
    """Return the schema of the 16 `WORK` fields as they appear in the registry's JSON."""
    return _to_source_type(WORK)


def parse_shards(files: DataFrame, sent: StructType | None = None) -> DataFrame:
    """Parse shards into one row per record, with provenance, file `status` and record fields.

    Fields come from the source schema `sent` (default: `source_schema`) and use their stored names.
    A file without records yields one row with a null `position`, so a single pass serves both
    `extract_records` and `build_manifest`. Parsing is atomic: a truncated shard yields no records.
    """
    sent = sent or source_schema()
    field_exprs = map(_stored_field_sql, sent, _to_stored_type(sent, _RESERVED_COLUMNS))
    # Explode a one-element array so each file is parsed once, regardless of later selects or filters.
    items = F.explode(F.array(F.when(is_shard(), _parse_items(_to_ddl(sent))))).alias(
        "items"
    )
    status = (
        F.when(~is_shard(), IGNORED).when(F.isnull("items"), UNREADABLE).otherwise(OK)
    )
    return (
        files.select("path", "modified_at", items)
        .withColumn("status", status)
        .selectExpr("*", "posexplode_outer(items) AS (position, record)")
        .selectExpr(*PROVENANCE, "status", *field_exprs)
    )


def is_shard() -> Column:
    """Check whether the `path` column has the shard suffix."""
    return F.col("path").endswith(SHARD_SUFFIX)


def extract_records(shards: DataFrame) -> DataFrame:
    """Return the records from parsed shards in the nested layout, with provenance columns."""
    fields = [
        _quote_identifier(name)
        for name in shards.columns
        if name not in _RESERVED_COLUMNS
    ]
    return shards.filter(F.col("position").isNotNull()).select(*fields, *PROVENANCE)


def unreadable(shards: DataFrame) -> DataFrame:
    """Return (path, modified_at) for the shards that could not be read."""
    return shards.filter(F.col("status") == UNREADABLE).select("path", "modified_at")


def build_manifest(shards: DataFrame) -> DataFrame:
    """Return each file's status and, if it is readable, its record, DOI and abstract counts."""
    is_readable = F.col("status") == OK
    return shards.groupBy("path", "status").agg(
        F.when(is_readable, F.count("position")).alias("n_records"),
        F.when(is_readable, F.count_distinct("doi")).alias("n_dois"),
        F.when(is_readable, F.count("abstract")).alias("n_abstracts"),
    )


def parse_untyped_items() -> Column:
    """Parse the records in `content` as maps of variants, or return null for a malformed shard."""
    envelope_ddl = "struct<shards: array<struct<items: array<map<string, variant>>>>, closed: boolean>"
    return F.expr(
        f"""transform(
        array(try_variant_get(try_parse_json({_WRAPPED}), '$', '{envelope_ddl}')), {_UNWRAP})[0]"""
    )


def _parse_items(record_ddl: str) -> Column:
    """Parse the records in `content`; null unless it is one valid object with an `items` array.

    The JSON parsers stop after the first value, so the text is wrapped in an envelope to detect
    trailing content. Input rejected by the faster `from_json` is reparsed as a variant to tell
    malformed JSON from a type mismatch, which nulls only that field rather than the whole shard.
    """
    fields = f"shards array<struct<items array<{record_ddl}>>>, closed boolean, rejected string"
    envelope_ddl = "'struct<" + fields.replace("\\", "\\\\").replace("'", "\\'") + ">'"
    return F.expr(f"""
        transform(
            transform(
                array(from_json({_WRAPPED}, {envelope_ddl}, {_STRICT_JSON_OPTIONS})),
                fast -> if(
                    fast.rejected IS NULL,
                    fast,
                    try_variant_get(try_parse_json({_WRAPPED}), '$', {envelope_ddl}))),
            {_UNWRAP}
        )[0]""")


def _to_source_key(name: str) -> str:
    return name.upper() if name in _UPPERCASE_KEYS else name.replace("_", "-")


def _to_source_type(stored: DataType, name: str = "") -> DataType:
    """Convert a stored field's type to its type in the registry's JSON."""
    if isinstance(stored, StructType):
        return struct(
            **{
                _to_source_key(f.name): _to_source_type(f.dataType, f.name)
                for f in stored
            }
        )
    if isinstance(stored, ArrayType):
        return ArrayType(_to_source_type(stored.elementType))
    return ArrayType(stored) if name in _ARRAY_WRAPPED_FIELDS else stored


def _to_stored_type(sent: DataType, reserved_names: Sequence[str] = ()) -> DataType:
    """Recursively standardize field names, appending '_' to duplicate or reserved names."""
    if isinstance(sent, ArrayType):
        return ArrayType(_to_stored_type(sent.elementType))
    if not isinstance(sent, StructType):
        return sent
    fields = {}
    for field in sent:
        name = standardize_name(field.name)
        while name in fields or name in reserved_names:
            name += "_"
        fields[name] = _to_stored_type(field.dataType)
    return struct(**fields)


def _stored_field_sql(sent: StructField, stored: StructField) -> str:
    """Build the SQL to select a field of `record`. The cast renames its nested fields."""
    expr = f"CAST(record.{_quote_identifier(sent.name)} AS {_to_ddl(stored.dataType)})"
    expr = f"get({expr}, 0)" if stored.name in _ARRAY_WRAPPED_FIELDS else expr
    return f"{expr} AS {_quote_identifier(stored.name)}"


def _to_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{_quote_identifier(f.name)}: {_to_ddl(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl(data_type.elementType)}>"
    return data_type.simpleString()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
