"""Data quality checks to run on stored works before they are used in a review."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from litsieve.functions.records import PAPER_ID_DIGITS, is_article, paper_id
from litsieve.functions.text import ascii_lower, clean_abstract
from litsieve.operators.corpus import PAPER_SOURCE_COLUMNS
from litsieve.operators.layouts import conform, get_extra_columns
from litsieve.operators.reshape import column_at


def profile_fields(df: DataFrame) -> DataFrame:
    """Return (field, n_records, n_values, n_distinct) for every leaf field with a non-null value.

    Nested fields are named by their path, joined with '_'. Array elements are counted
    individually.
    """
    field_structs = [
        F.struct(
            F.lit(name).alias("field"), values.cast("array<string>").alias("values")
        )
        for field in df.schema
        for name, values in _leaf_values(
            field.name, F.array(column_at(field.name)), field.dataType
        )
    ]
    # Hash long values to keep the shuffle small.
    value_key = F.when(F.length("value") < 64, F.col("value")).otherwise(
        F.sha2("value", 256)
    )
    return (
        df.select(F.inline(F.array(field_structs)))
        .select(
            "field", F.posexplode(F.array_compact("values")).alias("index", "value")
        )
        .groupBy("field", value_key)
        .agg(
            F.count_if(F.col("index") == 0).alias("firsts"), F.count("*").alias("uses")
        )
        .groupBy("field")
        .agg(F.sum("firsts"), F.sum("uses"), F.count("*"))
        .toDF("field", "n_records", "n_values", "n_distinct")
    )


def validate_works(works: DataFrame) -> DataFrame:
    """Return (doi, problem, n_rows) for articles that have an abstract but incomplete metadata."""
    has_authors = F.coalesce(F.array_size("author.family"), F.lit(0)) > 0
    has_family_name = F.col("family_1").isNotNull()
    checks = {
        "no_title": F.coalesce("title", F.lit("")) == "",
        "no_year": F.col("year").isNull(),
        "no_authors": ~has_authors,
        "no_first_family": has_authors & ~has_family_name,
        "no_first_given": has_family_name & F.col("given_1").isNull(),
        "empty_abstract": clean_abstract("abstract") == "",
    }
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    return (
        conform(works, "author", *PAPER_SOURCE_COLUMNS)
        .filter(is_article() & F.col("abstract").isNotNull())
        .select("doi", F.explode(failed_checks).alias("problem"))
        .dropna(subset="problem")
        .groupBy("doi", "problem")
        .agg(F.count("*").alias("n_rows"))
    )


def find_duplicate_dois(works: DataFrame) -> DataFrame:
    """Find duplicate DOIs, ignoring ASCII case, and count their rows, spellings and versions.

    A version is the SHA-256 of the record's other fields, so only digests are shuffled.
    """
    payload = F.struct(
        *map(column_at, works.drop("doi", *get_extra_columns(works)).columns)
    )
    version = F.unhex(F.sha2(F.to_json(payload), 256)).alias("version")
    # Each row is counted once under its spelling and once under its version.
    grouping_keys = F.array(
        F.struct(
            F.col("doi").alias("spelling"), F.lit(None).cast("binary").alias("version")
        ),
        F.struct(F.lit(None).cast("string").alias("spelling"), version),
    )
    return (
        works.select(ascii_lower("doi").alias("doi_key"), F.inline(grouping_keys))
        .groupBy("doi_key", "spelling", "version")
        .count()
        .groupBy("doi_key")
        .agg(
            F.sum(F.when(F.col("version").isNotNull(), F.col("count"))).alias("n_rows"),
            F.count("spelling").alias("n_spellings"),
            F.count("version").alias("n_versions"),
        )
        .filter(F.col("n_rows") > 1)
    )


def find_paper_id_collisions(
    works: DataFrame, id_digits: int = PAPER_ID_DIGITS
) -> DataFrame:
    """Find distinct DOIs that share a paper id, and the id length needed to disambiguate them.

    After `distinct`, only true hash collisions share a window partition, so partitions are tiny.
    Among sorted digests, the longest common prefix is always between adjacent rows.
    """
    id_window = Window.partitionBy("uuid")
    collisions = (
        conform(works, "doi")
        .distinct()
        .withColumn("uuid", paper_id("doi", id_digits))
        .withColumn("n_dois", F.count("*").over(id_window))
        .filter(F.col("n_dois") > 1)
        .withColumn("digest", F.sha2("doi", 256))
        .withColumn("neighbour", F.lag("digest").over(id_window.orderBy("digest")))
        .withColumn("digits", _first_difference(F.col("digest"), F.col("neighbour")))
    )
    return collisions.select(
        "doi", "uuid", "n_dois", F.max("digits").over(id_window).alias("digits_needed")
    )


def _first_difference(left: Column, right: Column) -> Column:
    prefix_lengths = F.sequence(F.lit(1), F.length(left))
    return F.array_min(
        F.filter(prefix_lengths, lambda n: F.left(left, n) != F.left(right, n))
    )


def _leaf_values(
    name: str, values: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    """Yield (name, array of values) for each leaf field in an array of `data_type` elements."""
    if isinstance(data_type, ArrayType):
        yield from _leaf_values(
            name, F.flatten(F.array_compact(values)), data_type.elementType
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_values(
                f"{name}_{field.name}", values[field.name], field.dataType
            )
    else:
        yield name, values
