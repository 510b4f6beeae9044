"""Schema definitions for registry records and review tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
INSTANT = TimestampType()
DATE_PARTS = ArrayType(ArrayType(INT))
VECTOR = ArrayType(FloatType())


def struct(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


DATE = struct(date_parts=DATE_PARTS)
AUTHOR = struct(
    given=TEXT,
    family=TEXT,
    name=TEXT,
    sequence=TEXT,
    orcid=TEXT,
    affiliation=ArrayType(struct(name=TEXT)),
)
LINK = struct(
    url=TEXT, content_type=TEXT, content_version=TEXT, intended_application=TEXT
)

# The 16 fields retained from a registry record, in the nested layout.
WORK = struct(
    doi=TEXT,
    title=TEXT,
    url=TEXT,
    published=DATE,
    created=struct(date_parts=DATE_PARTS, date_time=TEXT, timestamp=LONG),
    publisher=TEXT,
    is_referenced_by_count=LONG,
    container_title=TEXT,
    reference_count=LONG,
    type=TEXT,
    volume=TEXT,
    journal_issue=struct(issue=TEXT, published_print=DATE, published_online=DATE),
    language=TEXT,
    author=ArrayType(AUTHOR),
    link=ArrayType(LINK),
    abstract=TEXT,
)

# Provenance columns. Among records with the same DOI, the latest sorts highest on these columns.
PROVENANCE = {"modified_at": INSTANT, "path": TEXT, "position": INT}

PAPER = struct(
    uuid=TEXT, doi=TEXT, title=TEXT, first_author=TEXT, year=INT, abstract=TEXT
)
EMBEDDING = struct(id=TEXT, embeddings=VECTOR)
BIBLIOGRAPHY_ENTRY = struct(
    uuid=TEXT,
    item_type=TEXT,
    publication_year=TEXT,
    author=TEXT,
    title=TEXT,
    doi=TEXT,
    abstract=TEXT,
)
QUESTION = struct(
    question_id=LONG, question=TEXT, keywords=ArrayType(TEXT), embeddings=VECTOR
)
LISTED_FILE = struct(path=TEXT, length=LONG, modified_at=INSTANT)
TEXT_FILE = struct(path=TEXT, modified_at=INSTANT, content=TEXT)
BLOCK = struct(uuid=TEXT, pos=INT, level=INT, tag=TEXT, text=TEXT)
LABEL = struct(
    label_id=LONG, uuid=TEXT, decided_at=INSTANT, topic=TEXT, causal=BooleanType()
)
