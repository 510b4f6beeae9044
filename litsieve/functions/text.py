"""Text cleaning, matching and tokenization. Patterns are Java regular expressions."""

import re
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from litsieve.functions import ColumnOrName, as_column

# The Unicode space separators (category Zs).
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Heading and markup tags to strip from raw abstracts.
ABSTRACT_HEADING = "Abstract"
MARKUP_TAG = "<[^>]+>"

# Unicode-aware, case-insensitive matching, with line feed as the only line terminator.
KEYWORD_FLAGS = "(?iud)"

TopicRules = Sequence[tuple[str, str]]

# Default topics with their title patterns, in order of precedence. Spaces are significant.
TOPIC_RULES: TopicRules = (
    ("heat_codes", "codes | regulation"),
    ("urban_planning", "urban | space | trees"),
    ("information", "alert | information"),
    ("wildfire", "wildfire | smoke"),
)
DEFAULT_TOPIC = "other"

_TERM_TRANSLATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z only; `lower` would also fold 'İ' and the Kelvin sign into ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def clean_abstract(raw: ColumnOrName) -> Column:
    """Strip the heading and markup from a raw abstract and collapse it to a single line.

    Entities are not decoded, and anything between '<' and '>' is treated as markup.
    """
    stripped = F.regexp_replace(F.replace(raw, F.lit(ABSTRACT_HEADING)), MARKUP_TAG, "")
    return F.btrim(
        F.replace(stripped, F.lit("\n"), F.lit(" ")), F.lit(SPACE_SEPARATORS)
    )


def has_keyword(text: ColumnOrName, keyword: str) -> Column:
    """Check whether the keyword pattern matches anywhere in the text, ignoring case."""
    return as_column(text).rlike(KEYWORD_FLAGS + keyword)


def keyword_list(keywords: str | Sequence[str]) -> list[str]:
    """Convert a keyword or sequence of keywords to a list."""
    return [keywords] if isinstance(keywords, str) else list(keywords)


def has_all_keywords(text: ColumnOrName, keywords: str | Sequence[str]) -> Column:
    """Check whether the text matches every keyword. Always true for an empty keyword list."""
    conditions = [has_keyword(text, keyword) for keyword in keyword_list(keywords)]
    return reduce(and_, conditions) if conditions else F.lit(True)


def has_phrase(text: ColumnOrName, phrase: str) -> Column:
    """Check for a whole-word match of the literal phrase, ignoring ASCII case."""
    return as_column(text).rlike(f"(?i)(?<![a-z0-9]){re.escape(phrase)}(?![a-z0-9])")


def topic_of(title: ColumnOrName, rules: TopicRules = TOPIC_RULES) -> Column:
    """Return the topic of the first rule whose case-sensitive pattern matches the title."""
    matches = [
        F.when(as_column(title).rlike(pattern), topic) for topic, pattern in rules
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_TOPIC))


def normalize_ascii_text(text: str) -> bytes:
    """Lowercase ASCII letters, keep digits, and replace all other bytes with spaces."""
    return text.encode(errors="replace").translate(_TERM_TRANSLATION_TABLE)


def distinct_terms(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase terms (maximal runs of ASCII letters and digits).

    A byte translation table over Arrow batches is several times faster than regular expressions.
    """

    @F.arrow_udf("array<string>")
    def split_terms(texts: pa.Array) -> pa.Array:
        normalized = (normalize_ascii_text(s or "") for s in texts.to_pylist())
        return pa.array(
            [list(dict.fromkeys(s.split())) for s in normalized], pa.list_(pa.string())
        )

    return split_terms(text)
