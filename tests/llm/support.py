"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row cell key page host tile block marks version starts digest weight score component "
    "kept repeated n_tokens probability selected fingerprints length toxic fold pos turns"
).split()


def prose(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "su",
        "tra",
        "ven",
        "or",
        "ül",
        "pe",
        "zi",
        "an",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def corpus(spark: SparkSession, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
