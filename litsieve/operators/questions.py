"""Match abstracts against the keyword lists of many questions at once."""

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.text import KEYWORD_FLAGS, has_keyword
from litsieve.primitives.panel import TILE, BlockCrossJoin

# Maximum number of questions to inline in the query plan, where each pattern is compiled only once.
MAX_INLINE_QUESTIONS = 64

# Matches keywords that are literal ASCII words or an alternation of them.
_PLAIN_WORDS = re.compile(r"[A-Za-z0-9 '|-]*")
# Non-ASCII letters that a case-insensitive regex folds to ASCII but `lower` does not.
_ODD_CASES = {"İ": "i", "ı": "i", "ſ": "s"}


class KeywordMatcher:
    """Matches abstracts against the `keywords` column of a questions DataFrame.

    A null or empty list matches every abstract. A null or invalid pattern matches nothing, so
    one malformed question does not fail the others.
    """

    def __init__(self, questions: DataFrame):
        keywords = F.coalesce("keywords", F.array()).alias("keywords")
        valid_questions = questions.select("question_id", keywords).filter(
            F.forall("keywords", _is_valid_regex)
        )
        self._panel = BlockCrossJoin(
            valid_questions, "question_id", MAX_INLINE_QUESTIONS
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Return each row once per question that its abstract matches, adding `question_id`.

        Supports streaming DataFrames.
        """
        if self._panel.members is None:
            return self._match_in_tiles(df)
        matched_ids = [
            F.when(
                reduce(and_, map(_matches_keyword, keywords), F.lit(True)), question_id
            )
            for question_id, keywords in zip(*self._panel.members.to_pydict().values())
        ]
        id_type = self._panel.frame.schema["question_id"].dataType.simpleString()
        return (
            df.withColumn("_folded", _folded("abstract"))
            .withColumn(
                "question_id",
                F.explode(F.array(*matched_ids).cast(f"array<{id_type}>")),
            )
            .dropna(subset="question_id")
            .drop("_folded")
        )

    def _match_in_tiles(self, df: DataFrame) -> DataFrame:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tiled_df, questions = self._panel.tiled(df, n_partitions)
        matches_all = F.forall(
            "keywords", lambda keyword: F.rlike("abstract", _keyword_pattern(keyword))
        )
        # Force a sort-merge join. Spark would otherwise broadcast the questions based on their
        # estimated size before replication.
        joined = tiled_df.join(questions.hint("merge"), TILE)
        return joined.filter(matches_all).select(*df.columns, "question_id")


def _folded(text: str) -> Column:
    for char, ascii_char in _ODD_CASES.items():
        text = F.replace(text, F.lit(char), F.lit(ascii_char))
    return F.lower(text)


def _matches_keyword(keyword: str) -> Column:
    """Match like `has_keyword`, using a much faster case-folded substring search for literals."""
    if not _PLAIN_WORDS.fullmatch(keyword):
        return has_keyword("abstract", keyword)
    return reduce(
        or_, [F.contains("_folded", F.lit(word)) for word in keyword.lower().split("|")]
    )


def _keyword_pattern(keyword: Column) -> Column:
    return F.concat(F.lit(KEYWORD_FLAGS), keyword)


def _is_valid_regex(keyword: Column) -> Column:
    compile_method = F.lit("java.util.regex.Pattern"), F.lit("compile")
    return F.try_reflect(*compile_method, _keyword_pattern(keyword)).isNotNull()
