"""Select a review's corpus from works, and look up papers in it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.records import (
    PAPER_ID_DIGITS,
    author_name,
    is_article,
    paper_id,
)
from litsieve.functions.text import clean_abstract, has_all_keywords
from litsieve.operators.layouts import conform
from litsieve.operators.questions import KeywordMatcher
from litsieve.primitives.joins import skew_join
from litsieve.primitives.ranking import ascending, sort_balanced
from litsieve.session import ensure_parallelism

# Default keywords for corpus selection.
DEFAULT_KEYWORDS = ("adaptation", "mortality", "temperature")

# Wide-layout columns required to check eligibility and to build a paper record.
ELIGIBILITY_COLUMNS = ("type", "abstract", "family_1")
PAPER_SOURCE_COLUMNS = ("doi", "title", "year", "given_1", *ELIGIBILITY_COLUMNS)


def is_eligible() -> Column:
    """Return the corpus eligibility predicate: an article with an abstract and a named first author."""
    return is_article() & F.col("abstract").isNotNull() & F.col("family_1").isNotNull()


def filter_eligible(works: DataFrame, *columns: str) -> DataFrame:
    """Return eligible works with the given wide-layout columns (all of them by default)."""
    df = conform(works, *columns, *ELIGIBILITY_COLUMNS) if columns else conform(works)
    return df.filter(is_eligible()).select(*columns or "*")


def filter_keywords(df: DataFrame, keywords: str | Sequence[str]) -> DataFrame:
    """Return the rows whose abstract matches every keyword."""
    return df.filter(has_all_keywords("abstract", keywords))


def paper_columns(id_digits: int = PAPER_ID_DIGITS) -> list[Column]:
    """Return the column expressions that build a paper record from `PAPER_SOURCE_COLUMNS`."""
    return [
        paper_id("doi", id_digits).alias("uuid"),
        F.col("doi"),
        F.col("title"),
        author_name("given_1", "family_1").alias("first_author"),
        F.col("year"),
        clean_abstract("abstract").alias("abstract"),
    ]


def select_corpus(
    works: DataFrame,
    keywords: str | Sequence[str] = DEFAULT_KEYWORDS,
    id_digits: int = PAPER_ID_DIGITS,
) -> DataFrame:
    """Build papers from eligible works whose raw abstract has every keyword, without a shuffle."""
    selected = filter_keywords(filter_eligible(works, *PAPER_SOURCE_COLUMNS), keywords)
    return selected.select(paper_columns(id_digits))


def corpora_by_question(works: DataFrame, questions: DataFrame) -> DataFrame:
    """Select a corpus for each question using its `keywords`, in a single scan of the works."""
    matches = KeywordMatcher(questions).match(
        ensure_parallelism(filter_eligible(works, *PAPER_SOURCE_COLUMNS))
    )
    return matches.select("question_id", *paper_columns())


def filter_title(df: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose title matches a case-sensitive regex."""
    return df.filter(F.col("title").rlike(pattern))


def lookup_ids(papers: DataFrame, ids: str | Sequence[str] | DataFrame) -> DataFrame:
    """Filter papers by a single id, a list of ids, or the `uuid` column of a DataFrame."""
    if isinstance(ids, DataFrame):
        return skew_join(papers, ids.select("uuid").distinct(), "uuid", "left_semi")
    return papers.filter(
        F.col("uuid").isin([ids] if isinstance(ids, str) else list(ids))
    )


def sort_papers(papers: DataFrame, by: str = "first_author") -> DataFrame:
    """Sort papers by the given column, ascending with nulls last, breaking ties by id."""
    return sort_balanced(papers, ascending(by, "uuid"))
