"""Jobs that build and store corpora and bibliographies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from litsieve.functions.records import PAPER_ID_DIGITS
from litsieve.operators import corpus
from litsieve.operators.corpus import DEFAULT_KEYWORDS
from litsieve.operators.updates import Upsert
from litsieve.sources.exports import Exports, read_pieces
from litsieve.sources.files import FileSource, read_text_files
from litsieve.sources.store import Store
from litsieve.sources.works import scan_works


def build_corpus(
    spark: SparkSession,
    works_folder: str,
    keywords: str | Sequence[str] = DEFAULT_KEYWORDS,
    store: Store | None = None,
    table: str = "papers",
    id_digits: int = PAPER_ID_DIGITS,
) -> DataFrame:
    """Read works in any layout and select the articles whose abstract matches every keyword.

    Overwrites `table` if a store is given; otherwise returns the result without writing it.
    """
    works = scan_works(spark, works_folder, columns=corpus.PAPER_SOURCE_COLUMNS)
    papers = corpus.select_corpus(works, keywords, id_digits)
    return papers if store is None else store.replace(table, papers)


def refresh_corpus(
    store: Store,
    works: DataFrame,
    keywords: str | Sequence[str] = DEFAULT_KEYWORDS,
    table: str = "papers",
    initial: DataFrame | None = None,
    id_digits: int = PAPER_ID_DIGITS,
) -> DataFrame:
    """Upsert matching papers into a stored corpus and return it with each paper's `action`.

    The table is seeded from `initial` if it does not exist yet. `action` is not stored, which keeps
    the write idempotent.
    """
    existing = store.read(table, default=initial)
    upsert = Upsert(corpus.select_corpus(works, keywords, id_digits).distinct())
    return upsert.with_actions(
        store.replace(table, upsert.into_corpus(existing)), existing
    )


def build_corpora(
    store: Store, works: DataFrame, questions: DataFrame, table: str = "corpora"
) -> DataFrame:
    """Write one corpus per question, partitioned by `question_id` so each can be read alone."""
    corpora = corpus.corpora_by_question(works, questions).hint(
        "rebalance", "question_id"
    )
    return store.replace(table, corpora, partition_by=["question_id"])


def import_bibliography(
    store: Store,
    source: FileSource,
    table: str = "bibliography",
    key: str = "Key",
    abstract: str = "Abstract Note",
) -> DataFrame:
    """Overwrite a table with CSV records from files, folders or a DataFrame of files.

    The key and abstract columns are renamed to `uuid` and `abstract`; files missing either are
    reported in `<table>_rejected_files`. Non-standard columns are kept in the `other_fields` map.
    """
    exports = Exports(
        read_text_files(store.spark, source, read=read_pieces), key, abstract
    )
    store.report(f"{table}_rejected_files", exports.rejected())
    return store.replace(table, exports.entries())
