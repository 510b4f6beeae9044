"""Jobs that track and process the PDFs in the full-text folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.functions.vectors import DIMENSION
from litsieve.operators import estimates, fulltext
from litsieve.operators.fulltext import FULLTEXT_FOLDER, READING_LIST_HITS
from litsieve.operators.pages import blocks_from_runs
from litsieve.operators.reshape import union_batches
from litsieve.schemas import LISTED_FILE
from litsieve.session import checkpoint
from litsieve.sources.files import (
    BYTES_PER_LOAD,
    exists,
    split_into_batches,
    list_files,
)
from litsieve.sources.pdf import Extractor, read_text_runs
from litsieve.sources.series import FolderSeries
from litsieve.sources.store import Store


def get_file_listing(spark: SparkSession, files: str | DataFrame) -> DataFrame:
    """List a folder's files, prefixing each path with the folder.

    A DataFrame input is returned unchanged. A missing folder yields an empty listing.
    """
    if isinstance(files, DataFrame):
        return files
    if not exists(spark, files):
        return spark.createDataFrame([], LISTED_FILE)
    prefix = F.lit(files.rstrip("/") + "/")
    return list_files(spark, files).withColumn("path", F.concat(prefix, "path"))


def list_fulltext(files: str | DataFrame, papers: DataFrame) -> DataFrame:
    """List the PDFs in a folder or file listing, with their paper ids and an `in_corpus` flag."""
    pdf_files = fulltext.list_fulltext(
        get_file_listing(papers.sparkSession, files), papers
    )
    return pdf_files.select("path", "uuid", "length", "in_corpus")


def missing_fulltext(
    store: Store,
    papers: DataFrame,
    folder: str = FULLTEXT_FOLDER,
    listing: DataFrame | None = None,
    table: str = "missing_fulltext",
) -> DataFrame:
    """Write a table of the papers whose PDF is not in the folder yet.

    The folder is scanned unless `listing` is given. Rerun the job to resume collecting PDFs.
    """
    files = get_file_listing(store.spark, folder if listing is None else listing)
    return store.replace(table, fulltext.missing_fulltext(papers, files, folder))


def hits_with_fulltext(
    papers: DataFrame,
    vectors: DataFrame,
    questions: DataFrame,
    files: str | DataFrame,
    k: int = READING_LIST_HITS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return each question's top hits that have a PDF in the given folder or file listing."""
    listing = get_file_listing(papers.sparkSession, files)
    return fulltext.hits_with_fulltext(
        papers, vectors, questions, listing, k, dimension
    )


def build_pooled_estimates(
    store: Store, blocks: DataFrame, papers: DataFrame, table: str = "estimates"
) -> DataFrame:
    """Extract and store estimates from a corpus's full-text tables, then pool them by variable.

    Tables and lines that yield no estimate are reported in `<table>_problems`.
    """
    lines = checkpoint(estimates.read_estimates(blocks, papers))
    invalid_df = lines.filter(F.col("problem").isNotNull()).drop(*estimates.COLUMNS)
    store.replace(f"{table}_problems", invalid_df)
    valid_df = store.replace(
        table, lines.filter(F.col("problem").isNull()).drop("problem")
    )
    return estimates.pool_estimates(valid_df)


def parse_fulltext(
    store: Store,
    folder: str,
    extractor: Extractor,
    table: str = "doc_blocks",
    parsed_elsewhere: DataFrame | None = None,
    bytes_per_load: int = BYTES_PER_LOAD,
) -> DataFrame:
    """Incrementally parse the PDFs of papers with no blocks yet, and return the table's blocks.

    If a paper has several files, the largest readable one is used. Results are appended in batches,
    so an interruption loses at most one batch. Files that yield no text are reported in
    `<table>_failures`, and their papers are retried on the next run.
    """
    loads = FolderSeries(store.spark, store.folder(table), "load")
    pending = fulltext.pdfs(list_files(store.spark, folder))
    for parsed in (parsed_elsewhere, loads.read() if loads.numbers() else None):
        if parsed is not None:
            pending = pending.join(
                parsed.select("uuid").distinct(), "uuid", "left_anti"
            )

    failures = []
    for files in split_into_batches(
        checkpoint(pending), bytes_per_load, together="uuid"
    ):
        text_runs = checkpoint(read_text_runs(files, folder, extractor))
        failures.append(text_runs.select("path", "problem").dropna())
        largest_file = F.max_by("path", F.struct("length", "path")).alias("path")
        selected = (
            files.join(failures[-1], "path", "left_anti")
            .groupBy("uuid")
            .agg(largest_file)
        )
        loads.write(
            blocks_from_runs(text_runs.join(selected, ["uuid", "path"], "left_semi"))
        )
    store.report(f"{table}_failures", union_batches(*failures))
    return loads.read()
