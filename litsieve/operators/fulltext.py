"""Track PDF availability for papers from a file listing (path, length). Nothing is downloaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.functions.records import PDF_SUFFIX, pdf_stem, pdf_urls, utc_day
from litsieve.functions.vectors import DIMENSION, is_valid_vector
from litsieve.operators.embeddings import key_by_uuid
from litsieve.operators.layouts import conform
from litsieve.operators.reshape import union_batches
from litsieve.operators.search import top_hits
from litsieve.primitives.joins import skew_join
from litsieve.primitives.ranking import ascending, with_row_number

# Defaults for the PDF folder name and the number of search hits considered for a reading list.
FULLTEXT_FOLDER = "papers"
READING_LIST_HITS = 59


def pdfs(files: DataFrame) -> DataFrame:
    """Return the listed PDFs at any depth, including empty ones, with `uuid` from the file name."""
    return files.filter(F.col("path").endswith(PDF_SUFFIX)).withColumn(
        "uuid", pdf_stem("path")
    )


def list_fulltext(files: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the listed PDFs with `uuid` and `in_corpus`, which is false if no paper matches."""
    return _with_in_corpus_flag(pdfs(files), papers)


def daily_arrivals(files: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute total, empty and unmatched PDF counts and total bytes per UTC modification day."""
    per_uuid = (
        pdfs(files)
        .groupBy(utc_day("modified_at").alias("day"), "uuid")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("length") == 0).alias("n_empty"),
            F.sum("length").alias("total_bytes"),
        )
    )
    n_unmatched = F.when(F.col("in_corpus"), 0).otherwise(F.col("n_files"))
    return daily_totals(
        _with_in_corpus_flag(per_uuid, papers).withColumn("n_strays", n_unmatched)
    )


def daily_totals(*arrivals: DataFrame) -> DataFrame:
    """Union `daily_arrivals` results and sum their metrics per day."""
    metrics = ("n_files", "n_empty", "n_strays", "total_bytes")
    return (
        union_batches(*arrivals)
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def missing_fulltext(
    papers: DataFrame, files: DataFrame, folder: str = FULLTEXT_FOLDER
) -> DataFrame:
    """Return the distinct (uuid, doi) with no file at their `target_path`, `<folder>/<uuid>.pdf`."""
    target_path = F.concat(F.lit(folder.rstrip("/") + "/"), "uuid", F.lit(PDF_SUFFIX))
    expected_files = (
        papers.select("uuid", "doi").distinct().withColumn("target_path", target_path)
    )
    return expected_files.join(
        files, F.col("target_path") == F.col("path"), "left_anti"
    )


def fulltext_links(missing: DataFrame, works: DataFrame) -> DataFrame:
    """Return the publisher PDF link count and the minimum URL for each `missing_fulltext` row."""
    links = conform(works, "doi", "link").select(
        "doi", F.explode_outer(pdf_urls("link")).alias("url")
    )
    links_per_doi = links.groupBy("doi").agg(
        F.count_distinct("url").alias("n_links"), F.min("url").alias("pdf_url")
    )
    return skew_join(missing, links_per_doi, "doi").select(
        "uuid",
        "doi",
        F.col("n_links").isNotNull().alias("in_works"),
        F.zeroifnull("n_links").alias("n_links"),
        "pdf_url",
    )


def fulltext_coverage(
    papers: DataFrame,
    vectors: DataFrame,
    files: DataFrame,
    blocks: DataFrame,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Count distinct papers per year with a valid vector, a PDF, only empty PDFs, and parsed blocks."""
    artifacts = union_batches(
        key_by_uuid(vectors).select(
            "uuid", is_valid_vector("embeddings", dimension).alias("embedded")
        ),
        pdfs(files).select("uuid", "length"),
        blocks.select("uuid", F.lit(True).alias("parsed")),
    )
    paper_status = artifacts.groupBy("uuid").agg(
        *[F.max(name).alias(name) for name in ("embedded", "length", "parsed")]
    )
    return (
        skew_join(papers.select("year", "uuid").distinct(), paper_status, "uuid")
        .groupBy("year")
        .agg(
            F.count("*").alias("n_papers"),
            F.count_if("embedded").alias("n_embedded"),
            F.count("length").alias("n_with_pdf"),
            F.count_if(F.col("length") <= 0).alias("n_empty_pdf"),
            F.count("parsed").alias("n_parsed"),
        )
    )


def hits_with_fulltext(
    papers: DataFrame,
    vectors: DataFrame,
    questions: DataFrame,
    files: DataFrame,
    k: int = READING_LIST_HITS,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Build each question's reading list: those of its top `k` hits with a PDF, by first author."""
    hits = top_hits(papers, vectors, questions, k, dimension, among=pdfs(files))
    columns = ["uuid", "doi", "title", "first_author", "year"]
    matched_papers = papers.join(hits, "uuid").select("question_id", *columns)
    sort_order = ascending("first_author", "uuid", "doi", "title", "year")
    ranked = with_row_number(
        matched_papers, ["question_id"], sort_order, "position", questions.count()
    )
    return ranked.select("question_id", "position", *columns)


def _with_in_corpus_flag(df: DataFrame, papers: DataFrame) -> DataFrame:
    corpus_ids = papers.select("uuid").distinct().withColumn("in_corpus", F.lit(True))
    return skew_join(df, corpus_ids, "uuid").fillna({"in_corpus": False})
