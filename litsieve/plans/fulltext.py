"""Queries on full-text availability and content."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.encoders import HashingEncoder
from litsieve.jobs import embedding
from litsieve.jobs import fulltext as jobs
from litsieve.operators import fulltext, retrieval, sections, synthesis
from litsieve.operators.search import top_hits
from litsieve.plans.search import SEARCH_TABLES
from litsieve.plans.tables import table, tables
from litsieve.sources.store import Store


def list_fulltext(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PDFs in the full-text folder by paper id, flagging those not in the corpus."""
    return jobs.list_fulltext(*tables(spark, data_dir, "pdf_files", "papers"))


def missing_fulltext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the list of papers with no PDF at the expected path."""
    papers, files = tables(spark, data_dir, "papers", "pdf_files")
    return jobs.missing_fulltext(Store.scratch(spark), papers, listing=files)


def fulltext_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's PDF link for each paper whose full text is missing."""
    papers, files, works = tables(spark, data_dir, "papers", "pdf_files", "works")
    return fulltext.fulltext_links(fulltext.missing_fulltext(papers, files), works)


def fulltext_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts of corpus papers with an embedding, with a PDF and with parsed text."""
    inputs = tables(
        spark, data_dir, "papers", "paper_vectors", "pdf_files", "doc_blocks"
    )
    return fulltext.fulltext_coverage(*inputs)


def hits_with_fulltext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's reading list: its top 59 hits, filtered to those with a PDF."""
    return jobs.hits_with_fulltext(
        *tables(spark, data_dir, *SEARCH_TABLES, "pdf_files")
    )


def section_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headings of each parsed document, numbered in reading order."""
    return sections.build_section_outline(table(spark, data_dir, "doc_blocks"))


def section_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each section in the parsed documents, including its subsections."""
    return sections.section_text(table(spark, data_dir, "doc_blocks"))


def section_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each section in the parsed documents as HTML, preserving its structure."""
    return sections.section_html(table(spark, data_dir, "doc_blocks"))


def pooled_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract estimates from the corpus's full-text tables and pool them by variable."""
    inputs = tables(spark, data_dir, "doc_blocks", "papers")
    return jobs.build_pooled_estimates(Store.scratch(spark), *inputs)


def embed_methods_and_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the parsed documents' methods sections and tables and return the stored rows."""
    blocks = table(spark, data_dir, "doc_blocks")
    return embedding.embed_methods_and_tables(
        Store.scratch(spark), blocks, HashingEncoder()
    )


def methods_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 papers per question, ranked by their methods sections."""
    inputs = tables(spark, data_dir, "doc_blocks", "papers", "questions")
    return retrieval.search_methods_sections(*inputs, HashingEncoder())


def passage_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each question's top five passages from the full texts on its reading list."""
    papers, vectors, questions = tables(spark, data_dir, *SEARCH_TABLES)
    files, blocks = tables(spark, data_dir, "pdf_files", "doc_blocks")
    hits = top_hits(
        papers,
        vectors,
        questions,
        fulltext.READING_LIST_HITS,
        among=fulltext.pdfs(files),
    )
    return retrieval.retrieve_passages(blocks, hits, questions, HashingEncoder())


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with cited quotations from its top passages."""
    papers, questions = tables(spark, data_dir, "papers", "questions")
    passages = passage_retrieval(spark, data_dir)
    return synthesis.answer_questions(passages, papers, questions, HashingEncoder())


def evidence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the full texts reporting each effect direction, by topic and subject."""
    inputs = tables(spark, data_dir, "papers", "doc_blocks", "paper_labels")
    return synthesis.build_evidence_table(*inputs)


def evidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize where the collected full texts agree and disagree on each topic."""
    inputs = tables(spark, data_dir, "papers", "doc_blocks", "paper_labels")
    return synthesis.summarize_evidence(*inputs)
