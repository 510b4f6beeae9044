"""End-to-end review pipeline, from raw shards to ranked papers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.encoders import Encoder, encoder_properties
from litsieve.functions.text import keyword_list
from litsieve.jobs.embedding import vector_table_name
from litsieve.jobs.ingest import ingest_works
from litsieve.operators.corpus import select_corpus
from litsieve.operators.embeddings import embed_abstracts
from litsieve.operators.search import create_questions_df, semantic_search
from litsieve.session import checkpoint, ensure_parallelism
from litsieve.sources.series import FolderSeries
from litsieve.sources.store import Store


def review_from_dump(
    store: Store,
    dump_folder: str,
    keywords: str | Sequence[str],
    encoder: Encoder,
    question: str,
    table: str = "papers",
) -> DataFrame:
    """Ingest a dump, select and embed a corpus, and rank it against a question.

    Writes the `loaded_works` folder, the corpus and its vector table to the store. Each table
    records its lineage, so a rerun recomputes only the stages whose inputs have changed.
    Vectors are joined on `version_key`, a hash of the id and abstract, so each version of a paper
    is scored on its own text, even if it has no DOI.
    """
    works_folder = store.folder("loaded_works")
    works = ingest_works(store.spark, dump_folder, works_folder)

    load_numbers = FolderSeries(store.spark, works_folder, "load").numbers()
    corpus_lineage = {"loads": load_numbers, "keywords": keyword_list(keywords)}
    papers = store.ensure(table, corpus_lineage, lambda: select_corpus(works, keywords))
    papers = papers.withColumn(
        "version_key", F.sha2(F.to_json(F.struct("uuid", "abstract")), 256)
    )

    def compute_embeddings() -> DataFrame:
        abstracts = checkpoint(
            papers.select("uuid", "version_key", "abstract").distinct()
        )
        return embed_abstracts(
            ensure_parallelism(abstracts), encoder, keep=["version_key"]
        )

    vector_lineage = {
        "corpus_version": store.version(table),
        **encoder_properties(encoder),
    }
    vectors = store.ensure(vector_table_name(table), vector_lineage, compute_embeddings)

    questions_df = create_questions_df(store.spark, question, encoder)
    ranking = semantic_search(
        papers, vectors, questions_df, encoder.dimension, on="version_key"
    )
    return ranking.drop("question_id")
