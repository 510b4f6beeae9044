"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, including any extra ones. Null text is treated as
empty, and empty tables pass through. See each operator's docstring for how it handles duplicate
rows and null ids.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.llm import bpe, queries
from litsieve.llm.automaton import Automaton
from litsieve.llm.near_duplicates import drop_near_duplicates
from litsieve.llm.repeats import remove_repeated_passages
from litsieve.llm.toxicity import drop_toxic
from litsieve.plans.tables import table
from litsieve.session import build_session, new_scratch_path


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        queries.prepare_text_scan(docs), queries.train_toxicity_model(spark, sf_dir)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(queries.prepare_text_scan(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute `n_chars`."""
    deduplicated = remove_repeated_passages(queries.prepare_text_scan(docs))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    return queries.balanced_mixture().sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents into (doc_id, n_tokens, token_ids, decoded_sha256).

    `decoded_sha256` is the hash of the text decoded from the token ids.
    """
    tokens = bpe.encode(
        queries.prepare_text_scan(docs), Automaton.from_file(), round_trip=True
    )
    return tokens.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared scratch space."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
