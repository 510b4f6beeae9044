"""Locate documents and count their tokens in flat, unindexed token files.

Each file contains only little-endian token ids, with a separator id ending each document. Files
are split into blocks that tasks scan independently, so one large file parallelises as well as many
small ones. A prefix scan over per-block summaries then gives each block the number of preceding
documents and the start offset of the document that continues into it.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.llm.batches import list_column
from litsieve.primitives.running import with_running_max, with_running_sum, with_page
from litsieve.session import checkpoint
from litsieve.sources.files import BYTES_PER_TASK, Folder, list_files


def count_tokens_in_folder(
    spark: SparkSession,
    folder: str,
    separator: int,
    suffix: str = ".bin",
    **layout_options,
) -> DataFrame:
    """Run `count_tokens` on every file under `folder` whose name ends in `suffix`."""
    files_df = list_files(spark, folder).filter(F.col("path").endswith(suffix))
    return count_tokens(files_df, folder, separator, **layout_options)


def count_tokens(
    files_df: DataFrame,
    folder: str,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return (path, doc_index, start, n_tokens, terminated) for each document in the listed files.

    `files_df` has each file's `path` relative to `folder` and its `length` in bytes. `doc_index`
    and `start` are the zero-based document index and token offset within a file. Separators are not
    part of any document, so two consecutive separators produce an empty one. A document may span
    any number of blocks but never two files: tokens after a file's last separator form a document
    with `terminated` set to false.

    Empty files produce no documents, and trailing bytes that do not form a whole token are ignored.
    Files are deduplicated by path, and rows with a null path or length are skipped.
    """
    if token_bytes not in (1, 2, 4) or not 0 <= separator < 256**token_bytes:
        raise ValueError("tokens have 1, 2 or 4 bytes, and the separator must fit them")
    blocks_df = checkpoint(
        _find_separators(
            _split_into_blocks(files_df, token_bytes, block_tokens),
            folder,
            separator,
            token_bytes,
        )
    )
    summaries_df = with_page(
        blocks_df.select(
            "path", "pos", F.size("ends").alias("n"), F.array_max("ends").alias("last")
        )
    )
    counts_df = checkpoint(
        with_running_sum(summaries_df, ["path"], F.col("n"), "n_before")
    )
    offsets_df = with_running_max(
        counts_df, ["path"], F.col("last"), "last_before"
    ).select("path", (F.col("pos") + 1).alias("pos"), "n_before", "last_before")

    # In the last block, treat end of file as a separator to close any unterminated document.
    prev_separator = F.coalesce("last_before", F.lit(-1))
    has_trailing_tokens = F.greatest(prev_separator, F.array_max("ends")) + 1 < F.col(
        "file_tokens"
    )
    doc_ends = F.when(
        has_trailing_tokens & (F.col("end") == F.col("file_tokens")),
        F.array_append("ends", F.col("end")),
    ).otherwise(F.col("ends"))
    doc_bounds = F.arrays_zip(
        F.slice(F.array_prepend("ends", prev_separator), 1, F.size("ends")).alias(
            "after"
        ),
        F.col("ends").alias("until"),
    )
    return (
        blocks_df.join(offsets_df, ["path", "pos"], "left")
        .withColumn("ends", doc_ends)
        .select(
            "path",
            "file_tokens",
            "n_before",
            F.posexplode(doc_bounds).alias("index", "doc"),
        )
        .select(
            "path",
            (F.coalesce("n_before", F.lit(0)) + F.col("index")).alias("doc_index"),
            (F.col("doc.after") + 1).alias("start"),
            (F.col("doc.until") - F.col("doc.after") - 1).alias("n_tokens"),
            (F.col("doc.until") < F.col("file_tokens")).alias("terminated"),
        )
    )


def _split_into_blocks(
    files_df: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return (path, file_tokens, pos, first, end) per block, spread evenly across partitions."""
    sizes_df = checkpoint(
        files_df.select("path", "length")
        .dropna()
        .groupBy("path")
        .agg(F.expr(f"max(length) div {token_bytes}").alias("file_tokens"))
        .filter("file_tokens > 0")
    )
    n_bytes = token_bytes * (sizes_df.agg(F.sum("file_tokens")).first()[0] or 0)
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    last_block = F.expr(f"(file_tokens - 1) div {block_tokens}")
    return (
        sizes_df.withColumn("pos", F.explode(F.sequence(F.lit(0), last_block)))
        .withColumn("first", F.col("pos") * block_tokens)
        .withColumn("end", F.least(F.col("first") + block_tokens, "file_tokens"))
        .repartition(
            max(parallelism, math.ceil(n_bytes / BYTES_PER_TASK)), "path", "pos"
        )
    )


def _find_separators(
    blocks_df: DataFrame, folder: str, separator: int, token_bytes: int
) -> DataFrame:
    """Add an `ends` column with the file-level token offsets of each block's separators."""
    source = Folder.at(blocks_df.sparkSession, folder)

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = source.open()
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                start = block["first"]
                n_tokens = block["end"] - block["first"]
                with filesystem.open_input_file(prefix + block["path"]) as file:
                    raw = file.read_at(n_tokens * token_bytes, start * token_bytes)
                if len(raw) < n_tokens * token_bytes:
                    raise EOFError(f"{block['path']} is shorter than its listed length")
                ends = start + np.flatnonzero(
                    np.frombuffer(raw, f"<u{token_bytes}") == separator
                )
                ends_array = list_column(ends, np.array([0, len(ends)]))
                yield batch.slice(index, 1).append_column("ends", ends_array)

    return blocks_df.mapInArrow(
        scan_blocks, f"{blocks_df.schema.toDDL()}, ends array<long>"
    )
