"""Exact substring deduplication: remove passages found in earlier documents using suffix arrays.

A suffix array of the whole corpus would not fit in memory, so windows (substrings of the minimum
repeat length) are partitioned by content. A window's anchor is its minimizer: the smallest hash
among its substrings of about half its length. Equal windows therefore have equal anchors.
Consecutive windows with the same anchor form a segment, which is shuffled as one short string.

1. Count anchors, without shuffling any text, to find candidate segments that may contain a repeat.
2. Shard the candidates by anchor, resolving duplicate segments before each shuffle.
3. Sort the suffixes of each shard's segments so that equal windows are adjacent, and mark all
   occurrences except those in the earliest document.
4. Join the marked spans back to their documents and remove them.

Hashes are used only for partitioning. Every removal is based on a byte comparison.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.llm import batches as arrays
from litsieve.llm.parcels import Batches, ShuffleStage, run_shuffle_stages
from litsieve.llm.suffix_array import suffix_array
from litsieve.session import settled

# Target sizes of an anchor-counting shard, a segment shard, and a single suffix array.
ANCHORS_PER_SHARD = 600_000
PIECES_PER_SHARD = 120_000
SORTED_BYTES = 1 << 18

# An anchor with about this many distinct segments is a hot key, too large for one shard, so its
# windows are partitioned by their own hashes. The hot anchor list affects only skew, never results.
CROWDED_PIECES = 20_000
MAX_CROWDED_ANCHORS = 1_000_000

_CUT = (
    "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary, text string"
)


def cut_repeats(
    docs: DataFrame,
    min_length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages and return (doc_id, n_bytes, n_removed, spans, kept, text) per row.

    A UTF-8 byte is removed if it lies in a substring of `min_length` bytes that also occurs in a
    document with a smaller id. Matching uses the original input. `spans` are the maximal removed
    ranges [start, end) and `kept` holds the remaining bytes. `text` is `kept` decoded, without any
    characters split by a span boundary.

    Null text is treated as empty, and texts are never truncated. Repeats within one document or
    between rows with the same id are kept. Rows with a null id are excluded from matching.
    """
    texts = arrays.select_id_and_text(docs, id_col, text_col)
    with_spans = _join_repeat_spans(texts, _find_repeat_spans(texts, min_length))
    return with_spans.mapInArrow(_remove_spans_in_batches, f"doc_id long, {_CUT}")


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each text with its `cut_repeats` result, preserving all rows, columns and nulls."""

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, marks: pa.Array) -> pa.Array:
        has_spans = marks.is_valid()
        results = map(_remove_spans, texts.filter(has_spans), marks.filter(has_spans))
        return pc.replace_with_mask(
            texts, has_spans, pa.array([r["text"] for r in results], texts.type)
        )

    texts = arrays.select_id_and_text(docs, id_col, text_col)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id")
    )
    text = F.col("row")[text_col]
    with_spans = _join_repeat_spans(rows, _find_repeat_spans(texts, min_length), text)
    updated_row = F.col("row").withField(
        f"`{text_col}`", remove_spans_udf(text, F.col("marks"))
    )
    return with_spans.select(updated_row.alias("row")).select("row.*")


def _join_repeat_spans(
    df: DataFrame, marks: DataFrame, text: Column | str = "text"
) -> DataFrame:
    """Left-join spans on id and text checksum. The checksum distinguishes rows sharing an id."""
    versioned = df.withColumn("version", F.crc32(text))
    return versioned.join(marks.hint("shuffle_hash"), ["doc_id", "version"], "left")


def _find_repeat_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return (doc_id, version, marks) for texts with repeats. Marks encode start << 32 | end."""
    if length < 1:
        raise ValueError("min_length must be positive")
    texts = texts.filter(F.col("doc_id").isNotNull())
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = math.ceil(
        2 * n_bytes / (length - _anchor_length(length) + 2) / ANCHORS_PER_SHARD
    )
    candidates = run_shuffle_stages(
        texts.sortWithinPartitions("doc_id", "text"),
        partial(_emit_anchors, length=length),
        [
            ShuffleStage(
                n_shards, _anchor_shuffle_key, _filter_shared_anchors, _count_anchors
            ),
            ShuffleStage(n_shards, _document_shuffle_key, _collect_candidate_starts),
        ],
        "doc_id long, starts array<int>, crowded array<struct<anchor: long, weight: float>>",
    ).transform(settled)

    ranked_anchors = candidates.select(F.inline("crowded")).orderBy(F.desc("weight"))
    hot_anchors = (
        ranked_anchors.limit(MAX_CROWDED_ANCHORS).toArrow()["anchor"].to_numpy()
    )
    n_shards = math.ceil(
        (candidates.agg(F.sum(F.size("starts"))).first()[0] or 0) / PIECES_PER_SHARD
    )
    candidate_texts = texts.join(
        candidates.drop("crowded").hint("shuffle_hash"), "doc_id"
    )
    return run_shuffle_stages(
        candidate_texts.sortWithinPartitions("doc_id", "text"),
        partial(
            _emit_candidate_segments, length=length, crowded=hot_anchors.view(np.uint64)
        ),
        [
            ShuffleStage(
                n_shards,
                _anchor_shuffle_key,
                partial(_mark_repeats, length=length),
                _resolve_duplicate_segments,
            ),
            ShuffleStage(n_shards, _document_shuffle_key, _merge_spans_by_document),
        ],
        "doc_id long, version long, marks array<long>",
    ).transform(settled)


class _Segments(NamedTuple):
    """Per-segment arrays: text row index, start offset in that text, window count, two hashes."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    ends_hash: np.ndarray


def _anchor_length(length: int) -> int:
    return max(1, length // 2 - 1)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to `width` by merging it with shifted copies."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        yield step


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    multipliers = arrays.hash_multipliers(64, seed=5)
    hashes = data + multipliers[-1]
    for step, multiplier in zip(_doubling_steps(width), multipliers):
        shifted = hashes[step:]
        hashes = hashes[:-step] * multiplier
        hashes += shifted
    hashes *= multipliers[-2]
    return hashes


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _Segments:
    """Split texts into segments of at most `length` consecutive windows that share an anchor."""
    max_anchor_offset = length - _anchor_length(length)
    minimizers = hashes = _substring_hashes(data, _anchor_length(length))
    for step in _doubling_steps(max_anchor_offset + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    window_start_limits = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets] = is_boundary[window_start_limits] = True
    boundaries = is_boundary.nonzero()[0]
    row = offsets.searchsorted(boundaries[:-1], "right") - 1
    n_parts = np.where(
        boundaries[:-1] < window_start_limits[row], -(np.diff(boundaries) // -length), 0
    )

    first_window = boundaries[:-1].repeat(n_parts) + length * arrays.concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    end = np.minimum(first_window + length, boundaries[1:].repeat(n_parts))
    row = row.repeat(n_parts)
    ends_hash = arrays.mix64(
        hashes[first_window] * np.uint64(3) + hashes[end - 1 + max_anchor_offset]
    )
    start = (first_window - offsets[row]).astype(np.int32)
    return _Segments(
        row,
        start,
        end - first_window,
        arrays.mix64(minimizers[first_window]) | 1,
        ends_hash,
    )


def _document_shuffle_key(records: pa.RecordBatch) -> np.ndarray:
    return arrays.mix64(records["doc_id"].to_numpy().view(np.uint64))


def _anchor_shuffle_key(records: pa.RecordBatch) -> np.ndarray:
    """Return each record's anchor key, or its document key if it is already resolved (key 0)."""
    key = records["key"].to_numpy()
    return np.where(key == 0, _document_shuffle_key(records), key)


def _deduplicate_sorted_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop consecutive duplicate rows from each sorted batch and yield it in small slices."""
    for batch in filter(len, batches):
        equals_previous = [
            pc.equal(batch[name][1:], batch[name][:-1]) for name in ("doc_id", "text")
        ]
        if (is_duplicate := np.append(False, pc.and_(*equals_previous))).any():
            batch = batch.filter(~is_duplicate)
        yield from arrays.slice_by_text_bytes([batch], budget=arrays.SLICE_BYTES // 4)


def _emit_anchors(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Emit one record per segment.

    An anchor's maximum `variety` approximates log2 of its number of distinct segments.
    """
    for batch in _deduplicate_sorted_batches(batches):
        segments = _split_into_segments(*arrays.flatten_to_bytes(batch["text"]), length)
        yield pa.record_batch(
            {
                "key": segments.anchor,
                "doc_id": batch["doc_id"].to_numpy()[segments.row],
                "start": segments.start,
                "weight": np.ones(len(segments.row), np.float32),
                "variety": np.bitwise_count(
                    segments.ends_hash ^ (segments.ends_hash - np.uint64(1))
                ),
            }
        )


def _count_anchors(records: pa.RecordBatch) -> pa.RecordBatch:
    """Sum each anchor's weight into one record and mark the others as resolved, with weight 0."""
    columns = {name: records[name].to_numpy().copy() for name in records.schema.names}
    key = columns["key"]
    weight = columns["weight"]
    log_cardinality = columns["variety"]
    unresolved = weight.nonzero()[0]
    unresolved = unresolved[key[unresolved].argsort()]
    starts, sizes = arrays.find_runs(key[unresolved])
    shared = unresolved[(sizes > 1).repeat(sizes)]
    starts = arrays.lengths_to_offsets(sizes[sizes > 1])[:-1]
    weight[shared[starts]] = np.add.reduceat(weight[shared], starts)
    log_cardinality[shared[starts]] = np.maximum.reduceat(
        log_cardinality[shared], starts
    )
    resolved = np.delete(shared, starts)
    weight[resolved] = key[resolved] = log_cardinality[resolved] = 0
    return pa.record_batch(columns)


def _filter_shared_anchors(records: pa.RecordBatch) -> pa.Table:
    """Keep segments whose anchor occurs more than once. Only hot anchors retain key and weight."""
    key, doc_id, start, weight, log_cardinality = (
        column.to_numpy() for column in records.columns
    )
    is_hot = (weight >= CROWDED_PIECES) & (
        log_cardinality >= math.log2(CROWDED_PIECES) - 2
    )
    hot_columns = {"anchor": key.view(np.int64) * is_hot, "weight": weight * is_hot}
    return pa.table({"doc_id": doc_id, "start": start} | hot_columns).filter(
        weight != 1
    )


def _collect_candidate_starts(records: pa.RecordBatch) -> pa.Table:
    """Return one row per document with its candidate segments' start offsets and hot anchors."""
    sort_keys = [
        ("doc_id", "ascending"),
        ("start", "ascending"),
        ("weight", "descending"),
    ]
    records = records.sort_by(sort_keys)
    records = records.take(
        arrays.run_starts(*(records[name].to_numpy() for name, _ in sort_keys[:2]))
    )
    group_starts, counts = arrays.find_runs(records["doc_id"].to_numpy())
    offsets = arrays.lengths_to_offsets(counts)
    hot_indices = records["weight"].to_numpy().nonzero()[0]
    hot_anchors = (
        records.select(["anchor", "weight"]).take(hot_indices).to_struct_array()
    )
    return pa.table(
        {
            "doc_id": records["doc_id"].take(group_starts),
            "starts": arrays.list_column(records["start"], offsets),
            "crowded": arrays.list_column(
                hot_anchors, hot_indices.searchsorted(offsets)
            ),
        }
    )


def _emit_candidate_segments(
    batches: Batches, length: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit candidate segments with their bytes, using one segment per window for hot anchors."""
    crowded = np.sort(crowded)
    for batch in _deduplicate_sorted_batches(batches):
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        segments = _split_into_segments(data, offsets, length)
        is_candidate_start = np.zeros(len(data) + 1, bool)
        candidate_starts = (
            offsets[:-1].repeat(batch["starts"].value_lengths())
            + batch["starts"].flatten()
        )
        is_candidate_start[candidate_starts.clip(max=len(data))] = True
        is_candidate = is_candidate_start[offsets[segments.row] + segments.start]
        row, start, n_windows, key, _ = (column[is_candidate] for column in segments)

        is_hot = crowded.searchsorted(key, "left") < crowded.searchsorted(key, "right")
        if is_hot.any():
            n_parts = np.where(is_hot, n_windows, 1)
            start = arrays.concat_ranges(start, n_parts)
            n_windows = (n_windows // n_parts).repeat(n_parts)
            row = row.repeat(n_parts)
            key = key.repeat(n_parts)
            is_hot = is_hot.repeat(n_parts)
            window_hashes = _substring_hashes(data, length)[
                (offsets[row] + start)[is_hot]
            ]
            key[is_hot] = arrays.mix64(window_hashes) | 1

        size = n_windows + length - 1
        content = data[arrays.concat_ranges(offsets[row] + start, size)]
        checksums = np.array(
            [zlib.crc32(text) for text in np.split(data, offsets[1:-1])], np.uint32
        )
        yield pa.record_batch(
            {
                "key": key,
                "doc_id": batch["doc_id"].to_numpy()[row],
                "version": checksums[row],
                "start": start.astype(np.int32),
                "size": size.astype(np.int32),
                "content": arrays.binary_column(
                    content, arrays.lengths_to_offsets(size)
                ),
            }
        )


def _resolve_duplicate_segments(records: pa.RecordBatch) -> pa.RecordBatch:
    """Mark segments duplicated from an earlier document for full removal and drop their content."""
    doc_id = records["doc_id"].to_numpy()
    content = records["content"]
    content_id = content.dictionary_encode(null_encoding="encode").indices.to_numpy()
    min_doc_id = np.full(len(content_id), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, content_id, doc_id)
    is_duplicate = doc_id > min_doc_id[content_id]
    key = np.where(is_duplicate, 0, records["key"].to_numpy())
    content = pc.if_else(is_duplicate, pa.scalar(None, pa.binary()), content)
    columns = dict(zip(records.schema.names, records.columns))
    return pa.record_batch(columns | {"key": key, "content": content})


def _mark_repeats(records: pa.RecordBatch, length: int) -> pa.Table:
    """Return a shard's spans to remove: duplicate segments plus repeats found by suffix sorting."""
    key, doc_id, version, start, size = (
        column.to_numpy() for column in records.columns[:-1]
    )
    is_duplicate = records["content"].is_null().to_numpy(zero_copy_only=False)
    spans = [(is_duplicate.nonzero()[0], start[is_duplicate], size[is_duplicate])]
    for batch_indices in _batch_shared_segments(
        (~is_duplicate).nonzero()[0], key, doc_id, size
    ):
        data, offsets = arrays.flatten_to_bytes(records["content"].take(batch_indices))
        windows = _find_repeated_windows(data, offsets, doc_id[batch_indices], length)
        segment = offsets.searchsorted(windows, "right") - 1
        run_starts, n_windows = arrays.find_runs(
            windows - np.arange(len(windows)), segment
        )
        record_indices = batch_indices[segment[run_starts]]
        relative_starts = windows[run_starts] - offsets[segment[run_starts]]
        spans.append(
            (
                record_indices,
                start[record_indices] + relative_starts,
                n_windows + length - 1,
            )
        )

    record_indices, start, size = (
        np.concatenate(column).astype(np.int32) for column in zip(*spans)
    )
    columns = {
        "doc_id": doc_id[record_indices],
        "version": version[record_indices],
        "start": start,
        "size": size,
    }
    return pa.table(columns).take(doc_id[record_indices].argsort(kind="stable"))


def _merge_spans_by_document(records: pa.RecordBatch) -> pa.Table:
    """Merge overlapping and adjacent spans, returning one row per (doc_id, version)."""
    records = records.sort_by(
        [(name, "ascending") for name in ("doc_id", "version", "start")]
    )
    doc_id, version, start, size = (
        np.asarray(column, np.int64) for column in records.columns
    )
    group_starts, counts = arrays.find_runs(doc_id, version)
    # Offset each text into a disjoint range so that a single running maximum covers all texts.
    base_offset = np.arange(len(group_starts)).repeat(counts) << 32
    max_end = np.maximum.accumulate(base_offset + start + size)
    run_starts = np.append(True, (base_offset + start)[1:] > max_end[:-1]).nonzero()[0]
    packed_spans = (
        start[run_starts] << 32
        | max_end[np.append(run_starts[1:], 0) - 1] - base_offset[run_starts]
    )
    span_lists = arrays.list_column(
        packed_spans, run_starts.searchsorted(arrays.lengths_to_offsets(counts))
    )
    return pa.table(
        {
            "doc_id": doc_id[group_starts],
            "version": version[group_starts],
            "marks": span_lists,
        }
    )


def _batch_shared_segments(
    indices: np.ndarray, key: np.ndarray, doc_id: np.ndarray, size: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield indices of segments whose key is in multiple documents, one batch per suffix array."""
    indices = indices[key[indices].argsort()]
    starts, counts = arrays.find_runs(key[indices])
    segment_doc_ids = doc_id[indices]
    is_shared = np.minimum.reduceat(segment_doc_ids, starts) < np.maximum.reduceat(
        segment_doc_ids, starts
    )
    n_bytes = np.add.reduceat(size[indices], starts, dtype=np.int64)[is_shared]
    starts = starts[is_shared]
    counts = counts[is_shared]
    # Suffix sorting takes fewer steps when similar segments are not adjacent.
    permute = np.random.default_rng(0).permutation
    for low, high in arrays.chunk_ranges(n_bytes, SORTED_BYTES):
        yield permute(indices[arrays.concat_ranges(starts[low:high], counts[low:high])])


def _find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, doc_id: np.ndarray, length: int
) -> np.ndarray:
    """Return sorted start offsets of windows that also occur in an earlier document's segment."""
    byte_to_segment = np.arange(len(doc_id), dtype=np.int32).repeat(np.diff(offsets))
    suffixes = suffix_array(data)
    starts = suffixes[
        suffixes + length <= offsets[1:].take(byte_to_segment.take(suffixes))
    ]
    windows = sliding_window_view(data, length)[starts]
    group_starts, counts = arrays.find_runs(windows.view(f"S{length}").ravel())
    window_doc_ids = doc_id[byte_to_segment[starts]]
    return np.sort(
        starts[
            window_doc_ids
            > np.minimum.reduceat(window_doc_ids, group_starts).repeat(counts)
        ]
    )


def _remove_spans_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    count_fields = {"n_bytes": pa.int64(), "n_removed": pa.int64()}
    schema = pa.schema(
        count_fields
        | {"spans": pa.list_(span_type), "kept": pa.binary(), "text": pa.string()}
    )
    for batch in arrays.slice_by_text_bytes(batches):
        results = pa.RecordBatch.from_pylist(
            list(map(_remove_spans, batch["text"], batch["marks"])), schema
        )
        yield results.add_column(0, "doc_id", batch["doc_id"])


def _remove_spans(text: pa.StringScalar, marks: pa.ListScalar) -> dict:
    """Remove the byte spans encoded in `marks` from a text."""
    data = text.as_buffer().to_pybytes()
    packed_spans = marks.values.to_numpy() if marks.is_valid else np.empty(0, np.int64)
    starts = (packed_spans >> 32).tolist()
    ends = (packed_spans & 0xFFFFFFFF).tolist()
    parts = [data[low:high] for low, high in zip([0, *ends], [*starts, len(data)])]
    return {
        "n_bytes": len(data),
        "n_removed": sum(ends) - sum(starts),
        "spans": list(zip(starts, ends)),
        "kept": b"".join(parts),
        "text": "".join(part.decode(errors="ignore") for part in parts),
    }
