"""Near-duplicate document clustering using MinHash LSH with sequential Bayesian verification.

1. Exact duplicates are collapsed to the document with the smallest id, so they add no further work.
2. Documents whose signatures match in a band are assigned to the same LSH bucket.
3. Buckets are split into tiles of bounded size. Within a tile, signatures are compared in batches
   and candidate pairs are pruned by their similarity posterior. Each pair is checked in one band.
4. Texts are joined only for the remaining candidates, which are verified on their full shingle
   sets. Each tile emits a spanning forest rather than all matching pairs.
5. Large buckets are first tiled along the diagonal, which connects a cluster of near duplicates in
   linear time.
6. Most members share too few shingles with other components to match any of them, e.g. when
   documents only quote the same passage. An exact shingle count filters these out. The remaining
   members are compared in a second pass of tiles, so no match is lost.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.llm import batches as arrays
from litsieve.llm import minhash
from litsieve.llm.minhash import SimilarityConfig
from litsieve.primitives.components import connected_components
from litsieve.primitives.joins import broadcast_if_small, skew_join
from litsieve.session import settled

# Documents per side of a tile. Second-pass tiles are wider because their rows are replicated. Each
# document is weighted by ceil(n_shingles / SHINGLES_PER_PLACE), which also bounds text per tile.
TILE_SIDE = 128
WIDE_TILE_SIDE = 512
SHINGLES_PER_PLACE = 2000

_PAIRS_AT_ONCE = 1 << 14
_SIGNING_BYTES = 1 << 19
# Sentinel `side` value for tiles in which every row is compared with every other row.
_EITHER_SIDE = -1


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) for each row.

    Two documents match if the Jaccard similarity of their word shingle sets meets the threshold.
    `component_id` is the smallest id in the connected component, and that document is `kept`.

    Texts are never truncated. A text shorter than one shingle counts as a single shingle. A null or
    wordless text has no shingles and forms its own group. A row with a null id matches nothing: it
    gets a null component and is kept. Rows with duplicate ids each get a result and share matches.
    """
    texts = arrays.select_id_and_text(docs, id_col, text_col)
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    signatures = settled(
        texts.mapInArrow(
            partial(_compute_signature_batches, similarity=similarity), schema
        )
    )
    doc_weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_PLACE)
    originals = settled(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id"), F.first("signature"), F.min(doc_weight))
        .toDF("digest", "doc_id", "signature", "places")
    )
    members = settled(_bucket_members(originals, similarity))
    find_merges = partial(
        _find_component_merges, originals=originals, texts=texts, similarity=similarity
    )

    merge_passes = [find_merges(_diagonal_tiles(members))]
    large_bucket_members = members.filter(F.col("size") > TILE_SIDE)
    if not large_bucket_members.isEmpty():
        labeled_members = settled(
            _apply_component_merges(
                large_bucket_members.withColumn("component", F.col("doc_id")),
                merge_passes[0],
            )
        )
        tiles = settled(
            _crossing_tiles(
                _filter_linkable_members(labeled_members, texts, similarity)
            )
        )
        if not tiles.isEmpty():
            merge_passes.append(find_merges(tiles))

    canonical_ids = originals.select("digest", F.col("doc_id").alias("component"))
    labeled_docs = skew_join(
        signatures.drop("signature"), canonical_ids, "digest"
    ).drop("digest")
    labeled_docs = labeled_docs.withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    for merges in merge_passes:
        labeled_docs = _apply_component_merges(labeled_docs, merges)
    return labeled_docs.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group, with all columns. Rows with the same id and text are deduplicated."""
    groups = near_duplicate_groups(docs, similarity, id_col, text_col)
    affected_ids = settled(
        groups.groupBy(F.col("doc_id").alias(id_col))
        .agg(F.max("kept").alias("repeated"), F.count("*").alias("n_rows"))
        .filter(
            F.col(id_col).isNotNull() & (~F.col("repeated") | (F.col("n_rows") > 1))
        )
    )
    n_affected, n_repeated = affected_ids.agg(
        F.count("*"), F.count_if("repeated")
    ).first()
    result = docs.join(
        broadcast_if_small(affected_ids.select(id_col), n_affected), id_col, "left_anti"
    )
    if n_repeated:
        repeated_ids = broadcast_if_small(
            affected_ids.filter("repeated").select(id_col), n_repeated
        )
        deduplicated = docs.join(repeated_ids, id_col, "left_semi").dropDuplicates(
            [id_col, text_col]
        )
        result = result.union(deduplicated)
    return result.to(docs.schema)


def _bucket_members(originals: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (bucket, band, doc_id, places, size, leader) for buckets with multiple documents."""
    band, width = F.col("band"), minhash.BAND_BYTES
    bands = F.explode(F.lit(list(range(similarity.n_bands))))
    bucket = F.xxhash64(band, F.substring("signature", band * width + 1, width)).alias(
        "bucket"
    )
    banded = originals.withColumn("band", bands).select(
        bucket, "band", "doc_id", "places"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.sum("places"), F.min("doc_id"), F.count("*") > 1)
        .toDF("bucket", "size", "leader", "is_shared")
        .filter("is_shared")
        .drop("is_shared")
        .transform(settled)
    )
    return skew_join(
        banded,
        broadcast_if_small(shared_buckets, shared_buckets.count()),
        "bucket",
        "inner",
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), n_blocks)


def _diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of each bucket, replicating the bucket's leader to every block."""
    n_blocks = F.ceil(F.col("size") / TILE_SIDE)
    blocks = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), n_blocks - 1)
    )
    blocks = blocks.otherwise(F.array(_block(n_blocks)))
    return members.withColumn("block", F.explode(blocks)).select(
        F.xxhash64("bucket", "block").alias("tile"),
        F.lit(_EITHER_SIDE).alias("side"),
        "band",
        "doc_id",
        F.col("doc_id").alias("component"),
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components for a match to be possible."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_by_text_bytes(batches):
            data, offsets = arrays.flatten_to_bytes(batch["text"])
            hashes, counts = minhash.shingle_hashes(
                data, offsets, similarity.shingle_words
            )
            shingle_lists = arrays.list_column(
                hashes.view(np.int64), arrays.lengths_to_offsets(counts)
            )
            yield batch.select(["doc_id", "component"]).append_column(
                "shingles", shingle_lists
            )

    docs = settled(members.select("doc_id", "component").distinct())
    shingle_sets = settled(
        skew_join(texts, broadcast_if_small(docs, docs.count()), "doc_id", "inner")
        .mapInArrow(
            compute_shingles, "doc_id long, component long, shingles array<long>"
        )
        .withColumn("shingles", F.array_distinct("shingles"))
    )
    occurrences = shingle_sets.select(
        "doc_id",
        "component",
        F.size("shingles").alias("n"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = settled(
        occurrences.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("bridges"))
        .filter("bridges")
    )
    linkable = (
        skew_join(
            occurrences,
            broadcast_if_small(shared_shingles, shared_shingles.count()),
            "shingle",
            "left_semi",
        )
        .groupBy("doc_id", "n")
        .count()
        .filter(F.col("count") >= F.floor(F.col("n") * similarity.threshold))
    )
    return settled(skew_join(members, linkable, "doc_id", "left_semi"))


def _crossing_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except pairs within its largest component."""
    largest_components = (
        members.groupBy("bucket", "component")
        .agg(F.sum("places").alias("count"))
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "component")), F.sum("count"))
        .toDF("bucket", "largest", "n_places")
        .filter("largest.count < n_places")
    )
    n_rest_blocks = F.ceil(
        (F.col("n_places") - F.col("largest.count")) / WIDE_TILE_SIDE
    )
    n_largest_blocks = F.ceil(F.col("largest.count") / WIDE_TILE_SIDE)
    in_largest = F.col("component") == F.col("largest.component")
    block, other_block = F.col("own"), F.col("other")
    return (
        skew_join(members, largest_components, "bucket", "inner")
        .withColumn(
            "own",
            F.when(in_largest, n_rest_blocks + _block(n_largest_blocks)).otherwise(
                _block(n_rest_blocks)
            ),
        )
        .withColumn(
            "n_met",
            F.when(in_largest, n_rest_blocks).otherwise(
                n_rest_blocks + n_largest_blocks
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.when(block == other_block, _EITHER_SIDE).otherwise(block).alias("side"),
            "band",
            "doc_id",
            "component",
        )
    )


def _find_component_merges(
    tiles: DataFrame,
    originals: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return (component, merged), mapping each to the smallest one reachable via tile matches."""
    tiled_ids = settled(tiles.select("doc_id").distinct())
    signatures = originals.join(
        broadcast_if_small(tiled_ids, tiled_ids.count()), "doc_id", "left_semi"
    )
    candidates = settled(
        skew_join(tiles, signatures.select("doc_id", "signature"), "doc_id", "inner")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "doc_id")
        .mapInArrow(
            partial(_prune_candidates, similarity=similarity),
            "tile long, doc_id long, component long, partners array<long>",
        )
    )
    candidate_ids = broadcast_if_small(candidates.select("doc_id"), candidates.count())
    edges = (
        skew_join(
            candidates,
            texts.join(candidate_ids, "doc_id", "left_semi").distinct(),
            "doc_id",
            "inner",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(
            partial(_verify_candidates, similarity=similarity), "a long, b long"
        )
    )
    # Materialize the edges first, or each task would run two Python workers, which then stay alive.
    labels = settled(connected_components(settled(edges)))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("merged"))
    merges = skew_join(labels, min_nodes, "component").select("node", "merged")
    return settled(merges.filter("node != merged").toDF("component", "merged"))


def _apply_component_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = skew_join(df, broadcast_if_small(merges, merges.count()), "component")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _compute_signature_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_by_text_bytes(batches, budget=_SIGNING_BYTES):
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        hashes, counts = minhash.shingle_hashes(data, offsets, similarity.shingle_words)
        signatures = minhash.compute_signatures(hashes, counts, similarity.n_hashes)
        texts = np.split(data, offsets[1:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": minhash.count_distinct(hashes, counts),
                "digest": [blake2b(text, digest_size=16).digest() for text in texts],
                "signature": arrays.binary_column(
                    signatures, np.arange(len(offsets)) * signatures[0].nbytes
                ),
            }
        )


def _prune_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep rows in pairs that pass pruning. A pair's first row lists the second in `partners`."""
    for batch in arrays.rebatch_by_key(batches, "tile"):
        tile, side, band, doc_id, component = (
            batch[name].to_numpy()
            for name in ("tile", "side", "band", "doc_id", "component")
        )
        signatures = (
            arrays.flatten_to_bytes(batch["signature"])[0]
            .view(np.uint16)
            .reshape(len(batch), -1)
        )
        row_indices = np.arange(len(batch))
        first_partner = np.where(
            side == _EITHER_SIDE, row_indices + 1, _run_ends(tile, side)
        )
        n_pairs = _run_ends(tile) - first_partner

        partners = []
        n_partners = np.zeros_like(row_indices)
        is_partner = np.zeros(len(row_indices), bool)
        for low, high in arrays.chunk_ranges(n_pairs, _PAIRS_AT_ONCE):
            left = row_indices[low:high].repeat(n_pairs[low:high])
            right = arrays.concat_ranges(first_partner[low:high], n_pairs[low:high])
            should_compare = component[left] != component[right]
            should_compare &= (
                minhash.first_shared_band(signatures, left, right, similarity.n_bands)
                == band[left]
            )
            left, right = minhash.prune_candidate_pairs(
                signatures, left[should_compare], right[should_compare], similarity
            )
            partners.append(doc_id[right])
            np.add.at(n_partners, left, 1)
            is_partner[right] = True
        partner_lists = arrays.list_column(
            np.concatenate(partners), arrays.lengths_to_offsets(n_partners)
        )
        result = batch.select(["tile", "doc_id", "component"]).append_column(
            "partners", partner_lists
        )
        yield result.filter(is_partner | (n_partners > 0))


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    starts, lengths = arrays.find_runs(*keys)
    return (starts + lengths).repeat(lengths)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "tile"):
        tiles = map(batch.slice, *arrays.find_runs(batch["tile"].to_numpy()))
        if edges := [
            edge for tile in tiles for edge in _find_spanning_edges(tile, similarity)
        ]:
            yield pa.record_batch(list(zip(*edges)), ["a", "b"])


def _find_spanning_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs exactly, using union-find to skip already connected pairs."""
    shingle_sets, n_shingles = minhash.shingle_sets(
        tile["text"], similarity.shingle_words
    )
    doc_ids = tile["doc_id"].to_pylist()
    component_by_id = dict(zip(doc_ids, tile["component"].to_pylist()))
    parent = {component: component for component in component_by_id.values()}
    shingle_sets_by_id = defaultdict(list)
    for doc_id, shingles in zip(doc_ids, shingle_sets):
        shingle_sets_by_id[doc_id].append(shingles)

    def find_root(doc_id: int) -> int:
        node = component_by_id[doc_id]
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    shingle_mask = np.zeros(n_shingles, bool)
    for doc_id, shingles, partners in zip(doc_ids, shingle_sets, tile["partners"]):
        shingle_mask[shingles] = True
        root = find_root(doc_id)
        for partner in partners.values.to_numpy().tolist():
            if (partner_root := find_root(partner)) != root and any(
                similarity.is_reached(
                    np.count_nonzero(shingle_mask.take(other)),
                    len(shingles),
                    len(other),
                )
                for other in shingle_sets_by_id[partner]
            ):
                parent[partner_root] = root
                yield root, partner_root
        shingle_mask[shingles] = False
