"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplication: documents with identical shingle sets are linked, and only the one with the
   smallest id is compared further.
2. Prefix filtering: with shingles in a global order, rarest first, similar sets share several
   prefix shingles. Such sets are assigned to a block. Most documents share too few and are pruned.
3. Verification: a signature tree joins the sets in each block. A block too large for one task is
   partitioned into tiles; sets left unconnected are then joined with the whole block, tile by tile.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import linking
from tillbook.llm.arrays import as_lists, lengths_to_offsets, concat_ranges
from tillbook.llm.batches import map_column_batches, aggregate_counters
from tillbook.llm.cluster import hint_shuffle_hash, settle
from tillbook.llm.signature_tree import SignatureTree
from tillbook.llm.words import LOWER_CASE, Words, hash_ngrams
from tillbook.operators.joins import lookup, union_by_name

_FREQUENCY_BITS = 21
_SET_OVERHEAD = 256


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, tile_shingles: int = 1 << 18
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles` and `component_id`.

    Each `text` is split on ASCII whitespace, with A-Z lowercased, into a set of shingles of `words`
    words; a shorter text is one shingle. Shingles are compared by 64-bit hash. Two documents are
    linked if their Jaccard similarity is at least `percent` percent. `component_id` is the smallest
    `doc_id` in the connected component, including the document's own.

    Null, empty and blank texts have no shingles and never match; long texts are not truncated.
    There is exactly one output row per input row. Rows with the same id share a component. Rows
    with a null id never match and have a null component. Other columns are ignored. A task joins
    at most about twice `tile_shingles` shingles, or a few documents if they are very large.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be at least 1, and percent from 1 to 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    profiles = settle(_build_set_profiles(docs, words, percent))
    valid_profiles = profiles.where(F.isnotnull("node") & (F.col("size") > 0))
    canonical = valid_profiles.groupBy("digest").agg(F.min("node").alias("original"))
    duplicates = lookup(valid_profiles, canonical, ["digest"], "inner").where(
        "node != original"
    )

    members = lookup(
        _assign_blocks(valid_profiles, percent), canonical, {"original": "node"}, "semi"
    )
    members = settle(_assign_tiles(settle(members), tile_shingles))
    sets = settle(_attach_shingle_sets(docs, members, words))

    tiled_sets = sets.select(
        F.inline("cells"), F.col("node").alias("component"), "shingles"
    )
    edges = _join_cells(tiled_sets, percent).union(
        duplicates.select("node", "original")
    )
    components = linking.find_components(edges)
    split_members = (
        members.where("tiles > 1").select("bucket", "node", "weight").distinct()
    )
    if join_sides := linking.build_candidate_cells(
        split_members, components, tile_shingles
    ):
        cross_tile_sets = lookup(
            union_by_name(join_sides).distinct(),
            sets.where("is_split"),
            ["node"],
            "inner",
        )
        components = linking.merge_components(
            components, _join_cells(cross_tile_sets, percent)
        )

    return profiles.join(
        linking.min_node_per_component(components), "node", "left"
    ).select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "node").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each component and preserving all columns.

    Rows with no words or a null id are kept. Rows with the same id are kept or dropped together.
    """
    duplicates = near_duplicates(docs, words, percent).where("doc_id != component_id")
    return docs.join(settle(duplicates.select("doc_id")), "doc_id", "left_anti").to(
        docs.schema
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words = Words.of(texts, LOWER_CASE)
    word_hashes = words.hashes()
    shingle_hashes = hash_ngrams(word_hashes, shingle_size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            yield hash_ngrams(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _compute_frequency_ranks(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Compute corpus frequency ranks for shingles, bucketed by the high bits of their hashes.

    Bucket collisions make the ranks of rare shingles approximate. This only adds candidates: the
    result is the same for any ordering, as long as all documents use the same one.
    """

    def count_shingles(counters: np.ndarray, texts: pa.Array) -> None:
        shingles = hash_ngrams(Words.of(texts, LOWER_CASE).hashes(), shingle_size)
        np.add.at(counters, _frequency_buckets(shingles), 1)

    counts = aggregate_counters(docs, "text", count_shingles, 1 << _FREQUENCY_BITS)
    distinct_counts = np.unique(counts)
    return np.searchsorted(distinct_counts, counts).astype(
        np.min_scalar_type(len(distinct_counts))
    )


def _frequency_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 64 - _FREQUENCY_BITS).view(np.int64)


def _build_set_profiles(docs: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Compute each shingle set's `size`, `digest`, prefix `keys` and key positions (`places`)."""
    ranks_bc = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_ranks(docs, shingle_size)
    )

    def build_profiles(texts: pa.Array) -> tuple:
        sets = list(shingle_sets(texts, shingle_size))
        prefixes = [
            list(_generate_prefix_keys(shingles, ranks_bc.value, percent))
            for shingles in sets
        ]
        flat_prefixes = [prefix for doc_prefixes in prefixes for prefix in doc_prefixes]
        lengths = np.array(list(map(len, flat_prefixes)))
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(list(map(len, prefixes)))
        ]
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            as_lists(np.concatenate(flat_prefixes).view(np.int64), offsets),
            as_lists(concat_ranges(np.zeros_like(lengths), lengths), offsets),
        )

    result_schema = "size long, digest binary, keys array<long>, places array<int>"
    return map_column_batches(docs, "text", build_profiles, result_schema, ["node"])


def _generate_prefix_keys(
    shingles: np.ndarray, ranks: np.ndarray, percent: int
) -> Iterator[np.ndarray]:
    """Yield prefix keys for each size band that could contain a similar set, tagged with the band.

    Similar sets share at least one more key than the two can drop in total. They match in the
    larger set's band, so sets of very different sizes never become candidates.
    """
    size = len(shingles)
    rarest_first = shingles[
        np.argsort(ranks[_frequency_buckets(shingles)], kind="stable")
    ]
    for band in range(size.bit_length(), (size * 100 // percent).bit_length() + 1):
        min_match_size = (
            -(-size * percent // 100) if band == size.bit_length() else 1 << band - 1
        )
        min_overlap = -(-(size + min_match_size) * percent // (100 + percent))
        num_droppable = size // _shingles_per_droppable_key(
            percent
        ) + min_match_size // _shingles_per_droppable_key(percent)
        yield rarest_first[: size - min_overlap + num_droppable + 1] + np.uint64(
            band << 56
        )


def _shingles_per_droppable_key(percent: int) -> int:
    """Return how many shingles a set needs for each prefix key it may drop: 100 at 80 percent."""
    return 640_000 // percent**2


def _assign_blocks(profiles: DataFrame, percent: int) -> DataFrame:
    """Assign sets (`node`, `size`) to blocks (`bucket`), with their first key position (`place`).

    A key's block id is the smallest node with that key, so near-duplicates end up in few blocks
    despite sharing many keys. A positional filter excludes a set if too few shingles follow the key
    to reach the threshold with even the smallest set that has it. Each set also uses its droppable
    key budget to skip the blocks where it shares the fewest keys, which are chance matches.
    """

    def count_droppable(size_col: str) -> Column:
        return F.floor(F.col(size_col) / _shingles_per_droppable_key(percent))

    postings = profiles.select("node", "size", F.inline(F.arrays_zip("keys", "places")))
    shared_keys = settle(
        postings.groupBy("keys")
        .agg(F.min("node"), F.min("size"), F.count("*"))
        .toDF("keys", "bucket", "smallest", "holders")
        .where("holders > 1")
    )
    # Droppable key counts round down, so a set slightly larger than the smallest may have one more.
    max_overlap = (
        F.col("size")
        - F.col("places")
        + count_droppable("size")
        + count_droppable("smallest")
        + 1
    )
    key_count_window = Window.partitionBy("node", "size").orderBy("keys", "bucket")
    return (
        lookup(postings, hint_shuffle_hash(shared_keys), ["keys"], "inner")
        .where(
            (100 + percent) * max_overlap
            >= percent * (F.col("size") + F.col("smallest"))
        )
        .groupBy("bucket", "node", "size")
        .agg(F.count("*").alias("keys"), F.min("places").alias("place"))
        .withColumn("spent", F.sum("keys").over(key_count_window))
        .where(F.col("spent") > count_droppable("size"))
        .select("bucket", "node", "size", "place")
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each block member to a tile (`row`), dropping blocks with a single member.

    A block's hub, the set with the earliest key position, is replicated to all its `tiles`. When
    many texts are edits of one original, the hub is that original.
    """
    weight = F.least(F.col("size") + _SET_OVERHEAD, F.lit(max(tile_shingles // 8, 1)))
    members = members.withColumn("weight", weight)
    blocks = members.groupBy("bucket").agg(
        F.count("*").alias("sets"),
        F.ceil(F.sum("weight") / tile_shingles).alias("tiles"),
        F.min(F.struct("place", "node"))["node"].alias("hub"),
    )
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    assigned_tile = linking.assign_tile("tiles")
    tile_ids = F.when(F.col("node") == F.col("hub"), all_tiles).otherwise(
        F.array(assigned_tile)
    )
    return lookup(members, blocks.where("sets > 1"), ["bucket"], "inner").select(
        "bucket", "node", "weight", "tiles", F.explode(tile_ids).alias("row")
    )


def _attach_shingle_sets(
    docs: DataFrame, members: DataFrame, shingle_size: int
) -> DataFrame:
    """Return each member's `shingles`, tile `cells` and `is_split` (in any multi-tile block)."""

    def serialize_shingles(texts: pa.Array) -> tuple:
        return ([shingles.tobytes() for shingles in shingle_sets(texts, shingle_size)],)

    node_cells = members.groupBy("node").agg(
        F.collect_set(F.struct("bucket", "row", F.col("row").alias("column"))).alias(
            "cells"
        ),
        (F.max("tiles") > 1).alias("is_split"),
    )
    member_docs = docs.join(hint_shuffle_hash(node_cells), "node").distinct()
    sets = map_column_batches(
        member_docs, "text", serialize_shingles, "shingles binary", node_cells.columns
    )
    return sets.where("length(shingles) > 0")


def _join_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges (`a`, `b`) between the components of similar sets within each cell."""

    def join_cell(cell: pa.Table) -> pa.Table:
        packed_sets = cell["shingles"]
        components = cell["component"].to_numpy()
        tree = SignatureTree(
            [np.frombuffer(blob.as_buffer(), np.uint64) for blob in packed_sets]
        )
        pairs = np.array(list(tree.links(percent, components)), np.int64).reshape(-1, 2)
        return pa.table({"a": components[pairs[:, 0]], "b": components[pairs[:, 1]]})

    cells = sets.select(*linking.CELL, "component", "shingles").groupBy(*linking.CELL)
    return cells.applyInArrow(join_cell, "a long, b long")
