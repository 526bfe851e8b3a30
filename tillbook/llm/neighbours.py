"""Cosine nearest-neighbour search using randomly rotated one-bit codes (Gao and Long, 2024).

Each vector is quantized to the signs of its coordinates after a random rotation, and stored with
its alignment: the cosine similarity between the vector and its code. The inner product of a query
and the code, divided by the alignment, is an unbiased estimate of the query-vector similarity. The
alignment also gives a probabilistic error bound. Only vectors whose upper bound reaches the best
exact similarities found so far are re-ranked exactly.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import flatten_bytes, flatten_values
from tillbook.llm.batches import map_column_batches
from tillbook.llm.cluster import settle
from tillbook.operators.joins import lookup
from tillbook.storage.shipping import distribute_package

_MIN_CODE_BITS = 256
_ESTIMATES_PER_BATCH = 1 << 21
_VALUES_PER_BATCH = 1 << 20
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def build_index(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Build an index with the `vec_id`, `vector`, packed `code` and `alignment` of each valid row.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite component. Duplicate ids keep the maximum vector. Other columns are ignored.
    """
    output_schema = "code binary, alignment float"
    valid_df = _filter_valid_vectors(vectors, vector_col)
    return map_column_batches(
        valid_df,
        "vector",
        _quantize,
        output_schema,
        ["vec_id", "vector"],
        _VALUES_PER_BATCH,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vector_col: str = "embedding",
    confidence: float = 2.5,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact cosine similarity in double precision, with ties broken by smaller id.
    Each query is compared with all indexed vectors of the same dimension, excluding its own id, so
    it may return fewer than `k` rows. Queries are filtered and deduplicated as in `build_index`.
    If either input is empty, so is the result. A true neighbour is missed only if its similarity
    is underestimated by more than `confidence` standard errors.

    Both inputs are hash-partitioned into blocks of about `block_values` values, and a task holds
    one block of each.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_package(index.sparkSession)
    input_dfs = [
        df.withColumn("length", F.size("vector"))
        for df in (_filter_valid_vectors(queries, vector_col), index)
    ]
    num_blocks = F.ceil(F.sum(F.greatest("length", F.lit(64))) / block_values)
    query_block_counts, index_block_counts = (
        df.groupBy("length").agg(num_blocks.alias(name))
        for df, name in zip(input_dfs, ("query_blocks", "index_blocks"))
    )
    grid_df = settle(query_block_counts.join(index_block_counts, "length"))
    query_df, index_df = (lookup(df, grid_df, ["length"], "inner") for df in input_dfs)

    candidates_df = (
        _group_by_cell(
            query_df, _assign_block("query_blocks"), _explode_blocks("index_blocks")
        )
        .cogroup(
            _group_by_cell(
                index_df, _explode_blocks("query_blocks"), _assign_block("index_blocks")
            )
        )
        .applyInArrow(
            lambda left, right: _search_cell(left, right, k, confidence),
            _NEIGHBOURS_SCHEMA,
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates_df.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


class QuantizedBlock:
    """Unpacked codes for a block of same-dimension vectors, used to estimate similarities."""

    def __init__(self, index: pa.Table) -> None:
        packed_codes, _ = flatten_bytes(index["code"].combine_chunks())
        bits = np.unpackbits(packed_codes).reshape(len(index), -1)
        alignment = index["alignment"].to_numpy()
        scale = 1 / (alignment * np.float32(np.sqrt(bits.shape[1])))
        self._corrected = np.where(bits, scale[:, None], -scale[:, None])
        self.errors = np.sqrt(np.maximum(alignment**-2 - 1, 0) / (bits.shape[1] - 1))

    def estimates(self, queries: np.ndarray) -> np.ndarray:
        """Estimate each query-vector cosine similarity. `errors` bounds the standard errors."""
        return _normalize_and_rotate(queries) @ self._corrected.T


def _filter_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        df.select(F.col("vec_id").cast("long"), F.col(vector_col).alias("vector"))
        .where(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(num_blocks_col))


def _explode_blocks(num_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))


def _group_by_cell(
    df: DataFrame, query_block: Column, index_block: Column
) -> GroupedData:
    data_cols = [
        F.col(name).alias(name) for name in df.columns if not name.endswith("_blocks")
    ]
    cells_df = df.select(
        *data_cols, query_block.alias("row"), index_block.alias("column")
    )
    return cells_df.groupBy("length", "row", "column")


@lru_cache(maxsize=4)
def _rotation_matrix(length: int) -> np.ndarray:
    """Return the rows of a random rotation that apply to a vector zero-padded to code length."""
    num_bits = max(_MIN_CODE_BITS, -(-length // 64) * 64)
    q, r = np.linalg.qr(
        np.random.RandomState(length).standard_normal((num_bits, length))
    )
    return (q * np.sign(np.diag(r))).T.astype(np.float32)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squares cannot overflow."""
    matrix = flatten_values(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_and_rotate(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors.astype(np.float32) @ _rotation_matrix(matrix.shape[1])


def _quantize(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes = np.empty(len(vectors), object)
    alignments = np.empty(len(vectors), np.float32)
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        length_mask = lengths == length
        rotated = _normalize_and_rotate(_to_scaled_matrix(vectors.filter(length_mask)))
        codes[length_mask] = np.array(
            list(map(bytes, np.packbits(rotated > 0, axis=1))), object
        )
        alignments[length_mask] = np.abs(rotated).sum(axis=1) / np.sqrt(
            rotated.shape[1]
        )
    return codes, alignments


def _search_cell(
    queries: pa.Table, index: pa.Table, k: int, confidence: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(index):
        index = index.sort_by("vec_id")
        ids = index["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(index["vector"])
        search_batch = partial(
            _find_top_k, QuantizedBlock(index), ids, vectors, k, confidence
        )
        results += map(
            search_batch, queries.to_batches(max(1, _ESTIMATES_PER_BATCH // len(index)))
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _find_top_k(
    codes: QuantizedBlock,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    confidence: float,
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top `k` neighbours of each query in the batch.

    The vectors with the highest upper bounds are scored exactly first. Their lowest score is the
    threshold that any other vector's upper bound must reach to be re-ranked.
    """
    query_ids = batch["vec_id"].to_numpy()
    queries = _to_scaled_matrix(batch["vector"])
    upper_bounds = codes.estimates(queries) + (
        np.float32(confidence) * codes.errors + 1e-5
    )
    is_self_match = query_ids[:, None] == ids
    upper_bounds[is_self_match] = -np.inf

    num_seeds = min(k, len(ids))
    seed_indices = np.argpartition(upper_bounds, -num_seeds, axis=1)[
        :, -num_seeds:
    ].ravel()
    seed_query_indices = np.repeat(np.arange(len(queries)), num_seeds)
    thresholds = (
        _cosine_similarities(queries, seed_query_indices, vectors, seed_indices)
        .reshape(-1, num_seeds)
        .min(axis=1, keepdims=True)
    )
    is_candidate = upper_bounds >= thresholds
    is_candidate[seed_query_indices, seed_indices] = True

    query_indices, vector_indices = np.nonzero(is_candidate & ~is_self_match)
    scores = _cosine_similarities(queries, query_indices, vectors, vector_indices)
    ranks = np.arange(len(query_indices)) - np.searchsorted(
        query_indices, query_indices
    )
    top_k = np.lexsort((-scores, query_indices))[ranks < k]
    return query_ids[query_indices[top_k]], ids[vector_indices[top_k]], scores[top_k]


def _cosine_similarities(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Compute similarities per pair, not by matrix product, so that equal vectors tie exactly."""
    similarities = np.empty(len(query_indices))
    batch_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for i in range(0, len(query_indices), batch_size):
        left = queries[query_indices[i : i + batch_size]]
        right = vectors[vector_indices[i : i + batch_size]]
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        similarities[i : i + batch_size] = (left * right).sum(axis=1) / norms
    return similarities
