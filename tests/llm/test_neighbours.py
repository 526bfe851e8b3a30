"""Tests for nearest-neighbour search with one-bit quantization against brute force."""

import numpy as np
import pytest

from tests.support.compare import assert_rows
from tillbook.llm import jobs
from tillbook.llm.neighbours import QuantizedBlock, build_index, search

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def recall(results, matrix, query_ids):
    exact = cosine_similarity_matrix(matrix)
    np.fill_diagonal(exact, -2)
    assert len(results) == 5 * len(query_ids)
    assert all(
        row.score == pytest.approx(exact[row.query_id, row.vec_id], abs=1e-12)
        for row in results
    )
    nearest = {
        (query, vec_id)
        for query in query_ids
        for vec_id in np.argsort(-exact[query])[:5]
    }
    return sum((row.query_id, row.vec_id) in nearest for row in results) / len(nearest)


def test_recall_on_sample_embeddings(spark, corpus_dir, sample):
    matrix = np.array(
        [vector for _, vector in sorted(sample("embeddings", "vec_id", "embedding"))]
    )
    results = jobs.nearest_embeddings(spark, corpus_dir).collect()
    assert recall(results, matrix, range(0, len(matrix), 50)) >= 0.98


def test_recall_across_many_blocks_with_tight_cluster(spark):
    matrix = np.random.default_rng(7).normal(size=(1500, 100))
    matrix[::3] = matrix[0] + 0.05 * matrix[::3]
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    results = search(
        build_index(vectors), vectors.where("vec_id < 200"), block_values=15_000
    )
    assert recall(results.collect(), matrix, range(200)) >= 0.98


def test_estimates_are_unbiased_and_upper_bounds_hold_and_prune_most_candidates(spark):
    matrix = np.random.default_rng(8).normal(size=(1000, 64))
    index = build_index(
        spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    )
    block = QuantizedBlock(index.toArrow().sort_by("vec_id"))
    exact = cosine_similarity_matrix(matrix)
    estimates = block.estimates(matrix)
    assert abs((estimates - exact).mean()) < 0.002
    upper_bounds = estimates + 2.5 * block.errors
    assert (upper_bounds >= exact).mean() > 0.99
    assert (upper_bounds >= np.sort(exact)[:, -6:-5]).mean() < 0.1


def test_handles_ties_few_candidates_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (9, [1e300, 0.0]),
        (4, [2.0, 0.0]),
        (4, [2.0, 0.0]),
        (2, [-3.0, 4.0]),
    ]
    rows += [
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        (10, None),
        (11, []),
        (12, [0.0, 0.0]),
    ]
    rows += [(13, [1.0, None]), (14, [1.0, float("nan")]), (15, [float("-inf"), 1.0])]
    vectors = spark.createDataFrame(
        [(*row, "x") for row in rows], f"{VECTORS_SCHEMA}, vector string"
    )
    index = build_index(vectors)
    queries = vectors.where("vec_id NOT IN (2, 4, 9)")
    assert_rows(
        search(index, queries), [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 2, -0.6)]
    )
    assert search(index, queries.limit(0)).collect() == []
    assert search(build_index(vectors.limit(0)), queries).collect() == []


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vector = np.random.default_rng(9).normal(size=64).tolist()
    vectors = spark.createDataFrame(
        [(vec_id, vector) for vec_id in range(300)], VECTORS_SCHEMA
    )
    results = search(
        build_index(vectors), vectors.where("vec_id = 2"), k=3, block_values=6400
    )
    assert_rows(results, [(2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0)])
