"""Tests for the Jaccard join and its signature tree against an all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    reference_connected_components,
)
from tests.support.compare import assert_rows
from tillbook.llm import jobs
from tillbook.llm.jaccard_join import (
    _assign_blocks,
    drop_near_duplicates,
    near_duplicates,
)
from tillbook.llm.signature_tree import SignatureTree


def shingles(text, size):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + size] for i in range(max(len(words) - size, 0) + 1)} - {()}


def is_similar(a, b, threshold_pct):
    return 100 * len(a & b) >= threshold_pct * len(a | b)


def brute_force(rows, shingle_size=5, threshold_pct=80):
    sets = [shingles(text, shingle_size) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set if rows[i][0] is not None else ():
            inverted_index[shingle].append(i)
    candidates = {
        pair for group in inverted_index.values() for pair in combinations(group, 2)
    }
    edges = [
        (rows[a][0], rows[b][0])
        for a, b in candidates
        if is_similar(sets[a], sets[b], threshold_pct)
    ]
    component_ids = reference_connected_components(
        [doc_id for doc_id, _ in rows], edges
    )
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for (doc_id, _), shingle_set in zip(rows, sets)
    ]


def test_sample_corpus_matches_brute_force(spark, corpus_dir, sample):
    expected = brute_force(sample("documents", "doc_id", "text"))
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) > 50
    assert_rows(jobs.near_duplicate_components(spark, corpus_dir), expected)


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    rng = random.Random(1)
    words = random_text(rng, 400).split()
    long_text = random_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  B",
        "a\nb",
        "É",
        "é",
        long_text,
        replace_random_words(rng, long_text, 900),
    ]
    texts += [" ".join(words[start : start + 94]) for start in range(0, 200, 10)]
    for size in (5, 35, 65, 130):
        base_words = random_text(rng, size + 4).split()
        texts += [
            " ".join(base_words[: n_shingles + 4])
            for n_shingles in (size, size * 4 // 5, size * 3 // 5)
        ]
    rows = [
        *enumerate(texts),
        (None, "a b"),
        (30, texts[30]),
        (900, "a b"),
        (900, "x"),
        (901, "X"),
    ]
    rng.shuffle(rows)
    assert_rows(
        near_duplicates(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        brute_force(rows),
    )


def test_similar_sets_share_bucket_when_smaller_set_has_no_spare_key(spark):
    # Set 3 is 80% of set 2. They use up their spare keys on 11 and 10, leaving 12 as the join key.
    rows = [
        (0, 100, [10, 13], [0, 1]),
        (1, 100, [11], [0]),
        (2, 125, [10, 11, 12], [25, 26, 27]),
        (3, 100, [10, 11, 12, 13], [0, 1, 2, 3]),
        (4, 99, [12], [0]),
    ]
    schema = "node long, size long, keys array<long>, places array<int>"
    members = _assign_blocks(spark.createDataFrame(rows, schema), 80).collect()
    superset_buckets, subset_buckets = (
        {row.bucket for row in members if row.node == node} for node in (2, 3)
    )
    assert superset_buckets & subset_buckets


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (1, 40)])
def test_splitting_groups_into_many_tiles_preserves_components(spark, size, percent):
    rng = random.Random(size)
    texts = [random_text(rng, 90)]
    for _ in range(150):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randint(0, 3)))
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 7)))
        for _ in texts
    ]
    actual = near_duplicates(documents(spark, texts), size, percent, tile_shingles=4)
    assert_rows(actual, brute_force(list(enumerate(texts)), size, percent))


def test_finds_long_pairs_at_threshold_when_differing_shingles_sort_first(spark):
    """Other texts make each pair's shared shingles frequent, so its rarest shingles all differ."""
    rng, texts = random.Random(2), []
    for only_a, only_b in [(0, 200), (100, 100), (30, 170), (100, 101), (0, 201)]:
        common = random_text(rng, 804)
        texts += [
            f"{common} {random_text(rng, extra)}"
            for extra in (3000, 3000, only_a, only_b)
        ]
    expected = brute_force(list(enumerate(texts)))
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) == 3
    assert_rows(near_duplicates(documents(spark, texts)), expected)


def test_drop_near_duplicates_keeps_smallest_id_and_all_columns(spark):
    rows = [
        ("x", 2, "a b", 7),
        ("y", 1, "A B", 8),
        ("z", None, "a b", 9),
        ("w", 3, None, 0),
    ]
    docs = spark.createDataFrame(
        rows, "node string, doc_id long, text string, component_id int"
    )
    assert_rows(drop_near_duplicates(docs), rows[1:])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_signature_tree_components_match_brute_force(seed):
    rng = random.Random(seed)
    sets = [
        set(rng.sample(range(14), rng.randint(1, 9)))
        for _ in range(rng.randint(1, 120))
    ]
    tree = SignatureTree([np.array(sorted(values), np.uint64) for values in sets])
    nodes = range(len(sets))
    expected = [
        (a, b) for a, b in combinations(nodes, 2) if is_similar(sets[a], sets[b], 70)
    ]
    actual = tree.links(70, np.arange(len(sets)))
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, expected)


@pytest.mark.parametrize("shared", [0, 95])
def test_signature_tree_prunes_most_disjoint_and_near_duplicate_pairs(shared):
    sets = [
        np.r_[:shared, 100 * i + shared : 100 * i + 100].astype(np.uint64)
        for i in range(1000)
    ]
    tree = SignatureTree(sets)
    assert len(list(tree.links(80, np.arange(1000)))) == (999 if shared else 0)
    assert tree.compared < 50_000
