"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, random_text
from tests.support.compare import assert_rows
from tillbook.llm import jobs
from tillbook.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        contaminated = bool(positions) and 20 * len(positions) >= len(words)
        yield doc_id, len(words), sorted(positions), sorted(
            map(str, item_ids - {None})
        ), contaminated


def test_sample_corpus_matches_brute_force(spark, corpus_dir, sample):
    reference = brute_force(
        sample("documents", "doc_id", "text"), sample("benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            flagged,
        )
        for doc_id, n_words, hits, ids, flagged in reference
    ]
    assert any(row[-1] for row in expected)
    assert_rows(jobs.benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1500])
def test_overlapping_short_and_edge_case_items_match_brute_force(spark, shard_bytes):
    rng = random.Random(4)

    def random_ab_text(count):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", "-", ",\n"]) for _ in range(count)
        )

    passage = random_text(rng, 30)
    items = list(
        enumerate(
            [
                *(random_ab_text(count) for count in range(6, 40)),
                *EDGE_CASE_TEXTS[5:],
                None,
                "?!",
            ]
        )
    )
    items += [(100, passage), (100, passage), (99, passage), (None, "nameless item")]
    texts = [
        *(random_ab_text(rng.randint(0, 700)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "A nameless_item",
    ]
    texts += [
        passage[:60],
        passage[60:],
        f"{random_text(rng, 400_000)} {passage.upper()}",
    ]
    rows = [*enumerate(texts), (None, passage), (0, texts[0])]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    assert_rows(
        find_contamination(docs, benchmark, shard_bytes=shard_bytes),
        brute_force(rows, items),
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = documents(spark, ["needle " + "hay " * 19, "needle " + "hay " * 20])
    actual = find_contamination(
        docs, spark.createDataFrame([(7, "Needle.")], BENCHMARK_SCHEMA)
    )
    assert_rows(actual, [(0, 20, [0], ["7"], True), (1, 21, [0], ["7"], False)])


def test_handles_empty_inputs_and_column_name_collisions(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "x", "y")], f"{DOCUMENTS_SCHEMA}, n_words string, new_words string"
    )
    actual = find_contamination(
        docs, spark.createDataFrame([], BENCHMARK_SCHEMA), carry=docs.columns
    )
    assert_rows(actual, [(1, "a b", "y", 2, [], [], False)])
    benchmark = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
