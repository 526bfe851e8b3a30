"""Tests for cross-entropy difference scoring against pure-Python n-gram models."""

import math
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents
from tests.support.compare import assert_rows
from tillbook.llm import jobs
from tillbook.llm.lm_scoring import cross_entropy_difference


def brute_force(rows, order, prior=200.0):
    texts = [(text or "").encode().lower().split() for _, text, _ in rows]
    word_counts = Counter(
        word for words, row in zip(texts, rows) if row[2] for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def extract_ngrams(words):
        tokens = ["end"] * order + [
            word if word in vocabulary else "unknown" for word in words
        ]
        tokens += ["end"] if words else []
        return [
            [(tuple(tokens[i - length : i]), tokens[i]) for length in range(order)]
            for i in range(order, len(tokens))
        ]

    def count_ngrams(words):
        pairs = [pair for ngrams in extract_ngrams(words) for pair in ngrams]
        return Counter(pairs) + Counter((context, None) for context, _ in pairs)

    per_doc_counts = list(map(count_ngrams, texts))
    background = sum(per_doc_counts, Counter())
    target = sum(
        (counts for counts, row in zip(per_doc_counts, rows) if row[2]), Counter()
    )

    def cross_entropy(words, model, held_out):
        scale = target[(), None] / model[(), None]
        losses = []
        for ngrams in extract_ngrams(words):
            probability = 1 / (len(vocabulary) + 2)
            for context, token in ngrams:
                ngram_count, context_count = (
                    scale * (model[context, t] - held_out[context, t])
                    for t in (token, None)
                )
                probability = (ngram_count + prior * probability) / (
                    context_count + prior
                )
            losses.append(-math.log2(probability))
        return mean(losses)

    for (doc_id, _, is_target), words, doc_counts in zip(rows, texts, per_doc_counts):
        if not words:
            yield doc_id, 0, None, None, None
            continue
        target_entropy = cross_entropy(
            words, target, doc_counts if is_target else Counter()
        )
        background_entropy = cross_entropy(words, background, doc_counts)
        yield doc_id, len(
            words
        ), target_entropy, background_entropy, target_entropy - background_entropy


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_over_many_blocks_and_shards(spark, order):
    rng = random.Random(order)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(5000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, " ".join(words * 6).upper()]
    rows = [(i, text, rng.choice([True, False, None])) for i, text in enumerate(texts)]
    rows += [rows[0], (None, texts[1], True)]
    docs = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, score boolean").withColumn(
        "block", F.lit("x")
    )
    actual = cross_entropy_difference(
        docs, F.col("score"), order, block_bytes=900, shard_ngrams=5000
    )
    expected = list(brute_force(rows, order))
    assert_rows(actual, expected)
    actual_small_broadcast = cross_entropy_difference(
        docs,
        F.col("score"),
        order,
        broadcast_words=5,
        block_bytes=900,
        shard_ngrams=5000,
    )
    assert_rows(actual_small_broadcast, expected)


def test_large_target_vocabulary_keeps_all_words_that_occur_twice(spark):
    vocab_size, prior = 2_200_000, 200
    parts = [
        " ".join(f"w{i}" for i in range(start, vocab_size, 20)) for start in range(20)
    ]
    docs = documents(spark, ["w0 w20", *parts, *parts])
    actual = (
        cross_entropy_difference(docs, F.col("doc_id") > 0).where("doc_id = 0").first()
    )

    n_docs = 2 * len(parts)
    p_word, p_end = (
        (count + prior / (vocab_size + 2)) / (2 * vocab_size + n_docs + prior)
        for count in (2, n_docs)
    )
    probabilities = [
        (2 + prior * p_word) / (n_docs + prior),
        (2 + prior * p_word) / (2 + prior),
        prior * p_end / (2 + prior),
    ]
    assert actual.target_entropy == pytest.approx(
        -mean(map(math.log2, probabilities)), rel=1e-12
    )


def test_low_quality_sample_documents_score_above_high_quality(
    spark, corpus_dir, sample
):
    scores = {
        row.doc_id: row.score
        for row in jobs.target_likeness(spark, corpus_dir).collect()
    }
    labels = sample("labels", "doc_id", "quality")
    low_quality_scores, high_quality_scores = (
        [scores[doc_id] for doc_id, label in labels if label == quality]
        for quality in (0, 1)
    )
    assert len(scores) == len(sample("documents", "doc_id"))
    assert (
        mean(bad > good for bad in low_quality_scores for good in high_quality_scores)
        > 0.8
    )


def test_handles_empty_target_and_empty_input(spark):
    docs = documents(spark, ["a b a", None])
    expected = [(0, 3, 1.0, 1.0, 0.0), (1, 0, None, None, None)]
    assert_rows(cross_entropy_difference(docs, F.lit(False)), expected)
    assert cross_entropy_difference(docs.limit(0), F.lit(True)).collect() == []
