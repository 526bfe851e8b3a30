"""Tests for the quality classifier's held-out accuracy and individual components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, random_text
from tests.support.compare import assert_rows
from tillbook.llm import jobs
from tillbook.llm.network import fit_temperature, fit_network
from tillbook.llm.quality import train_quality_model
from tillbook.llm.random_indexing import learn_word_vectors

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return jobs.quality_scores(spark, corpus_dir).collect()


def test_held_out_recall_meets_minimum_for_both_classes(scores, sample):
    labels = dict(sample("labels", "doc_id", "quality"))
    assert len(scores) == len(sample("documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        held_out = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, corpus_dir, scores, tmp_path
):
    flipped = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = jobs.read_table(spark, corpus_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = jobs.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(jobs.quality_scores(spark, str(tmp_path)), scores)


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(10)
    # Uppercase texts with exclamation marks serve as synthetic low-quality examples.
    texts = [
        (
            random_text(rng, 40)
            if i % 2
            else random_text(rng, 40).upper().replace(" ", "!! ")
        )
        for i in range(60)
    ]
    labels = [(i, i % 2) for i in range(50)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    mostly_low_quality = f"{texts[1]} " * 200 + f"{texts[0]} " * 6000
    rows = [
        *enumerate([*texts, mostly_low_quality, *EDGE_CASE_TEXTS]),
        (None, texts[51]),
        (51, texts[51]),
    ]
    docs = spark.createDataFrame(
        [(*row, "x", 5) for row in rows],
        f"{DOCUMENTS_SCHEMA}, score string, quality int",
    )

    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=40
    )
    actual = model.score(docs, carry=["doc_id", "score", "quality"]).collect()
    scores_by_id = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) and all(
        0 <= row.score <= 1 and row.quality == 5 for row in actual
    )
    assert all((scores_by_id[i] > 0.5) == i % 2 for i in range(61))
    assert scores_by_id[None] == pytest.approx(scores_by_id[51])
    assert scores_by_id[61] == pytest.approx(scores_by_id[62]) == scores_by_id[63]


def test_handles_empty_labels_and_empty_input(spark):
    docs = documents(spark, ["a b", None])
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    assert_rows(train_quality_model(docs, labels).score(docs), [(0, 0.5), (1, 0.5)])
    assert (
        train_quality_model(docs.limit(0), labels).score(docs.limit(0)).collect() == []
    )


def test_words_in_similar_contexts_get_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "we compile code"] * 2
    pooled = learn_word_vectors(documents(spark, texts)).pool(
        pa.array(["cat", "dog", "compile"])
    )
    cat, dog, unrelated = pooled[:, :48]
    assert cat @ dog == pytest.approx(1) and abs(cat @ unrelated) < 0.6


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(11).normal(size=(3000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    network = fit_network(inputs[:2500], labels[:2500], parts=[1, 1])
    predicted = network.probabilities(inputs[2500:]) > 0.5
    assert (predicted == labels[2500:]).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(12)
    logits = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
