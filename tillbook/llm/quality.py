"""A document quality classifier: a small neural network over pooled random-indexing vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import as_lists, flatten_values
from tillbook.llm.batches import map_column_batches
from tillbook.llm.network import Network, fit_network
from tillbook.llm.random_indexing import WordVectors, learn_word_vectors


@dataclass(frozen=True)
class QualityModel:
    """A model that scores document quality from the text alone."""

    words: WordVectors
    network: Network

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `carry` columns and `score`, the probability that `text` is high quality.

        Null, empty and blank texts all get the score of an all-zero feature vector. Long texts are
        not truncated. Every input row produces one output row, including duplicates and rows with
        a null id; empty input returns no rows. A passthrough column named `score` is overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> tuple:
            return (
                broadcast_model.value.network.probabilities(
                    broadcast_model.value.words.pool(texts)
                ),
            )

        return map_column_batches(docs, "text", score_batch, "score double", carry)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train word vectors on all `docs`, and the classifier on `labels` (`doc_id`, `quality`).

    The classifier is trained on at most `max_examples` labelled documents, sampled by id hash.
    Labels are ignored if they are not 0 or 1, have a null id or match no document. Duplicate ids
    keep the lowest label and the first text in sort order. With no labels, every score is 0.5.
    Other columns are ignored.
    """
    word_vectors = learn_word_vectors(docs)
    sampled_labels_df = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def pool_batch(texts: pa.Array) -> tuple:
        pooled = broadcast_vectors.value.pool(texts)
        return (as_lists(pooled.ravel(), np.arange(len(texts) + 1) * pooled.shape[1]),)

    features_df = map_column_batches(
        labelled_df, "text", pool_batch, "pool array<double>", ["doc_id", "quality"]
    )
    examples = features_df.toArrow().sort_by("doc_id")
    features = flatten_values(examples["pool"]).reshape(
        -1, sum(word_vectors.pool_parts)
    )
    network = fit_network(
        features, examples["quality"].to_numpy(), word_vectors.pool_parts
    )
    return QualityModel(word_vectors, network)
