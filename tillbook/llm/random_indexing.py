"""Random-indexing word vectors (Kanerva et al., 2000) and pooled text features.

Every word is assigned a fixed, sparse, random index vector. Its embedding is the sum of its
neighbours' index vectors across the corpus, so words used in similar contexts get similar
embeddings. Rare words with the same word shape share one embedding.
"""

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import offsets_to_segment_ids
from tillbook.llm.batches import aggregate_counters
from tillbook.llm.vocabulary import Vocabulary, build_min_frequency_vocabulary
from tillbook.llm.words import PRESERVE_CASE, Words

_BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, ".", ",;:", "!?", "\"'()[]-")
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_LENGTH_BIN_EDGES = (3, 6, 10, 16, 32)
_NUM_WORD_SHAPES = _NUM_BYTE_CLASSES**2 * (len(_LENGTH_BIN_EDGES) + 1)
_WORD_BATCH_SIZE = 4096
_LAGS = (1, 2)
_SIMILARITY_THRESHOLD = 0.99


def _build_byte_class_table() -> np.ndarray:
    """Map each byte to a class id: `_BYTE_CLASSES` first, then other ASCII, then non-ASCII."""
    table = len(_BYTE_CLASSES) + (np.arange(256) >= 128)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        table[list(characters.encode())] = class_id
    return table


_BYTE_CLASS_TABLE = _build_byte_class_table()


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per vocabulary word, then one per word shape."""

    vocabulary: Vocabulary
    vectors: np.ndarray

    @property
    def pool_parts(self) -> list[int]:
        """The number of columns in each feature group returned by `pool`."""
        return [self.vectors.shape[1]] * 2 + [1] * (1 + 2 * len(_LAGS))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into one feature row, all zeros if it has no words.

        The feature groups are the mean, the standard deviation, the norm of the mean and, for each
        lag, the mean cosine similarity of word pairs at that lag and the near-identical fraction.
        """
        words = Words.of(texts, PRESERVE_CASE)
        vector_indices = _get_vector_indices(words, self.vocabulary)
        sums = np.zeros((2, len(texts), self.vectors.shape[1]))
        similarities = np.zeros((len(_LAGS), len(vector_indices)), np.float32)
        for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            for offset in range(start, end, _WORD_BATCH_SIZE):
                with_lookahead = self.vectors.take(
                    vector_indices[offset:end][: _WORD_BATCH_SIZE + max(_LAGS)], axis=0
                )
                vectors = with_lookahead[:_WORD_BATCH_SIZE]
                sums[0, text_index] += np.einsum("wd->d", vectors)
                sums[1, text_index] += np.einsum("wd,wd->d", vectors, vectors)
                for row, lag in zip(similarities, _LAGS):
                    dot_products = np.einsum(
                        "wd,wd->w", with_lookahead[lag:], with_lookahead[:-lag]
                    )
                    row[offset : offset + len(dot_products)] = dot_products

        word_counts = np.maximum(np.diff(words.bounds), 1)
        text_indices = offsets_to_segment_ids(words.bounds)
        means, mean_squares = sums / word_counts[:, None]
        std_devs = np.sqrt(np.maximum(mean_squares - means**2, 0))
        pair_features = np.vstack([similarities, similarities > _SIMILARITY_THRESHOLD])
        lag_features = [
            np.bincount(text_indices, row, len(texts)) / word_counts
            for row in pair_features
        ]
        return np.column_stack(
            [means, std_devs, np.linalg.norm(means, axis=1), *lag_features]
        )


def learn_word_vectors(
    docs: DataFrame,
    dimensions: int = 48,
    inverse_min_frequency: int = 20_000,
    seed: int = 0,
) -> WordVectors:
    """Learn vectors for the whitespace-delimited, case-sensitive words in the `text` column.

    Left and right neighbours contribute different index vectors, each with one +1 and one -1. The
    vocabulary holds at most `inverse_min_frequency` words, regardless of corpus size.
    """
    vocabulary = build_min_frequency_vocabulary(
        docs, PRESERVE_CASE, inverse_min_frequency
    )
    num_rows = len(vocabulary) + _NUM_WORD_SHAPES

    def accumulate_contexts(table: np.ndarray, texts: pa.Array) -> None:
        left_dims, right_dims = np.random.RandomState(seed).randint(
            dimensions, size=(2, 2, num_rows)
        )
        words = Words.of(texts, PRESERVE_CASE)
        vector_indices = _get_vector_indices(words, vocabulary)
        in_same_text = np.diff(offsets_to_segment_ids(words.bounds)) == 0
        left = vector_indices[:-1][in_same_text]
        right = vector_indices[1:][in_same_text]
        contexts = (right, left, left_dims), (left, right, right_dims)
        for word, neighbour, (positive_dims, negative_dims) in contexts:
            np.add.at(table, word * dimensions + positive_dims[neighbour], 1)
            np.add.at(table, word * dimensions + negative_dims[neighbour], -1)

    sums = (
        aggregate_counters(docs, "text", accumulate_contexts, num_rows * dimensions)
        .reshape(num_rows, dimensions)
        .astype(np.float64)
    )
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return WordVectors(vocabulary, vectors.astype(np.float32))


def _get_vector_indices(words: Words, vocabulary: Vocabulary) -> np.ndarray:
    """Return each word's row index in the embedding table.

    Out-of-vocabulary words are indexed by shape: first and last byte classes plus a length bin.
    """
    indices = vocabulary.numbers(words)
    oov_positions = np.flatnonzero(indices == len(vocabulary))
    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts[oov_positions]
    ends = words.ends[oov_positions]
    class_pair_ids = (
        _BYTE_CLASS_TABLE[data[starts]] * _NUM_BYTE_CLASSES
        + _BYTE_CLASS_TABLE[data[ends - 1]]
    )
    indices[oov_positions] += (
        np.digitize(ends - starts, _LENGTH_BIN_EDGES) * _NUM_BYTE_CLASSES**2
        + class_pair_ids
    )
    return indices
