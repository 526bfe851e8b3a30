"""Build a vocabulary that maps the frequent words of a corpus to integer ids."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import Batches, prepare_workers, slices
from tillbook.llm.cluster import settle
from tillbook.llm.words import Words


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes in ascending order. A word's id is its index in the array."""

    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, words: Words) -> np.ndarray:
        """Return the id of each word. Out-of-vocabulary words get the id `len(self)`."""
        encoded = pa.array(words.hashes()).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        word_ids = np.searchsorted(self.hashes, unique_hashes)
        word_ids[np.append(self.hashes, np.uint64(0))[word_ids] != unique_hashes] = len(
            self
        )
        return word_ids[encoded.indices.to_numpy()]


def count_words(docs: DataFrame, translation_table: bytes) -> DataFrame:
    """Return the hash (`word`) and frequency (`uses`) of each word in the `text` column."""
    prepare_workers(docs.sparkSession)

    def count_partition(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            hashes = Words.of(batch["text"], translation_table).hashes().view(np.int64)
            yield pa.record_batch(pc.value_counts(hashes).flatten(), ["word", "uses"])

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word long, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def build_top_k_vocabulary(counts: DataFrame, max_size: int) -> Vocabulary:
    """Select up to `max_size` most frequent words. Ties on `uses` are kept or dropped together."""
    histogram = sorted(counts.groupBy("uses").count().collect(), reverse=True)
    cumulative_sizes = accumulate(row["count"] for row in histogram)
    cutoff = next(
        (row.uses for row, size in zip(histogram, cumulative_sizes) if size > max_size),
        0,
    )
    return _collect_vocabulary(counts.where(F.col("uses") > cutoff))


def build_min_frequency_vocabulary(
    docs: DataFrame, translation_table: bytes, max_size: int
) -> Vocabulary:
    """Select the words in `text` with count >= 2 and relative frequency >= `1 / max_size`.

    This bounds the vocabulary at `max_size` words, regardless of corpus size.
    """
    counts = settle(count_words(docs, translation_table))
    total = counts.agg(F.sum("uses")).first()[0] or 0
    return _collect_vocabulary(counts.where(F.col("uses") >= max(2, total / max_size)))


def _collect_vocabulary(words: DataFrame) -> Vocabulary:
    return Vocabulary(
        np.sort(words.select("word").toArrow()["word"].to_numpy().view(np.uint64))
    )
