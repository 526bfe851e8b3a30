"""Detect benchmark contamination in a corpus by word n-gram overlap.

The benchmark is broadcast, so documents are searched in place without a shuffle. A benchmark too
large to broadcast is hash-partitioned into shards, and the corpus is scanned once per shard.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import as_lists, concat_ranges
from tillbook.llm.batches import map_column_batches, carried, named
from tillbook.llm.cluster import settle
from tillbook.llm.words import ALPHANUMERIC, Words
from tillbook.llm.wu_manber import Patterns, windows_by_length

_RESULT_COLUMNS = ("n_words", "hit_words", "item_ids", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    carry: Sequence[str] = ("doc_id",),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each document's `carry` columns and the overlap of its `text` with the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window` consecutive words of an item (`item_id`, `text`), or all words of a shorter item.

    - `n_words`: the number of words in the text;
    - `hit_words`: the sorted, zero-based positions of words covered by a matching window;
    - `item_ids`: the ids of items with a matching window, as sorted strings;
    - `contaminated`: whether there are matches and they cover at least `min_percent` of the words.

    Null and empty texts have no words, and long texts are not truncated. There is exactly one
    output row per input row, including duplicates and rows with a null id. Duplicate items are
    listed once; items with a null id match words but are not listed. An empty benchmark matches
    nothing. Result columns overwrite `carry` columns of the same name. About `shard_bytes` of item
    text are broadcast at a time, and the index uses roughly 50 times that much memory per worker.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text != ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))

    carry_cols = carried(carry, _RESULT_COLUMNS)
    aliases = {
        name: name if name == "text" else f"carried_{i}"
        for i, name in enumerate(carry_cols)
    }
    df = docs.select(
        *[
            named(name).alias(alias)
            for name, alias in {**aliases, "text": "text"}.items()
        ]
    )
    df = df.withColumns(
        {
            "hit_words": F.array().cast("array<int>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard in range(num_shards - 1):
        df = settle(
            _search_benchmark_shard(
                df, items.where(item_shard == shard), window, df.columns
            )
        )
    final_cols = [*aliases.values(), "hit_words", "item_ids"]
    df = _search_benchmark_shard(
        df, items.where(item_shard == num_shards - 1), window, final_cols
    )

    hit_count = F.size("hit_words").cast("long")
    return df.select(
        *[F.col(alias).alias(name) for name, alias in aliases.items()],
        "n_words",
        "hit_words",
        "item_ids",
        ((hit_count > 0) & (100 * hit_count >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


class BenchmarkIndex:
    """Search index over the word windows of benchmark items.

    Each window length has its own tables, so short items do not slow the search for longer ones.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        self._item_ids = items["item_id"].combine_chunks()
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        hashes = words.hashes()
        self._searches = []
        for length, starts in windows_by_length(words, window).items():
            patterns = Patterns(words, hashes, starts, length)
            postings = _distinct_pairs(patterns.pattern_of, words.text_of(starts))
            self._searches.append((patterns, *postings))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return each text's word count, matched word positions and matched item ids."""
        words = Words.of(texts, ALPHANUMERIC)
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        matches = [np.empty((2, 0), np.int64)]
        for patterns, posting_patterns, posting_items in self._searches:
            starts, pattern_idx = patterns.find(words, hashes)
            for offset in range(patterns.length):
                is_hit[starts + offset] = True
            text_idx, pattern_idx = _distinct_pairs(words.text_of(starts), pattern_idx)
            posting_starts = np.searchsorted(posting_patterns, pattern_idx)
            counts = (
                np.searchsorted(posting_patterns, pattern_idx, side="right")
                - posting_starts
            )
            matches.append(
                [
                    np.repeat(text_idx, counts),
                    posting_items[concat_ranges(posting_starts, counts)],
                ]
            )

        hits = np.flatnonzero(is_hit)
        text_idx, item_idx = _distinct_pairs(*np.hstack(matches))
        return (
            np.diff(words.bounds),
            as_lists(
                hits - words.bounds[words.text_of(hits)],
                np.searchsorted(hits, words.bounds),
            ),
            as_lists(
                self._item_ids.take(item_idx),
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            ),
        )


def _search_benchmark_shard(
    df: DataFrame, items: DataFrame, window: int, carry: Sequence[str]
) -> DataFrame:
    """Search for one benchmark shard and merge its matches with those of earlier shards."""
    index_bc = df.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), window)
    )
    result_schema = "n_words long, new_words array<int>, new_items array<string>"
    matches = map_column_batches(
        df, "text", lambda texts: index_bc.value.search(texts), result_schema, carry
    )
    return matches.withColumns(
        {
            "hit_words": _union("hit_words", "new_words"),
            "item_ids": _union("item_ids", "new_items"),
        }
    ).drop("new_words", "new_items")


def _union(existing_col: str, new_col: str) -> Column:
    return F.sort_array(F.array_compact(F.array_union(existing_col, new_col)))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
