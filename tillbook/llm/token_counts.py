"""Count byte-level BPE tokens without materializing the token sequence.

Most words in a text are in the vocabulary, but a vocabulary entry does not always encode to a
single token, because the merge rules may split it differently. Each entry is therefore encoded in
isolation first to verify that it round-trips. Pre-tokens that match a verified entry count as one
token, and BPE merges run only on the rest.
"""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.arrays import segment_sums
from tillbook.llm.batches import map_column_batches
from tillbook.llm.chunks import Chunks, ChunkCache


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `carry` columns, UTF-8 size (`n_bytes`) and token count (`n_tokens`).

    Counts match the tokenizers library for the given byte-level BPE file, with no added special
    tokens, truncation or padding. A special token that appears in the text counts as one token.

    Null and empty texts count as 0, and long texts are counted in full. The output has one row per
    input row, including duplicates and rows without an id, so empty input gives empty output. A
    result column overwrites a `carry` column of the same name.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _check_byte_level(json.loads(definition))
    counter_args = docs.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens(definition))
    )

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts).fill_null(0), _get_cached_counter(
            *counter_args.value
        ).count(texts)

    return map_column_batches(
        docs, text_col, count_batch, "n_bytes long, n_tokens long", carry
    )


@lru_cache(maxsize=1)
def whole_tokens(definition: str) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly their own token id in isolation."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = {
        token_id: tokenizer.decode([token_id])
        for token_id in tokenizer.get_vocab().values()
    }
    return frozenset(
        token
        for token_id, token in tokens.items()
        if tokenizer.encode(token, add_special_tokens=False).ids == [token_id]
    )


class TokenCounter:
    """Batch token counter that skips BPE merges for the single-token strings in `proven`."""

    def __init__(self, definition: str, proven: frozenset[str]) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._proven = proven
        self._proven_chunks = pa.array(list(proven), pa.large_binary())
        self._counted = ChunkCache(lambda chunks: list(map(self._count_chunk, chunks)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._special:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts.fill_null(""), self._special)
        counts_with_separator = self._count_ordinary(segments.flatten()) + 1
        return segment_sums(counts_with_separator, segments.offsets.to_numpy()) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        chunks = Chunks.of(texts)
        unmatched = ~pc.is_in(chunks.distinct, self._proven_chunks).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(unmatched), np.int64)
        counts[unmatched] = self._counted.values(chunks.distinct.filter(unmatched))
        return segment_sums(counts[chunks.sequence], chunks.bounds)

    def _count_chunk(self, chunk: str) -> int:
        return sum(
            1 if chunk[start:end] in self._proven else len(self._merge(pre_token))
            for pre_token, (start, end) in self._pre_tokenize(chunk)
        )


@lru_cache(maxsize=1)
def _get_cached_counter(definition: str, proven: frozenset[str]) -> TokenCounter:
    """Return the worker process's counter, so that it and its cache are reused across tasks."""
    return TokenCounter(definition, proven)


def _check_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        definition["normalizer"]
        or definition["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only a plain byte-level BPE tokenizer can be counted by whole tokens"
        )
