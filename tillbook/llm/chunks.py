"""Split texts at byte-level pre-token boundaries so that repeated chunks are encoded once.

Byte-level BPE first splits a text with the pattern below and never merges across its matches:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Most match boundaries can be detected from two adjacent bytes. A chunk is the span between two such
boundaries. It contains one or more pre-tokens and splits the same way alone as in the full text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits, whitespace
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import as_binary, flatten_bytes

Value = TypeVar("Value")

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_ENTRY_BYTES = 120


def _build_boundary_table() -> np.ndarray:
    """Build flags per byte pair: bit 0 for a boundary before it, bit 1 for one between its bytes."""
    codes = np.arange(256)
    is_alnum = np.isin(codes, list((ascii_letters + digits).encode()))
    is_whitespace = np.isin(codes, list(whitespace.encode()))
    is_non_whitespace = (codes > ord(" ")) & ~np.isin(
        codes, list(_MULTIBYTE_SPACE_LEAD_BYTES)
    )
    whitespace_end = np.outer(is_whitespace, is_non_whitespace)
    line_start = np.outer(is_whitespace & (codes != ord(" ")), is_non_whitespace)
    word_end = np.outer(is_alnum, (codes < 128) & ~is_alnum)
    return (whitespace_end + 2 * (line_start | word_end)).astype(np.uint8).ravel()


_BOUNDARY_TABLE = _build_boundary_table()


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks for a batch of texts.

    `sequence[bounds[i]:bounds[i + 1]]` holds the indices into `distinct` that make up text `i`.
    """

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts into chunks. Null texts have no chunks."""
        data, text_offsets = flatten_bytes(texts.fill_null(""))
        flags = np.zeros(len(data) + 2, np.uint8)
        flags[1:-2] = _BOUNDARY_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
        flags[text_offsets] = 2
        chunk_offsets = np.flatnonzero((flags[:-1] >> 1 | flags[1:] & 1).view(bool))
        encoded = as_binary(data, chunk_offsets).dictionary_encode()
        bounds = np.searchsorted(chunk_offsets, text_offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)


class ChunkCache(Generic[Value]):
    """Cache of `compute` results by chunk, limited to roughly `max_bytes` of memory.

    When full, it evicts the newest half, because frequent chunks tend to be inserted first.
    """

    def __init__(
        self, compute: Callable[[list[str]], Sequence[Value]], max_bytes: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[bytes, Value] = {}
        self._bytes = 0

    def values(self, distinct_chunks: pa.Array) -> list[Value]:
        """Return each chunk's value, computing cache misses. Invalid UTF-8 decodes to U+FFFD."""
        chunks = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, chunks))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        computed = self._compute(
            [chunks[i].decode(errors="replace") for i in miss_indices]
        )
        for i, value in zip(miss_indices, computed, strict=True):
            values[i] = self._known[chunks[i]] = value
            self._bytes += _ENTRY_BYTES + 3 * len(chunks[i])
        if self._bytes > self._max_bytes:
            while self._bytes > self._max_bytes // 2:
                self._bytes -= _ENTRY_BYTES + 3 * len(self._known.popitem()[0])
        return values
