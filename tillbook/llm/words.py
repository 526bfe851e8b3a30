"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.arrays import flatten_bytes

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 40

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


# Byte translation tables for tokenization. Each maps separators to spaces. Only A-Z is lowercased.
PRESERVE_CASE = _build_translation_table(whitespace.encode(), lower=False)
LOWER_CASE = _build_translation_table(whitespace.encode(), lower=True)
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` consecutive hashes along the last axis."""
    n_ngrams = max(hashes.shape[-1] - length + 1, 0)
    ngram_hashes = hashes[..., :n_ngrams].copy()
    for offset in range(1, length):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[..., offset : offset + n_ngrams]
    return ngram_hashes


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text `i` spans word indices `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split the texts into words. Null texts produce no words."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        padded = pc.binary_join_element_wise(empty, texts.fill_null(empty), space)
        raw, text_bounds = flatten_bytes(padded)
        data = raw.tobytes().translate(translation_table) + b" " * 8
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def phrases(self, start_indices: np.ndarray, length: int) -> list[bytes]:
        """Return the `length` words starting at each word index, joined by single spaces."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + length - 1].tolist(),
        )
        return [b" ".join(self.data[start:end].split()) for start, end in spans]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1
