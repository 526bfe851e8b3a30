"""Wu-Manber (1994) multi-pattern matching over words instead of characters.

The search hashes the block of words at the end of the current window. The shift table gives how far
the window can advance without missing a match. When the shift is zero, the block's hash bucket
lists the patterns with that suffix. These candidates are filtered by prefix, then compared in full.
"""

import numpy as np

from tillbook.llm.arrays import concat_ranges
from tillbook.llm.words import Words, hash_ngrams

_BLOCK_WORDS = 3
_LANE_WORDS = 256


class Patterns:
    """A search index over phrases that all have the same number of words.

    Each phrase is the `length` words beginning at an index in `starts`. Phrases are deduplicated
    into patterns, and `pattern_of` maps each input phrase to its pattern id.
    """

    def __init__(
        self, words: Words, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> None:
        phrases = np.array(words.phrases(starts, length), object)
        self._phrases, unique_indices, self.pattern_of = np.unique(
            phrases, return_index=True, return_inverse=True
        )
        self.length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._symbols = hashes[starts[unique_indices, None] + np.arange(length)]
        self._spare_bits = 64 - (32 * len(unique_indices)).bit_length()

        block_hashes = hash_ngrams(self._symbols, self._block)
        max_shift = block_hashes.shape[1]
        self._shifts = np.full(
            1 << 64 - self._spare_bits, max_shift, np.min_scalar_type(length)
        )
        for offset in range(max_shift):
            self._shifts[block_hashes[:, offset] >> self._spare_bits] = (
                max_shift - 1 - offset
            )

        keys = self._bucket_keys(block_hashes[:, -1], block_hashes[:, 0])
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern id of every match, including overlaps."""
        starts = self._stops(hashes)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        suffixes = self._blocks_at(hashes, starts + self.length - self._block)
        keys = self._bucket_keys(suffixes, self._blocks_at(hashes, starts))
        bucket_positions = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, side="right")

        matched_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(bucket_positions < bucket_ends)
        while len(pending):
            candidate_ids = self._bucketed[bucket_positions[pending]]
            is_match = self._equal(words, hashes, starts[pending], candidate_ids)
            matched_ids[pending[is_match]] = candidate_ids[is_match]
            bucket_positions[pending] += 1
            pending = pending[
                ~is_match & (bucket_positions[pending] < bucket_ends[pending])
            ]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return zero-shift candidate starts, scanning lanes in lockstep with one cursor each."""
        n_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            suffixes = self._blocks_at(hashes, cursors + self.length - self._block)
            shifts = self._shifts[suffixes >> self._spare_bits]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _equal(
        self,
        words: Words,
        hashes: np.ndarray,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> np.ndarray:
        """Compare word hashes, then verify matches byte by byte to rule out hash collisions."""
        window_hashes = hashes[starts[:, None] + np.arange(self.length)]
        is_match = (window_hashes == self._symbols[pattern_ids]).all(axis=1)
        phrases = np.array(words.phrases(starts[is_match], self.length), object)
        is_match[is_match] = phrases == self._phrases[pattern_ids[is_match]]
        return is_match

    def _blocks_at(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hash_ngrams(
            hashes[starts[:, None] + np.arange(self._block)], self._block
        )[:, 0]

    def _bucket_keys(self, suffixes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket into the high bits and the prefix hash into the low bits."""
        prefix_bits = self._spare_bits
        return suffixes >> prefix_bits << prefix_bits | prefixes >> 64 - prefix_bits


def windows_by_length(words: Words, window_size: int) -> dict[int, np.ndarray]:
    """Return the start indices of each text's sliding windows, grouped by window length.

    A non-empty text with fewer than `window_size` words forms a single shorter window.
    """
    sizes = np.diff(words.bounds)
    lengths = np.minimum(sizes, window_size)
    return {
        length: concat_ranges(
            words.bounds[:-1][lengths == length], sizes[lengths == length] - length + 1
        )
        for length in np.unique(lengths[lengths > 0]).tolist()
    }
