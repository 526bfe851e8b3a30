"""A signature tree for similarity self-joins over the token sets of a single task.

Each leaf stores one set as a bitmap. Each internal node stores the bitwise OR of its children's
bitmaps and the range of their set sizes. The overlap of two nodes' bitmaps is an upper bound on the
overlap of any sets below them, so a traversal of node pairs can prune entire subtrees.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 2048
_WORD_BATCH_SIZE = 1 << 20


class _Level(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Check whether each pair's Jaccard upper bound meets the threshold. Exact for leaves."""
        overlap = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            1, np.int64
        )
        overlap = np.minimum(
            overlap, np.minimum(self.largest[left], self.largest[right])
        )
        size_sums = np.maximum(self.smallest[left], overlap) + np.maximum(
            self.smallest[right], overlap
        )
        return 100 * overlap >= threshold_pct * (size_sums - overlap)


class SignatureTree:
    """A signature tree over token sets, each a non-empty sorted array of distinct tokens.

    Every token shared by two or more sets gets its own bit, so overlaps are exact. Leaves are
    sorted by minimum token, which similar sets tend to share, and then by size.
    """

    def __init__(self, token_sets: Sequence[np.ndarray]) -> None:
        self._order = sorted(
            range(len(token_sets)), key=lambda i: (token_sets[i][0], len(token_sets[i]))
        )
        leaves = [token_sets[i] for i in self._order]
        sizes = np.array(list(map(len, leaves)))
        self._levels = [_Level(_build_bitmaps(leaves, sizes), sizes, sizes)]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())
        self.compared = 0

    def links(
        self, threshold_pct: int, components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of sets whose Jaccard similarity is at least `threshold_pct` percent.

        `components` holds each set's known connected-component label. Only pairs that merge two
        components are yielded. Node pairs entirely within one component are skipped, so
        near-duplicates take linear work.
        """
        labels = components[self._order]
        batch_size = max(
            1,
            min(_PAIR_BATCH_SIZE, _WORD_BATCH_SIZE // self._levels[0].bitmaps.shape[1]),
        )
        stack = [(len(self._levels) - 1, np.zeros((2, 1), np.int64))]
        while stack:
            height, pairs = stack.pop()
            pairs = pairs[:, ~_in_same_component(labels, height, *pairs)]
            self.compared += pairs.shape[1]
            pairs = pairs[:, self._levels[height].may_link(*pairs, threshold_pct)]
            if height:
                child_pairs = _expand_child_pairs(
                    pairs, len(self._levels[height - 1].bitmaps)
                )
                starts = range(0, child_pairs.shape[1], batch_size)
                stack += [
                    (height - 1, child_pairs[:, start : start + batch_size])
                    for start in starts
                ]
                continue
            while pairs.size:
                left, right = pairs[:, 0]
                yield self._order[left], self._order[right]
                labels[labels == labels[right]] = labels[left]
                pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]


def _build_bitmaps(token_sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    _, token_ids, token_counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]]
    set_indices = np.repeat(np.arange(len(token_sets)), sizes)[shared_mask]
    words_per_bitmap = is_shared.sum() // 64 + 1
    bitmaps = np.zeros(len(token_sets) * words_per_bitmap, np.uint64)
    np.add.at(
        bitmaps,
        set_indices * words_per_bitmap + bit_indices // 64,
        1 << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, words_per_bitmap)


def _in_same_component(
    labels: np.ndarray, height: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether all leaves under both nodes have the same component label."""
    starts = np.arange(0, len(labels), _FAN_OUT**height)
    min_labels = np.minimum.reduceat(labels, starts)
    max_labels = np.maximum.reduceat(labels, starts)
    return (min_labels[left] == max_labels[right]) & (
        min_labels[right] == max_labels[left]
    )


def _expand_child_pairs(pairs: np.ndarray, num_children: int) -> np.ndarray:
    offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    child_pairs = (pairs[:, :, None] * _FAN_OUT + offsets).reshape(2, -1)
    return child_pairs[
        :, (child_pairs[0] <= child_pairs[1]) & (child_pairs[1] < num_children)
    ]
