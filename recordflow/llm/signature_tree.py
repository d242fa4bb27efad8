"""Exact Jaccard self-join over a bounded number of sets, using dual traversal of a signature tree."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from recordflow.llm.words import parent_indices

_FAN_OUT = 4
_WORDS_PER_STEP = 2**20


class _Level(NamedTuple):
    """One tree level. Each node stores the OR of its descendant sets' token bitmaps and their min and max size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def may_match(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return a mask of node pairs whose overlap upper bound meets the threshold for their smallest sets."""
        min_overlap = -(
            -threshold_pct
            * (self.smallest[left] + self.smallest[right])
            // (100 + threshold_pct)
        )
        is_candidate = (
            np.minimum(self.largest[left], self.largest[right]) >= min_overlap
        )
        overlap = self.bitmaps[left[is_candidate]] & self.bitmaps[right[is_candidate]]
        is_candidate[is_candidate] = (
            np.bitwise_count(overlap).sum(axis=1, dtype=np.int64)
            >= min_overlap[is_candidate]
        )
        return is_candidate


class SignatureTree:
    """Bitmap index over non-empty sets, given as a flat array of each set's distinct `tokens` and the set sizes.

    Each token shared by two or more sets gets a dedicated bit; other tokens cannot overlap and are omitted. The
    overlap bound is therefore exact for leaves. Leaves are sorted by their lowest set bit (a MinHash) and then by
    size, which clusters similar sets and keeps node bitmaps sparse.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        _, codes, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[codes] > 1
        set_idx = parent_indices(sizes)[is_shared]
        bit_idx = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
        num_words = np.count_nonzero(frequencies > 1) // 64 + 1

        bitmaps = np.zeros(len(sizes) * num_words, np.uint64)
        first_bit = np.full(len(sizes), 64 * num_words)
        np.add.at(
            bitmaps,
            set_idx * num_words + bit_idx // 64,
            np.uint64(1) << (bit_idx % 64).astype(np.uint64),
        )
        np.minimum.at(first_bit, set_idx, bit_idx)
        self._order = order = np.lexsort((sizes, first_bit))
        self._levels = [
            _Level(bitmaps.reshape(-1, num_words)[order], sizes[order], sizes[order])
        ]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())
        self._pairs_per_step = max(
            1, _WORDS_PER_STEP // ((num_words + 8) * _FAN_OUT**2)
        )

    def similar_pairs(
        self, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of sets with Jaccard similarity >= `threshold_pct` percent once, in bounded batches."""
        left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)] if len(self._levels) > 1 else []
        while stack:
            height, left, right = stack.pop()
            child_level = self._levels[height - 1]
            left = (left[:, None] * _FAN_OUT + left_child).ravel()
            right = (right[:, None] * _FAN_OUT + right_child).ravel()
            is_valid = (right < len(child_level.bitmaps)) & (
                left < right if height == 1 else left <= right
            )
            left, right = left[is_valid], right[is_valid]
            is_candidate = child_level.may_match(left, right, threshold_pct)
            left, right = left[is_candidate], right[is_candidate]
            if height == 1:
                yield self._order[left], self._order[right]
            else:
                step = self._pairs_per_step
                stack += [
                    (height - 1, left[i:][:step], right[i:][:step])
                    for i in range(0, len(left), step)
                ]
