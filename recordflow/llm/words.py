"""Word tokenization and shingling for batches of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `distinct[codes]` gives all words in order, and `counts` the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        counts = sums_by_text(
            is_word, pc.list_value_length(token_lists).to_numpy()
        ).astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Given list lengths, return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def element_positions(counts: np.ndarray) -> np.ndarray:
    """Given list lengths, return the position of each flattened element within its list."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def list_offsets(counts: np.ndarray) -> np.ndarray:
    """Given list lengths, return the start offset of each list followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(parent_indices(counts), values, len(counts))


def distinct_by_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct values of each text in ascending order."""
    sorted_groups = map(np.sort, np.split(values, np.cumsum(counts)[:-1]))
    return [group[run_start_mask(group)] for group in sorted_groups]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row from unsigned integer columns."""
    state = np.full(len(columns[0]), _GOLDEN_RATIO_64)
    for column in columns:
        state += column
        for shift in (32, 29):
            state *= _GOLDEN_RATIO_64
            state ^= state >> np.uint64(shift)
    return state


class Shingles(NamedTuple):
    """Shingle hashes and byte lengths, in order and including duplicates, with the shingle count per text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of `width` ASCII-lowercased words. A shorter text with at least one word gives one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = np.repeat(list_offsets(words.counts)[:-1], counts) + element_positions(
            counts
        )
        word_counts = np.repeat(words.counts, counts)

        def gather_word_values(vocab_values: np.ndarray) -> list[np.ndarray]:
            values = vocab_values[words.codes]
            return [
                values.take(starts + offset, mode="clip") * (word_counts > offset)
                for offset in range(width)
            ]

        lengths = sum(gather_word_values(pc.binary_length(words.distinct).to_numpy()))
        return cls(
            hash_rows(gather_word_values(hash_strings(words.distinct))), lengths, counts
        )
