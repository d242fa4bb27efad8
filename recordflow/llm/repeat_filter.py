"""Approximate detection of duplicate digests, using a pair of Bloom filters built across a cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from recordflow.llm.tasks import Columns, map_groups, map_partitions, iter_text_slices

_NUM_HASHES = 4
_SEGMENT_BYTES = 2**15
# Input is coalesced to at most this many partitions, which bounds how many copies of a segment one task merges.
_MAX_PARTIAL_FILTERS = 2_048


def _compute_bit_positions(digests: Sequence[bytes], filter_bytes: int) -> np.ndarray:
    """Return the Bloom filter bit positions of each 32-byte digest."""
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, _NUM_HASHES) % np.uint64(
        8 * filter_bytes
    )


def _to_byte_offsets_and_masks(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (positions >> 3).astype(np.intp), (1 << (positions & 7)).astype(np.uint8)


def may_repeat(repeat_filter: np.ndarray, digests: Sequence[bytes]) -> np.ndarray:
    """Return a mask of the digests added more than once, with possible false positives but no false negatives."""
    offsets, masks = _to_byte_offsets_and_masks(
        _compute_bit_positions(digests, len(repeat_filter))
    )
    return (repeat_filter[offsets] & masks).all(axis=1)


class _BloomFilterPair:
    """Two Bloom filters: a bit is set in `once` on its first hit, and in `twice` on any later hit."""

    def __init__(self, filter_bytes: int):
        self.bits = np.zeros((2, filter_bytes), np.uint8)
        self.once, self.twice = self.bits

    def add(self, digests: Sequence[bytes]) -> None:
        positions, counts = np.unique(
            _compute_bit_positions(digests, len(self.once)), return_counts=True
        )
        offsets, masks = _to_byte_offsets_and_masks(positions)
        is_repeat = (counts > 1) | (self.once[offsets] & masks > 0)
        np.bitwise_or.at(self.twice, offsets[is_repeat], masks[is_repeat])
        np.bitwise_or.at(self.once, offsets, masks)

    def merge(self, other_once: np.ndarray, other_twice: np.ndarray) -> None:
        self.twice |= other_twice | (self.once & other_once)
        self.once |= other_once


def build_repeat_filter(
    texts: DataFrame,
    digest_fn: Callable[[pa.RecordBatch], list[bytes]],
    filter_bytes: int,
) -> np.ndarray:
    """Build a Bloom filter of the SHA-256 digests that `digest_fn` produces more than once across `texts`.

    Each task builds a partial filter pair, and the executors merge these by segment. Only the merged `twice` filter is
    collected to the driver. Its size is `filter_bytes` rounded up to a whole segment, regardless of the input size.
    """
    num_segments = max(1, -(-filter_bytes // _SEGMENT_BYTES))

    def build_partial_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filters = _BloomFilterPair(num_segments * _SEGMENT_BYTES)
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in iter_text_slices(batches):
            filters.add(digest_fn(batch))
        for segment_id, segment in enumerate(np.hsplit(filters.bits, num_segments)):
            if segment.any():
                yield [segment_id], [compressor.compress(segment.tobytes())]

    def merge_segment(partials: pa.Table) -> Columns:
        filters = _BloomFilterPair(_SEGMENT_BYTES)
        for compressed in partials["bits"]:
            filters.merge(
                *np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.uint8
                ).reshape(2, -1)
            )
        return [partials["segment"][0].as_py()], [filters.twice.tobytes()]

    schema = "segment int, bits binary"
    partials = map_partitions(
        texts.select("text").coalesce(_MAX_PARTIAL_FILTERS),
        build_partial_filters,
        schema,
    )
    merged = map_groups(partials, ["segment"], merge_segment, schema)
    repeat_filter = np.zeros((num_segments, _SEGMENT_BYTES), np.uint8)
    for segment_id, bits in merged.collect():
        repeat_filter[segment_id] = np.frombuffer(bits, np.uint8)
    return repeat_filter.ravel()
