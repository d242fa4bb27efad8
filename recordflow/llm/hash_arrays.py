"""Lookup tables from 64-bit hashes to integer rows, stored as sharded sorted arrays in files that workers memory-map.

Hashes are assigned to shards by modulo and to buckets of about a dozen entries by their leading bits. Only the bits
that follow (the remainder) are stored. The false positive rate is about 1 in 2**28 lookups with 32-bit remainders,
regardless of table size, and zero with 64-bit remainders. Duplicate rows are common, so rows are dictionary-encoded
and each entry stores only a row index.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles

from recordflow.llm.tallies import group_by_shard, downcast_unsigned, build_sort_key

_ENTRIES_PER_BUCKET = 16
_HEADER_WORDS = 8


def serialize_shard(
    shard_id: int,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    remainder_bytes: int,
) -> bytes:
    """Serialize a shard as 8-byte words, omitting the final zero byte that `write_raw` appends.

    The header contains the shard id, the number of bucket bits, the byte width of a row index, the start offsets of
    the four arrays and the end offset of the last one. Serialized shards can be concatenated.
    """
    order = np.argsort(hashes)
    bucket_bits = max(1, (len(hashes) // _ENTRIES_PER_BUCKET).bit_length())
    buckets, remainders = _split_hashes(
        hashes[order], np.uint64(bucket_bits), remainder_bytes
    )
    directory = np.searchsorted(buckets, np.arange(2**bucket_bits + 1)).astype(
        np.uint32
    )
    distinct_keys, row_indices = np.unique(build_sort_key(columns), return_inverse=True)
    source_indices = np.empty(len(distinct_keys), np.intp)
    source_indices[row_indices] = np.arange(len(row_indices))
    rows = np.column_stack([column[source_indices] for column in columns]).astype(
        np.uint64
    )

    arrays = (directory, remainders, downcast_unsigned(row_indices)[order], rows)
    padded = [array.tobytes() + bytes(-array.nbytes % 8) for array in arrays]
    offsets = np.cumsum([8 * _HEADER_WORDS, *map(len, padded)])
    return b"".join(
        [
            np.array(
                [shard_id, bucket_bits, arrays[2].itemsize, *offsets], np.uint64
            ).tobytes(),
            *padded,
            bytes(7),
        ]
    )


def _split_hashes(
    hashes: np.ndarray, bucket_bits: np.ndarray, remainder_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    remainders = (hashes << bucket_bits) >> (64 - 8 * remainder_bytes)
    return (hashes >> (64 - bucket_bits)).view(np.int64), remainders.astype(
        f"u{remainder_bytes}", copy=False
    )


@lru_cache(maxsize=16)
def _memory_map_shards(
    paths: tuple[str, ...], shards: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the memory-mapped files and each shard's file index and layout. Workers share the mapped pages."""
    resolved_paths = (
        path if os.path.isabs(path) else SparkFiles.get(path) for path in paths
    )
    files = [
        np.asarray(np.memmap(path, np.uint64, "r"))
        for path in resolved_paths
        if os.path.getsize(path)
    ]
    file_indices = np.full(shards, len(files))
    layouts = np.zeros((6, shards), np.int64)
    for file_index, words in enumerate(files):
        start = 0
        while start < words.nbytes:
            shard_id, bucket_bits, index_bytes, *offsets, end = words[start // 8 :][
                :_HEADER_WORDS
            ].tolist()
            file_indices[shard_id], layouts[:, shard_id] = file_index, [
                bucket_bits,
                index_bytes,
                *(start + offset for offset in offsets),
            ]
            start += end + 8
    return files, downcast_unsigned(file_indices), layouts


@dataclass(frozen=True)
class HashArrays:
    """Sharded lookup table with rows of `width` integers. Relative paths are resolved through `SparkFiles`."""

    paths: tuple[str, ...]
    shards: int
    width: int
    remainder_bytes: int

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column values for each hash, or zeros if it is missing. A file's shards are searched together."""
        files, file_indices, layouts = _memory_map_shards(self.paths, self.shards)
        shard_ids = (hashes % np.uint64(self.shards)).view(np.int64)
        rows = np.zeros((self.width, len(hashes)), np.uint64)
        for file_index, positions in group_by_shard(file_indices[shard_ids]):
            if file_index < len(files):
                hits, row_offsets = self._search(
                    files[file_index],
                    layouts.take(shard_ids[positions], axis=1),
                    hashes[positions],
                )
                rows[:, positions[hits]] = files[file_index][
                    row_offsets + np.arange(self.width)[:, None]
                ]
        return rows

    def _search(
        self, words: np.ndarray, layouts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each hash's bucket in a file. Return the matched hashes' indices and their rows' word offsets."""
        (
            bucket_bits,
            index_bytes,
            directory_offset,
            remainders_offset,
            indices_offset,
            rows_offset,
        ) = layouts
        buckets, remainders = _split_hashes(
            hashes, bucket_bits.view(np.uint64), self.remainder_bytes
        )
        directory = words.view(np.uint32)
        stored_remainders = words.view(remainders.dtype)
        base = remainders_offset // self.remainder_bytes
        slot = directory_offset // 4 + buckets
        position = base + directory[slot]
        end = base + directory[slot + 1]
        for power in reversed(range(int((end - position).max()).bit_length())):
            probe = position + 2**power
            position += 2**power * (
                (probe < end)
                & (stored_remainders.take(probe, mode="clip") <= remainders)
            )

        hits = np.flatnonzero(
            (position < end) & (stored_remainders[position] == remainders)
        )
        byte_width = index_bytes[hits]
        byte_offset = (indices_offset + (position - base) * index_bytes)[hits]
        row_indices = (
            words.view(np.int64)[byte_offset >> 3] >> 8 * (byte_offset & 7)
        ) & ((1 << 8 * byte_width) - 1)
        return hits, rows_offset[hits] // 8 + row_indices * self.width
