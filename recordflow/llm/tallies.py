"""Sum aggregation over billions of mostly unique integer keys, shuffled as compressed columnar blocks.

After sorting and compression, an n-gram and its count take about four bytes of shuffle data. A row-based shuffle
takes several times as much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from recordflow.llm.tasks import Columns, map_groups, iter_equal_runs
from recordflow.llm.words import hash_rows, run_start_mask

SHUFFLE_BLOCK_SCHEMA = "shard long, sender long, content binary"
"""Schema of a shuffle block: compressed partial sums with their destination shard and sender."""

_HEADER_BYTES = 32


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def build_sort_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine unsigned columns into one integer key per row, preserving row ordering and equality."""
    bit_widths = [int(column.max(initial=0)).bit_length() for column in columns]
    key = _ranks(columns[0]) if sum(bit_widths) > 64 else columns[0].astype(np.uint64)
    for column, bit_width in zip(columns[1:], bit_widths[1:]):
        if int(key.max(initial=0)).bit_length() + bit_width > 64:
            key = _ranks(key)
        key <<= bit_width
        key |= column
    return key


def _ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, avoiding a sort when the value range is small."""
    if values.max() > 16 * len(values):
        return np.unique(values, return_inverse=True)[1].view(np.uint64)
    is_present = np.zeros(int(values.max()) + 1, bool)
    is_present[values] = True
    return np.cumsum(is_present, dtype=np.uint32)[values] - np.uint64(1)


def group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its row indices in ascending order."""
    shard_ids = downcast_unsigned(shard_ids)
    order = np.argsort(shard_ids, kind="stable")
    sorted_ids = shard_ids[order]
    return (
        (int(sorted_ids[run.start]), order[run]) for run in iter_equal_runs(sorted_ids)
    )


class Tally(NamedTuple):
    """Grouping key columns and the value columns to sum, all as unsigned integer arrays."""

    keys: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def stack(cls, tallies: Iterable[Tally]) -> Tally:
        return cls(
            *(
                [np.concatenate(parts) for parts in zip(*field)]
                for field in zip(*tallies)
            )
        )

    def take(self, indices: np.ndarray) -> Tally:
        return Tally(
            [key[indices] for key in self.keys],
            [values[indices] for values in self.sums],
        )

    def summed(self) -> Tally:
        """Sum the values by key and return one row per key, sorted by key."""
        sort_key = build_sort_key(self.keys)
        order = np.argsort(sort_key)
        run_ends = np.flatnonzero(np.roll(run_start_mask(sort_key[order]), -1))
        running_totals = (
            np.cumsum(values[order], dtype=np.int64)[run_ends] for values in self.sums
        )
        sums = [
            downcast_unsigned(np.diff(totals, prepend=0)) for totals in running_totals
        ]
        indices = order[run_ends]
        return Tally([column[indices] for column in self.keys], sums)

    def pack(self, compressor: zstandard.ZstdCompressor) -> bytes:
        """Compress a sorted tally one byte plane at a time, delta-encoding the first key column."""
        first, *others = self.keys
        columns = [
            downcast_unsigned(column)
            for column in (
                np.diff(first, prepend=first.dtype.type(0)),
                *others,
                *self.sums,
            )
        ]
        parts = [
            bytes([len(self.keys), *(column.itemsize for column in columns)]).ljust(
                _HEADER_BYTES, b"\0"
            )
        ]
        stream = compressor.compressobj(size=sum(column.nbytes for column in columns))
        for column in columns:
            for plane in column.view(np.uint8).reshape(len(column), -1).T:
                parts += [
                    stream.compress(plane.tobytes()),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
        return b"".join([*parts, stream.flush()])

    @classmethod
    def unpack(cls, content: bytes, decompressor: zstandard.ZstdDecompressor) -> Tally:
        key_count, *sizes = content[:_HEADER_BYTES].rstrip(b"\0")
        planes = np.frombuffer(
            decompressor.decompress(content[_HEADER_BYTES:]), np.uint8
        ).reshape(sum(sizes), -1)
        deltas, *columns = (
            part.T.ravel().view(f"u{len(part)}")
            for part in np.split(planes, np.cumsum(sizes)[:-1])
        )
        return cls(
            [downcast_unsigned(np.cumsum(deltas)), *columns[: key_count - 1]],
            columns[key_count - 1 :],
        )


class Exchange(NamedTuple):
    """Hash-partitions tallies so that all rows with the same key reach the same shard.

    A tally is split into at most `fan_out` shuffle blocks, which keeps them large enough to compress well. With more
    shards than that, the shuffle runs in multiple stages, each narrowing the destination shard range and merging
    partial sums.
    """

    shards: int
    fan_out: int = 512

    def parcels(self, tally: Tally) -> Columns:
        """Pre-aggregate a tally and split it into first-stage shuffle blocks matching `SHUFFLE_BLOCK_SCHEMA`."""
        return self._cut(
            tally.summed(), self._widths()[0], TaskContext.get().partitionId()
        )

    def receive(
        self, blocks_df: DataFrame, func: Callable[[int, Tally], Columns], ddl: str
    ) -> DataFrame:
        """Shuffle the blocks and call `func` with each shard's id and fully aggregated tally."""
        widths = self._widths()
        for width, next_width in zip(widths, widths[1:]):

            def repartition_blocks(
                group: pa.Table, next_width: int = next_width
            ) -> Columns:
                return self._cut(_opened(group), next_width, group["sender"][0].as_py())

            # Salt the blocks for a range of `width` shards into `width` groups, so each group is about shard-sized.
            salted_df = blocks_df.withColumn("sender", blocks_df.sender % width)
            blocks_df = map_groups(
                salted_df, ["shard", "sender"], repartition_blocks, SHUFFLE_BLOCK_SCHEMA
            )
        return map_groups(
            blocks_df,
            ["shard"],
            lambda group: func(group["shard"][0].as_py(), _opened(group)),
            ddl,
        )

    def _widths(self) -> list[int]:
        """Return the number of shards per destination bucket at each shuffle stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.shards:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _cut(self, tally: Tally, width: int, sender: int) -> Columns:
        compressor = zstandard.ZstdCompressor(level=1)
        buckets = hash_rows(tally.keys) % np.uint64(self.shards) // np.uint64(width)
        blocks = {
            bucket: tally.take(indices).pack(compressor)
            for bucket, indices in group_by_shard(buckets)
        }
        return list(blocks), [sender] * len(blocks), list(blocks.values())


def _opened(blocks: pa.Table) -> Tally:
    decompressor = zstandard.ZstdDecompressor()
    return Tally.stack(
        Tally.unpack(content.as_py(), decompressor) for content in blocks["content"]
    ).summed()
