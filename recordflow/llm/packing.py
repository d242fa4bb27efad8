"""Pack document pieces into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tasks import Columns, map_partitions
from recordflow.operators.skew import get_shuffle_partitions

DOCUMENTS_PER_STREAM = 10_000
_BINS_PER_STREAM = 2**36


class OpenBins:
    """A best-fit bin packer that keeps at most `limit` bins open.

    Bit `n` of `_spaces` is set while some bin has a remaining capacity of exactly `n`. The lowest set bit at or above
    an item's length is therefore its best fit, and the lowest set bit overall is the fullest bin.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = self._open = self._opened = 0

    def __len__(self) -> int:
        return self._open

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a sequence of {self._capacity}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._put(free_space - length, bin_id)
        if self._open > self._limit:
            self._take(_lowest_bit(self._spaces))
        return bin_id, self._capacity - free_space

    def _put(self, free_space: int, bin_id: int) -> None:
        self._by_space[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        bins = self._by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def compute_stream_count(docs: DataFrame) -> int:
    """Return a stream count high enough that, at the default bin limit, bins stay open until short pieces arrive."""
    return docs.count() // DOCUMENTS_PER_STREAM + 1


def pack_best_fit(
    pieces: DataFrame, streams: int, capacity: int = 2048, open_bins: int = 4096
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have `doc_id`, `piece` and a `length` of 1 to `capacity`.

    Pieces are hash-partitioned into `streams`, and each stream is packed independently, longest piece first, with ties
    broken by `doc_id` and `piece`. A task keeps only the open bins in memory, regardless of stream size. Placement is
    independent of input partitioning, so task retries are deterministic. Duplicate rows and null ids are packed like
    any other row. Other columns pass through, and existing `sequence_id` and `offset` columns are replaced.
    """
    stream = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(streams))
    keyed_df = pieces.drop("sequence_id", "offset").select(
        stream.alias("stream"), F.struct("*").alias("row")
    )
    sort_keys = (F.desc("row.length"), "row.doc_id", "row.piece")
    # There are about as many streams as tasks, so hash partitioning would give some tasks several and others none.
    partitioned_df = keyed_df.repartitionById(
        min(streams, get_shuffle_partitions(pieces.sparkSession)),
        F.col("stream").cast("int"),
    )
    sorted_df = partitioned_df.sortWithinPartitions("stream", *sort_keys)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_stream = bins = None
        for batch in batches:
            stream_ids = batch["stream"].to_numpy()
            placements = np.empty((len(batch), 2), np.int64)
            lengths = batch["row"].field("length").to_numpy()
            for row_idx, (stream_id, length) in enumerate(
                zip(stream_ids.tolist(), lengths.tolist())
            ):
                if stream_id != current_stream:
                    current_stream = stream_id
                    bins = OpenBins(capacity, open_bins)
                placements[row_idx] = bins.place(length)
            yield batch["row"], stream_ids * _BINS_PER_STREAM + placements[
                :, 0
            ], placements[:, 1]

    ddl = f"{sorted_df.select('row').schema.toDDL()}, sequence_id long, offset long"
    return map_partitions(sorted_df, pack_partition, ddl).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, the concatenated `ids`, and its pieces' `doc_ids` and `lengths`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
