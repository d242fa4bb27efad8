"""Prefix-filter blocking for similarity joins: any two similar documents share at least one block.

Under any fixed shingle ordering, the first few shingles that two similar sets share fall in the prefix of both, so
only the prefixes are shuffled. A prefix shingle's anchor is the minimum content hash among the documents whose prefix
contains it, and a document's anchors are its blocking keys. Near-duplicates share hundreds of prefix shingles but only
a few anchors.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tasks import Columns, map_texts
from recordflow.llm.words import Shingles, distinct_by_text, list_offsets
from recordflow.operators.skew import lookup

_NUM_HASH_BUCKETS = np.uint64(2**22)


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard similarity of their word shingle sets is at least `percent` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with a similar set, which is also that similar set's minimum size."""
        return -(-sizes * self.percent // 100)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self.least_overlap(sizes) + self._margin(sizes)

    def least_shared_in_prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between each set's prefix and the prefix of a similar set."""
        return np.minimum(
            self._margin(self.least_overlap(sizes)), self.least_overlap(sizes)
        )

    def _margin(self, sizes: np.ndarray) -> np.ndarray:
        return 1 + (sizes - self.least_overlap(sizes)) // 3


def _estimate_shingle_frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Estimate corpus shingle frequency for a fixed number of hash buckets, on a log scale from 0 to 15.

    Only duplicates within a batch are counted, so most rare shingles are never shuffled.
    """

    def count_duplicates(batch: pa.RecordBatch) -> Columns:
        hashes = np.sort(Shingles.of(batch["text"], shingle_words).hashes)
        return np.unique(
            hashes[1:][hashes[1:] == hashes[:-1]] % _NUM_HASH_BUCKETS,
            return_counts=True,
        )

    by_bucket = map_texts(
        texts.select("text"), count_duplicates, "cell int, n long"
    ).groupBy("cell")
    totals = by_bucket.agg(F.sum("n").cast("float").alias("n")).toArrow()
    counts = np.zeros(_NUM_HASH_BUCKETS, np.float32)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    noise_floor = 2 * (1 + np.median(counts))
    return np.log2(1 + counts / noise_floor).clip(max=15).astype(np.uint8)


def build_set_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the shingle set's `size`, `digest`, `least_shared` and `prefix` for each (`key`, `text`) row.

    Shingles are sorted by ascending frequency, then descending length, which keeps boilerplate out of most prefixes.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, similarity.shingle_words)
    )

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        hashes, lengths, counts = Shingles.of(batch["text"], similarity.shingle_words)
        rank = frequencies.value[hashes % _NUM_HASH_BUCKETS].astype(np.uint64) << 6 | (
            63 - lengths.clip(max=63)
        ).astype(np.uint64)
        shingle_sets = distinct_by_text(rank << 54 | hashes >> 10, counts)
        sizes = np.array(list(map(len, shingle_sets)))
        prefixes = [
            shingles[:length]
            for shingles, length in zip(shingle_sets, similarity.prefix_lengths(sizes))
        ]
        return (
            batch["key"],
            sizes,
            [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets],
            similarity.least_shared_in_prefix(sizes),
            pa.LargeListArray.from_arrays(
                list_offsets(list(map(len, prefixes))),
                np.concatenate(prefixes).view(np.int64),
            ),
        )

    schema = f"{texts.select('key').schema.toDDL()}, size long, digest binary, least_shared int, prefix array<long>"
    return map_texts(texts, profile_batch, schema)


def compute_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Return the blocking keys (`anchors`) of each text that may be similar to another, keyed by `content` hash.

    Similar texts share at least `least_shared` prefix shingles, so each can skip `least_shared - 1` of them. Skipping
    those with the highest document frequency prunes most texts that only share a passage. A content hash collision
    just assigns the colliding texts to each other's blocks as well.
    """
    prefix_shingles = profiles.select("content", F.explode("prefix").alias("shingle"))
    shingle_stats = prefix_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("content").alias("anchor")
    )
    shared_shingles = lookup(
        prefix_shingles,
        shingle_stats.filter(F.col("holders") > 1),
        ["shingle"],
        "inner",
    )
    sorted_anchors = F.sort_array(
        F.collect_set(F.struct("holders", "shingle", "anchor")), asc=False
    )["anchor"]
    min_overlaps = profiles.groupBy("content").agg(
        F.min("least_shared").alias("least_shared")
    )
    return (
        shared_shingles.groupBy("content")
        .agg(sorted_anchors.alias("anchors"))
        .join(min_overlaps, "content")
        .filter(F.size("anchors") >= F.col("least_shared"))
        .select(
            "content",
            F.array_distinct(
                F.slice("anchors", "least_shared", F.size("anchors"))
            ).alias("anchors"),
        )
    )
