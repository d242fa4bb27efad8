"""Detect duplicate and near-duplicate files that were re-uploaded under a new name."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.frames import materialize, with_column_evaluated_once
from recordflow.operators.skew import lookup
from recordflow.sources.drop_folder import ORIGIN_COLUMNS
from recordflow.sources.json_lines import drop_blank_lines

_FINGERPRINT_WORDS = 4


def resent_files(lines: DataFrame, block_bits: int = 15) -> DataFrame:
    """Return each file with its `line_count` and the `original_name` of the earliest identical file in its folder."""
    files = fingerprint_files(lines, block_bits)
    content_key = ["folder", "line_count", "fingerprint"]
    originals = files.groupBy(*content_key).agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("original_name")
    )
    is_resend = (F.col("file_name") != F.col("original_name")).alias("is_resend")
    return lookup(files, originals, content_key).select(
        *ORIGIN_COLUMNS, "line_count", "original_name", is_resend
    )


def compute_file_novelty(
    lines: DataFrame, stale_threshold: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Count each non-empty file's `records` and its `new_records`, those not in an earlier file of the same folder.

    A file `is_stale` if its fraction of new records is at most `stale_threshold`, which also catches reordered,
    truncated or concatenated resends. `main_source` is the file where most of the duplicates first appeared, and
    `source_records` is their count. Each line is matched only to its first file, which avoids pairwise comparison
    of copies. Only the SHA-256 digests of a file's distinct lines are shuffled, never their text.
    """
    hashed = drop_blank_lines(lines).select(
        *ORIGIN_COLUMNS, "landed_at", F.unhex(F.sha2("line", 256)).alias("digest")
    )
    counts = hashed.groupBy(*ORIGIN_COLUMNS, "digest").agg(
        F.count("*").alias("count"), F.min("landed_at").alias("landed_at")
    )
    digests = materialize(counts, "line-digests")
    content_key = ["folder", "digest"]
    sources = digests.groupBy(*content_key).agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("source")
    )
    per_source = (
        lookup(digests, sources, content_key, "inner")
        .groupBy(*ORIGIN_COLUMNS, "source")
        .agg(F.sum("count").alias("count"))
    )

    count = F.col("count")
    is_new = F.col("source") == F.col("file_name")
    files = per_source.groupBy(*ORIGIN_COLUMNS).agg(
        F.sum(count).alias("records"),
        F.sum(F.when(is_new, count).otherwise(0)).alias("new_records"),
        F.min_by("source", F.when(~is_new, F.struct(-count, "source"))).alias(
            "main_source"
        ),
        F.max(F.when(is_new, 0).otherwise(count)).alias("source_records"),
    )
    is_stale = (
        F.col("new_records") * stale_threshold.denominator
        <= F.col("records") * stale_threshold.numerator
    )
    return files.withColumn("is_stale", is_stale)


def fingerprint_files(lines: DataFrame, block_bits: int) -> DataFrame:
    """Return one row per file with `line_count`, `landed_at` and an order-sensitive 256-bit `fingerprint`.

    Each line is hashed with its position using SHA-256, and the digests are combined commutatively. That makes it
    an ordinary aggregation: no file has to fit in a task, and no line is shuffled. Only files whose `line_no`
    isn't consecutive from 1 are read again, to renumber their lines first.
    """
    files = materialize(
        _aggregate_line_hashes(lines.withColumn("place", F.col("line_no"))),
        "file-fingerprints",
    )
    gapped_files = files.filter("has_gaps").select(*ORIGIN_COLUMNS)
    if not gapped_files.isEmpty():
        renumbered = _aggregate_line_hashes(
            _with_line_position(
                lookup(lines, gapped_files, ORIGIN_COLUMNS, "left_semi"), block_bits
            )
        )
        files = files.filter(~F.col("has_gaps")).unionByName(
            materialize(renumbered, "file-fingerprints")
        )
    return files.drop("has_gaps")


def _aggregate_line_hashes(numbered_lines: DataFrame) -> DataFrame:
    hashed = with_column_evaluated_once(
        numbered_lines, "digest", F.sha2(F.concat_ws(":", "place", "line"), 256)
    )
    words = (
        F.bit_xor(F.xxhash64(F.lit(i), "digest")).alias(f"word_{i}")
        for i in range(_FINGERPRINT_WORDS)
    )
    return hashed.groupBy(*ORIGIN_COLUMNS).agg(
        F.count("*").alias("line_count"),
        F.max("landed_at").alias("landed_at"),
        F.struct(*words).alias("fingerprint"),
        ((F.min("place") != 1) | (F.max("place") != F.count("*"))).alias("has_gaps"),
    )


def _with_line_position(lines: DataFrame, block_bits: int) -> DataFrame:
    """Number each file's lines consecutively from 1, regardless of gaps in `line_no`, sorting in bounded blocks."""
    block_key = [*ORIGIN_COLUMNS, "block"]
    with_block = lines.withColumn("block", F.shiftright("line_no", block_bits))
    preceding_blocks = (
        Window.partitionBy(*ORIGIN_COLUMNS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_block.groupBy(*block_key)
        .count()
        .select(*block_key, F.sum("count").over(preceding_blocks).alias("offset"))
    )
    position_in_block = F.row_number().over(
        Window.partitionBy(*block_key).orderBy("line_no")
    )
    joined = with_block.join(
        offsets.filter(F.col("offset").isNotNull()), block_key, "left"
    )
    return joined.withColumn(
        "place", F.coalesce("offset", F.lit(0)) + position_in_block
    )
