"""Health metrics for message log partitions: offset gaps, duplicates and out-of-order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.times import seconds_between

_PARTITION_KEY = ["topic", "log_partition"]


def compute_partition_health(log: DataFrame, block_bits: int = 16) -> DataFrame:
    """Compute `messages`, `missing_offsets`, `retries` and `max_lag_seconds` per topic and partition.

    A retry duplicates the key, value and timestamp of a message at another offset. Lag is how far a timestamp trails
    the latest one at a lower offset, rounded up. The maximum lag is the watermark delay needed to avoid data loss.
    """
    unique_messages = log.groupBy(
        *_PARTITION_KEY, "msg_key", "msg_value", "logged_at"
    ).agg(
        F.count("*").alias("copies"),
        F.min("log_offset").alias("first"),
        F.max("log_offset").alias("last"),
    )
    counts = unique_messages.groupBy(*_PARTITION_KEY).agg(
        F.sum("copies").alias("messages"),
        (F.max("last") - F.min("first") + 1 - F.sum("copies")).alias("missing_offsets"),
        F.sum(F.col("copies") - 1).alias("retries"),
    )
    return counts.join(_compute_max_lags(log, block_bits), _PARTITION_KEY)


def _compute_max_lags(log: DataFrame, block_bits: int) -> DataFrame:
    """Compute the maximum lag per partition, sorting offsets in bounded blocks.

    Lag across blocks depends only on each block's earliest and latest timestamps.
    """
    block_key = [*_PARTITION_KEY, "block"]
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy("log_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lag_in_block = seconds_between(
        F.col("logged_at"), F.max("logged_at").over(running_window)
    )
    block_stats = (
        log.withColumn("block", F.shiftright("log_offset", block_bits))
        .withColumn("lag", lag_in_block)
        .groupBy(*block_key)
        .agg(
            F.max("lag").alias("lag"),
            F.min("logged_at").alias("earliest"),
            F.max("logged_at").alias("latest"),
        )
    )
    preceding_blocks = (
        Window.partitionBy(*_PARTITION_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lag = F.greatest(
        "lag",
        seconds_between(F.col("earliest"), F.max("latest").over(preceding_blocks)),
    )
    max_lag = F.ceil(F.max("lag")).cast("bigint").alias("max_lag_seconds")
    return block_stats.withColumn("lag", lag).groupBy(*_PARTITION_KEY).agg(max_lag)
