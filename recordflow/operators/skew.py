"""Hot key detection and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import estimate_size_bytes, materialize, temporary_table

HOT_KEY_ROWS_CONF = "spark.recordflow.hotKeyRows"
"""Session config key for the approximate minimum row count at which a key may be split across tasks."""

IS_HOT_COLUMN = "_is_hot"

_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 50
_HOT_KEYS_PER_TASK = 4


class HotKeys(NamedTuple):
    """A materialized `table` of the hash and estimated row count of each `key` with at least `threshold` rows."""

    table: DataFrame
    key: Sequence[str]
    threshold: float

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `IS_HOT_COLUMN`. The threshold limits the broadcast to four hot keys per shuffle partition."""
        hashes_df = F.broadcast(
            self.table.select("_hot_hash", F.lit(True).alias(IS_HOT_COLUMN))
        )
        flagged_df = df.withColumn("_hot_hash", F.xxhash64(*self.key)).join(
            hashes_df, "_hot_hash", "left"
        )
        return flagged_df.withColumn(
            IS_HOT_COLUMN, F.col(IS_HOT_COLUMN).isNotNull()
        ).drop("_hot_hash")

    def rows(self) -> int:
        return round(self.table.agg(F.sum("rows")).first()[0])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys | None:
    """Detect hot keys, including null keys, or return None if there are none.

    A key is hot if its row count reaches both the `HOT_KEY_ROWS_CONF` setting and a quarter of the average shuffle
    partition size. Counts are estimated from a sample of the key columns. They only control partitioning, so a
    poor estimate affects performance but not correctness.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    grouped_sample = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*key_cols).alias("_hot_hash"))
    )
    with temporary_table(
        grouped_sample.agg((F.count("*") / fraction).alias("rows")), "key-sizes"
    ) as key_counts_df:
        total_rows, max_key_rows = (
            key_counts_df.agg(F.sum("rows"), F.max("rows")).fillna(0).first()
        )
        threshold = max(
            min_rows, total_rows / get_shuffle_partitions(spark) / _HOT_KEYS_PER_TASK
        )
        if max_key_rows < threshold:
            return None
        return HotKeys(
            materialize(key_counts_df.filter(F.col("rows") >= threshold), "hot-keys"),
            key_cols,
            threshold,
        )


def sketch_merge_key(partitions_per_group: int = 1_000) -> Column:
    """Return an extra grouping key for a first-stage sketch merge, shared by `partitions_per_group` input partitions.

    Each input task produces one sketch per group. On a very large input, a single-stage merge would send
    hundreds of thousands of sketches to one task.
    """
    return F.floor(F.spark_partition_id() / partitions_per_group)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold_bytes


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has one row per key.

    The lookup table is broadcast if it fits the session's threshold. Otherwise, hot keys are salted and only
    their lookup rows are replicated for each salt. AQE skew join handling can't be relied on here, since it
    doesn't apply when the lookup table comes directly from an aggregation.

    `how` is inner, left, left_semi or left_anti. Set `costly` if `df` is expensive to recompute (e.g. after a
    shuffle) to materialize it before sampling for hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    if costly:
        df = materialize(df, "lookup")

    # Cast the join keys to their common types so that both sides produce the same hash.
    key_schema = df.select(*join_keys).union(lookup_df.select(*join_keys)).schema
    widened_keys = {
        f"_key_{i}": F.col(join_keys[i]).cast(field.dataType)
        for i, field in enumerate(key_schema)
    }
    hot_keys = find_hot_keys(df.withColumns(widened_keys), list(widened_keys))
    if hot_keys is None:
        return df.join(lookup_df, list(join_keys), how)

    salt_count = get_shuffle_partitions(df.sparkSession)
    # Salt by input partition ID: it is stable across task retries and can separate identical rows.
    salt = F.when(
        F.col(IS_HOT_COLUMN), F.pmod(F.spark_partition_id(), salt_count)
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(F.col(IS_HOT_COLUMN), salt_count - 1).otherwise(0))
    )
    salted_df = (
        hot_keys.mark(df.withColumns(widened_keys))
        .withColumn("_salt", salt)
        .drop(IS_HOT_COLUMN, *widened_keys)
    )
    replicated_df = (
        hot_keys.mark(lookup_df.withColumns(widened_keys))
        .withColumn("_salt", all_salts)
        .drop(IS_HOT_COLUMN, *widened_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
