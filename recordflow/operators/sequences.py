"""Skew-resistant operations on each key's ordered history that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.frames import materialize
from recordflow.operators.skew import IS_HOT_COLUMN, HotKeys, find_hot_keys

# Randomly sampled boundaries produce uneven buckets, so oversample to compensate.
_BOUNDARIES_PER_HOT_KEY = 4
_FAN_OUT = 16


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Partial aggregation reduces the data before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*df.columns)


def with_nearest_non_null(
    df: DataFrame,
    output_col: str,
    value: Column,
    key: str,
    order_by: Sequence[str],
    *,
    ahead: bool = False,
) -> DataFrame:
    """Add `output_col` with the previous non-null `value` for the same key, or the next one if `ahead` is set.

    Identical rows are deduplicated. `order_by` must uniquely order the remaining rows of each key. Rows with a
    null key get a null value.

    Non-skewed keys need one shuffle. Hot keys are split into range buckets that are sorted independently, and
    each bucket's last value is carried over to subsequent buckets through a table with one row per bucket.
    """
    direction = F.desc if ahead else F.asc
    has_key = F.col(key).isNotNull()
    bucket_key = [key, "_slice"]

    def get_nearest(
        column: Column, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.when(has_key, F.last(column, ignorenulls=True).over(preceding_window))

    # Distribute null-key rows by hash, since they only need to be colocated with their duplicates.
    bucketed_df = df.withColumn(
        "_slice", F.when(has_key, 0).otherwise(F.xxhash64(*order_by))
    )
    hot_keys = find_hot_keys(bucketed_df, bucket_key)
    non_skewed_df = (
        bucketed_df
        if hot_keys is None
        else hot_keys.mark(bucketed_df)
        .filter(~F.col(IS_HOT_COLUMN))
        .drop(IS_HOT_COLUMN)
    )
    result_df = (
        non_skewed_df.repartition(*bucket_key)
        .distinct()
        .withColumn(output_col, get_nearest(value, bucket_key, order_by))
    )

    if hot_keys is not None:
        skewed_df = _with_range_buckets(
            hot_keys.mark(bucketed_df).filter(IS_HOT_COLUMN).drop(IS_HOT_COLUMN),
            F.struct(key, *order_by),
            hot_keys,
        )
        # Deduplicate before shuffling by bucket, since a single row may have very many duplicates.
        windowed_df = skewed_df.distinct().withColumn(
            output_col, get_nearest(value, bucket_key, order_by)
        )
        edge_value = (F.min_by if ahead else F.max_by)(
            value, F.when(value.isNotNull(), F.struct(*order_by))
        )
        edge_values_df = skewed_df.groupBy(*bucket_key).agg(edge_value.alias("_edge"))
        carryover_df = edge_values_df.select(
            *bucket_key, get_nearest(F.col("_edge"), [key], ["_slice"]).alias("_handed")
        )
        # Safe to broadcast: at most one row per boundary and per hot key, with only a few of each per shuffle partition.
        joined_df = windowed_df.join(F.broadcast(carryover_df), bucket_key, "left")
        result_df = result_df.unionByName(
            joined_df.withColumn(output_col, F.coalesce(output_col, "_handed")).drop(
                "_handed"
            )
        )
    return result_df.select(*df.columns, output_col)


def _with_range_buckets(
    df: DataFrame, sort_key: Column, hot_keys: HotKeys
) -> DataFrame:
    """Set `_slice` to the number of range boundaries at or before each row.

    Boundaries are sampled sort keys, at most about sixteen per shuffle partition; their choice doesn't affect the
    final result. They are stored as a search tree, which is traversed with one broadcast join per level.
    """
    sampled_df = df.select(sort_key.alias("cut")).sample(
        min(1.0, _BOUNDARIES_PER_HOT_KEY / hot_keys.threshold), seed=0
    )
    boundaries_df = materialize(
        sampled_df.withColumn("place", F.row_number().over(Window.orderBy("cut"))),
        "cuts",
    )
    boundary_count = boundaries_df.count()
    strides = [1]
    while strides[0] * _FAN_OUT <= boundary_count:
        strides.insert(0, strides[0] * _FAN_OUT)

    df = df.withColumn("_slice", F.lit(0).cast("long"))
    child_index = F.coalesce(
        F.array_size(F.filter("_cuts", lambda boundary: boundary <= sort_key)), F.lit(0)
    )
    for stride in strides:
        rank, span = F.col("place"), stride * _FAN_OUT
        level_df = boundaries_df.filter((rank % stride == 0) & (rank % span != 0))
        nodes_df = level_df.groupBy(F.floor(rank / span).alias("_slice")).agg(
            F.collect_list("cut").alias("_cuts")
        )
        joined_df = df.join(F.broadcast(nodes_df), "_slice", "left")
        df = joined_df.withColumn(
            "_slice", F.col("_slice") * _FAN_OUT + child_index
        ).drop("_cuts")
    return df
