"""Monitor delivery volumes to detect missing records, which row-level validation can't catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recordflow.frames import materialize
from recordflow.functions.times import day_of
from recordflow.operators.skew import lookup

_NOISE_STDDEVS = 3


def compute_delivery_volumes(
    events: DataFrame, baseline_days: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Return each sender's `records` and `status` per period (`first_day` to `last_day`) since its first delivery.

    Each day with records is one row, as is each gap of consecutive days without any. `expected` is the total across
    senders times the sender's share of the previous `baseline_days`, so weekends and holidays don't trigger alerts.
    A count below `min_ratio` of `expected` and outside the range of random noise is `low`, or `silent` if it is zero.
    """
    counts = events.groupBy("sender", day_of("arrived_at").alias("day")).agg(
        F.count("*").alias("records")
    )
    daily = materialize(counts, "daily-volumes")
    # Both windows hold at most one row per calendar day.
    global_window, sender_window = (
        Window.partitionBy(*key).orderBy(F.unix_date("day"))
        for key in ((), ("sender",))
    )

    def rolling_sum(name: str, window: WindowSpec, end_offset: int) -> Column:
        return F.coalesce(
            F.sum(name).over(
                window.rangeBetween(end_offset - baseline_days + 1, end_offset)
            ),
            F.lit(0),
        )

    totals = daily.groupBy("day").agg(F.sum("records").alias("total"))
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_stats = totals.withColumns(
        {
            "earlier": F.sum("total").over(global_window) - F.col("total"),
            "base_before": rolling_sum("total", global_window, -1),
            "base_through": rolling_sum("total", global_window, 0),
            "grand_total": F.sum("total").over(unbounded_window),
            "final_day": F.max("day").over(unbounded_window),
        }
    )

    def build_period(
        first_day: Column,
        last_day: Column,
        records: Column,
        total: Column,
        share: Column,
    ) -> Column:
        day_cols = first_day.alias("first_day"), last_day.alias("last_day")
        return F.struct(
            *day_cols,
            records.cast("long").alias("records"),
            (total * share).alias("expected"),
        )

    day = F.col("day")
    total = F.col("total")
    total_since_start = F.col("earlier") - F.first("earlier").over(sender_window)
    share_before = F.try_divide(
        rolling_sum("records", sender_window, -1),
        F.least("base_before", total_since_start),
    )
    share_through = rolling_sum("records", sender_window, 0) / F.least(
        "base_through", total_since_start + total
    )
    gap_total = (
        F.coalesce(F.lead("earlier").over(sender_window), "grand_total")
        - F.col("earlier")
        - total
    )
    gap = build_period(
        day + 1,
        F.coalesce(F.lead("day").over(sender_window) - 1, "final_day"),
        F.lit(0),
        gap_total,
        share_through,
    )
    day_and_gap = F.array(
        build_period(day, day, F.col("records"), total, share_before), gap
    )
    periods = (
        lookup(daily, daily_stats, ["day"])
        .withColumn("both", day_and_gap)
        .select("sender", F.inline("both"))
    )

    records = F.col("records")
    expected = F.col("expected")
    is_low = (records < expected * min_ratio) & (
        expected - records > _NOISE_STDDEVS * F.sqrt(expected)
    )
    status = (
        F.when(is_low & (records == 0), "silent")
        .when(is_low, "low")
        .otherwise("normal")
    )
    return periods.filter(F.col("first_day") <= F.col("last_day")).withColumn(
        "status", status
    )
