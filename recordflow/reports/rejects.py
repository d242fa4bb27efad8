"""Counts, reject rates, spikes and examples of invalid person events by sender."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.times import day_of
from recordflow.operators.validate import error_list
from recordflow.plans import person


def compute_daily_counts(events: DataFrame) -> DataFrame:
    """Count records, discards and discard reasons per sender and arrival day."""
    return events.groupBy("sender", day_of("arrived_at").alias("arrival_day")).agg(
        *person.reject_count_aggs()
    )


def compute_reject_summary(events: DataFrame) -> DataFrame:
    """Aggregate the daily counts and compute `reject_rate` at four grains: sender_day, sender, day and all."""
    # Cube the daily counts rather than the events, to avoid expanding every event into four grouping sets.
    daily = compute_daily_counts(events)
    grain = F.lit(["sender_day", "sender", "day", "all"])[F.grouping_id()]
    totals = [F.sum(name).alias(name) for name in daily.columns[2:]]
    cube = (
        daily.cube("sender", "arrival_day")
        .agg(grain.alias("grain"), *totals)
        .filter(F.col("records") > 0)
    )
    return cube.select(
        "grain",
        *daily.columns,
        (F.col("discards") / F.col("records")).alias("reject_rate"),
    )


def detect_reject_spikes(
    events: DataFrame,
    baseline_days: int = 7,
    min_records: int = 5,
    threshold: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Flag the days on which a sender's reject rate exceeds its trailing baseline by more than `threshold`."""
    baseline_window = (
        Window.partitionBy("sender")
        .orderBy(F.unix_date("arrival_day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily = compute_daily_counts(events).select(
        "sender",
        "arrival_day",
        "records",
        "discards",
        F.coalesce(F.sum("records").over(baseline_window), F.lit(0)).alias(
            "base_records"
        ),
        F.coalesce(F.sum("discards").over(baseline_window), F.lit(0)).alias(
            "base_discards"
        ),
    )
    # Cross-multiply as decimals to stay exact at the threshold and avoid overflow with billions of records.
    records, discards, base_records, base_discards = (
        F.col(name).cast("decimal(18,0)") for name in daily.columns[2:]
    )
    scaled_increase = discards * base_records - base_discards * records
    exceeds_threshold = (
        scaled_increase * threshold.denominator
        > records * base_records * threshold.numerator
    )
    return daily.withColumn(
        "spike", (F.least(records, base_records) >= min_records) & exceeds_threshold
    )


def get_latest_error_examples(events: DataFrame, max_examples: int = 3) -> DataFrame:
    """Return the latest discarded events per sender and error, with the total number of affected events."""
    discards = (
        events.filter(~person.is_valid())
        .select("sender", *person.ARRIVAL_ORDER, *person.FIELDS)
        .distinct()
    )
    failures = discards.select("*", F.inline(error_list(person.checks())))
    group_cols = ["sender", "field", "error"]

    # Spark pushes the row_number limit down to each input task, so no task receives all of a sender's discards.
    # A count over the same window would prevent that, which is why it is a separate aggregation.
    newest_first = Window.partitionBy(*group_cols).orderBy(
        *map(F.desc, person.ARRIVAL_ORDER)
    )
    ranked = failures.withColumn("example_no", F.row_number().over(newest_first))
    totals = failures.groupBy(*group_cols).agg(F.count("*").alias("failed_events"))
    examples = ranked.filter(F.col("example_no") <= max_examples).join(
        totals, group_cols
    )
    return examples.select(
        *group_cols, "example_no", "event_id", *person.FIELDS, "failed_events"
    )
