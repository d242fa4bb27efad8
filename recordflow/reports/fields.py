"""Column profiling reports that show what validation rules would catch or miss."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.frames import create_small_df
from recordflow.functions.fields import quoted, get_string_columns
from recordflow.functions.text import is_blank
from recordflow.functions.times import day_of
from recordflow.operators.skew import sketch_merge_key


def unpivot_fields(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into `field` and `value` rows, retaining the `keep` columns.

    Non-null values of non-string columns are replaced with a placeholder. A few aggregates over the long format
    compile to small, fast code, unlike a few aggregates per column of a wide table.
    """
    string_cols = get_string_columns(df.schema)
    columns = {name: F.col(quoted(name)) for name in names}
    values = [
        column if name in string_cols else F.when(column.isNotNull(), "set")
        for name, column in columns.items()
    ]
    exploded = df.select(
        *keep,
        F.posexplode(F.array(*values).cast("array<string>")).alias("place", "value"),
    )
    return exploded.select(
        *keep, F.lit(list(names))[F.col("place")].alias("field"), "value"
    )


def compute_field_completeness(df: DataFrame) -> DataFrame:
    """Compute null, empty and blank counts and the maximum string length per top-level column in a single pass."""
    value = F.col("value")
    count_aggs = {
        "records": F.count("*"),
        "null_values": F.count_if(value.isNull()),
        "empty_values": F.count_if(value == ""),
        "blank_values": F.count_if((value != "") & is_blank(value)),
    }
    max_length = F.when(
        F.col("field").isin(get_string_columns(df.schema)), F.max(F.length(value))
    )
    profiles = (
        unpivot_fields(df, df.columns)
        .groupBy("field")
        .agg(
            *(count.alias(name) for name, count in count_aggs.items()),
            max_length.alias("max_length"),
        )
    )
    # Report every column even if the table is empty. The broadcast is bounded at one row per column.
    all_fields = create_small_df(
        df.sparkSession, [(name,) for name in df.columns], "field string"
    )
    return all_fields.join(F.broadcast(profiles), "field", "left").fillna(
        0, list(count_aggs)
    )


def find_last_week_start(df: DataFrame, timestamp_col: str) -> date | None:
    """Return the start date of the last seven days of data, or None if there are no records.

    Days with under a tenth of the median daily count can't end the week, so an outlier date can't shift it.
    """
    # The window holds one row per calendar day.
    daily = df.groupBy(day_of(timestamp_col).alias("day")).count().dropna()
    active_days = daily.withColumn(
        "usual", F.median("count").over(Window.partitionBy())
    ).filter("10 * count >= usual")
    return active_days.agg(F.max("day") - 6).first()[0]


def compute_field_drift(
    df: DataFrame, is_baseline: Column, z_threshold: float = 3.5
) -> DataFrame:
    """Compare each top-level column's rate of null, empty or blank values between baseline and later records.

    `z_score` comes from a two-proportion z-test and is null if a period has no records or the variance is zero.
    `drift` is unknown if a period has no records, worse or better if the absolute z-score reaches `z_threshold`,
    and stable otherwise. The default gives about a 5% chance of any false positive across 100 stable columns.
    """
    in_baseline = F.col("_is_past")
    is_missing = F.col("value").isNull() | is_blank(F.col("value"))
    values = unpivot_fields(
        df.withColumn("_is_past", is_baseline), df.columns, keep=["_is_past"]
    )
    missing_rates = values.groupBy("field").agg(
        F.try_divide(
            F.count_if(in_baseline & is_missing), F.count_if(in_baseline)
        ).alias("past_share"),
        F.try_divide(
            F.count_if(~in_baseline & is_missing), F.count_if(~in_baseline)
        ).alias("later_share"),
        (F.count_if(is_missing) / F.count("*")).alias("share"),
        (
            F.try_divide(F.lit(1), F.count_if(in_baseline))
            + F.try_divide(F.lit(1), F.count_if(~in_baseline))
        ).alias("scarcity"),
    )
    standard_error = F.sqrt(F.col("share") * (1 - F.col("share")) * F.col("scarcity"))
    z_score = F.try_divide(F.col("later_share") - F.col("past_share"), standard_error)
    drift = (
        F.when(F.col("scarcity").isNull(), "unknown")
        .when(z_score >= z_threshold, "worse")
        .when(z_score <= -z_threshold, "better")
        .otherwise("stable")
    )
    return missing_rates.select(
        "field",
        "past_share",
        "later_share",
        z_score.alias("z_score"),
        drift.alias("drift"),
    )


def estimate_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return each column's non-empty strings with a frequency of at least `min_support`, with `estimated_records`.

    No value below half of `min_support` is reported. Frequent-item sketches keep the shuffle size independent of
    column cardinality, and their error is small relative to the margin between the two bounds.
    """
    values = unpivot_fields(df, get_string_columns(df.schema))
    # Convert empty strings to null rather than dropping them, so every field's sketch sees each record once.
    values = values.withColumns(
        {"value": F.nullif("value", F.lit("")), "merge_group": sketch_merge_key()}
    )
    max_tracked = math.ceil(30 / min_support)
    k = math.ceil(2 / min_support)

    partial_sketches = values.groupBy("field", "merge_group").agg(
        F.count("*").alias("records"),
        F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
    )
    sketches = partial_sketches.groupBy("field").agg(
        F.sum("records").alias("records"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_k = sketches.select(
        "field", "records", F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))
    )
    frequent = top_k.filter(
        F.col("item").isNotNull()
        & (F.col("count") >= 0.75 * min_support * F.col("records"))
    )
    return frequent.select(
        "field",
        F.col("item").alias("field_value"),
        F.col("count").alias("estimated_records"),
    )
