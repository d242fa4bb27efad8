"""Low-cost estimates for planning runs, computed from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.times import day_of, seconds_between
from recordflow.operators.skew import sketch_merge_key
from recordflow.plans import person
from recordflow.sources.json_lines import with_parsed_record, drop_blank_lines

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Limits the KLL sketch's rank error to about 0.06%.
_QUANTILE_PRECISION = 5_000


def rejected_persons(events: DataFrame) -> DataFrame:
    """Estimate distinct `persons` and `rejected_persons` per arrival day, plus an overall row with a null day."""
    id_exprs = {
        "persons": F.col("person_id"),
        "rejected_persons": F.when(~person.is_valid(), F.col("person_id")),
    }
    sketches = (
        events.withColumns(
            {"arrival_day": day_of("arrived_at"), "merge_group": sketch_merge_key()}
        )
        .groupBy("arrival_day", "merge_group")
        .agg(
            *(
                F.hll_sketch_agg(id_expr, _DISTINCT_PRECISION).alias(name)
                for name, id_expr in id_exprs.items()
            )
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in id_exprs
    ]
    daily = sketches.groupBy("arrival_day").agg(*estimates)
    overall = sketches.agg(*estimates)
    return daily.unionByName(overall, allowMissingColumns=True)


def estimate_arrival_delays(events: DataFrame) -> DataFrame:
    """Estimate each sender's p50, p95 and p99 delay from `event_time` to `arrived_at`, in seconds."""
    delay = seconds_between(F.col("event_time"), F.col("arrived_at")).cast("double")
    partial_sketches = (
        events.filter(F.col("event_time").isNotNull())
        .withColumn("merge_group", sketch_merge_key())
        .groupBy("sender", "merge_group")
        .agg(
            F.count("*").alias("records"),
            F.kll_sketch_agg_double(delay, _QUANTILE_PRECISION).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_PRECISION)
    ranks = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    sender_stats = partial_sketches.groupBy("sender").agg(
        F.sum("records").alias("records"),
        F.kll_sketch_get_quantile_double(
            merged_sketch, F.lit(list(ranks.values()))
        ).alias("quantiles"),
    )
    quantiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(ranks)
    )
    return sender_stats.select("sender", "records", *quantiles)


def estimate_reject_rate(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each folder's exact record count, sample size and reject rate within the sample.

    Sampling uses a hash of `line_id`, so it is independent of row order and partitioning. Only the
    sampled lines are parsed, since parsing dominates the cost of a full run.
    """
    normalized_hash = F.xxhash64("line_id", F.lit(seed)) / 2.0**64 + 0.5
    masked_lines = drop_blank_lines(lines).select(
        "folder", F.when(normalized_hash < fraction, F.col("line")).alias("drawn")
    )
    folder_counts = (
        with_parsed_record(masked_lines, "drawn", person.SCHEMA)
        .groupBy("folder")
        .agg(
            F.count("*").alias("records"),
            F.count("drawn").alias("sampled"),
            F.count(F.when(~person.is_valid(), F.col("drawn"))).alias("invalid"),
        )
    )
    return folder_counts.select(
        "folder",
        "records",
        "sampled",
        F.try_divide("invalid", "sampled").alias("reject_rate"),
    )
