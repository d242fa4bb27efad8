"""Detect and rank files that pass validation but are anomalous compared with their sender's other files.

A file's profile is a small set of metrics computed over its valid records. A sender's baseline for each metric
is the median across its files, with a spread estimated from the interquartile range, so both are robust to
outliers. Metrics computed from few records are noisy, so the spread is widened by the sampling error to avoid
false positives on small files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.frames import materialize
from recordflow.functions.text import is_blank
from recordflow.jobs.gate import evaluate_quality_gate
from recordflow.operators.skew import lookup
from recordflow.plans import person
from recordflow.sources.drop_folder import ORIGIN_COLUMNS
from recordflow.sources.json_lines import parse_lines

ANOMALY_THRESHOLD = 4.0
MIN_FILES = 8
WORKING_AGE_RANGE = (16, 100)

_FILE_KEY = ["sender", *ORIGIN_COLUMNS]
_NORMAL_INTERQUARTILE_RANGE = 1.349
# Per metric: (minimum spread between files, assumed standard deviation of individual records).
_MIN_SPREADS = {
    "log_size": (0.5, 0.0),
    "no_name_share": (0.01, 0.5),
    "no_office_share": (0.01, 0.5),
    "odd_age_share": (0.01, 0.5),
    "mean_age": (1.0, 15.0),
    "age_spread": (1.0, 15.0),
    "familiar_office_share": (0.02, 0.5),
}


def build_file_profiles(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and `measure`, with its valid `records` count, for files that pass the quality gate."""
    name, age, office = map(F.col, person.FIELDS)
    is_valid = person.is_valid()
    working_age = F.when(is_valid & age.between(*WORKING_AGE_RANGE), age.cast("double"))
    office_stats_df = (
        parse_lines(lines_df, person.SCHEMA, _FILE_KEY)
        .groupBy(*_FILE_KEY, F.when(~is_blank(office), office).alias("office"))
        .agg(
            F.count_if(is_valid).alias("valid"),
            F.count_if(~is_valid).alias("invalid"),
            F.count_if(is_valid & (name.isNull() | is_blank(name))).alias("nameless"),
            F.count(working_age).alias("ages"),
            F.sum(working_age).alias("age_sum"),
            F.sum(working_age * working_age).alias("age_squares"),
        )
    )
    office_stats_df = materialize(office_stats_df, "file-tallies")

    # Flag an office as `familiar` if it appears in more than one of the sender's files.
    familiar_df = (
        office_stats_df.groupBy("sender", "office")
        .count()
        .filter(office.isNotNull() & (F.col("count") > 1))
    )
    flagged_df = lookup(
        office_stats_df,
        familiar_df.select("sender", "office", F.lit(True).alias("familiar")),
        ["sender", "office"],
    )

    valid_count = F.sum("valid")

    def count_valid_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("valid")).otherwise(0))

    mean_age = F.try_divide(F.sum("age_sum"), F.sum("ages"))
    age_variance = (
        F.try_divide(F.sum("age_squares"), F.sum("ages")) - mean_age * mean_age
    )
    metrics = {
        "log_size": F.log(valid_count),
        "no_name_share": F.try_divide(F.sum("nameless"), valid_count),
        "no_office_share": F.try_divide(count_valid_if(office.isNull()), valid_count),
        "odd_age_share": 1 - F.try_divide(F.sum("ages"), valid_count),
        "mean_age": mean_age,
        "age_spread": F.sqrt(F.abs(age_variance)),
        "familiar_office_share": F.try_divide(
            count_valid_if(F.col("familiar")), count_valid_if(office.isNotNull())
        ),
    }
    file_stats_df = flagged_df.groupBy(*_FILE_KEY).agg(
        valid_count.alias("records"),
        evaluate_quality_gate(valid_count + F.sum("invalid"), F.sum("invalid")).alias(
            "verdict"
        ),
        *(expr.alias(metric) for metric, expr in metrics.items()),
    )
    accepted_df = file_stats_df.filter(F.col("verdict") == "accepted")
    return accepted_df.unpivot(
        [*_FILE_KEY, "records"], list(metrics), "measure", "value"
    ).dropna(subset="value")


def fit_baseline_profiles(profiles_df: DataFrame) -> DataFrame:
    """Compute the baseline median (`usual`) and `spread` for each sender and metric.

    With fewer than `MIN_FILES` files, one or two outliers could determine the quartiles, so such senders fall
    back to the global baseline across all senders.
    """
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75])
    sender_quartiles = F.when(F.count("*") >= MIN_FILES, quartiles)
    sender_df = profiles_df.groupBy("sender", "measure").agg(
        sender_quartiles.alias("own")
    )
    # Safe to broadcast: one row per metric.
    global_df = F.broadcast(
        profiles_df.groupBy("measure").agg(quartiles.alias("overall"))
    )

    q1, median, q3 = (F.coalesce("own", "overall")[i] for i in range(3))
    spread = ((q3 - q1) / _NORMAL_INTERQUARTILE_RANGE).alias("spread")
    return sender_df.join(global_df, "measure").select(
        "sender", "measure", median.alias("usual"), spread
    )


def score_files(profiles_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Score each file by its largest absolute robust z-score across metrics, and rank it within its sender.

    Files from a sender with no baseline score 0.
    """
    min_spreads, record_stddevs = (
        F.create_map(
            *(
                F.lit(item)
                for metric, spreads in _MIN_SPREADS.items()
                for item in (metric, spreads[i])
            )
        )
        for i in range(2)
    )
    metric = F.col("measure")
    scale = F.hypot(
        F.greatest("spread", min_spreads[metric]),
        record_stddevs[metric] / F.sqrt("records"),
    )
    z_score = F.coalesce(
        F.round(F.abs(F.col("value") - F.col("usual")) / scale, 2), F.lit(0.0)
    )
    metric_score = F.struct(z_score.alias("score"), "measure", "value", "usual")
    joined_df = lookup(profiles_df, baseline_df, ["sender", "measure"])
    scores_df = (
        joined_df.groupBy(*_FILE_KEY, "records")
        .agg(F.max(metric_score).alias("worst"))
        .select(*_FILE_KEY, "records", "worst.*")
    )

    # Rank the few distinct rounded scores to avoid shuffling all of a sender's files into one task.
    higher_scores_window = (
        Window.partitionBy("sender")
        .orderBy(F.desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("count").over(higher_scores_window), F.lit(0)) + 1
    ranks_df = (
        scores_df.groupBy("sender", "score")
        .count()
        .select("sender", "score", rank.alias("sender_rank"))
    )
    return lookup(scores_df, ranks_df, ["sender", "score"]).select(
        *ORIGIN_COLUMNS,
        "sender",
        "records",
        "score",
        "sender_rank",
        (F.col("score") >= ANOMALY_THRESHOLD).alias("unusual"),
        "measure",
        "value",
        "usual",
    )
