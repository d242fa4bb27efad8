"""Predict the office for events where it is missing.

The features are an event's person, sender, email address, city, postcode and assigned offices. For each feature
value (`clue`), the model stores the most frequent office and its probability (`chance`). This is the office's
share of the events with that value, smoothed towards its global share with a strength estimated per feature
(empirical Bayes with a Dirichlet prior). A single observation of a person can therefore be strong evidence, while
an uninformative feature shrinks to the prior. Prediction is a vote weighted by each feature value's odds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import temporary_table
from recordflow.operators.skew import lookup
from recordflow.sinks.tables import OverwriteTable

FEATURES = ("sender", "person_id", "contact", "assignments")

_FEATURE_KEY = ["feature", "clue"]
# Constant feature on every event. It represents the global prior and is the fallback when no other feature matches.
_GLOBAL_FEATURE = "everyone"
_MAX_PROBABILITY = 0.99
_MAX_SMOOTHING = 1e9


class OfficeModel:
    """Office classifier stored at `location`. The stored model is replaced only after training completes."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = OverwriteTable(
            spark, location, "feature string, clue string, office string, chance double"
        )

    def train(self, labelled_df: DataFrame) -> None:
        """Train on events with `event_id`, the features and a trusted `office`. Redeliveries are deduplicated."""
        features_df = _extract_features(labelled_df, "office")
        counts_df = features_df.groupBy(*_FEATURE_KEY, "office").agg(
            F.count("*").cast("double").alias("events")
        )
        with temporary_table(counts_df, "office-counts") as materialized_counts_df:
            self.table.replace(_estimate_probabilities(materialized_counts_df))

    def predict(self, events_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Return one row per `event_id` with the `keep` columns, `predicted_office` and a `confidence` from 0 to 1.

        The prediction and confidence are null only if the training set was empty.
        """
        event_cols = ["event_id", *keep]
        features_df = lookup(
            _extract_features(events_df, *keep),
            self.table.read(),
            _FEATURE_KEY,
            costly=True,
        )
        # Decimal sums don't depend on the order of addition, so near ties resolve deterministically.
        odds = (F.col("weight") * F.col("chance") / (1 - F.col("chance"))).cast(
            "decimal(18,9)"
        )
        votes_df = features_df.groupBy(*event_cols, "office").agg(
            F.sum(odds).alias("odds")
        )
        sort_key = F.when(
            F.col("office").isNotNull(), F.struct(-F.col("odds"), "office")
        )
        return votes_df.groupBy(*event_cols).agg(
            F.min_by("office", sort_key).alias("predicted_office"),
            (F.max("odds").cast("double") / (1 + F.sum("odds"))).alias("confidence"),
        )


def _extract_features(events_df: DataFrame, *keep: str) -> DataFrame:
    """Return one row per event and feature value. An event's assigned offices split a weight of 1 equally."""
    scalar_exprs = {
        _GLOBAL_FEATURE: F.lit(""),
        "sender": F.col("sender"),
        "person": F.col("person_id").cast("string"),
        "email": F.nullif(F.col("contact.email"), F.lit("")),
        "city": F.nullif(F.col("contact.address.city"), F.lit("")),
        "postcode": F.nullif(F.col("contact.address.postcode"), F.lit("")),
    }
    assigned_offices = F.coalesce(
        F.array_distinct(F.array_compact("assignments.office")), F.array()
    )
    scalar_cols = (expr.alias(feature) for feature, expr in scalar_exprs.items())
    deduplicated_df = events_df.select(
        "event_id", *keep, *scalar_cols, assigned_offices.alias("assigned")
    ).distinct()

    def build_feature(feature: str, value: Column, weight: Column) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"), value.alias("clue"), weight.alias("weight")
        )

    scalars = F.array(
        *(
            build_feature(feature, F.col(feature), F.lit(1.0))
            for feature in scalar_exprs
        )
    )
    assignments = F.transform(
        "assigned",
        lambda office: build_feature("assignment", office, 1 / F.size("assigned")),
    )
    return deduplicated_df.select(
        "event_id", *keep, F.inline(F.concat(scalars, assignments))
    ).filter(F.col("clue").isNotNull())


def _estimate_probabilities(counts_df: DataFrame) -> DataFrame:
    """Return each feature value's most frequent office and its smoothed probability, from per-office event counts."""
    count = F.col("events")
    value_stats_df = counts_df.groupBy(*_FEATURE_KEY).agg(
        F.min_by("office", F.struct(-count, "office")).alias("office"),
        F.max(count).alias("hits"),
        F.sum(count).alias("total"),
        # Probability that two events with this feature value have the same office.
        F.try_divide(
            F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
        ).alias("agreement"),
    )
    global_counts_df = counts_df.filter(F.col("feature") == _GLOBAL_FEATURE)
    total_events, chance_agreement = global_counts_df.agg(
        F.sum(count), F.sum(count * count) / F.sum(count) ** 2
    ).first()
    priors_df = global_counts_df.select(
        "office", (count / F.lit(total_events)).alias("share")
    )

    # Method of moments: choose the Dirichlet prior strength that matches the feature's observed agreement.
    agreement = F.avg("agreement")
    prior_strength = F.when(
        agreement > F.lit(chance_agreement),
        (1 - agreement) / (agreement - F.lit(chance_agreement)),
    )
    smoothing_df = value_stats_df.groupBy("feature").agg(
        prior_strength.otherwise(_MAX_SMOOTHING).alias("strength")
    )

    probability = (F.col("hits") + F.col("strength") * F.col("share")) / (
        F.col("total") + F.col("strength")
    )
    # Safe to broadcast: there are only seven features.
    joined_df = lookup(value_stats_df, priors_df, ["office"], costly=True).join(
        F.broadcast(smoothing_df), "feature"
    )
    return joined_df.select(
        *_FEATURE_KEY,
        "office",
        F.least(probability, F.lit(_MAX_PROBABILITY)).alias("chance"),
    )
