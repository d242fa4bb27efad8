"""Report the replay outcome of each manual fix, so that staff can resubmit the ones that failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.jobs.replay import FIX_ORDER_COLUMNS, parse_fix_value
from recordflow.operators.skew import lookup
from recordflow.operators.validate import error_list
from recordflow.plans import person


def compute_fix_outcomes(fixes: DataFrame, events: DataFrame) -> DataFrame:
    """Return each fix with its `outcome`, and `superseded_by` if a later fix overrides it.

    The outcome is the first matching case: unknown field, unknown event, not discarded, superseded, still invalid
    (the new value also fails validation), or otherwise applied.
    """
    key_cols = ["event_id", "field"]
    grouped_fixes = fixes.filter(F.col("field").isin(*person.FIELDS)).groupBy(*key_cols)
    latest_fixes = grouped_fixes.agg(
        F.max_by("fix_id", F.struct(*FIX_ORDER_COLUMNS)).alias("winner")
    )
    event_validity = events.groupBy("event_id").agg(
        F.bool_or(person.is_valid()).alias("was_valid")
    )
    joined = lookup(
        fixes, latest_fixes.join(event_validity, "event_id", "left"), key_cols
    )

    parsed = joined.withColumns(
        {field: parse_fix_value(field, F.col("new_value")) for field in person.FIELDS}
    )
    outcome = (
        F.when(F.col("winner").isNull(), "unknown field")
        .when(F.col("was_valid").isNull(), "unknown event")
        .when(F.col("was_valid"), "not discarded")
        .when(F.col("winner") != F.col("fix_id"), "superseded")
        .when(
            F.array_contains(error_list(person.checks())["field"], F.col("field")),
            "still invalid",
        )
        .otherwise("applied")
    )
    outcomes = parsed.select("fix_id", *key_cols, outcome.alias("outcome"), "winner")
    superseded_by = F.when(F.col("outcome") == "superseded", F.col("winner"))
    return outcomes.withColumn("superseded_by", superseded_by).drop("winner")
