"""Validate person events against the same person's event history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.times import day_of
from recordflow.operators.sequences import with_nearest_non_null
from recordflow.operators.validate import ERRORS_COLUMN, Check, split
from recordflow.plans import person

IMPLAUSIBLE_AGE = "Error: implausible age"
IMPLAUSIBLE_CHANGE = "Error: implausible change"


def find_implausible_ages(
    events: DataFrame, min_age: int = 16, max_age: int = 100
) -> DataFrame:
    """Return distinct events whose age is out of range, decreased, or increased more than the elapsed time allows.

    Each event is compared with the person's previous in-range age (`previous_id`, `previous_age`), so an outlier
    doesn't cause the next correct age to be flagged. Events with a null person or age pass.
    """
    ages = events.select("person_id", *person.ARRIVAL_ORDER, "age").dropna()
    in_range = F.col("age").between(min_age, max_age)
    in_range_event = F.when(in_range, F.struct(*person.ARRIVAL_ORDER, "age"))
    with_previous = with_nearest_non_null(
        ages, "previous", in_range_event, "person_id", person.ARRIVAL_ORDER
    )

    max_delta = (
        F.floor(F.datediff(day_of("arrived_at"), day_of("previous.arrived_at")) / 365)
        + 1
    )
    age_delta = F.when(in_range, F.col("age") - F.col("previous.age"))
    checks = [
        Check("age", "plausibleAge", IMPLAUSIBLE_AGE, ~in_range),
        Check(
            "age",
            "plausibleChange",
            IMPLAUSIBLE_CHANGE,
            F.coalesce(~age_delta.between(0, max_delta), F.lit(False)),
        ),
    ]
    invalid = split(with_previous, checks).invalid
    previous_cols = F.col("previous.event_id").alias("previous_id"), F.col(
        "previous.age"
    ).alias("previous_age")
    return invalid.select("event_id", "person_id", "age", *previous_cols, ERRORS_COLUMN)
