"""Reconcile valid person events with the messages published to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.frames import union_with_label
from recordflow.plans import person
from recordflow.sources.json_lines import with_parsed_record


def reconcile(
    events: DataFrame, log: DataFrame, topic: str = person.TOPIC
) -> DataFrame:
    """Count `valid_events` and `messages` per distinct person record and assign a `status`.

    The status is matched, missing (fewer messages), foreign (no valid event) or surplus. Both sides are
    counted in one aggregation rather than joined, so nulls match and frequent records cause no skew.
    """
    valid_events = (
        events.filter(person.is_valid()).select("event_id", *person.FIELDS).distinct()
    )
    messages = with_parsed_record(
        log.filter(F.col("topic") == topic), "msg_value", person.SCHEMA
    ).filter("is_object")
    sides = {
        "valid_events": valid_events.select(*person.FIELDS),
        "messages": messages.select(*person.FIELDS),
    }
    counts = (
        union_with_label(sides, "side")
        .groupBy(*person.FIELDS)
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )
    expected = F.col("valid_events")
    actual = F.col("messages")
    status = (
        F.when(actual == expected, "matched")
        .when(actual < expected, "missing")
        .when(expected == 0, "foreign")
    )
    return counts.withColumn("status", status.otherwise("surplus"))
