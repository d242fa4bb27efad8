"""Publish person events with change detection or delivery reconciliation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.frames import union_with_label
from recordflow.operators.messages import header, to_messages
from recordflow.operators.sequences import with_nearest_non_null
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints


def get_changed_events(events_df: DataFrame) -> DataFrame:
    """Return each person's first valid event and those that differ from the previous valid one, without duplicates."""
    valid_df = events_df.filter(person.is_valid()).select(
        "person_id", *person.ARRIVAL_ORDER, *person.FIELDS
    )
    payload = F.struct(*person.FIELDS)
    with_previous_df = with_nearest_non_null(
        valid_df, "previous", payload, "person_id", person.ARRIVAL_ORDER
    )
    return with_previous_df.filter(~F.col("previous").eqNullSafe(payload)).drop(
        "previous"
    )


def publish_changes(events_df: DataFrame, endpoints: Endpoints) -> int:
    """Publish the changed events, keyed by `person_id` and with `event_id` as a header."""
    messages_df = to_messages(
        get_changed_events(events_df), person.FIELDS, "person_id", ["event_id"]
    )
    return endpoints.topics.publish(messages_df, [person.TOPIC])


def publish_and_reconcile(events_df: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Publish the valid events, then consume the topic from the earliest offset and reconcile counts by sender.

    `repeated` counts the duplicates allowed by at-least-once delivery; `confirmed` is true when `missing` is 0.
    The `delivery_id` header distinguishes this delivery's messages from others on the topic.
    """
    delivery_id = uuid.uuid4().hex
    valid_df = events_df.filter(person.is_valid()).withColumn(
        "delivery_id", F.lit(delivery_id)
    )
    # Key by event ID so that a high-volume person doesn't create a hot partition and consumers can deduplicate.
    sent_df = to_messages(
        valid_df, person.FIELDS, "event_id", ["delivery_id", "sender"]
    )
    endpoints.topics.publish(sent_df, [person.TOPIC])

    received_df = person.read_published_messages(
        events_df.sparkSession, endpoints
    ).filter(header("delivery_id") == delivery_id)
    message_counts_df = (
        union_with_label({"sent": sent_df, "received": received_df}, "side")
        .groupBy(header("sender"), "key", "value")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(side)
                for side in ("sent", "received")
            )
        )
    )
    count_diff = F.col("received") - F.col("sent")
    totals_df = message_counts_df.groupBy("sender").agg(
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("repeated"),
    )
    return totals_df.withColumn("confirmed", F.col("missing") == 0)
