"""Track how discarded person events were resolved. Redelivered events are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.times import seconds_between
from recordflow.operators.chains import find_roots
from recordflow.operators.sequences import with_nearest_non_null
from recordflow.operators.skew import lookup
from recordflow.plans import person


def match_discards_to_next_valid(events: DataFrame) -> DataFrame:
    """Match each invalid event to the same person's next valid event (`closed_by`), with the delay in seconds."""
    timeline = events.select(
        "person_id", *person.ARRIVAL_ORDER, person.is_valid().alias("is_valid")
    )
    valid_event = F.when(F.col("is_valid"), F.struct(*person.ARRIVAL_ORDER))
    matched = with_nearest_non_null(
        timeline, "closer", valid_event, "person_id", person.ARRIVAL_ORDER, ahead=True
    )
    wait_seconds = seconds_between(F.col("arrived_at"), F.col("closer.arrived_at"))
    return matched.filter(~F.col("is_valid")).select(
        "event_id",
        "person_id",
        F.col("closer.event_id").alias("closed_by"),
        F.floor(wait_seconds).cast("bigint").alias("wait_seconds"),
    )


def fill_discards_from_history(events: DataFrame) -> DataFrame:
    """Forward-fill each invalid event's failed fields from the person's last valid event that has an office."""
    is_valid = person.is_valid()
    candidates = events.filter(~is_valid | F.col("office").isNotNull())
    timeline = candidates.select("person_id", *person.ARRIVAL_ORDER, "age", "office")
    fill_values = F.when(is_valid, F.struct("event_id", "age", "office"))
    matched = with_nearest_non_null(
        timeline, "donor", fill_values, "person_id", person.ARRIVAL_ORDER
    )
    return matched.filter(~is_valid).select(
        "event_id",
        "person_id",
        F.col("donor.event_id").alias("donor_id"),
        F.coalesce("age", "donor.age").alias("age"),
        F.coalesce(
            F.when(F.col("office") == "", F.col("donor.office")), "office"
        ).alias("office"),
    )


def resolve_resend_chains(events: DataFrame) -> DataFrame:
    """Trace each event through `replaces_id` to its first submission.

    A link is followed only if it references an existing event with a smaller id, which prevents cycles. Returns
    `root_id`, `depth`, `chain_events` (the chain size) and `settled` (whether its highest-id event is valid).
    """
    parent_id = F.when(F.col("replaces_id") < F.col("event_id"), F.col("replaces_id"))
    deliveries = events.select(
        "event_id", parent_id.alias("parent"), person.is_valid().alias("is_valid")
    )
    deduped = deliveries.groupBy("event_id").agg(F.max("is_valid").alias("is_valid"))

    # Limit the iterative joins to resent events, which are a small fraction of the total.
    edges = deliveries.filter(F.col("parent").isNotNull()).distinct()
    resent = lookup(
        edges,
        deduped.select(F.col("event_id").alias("parent")),
        ["parent"],
        "left_semi",
        costly=True,
    )
    resolved = find_roots(resent.withColumnRenamed("event_id", "node"))

    chains = resolved.groupBy("root").agg(
        (F.count("*") + 1).alias("chain_events"),
        F.max_by("is_valid", "node").alias("settled"),
    )
    roots = chains.withColumns({"node": F.col("root"), "depth": F.lit(0)})
    chain_nodes = lookup(
        resolved.drop("is_valid"), chains, ["root"], "inner"
    ).unionByName(roots)
    return deduped.join(chain_nodes, F.col("event_id") == F.col("node"), "left").select(
        "event_id",
        F.coalesce("root", "event_id").alias("root_id"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        F.coalesce("chain_events", F.lit(1)).alias("chain_events"),
        F.coalesce("settled", "is_valid").alias("settled"),
    )
