"""Maintain the person master table by upserting valid events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.sequences import get_latest_per_key
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.files import APPEND
from recordflow.sinks.tables import OverwriteTable

REGISTRY_PATH = "/data/registry/person"

_SCHEMA = "person_id bigint, name string, age bigint, office string, updated_at timestamp_ntz, outcome string"
_VALUE_COLUMNS = (*person.FIELDS, "updated_at")


class Registry:
    """Table with one row per person. Each merge writes a new version, so the previous one stays readable on failure."""

    def __init__(self, spark: SparkSession, endpoints: Endpoints):
        self._endpoints = endpoints
        self.table = OverwriteTable(spark, endpoints.location(REGISTRY_PATH), _SCHEMA)

    def load(self, persons: DataFrame) -> None:
        """Initialize the registry from an existing snapshot."""
        self.table.replace(persons.withColumn("outcome", F.lit("kept")))

    def merge(self, events_df: DataFrame) -> None:
        """Upsert each person's latest valid event and append the invalid events to the shared discard folder.

        The append is idempotent: its run ID is derived from the discards' content, so a repeated merge adds no duplicates.
        """
        valid_df, invalid_df = person.split_by_validity(events_df)
        hashes_df = invalid_df.select(
            F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28)").alias("hash")
        )
        invalid_count, checksum = hashes_df.agg(F.count("*"), F.sum("hash")).first()
        if invalid_count:
            flow = person.flow().with_sink(person.KO_SINK, save_mode=APPEND)
            discard_flow = replace(
                flow, name="merge-registry", sinks=[flow.sink(person.KO_SINK)]
            )
            person.route_records(
                events_df,
                self._endpoints,
                discard_flow,
                run_id=f"{invalid_count}_{checksum}",
            )
        self.table.replace(upsert_persons(self.persons(), valid_df))

    def persons(self) -> DataFrame:
        return self.table.read().drop("outcome")

    def outcomes(self) -> DataFrame:
        """Return each person with the outcome of the last merge: inserted, updated or kept."""
        return self.table.read()


def upsert_persons(registry_df: DataFrame, valid_events_df: DataFrame) -> DataFrame:
    """Return the registry with the latest events upserted. Only rows with an older or null `updated_at` are updated."""
    candidates_df = valid_events_df.filter(F.col("person_id").isNotNull()).select(
        "person_id",
        "event_id",
        *person.FIELDS,
        F.coalesce("event_time", "arrived_at").alias("updated_at"),
    )
    latest_df = get_latest_per_key(
        candidates_df, ["person_id"], ["updated_at", "event_id"]
    )
    existing_df = registry_df.select(
        "person_id", F.struct(*_VALUE_COLUMNS).alias("old")
    )
    joined_df = existing_df.join(
        latest_df.select("person_id", F.struct(*_VALUE_COLUMNS).alias("new")),
        "person_id",
        "full",
    )

    old, new = F.col("old"), F.col("new")
    is_newer = new.isNotNull() & (
        old["updated_at"].isNull() | (old["updated_at"] < new["updated_at"])
    )
    outcome = (
        F.when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    )
    merged_df = joined_df.select(
        "person_id",
        F.when(is_newer, new).otherwise(old).alias("values"),
        outcome.alias("outcome"),
    )
    return merged_df.select("person_id", "values.*", "outcome")
