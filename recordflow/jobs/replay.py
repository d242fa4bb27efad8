"""Apply staff corrections to the stored discards and replay them through the person flow."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.text import parse_integer
from recordflow.operators.validate import with_validation_results
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.files import FileSet
from recordflow.sinks.journal import Journal

FIX_ORDER_COLUMNS = ("fixed_at", "fix_id")


def parse_fix_value(field: str, new_value: Column) -> Column:
    """Parse a manually entered string into the data type of the given person field."""
    return parse_integer(new_value) if field == "age" else new_value


def apply_fixes(events_df: DataFrame, fixes_df: DataFrame) -> DataFrame:
    """Apply the latest fix to each person field, including null values, and add a `fixed_fields` count."""
    fix_struct = F.struct(*FIX_ORDER_COLUMNS, "new_value")
    latest_fix_aggs = [
        F.max(F.when(F.col("field") == field, fix_struct)).alias(field)
        for field in person.FIELDS
    ]
    latest_fixes_df = (
        fixes_df.filter(F.col("field").isin(*person.FIELDS))
        .groupBy("event_id")
        .agg(F.struct(*latest_fix_aggs).alias("_fix"))
    )

    def get_corrected_value(field: str) -> Column:
        fix = F.col("_fix")[field]
        return F.when(
            fix.isNotNull(), parse_fix_value(field, fix["new_value"])
        ).otherwise(F.col(field))

    fixed_field_count = sum(
        F.col("_fix")[field].isNotNull().cast("int") for field in person.FIELDS
    )
    corrected_columns = {field: get_corrected_value(field) for field in person.FIELDS}
    return (
        events_df.join(latest_fixes_df, "event_id", "left")
        .withColumns({**corrected_columns, "fixed_fields": fixed_field_count})
        .drop("_fix")
    )


def replay_discards(
    fixes_df: DataFrame, endpoints: Endpoints, event_schema: StructType
) -> DataFrame:
    """Publish the discards that pass validation after correction, leaving only the invalid ones in the discard folder.

    Returns one row per replayed event, with `fixed_fields`, its new errors and `released`. Corrected events are
    staged before either sink is modified, and an interrupted replay is first completed from the staged data. No
    other job may write to the discard folder in the meantime.
    """
    spark = fixes_df.sparkSession
    journal = Journal(spark, endpoints.progress("replay", "journal"))
    corrected_schema = StructType([*event_schema]).add("fixed_fields", "integer")

    def get_staging_table(replay_id: str) -> FileSet:
        return FileSet(endpoints.progress("replay", "corrected", replay_id))

    def route_staged(replay_id: str) -> DataFrame:
        corrected_df = get_staging_table(replay_id).read(spark, corrected_schema)
        person.route_records(
            corrected_df.drop("fixed_fields"),
            endpoints,
            person.build_event_flow(),
            run_id=f"replay-{replay_id}",
        )
        journal.add(finished=replay_id)
        return corrected_df

    pending_replay_id = (journal.last() or {}).get("started")
    if pending_replay_id:
        route_staged(pending_replay_id)

    replay_id = uuid.uuid4().hex
    # Fail on a null event_id: discards from keyless uploads would otherwise be deduplicated into a single event.
    event_id = F.coalesce(
        "event_id", F.raise_error("a discard without an event_id can't be replayed")
    )
    discards_df = (
        person.get_discard_files(endpoints)
        .read(spark, event_schema)
        .withColumn("event_id", event_id)
    )
    get_staging_table(replay_id).write(
        apply_fixes(discards_df.dropDuplicates(["event_id"]), fixes_df)
    )
    journal.add(started=replay_id)
    return with_validation_results(
        route_staged(replay_id), person.checks()
    ).withColumnRenamed("is_valid", "released")
