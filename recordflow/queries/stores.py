"""Queries that write `person_events` to files and tables. Each result is read back from storage."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import union_with_label, cache_if_small
from recordflow.functions.times import start_of_day
from recordflow.jobs import event_tables
from recordflow.jobs.chained import REVIEW_CHAIN_METADATA, run_chain
from recordflow.jobs.erasure import erase_persons
from recordflow.jobs.registry import Registry
from recordflow.jobs.replay import replay_discards
from recordflow.operators.validate import ERROR_TYPE, ERRORS_COLUMN, Validation
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import RunResult
from recordflow.plans.spec import FileSink
from recordflow.queries import sql_parts as sql
from recordflow.session import new_scratch_path, run_concurrently
from recordflow.sinks.files import json_files
from recordflow.sources.tables import load_table

_SINK_EXPR = f"if({sql.IS_VALID}, 'raw-ok', 'raw-ko')"
_DISCARDS_SQL = f"""
SELECT event_id, name, age, office, {sql.PERSON_ERRORS} AS {ERRORS_COLUMN} FROM person_events WHERE NOT {sql.IS_VALID}
"""


def _write_to_sinks(events: DataFrame, *sinks: FileSink) -> RunResult:
    return person.route_records(
        events,
        Endpoints.scratch(events.sparkSession),
        replace(person.flow(), sinks=sinks),
    )


def route_events_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events and discards to separate tables partitioned by arrival day."""
    run = event_tables.route_to_tables(
        load_table(spark, data_dir, "person_events"), Endpoints.scratch(spark)
    )
    stored_events = union_with_label(
        {sink: run.stored(sink) for sink in (person.OK_SINK, person.KO_SINK)}, "sink"
    )
    return stored_events.select(
        "sink", "arrival_day", "event_id", *person.FIELDS, ERRORS_COLUMN, "dt"
    )


def erase_deleted_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tombstones in `topic_log` to both event tables and return the remaining rows."""
    endpoints = Endpoints.scratch(spark)
    run = event_tables.route_to_tables(
        load_table(spark, data_dir, "person_events"), endpoints
    )
    erase_persons(load_table(spark, data_dir, "topic_log"), endpoints)
    stored_events = union_with_label(
        {sink: run.stored(sink) for sink in (person.OK_SINK, person.KO_SINK)}, "sink"
    )
    return stored_events.select("sink", "event_id", "arrived_at", *person.FIELDS)


EVENTS_AFTER_ERASURE_SQL = f"""
SELECT {_SINK_EXPR} AS sink, event_id, arrived_at, name, age, office
FROM person_events ANTI JOIN (SELECT * FROM topic_log WHERE topic = 'person' AND msg_value IS NULL AND msg_key <> '')
    ON name = msg_key AND arrived_at <= logged_at
"""


def run_chained_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run events through the intake, staff and review flows, each reading the previous flow's output files."""
    events = load_table(spark, data_dir, "person_events").select(
        "event_id", *person.FIELDS
    )
    outcomes = run_chain(
        spark,
        REVIEW_CHAIN_METADATA,
        Endpoints.scratch(spark),
        inputs={"events": events},
    )
    return outcomes.select(
        "flow", F.col("sink").alias("branch"), *events.columns, ERRORS_COLUMN
    )


CHAIN_OUTCOMES_SQL = f"""
SELECT flow, if(len(found) = 0, 'ok', 'ko') AS branch, event_id, name, age, office, nullif(found, []) AS {ERRORS_COLUMN}
FROM (SELECT *, CASE WHEN name IS NULL THEN 'intake' WHEN {sql.IS_VALID} THEN 'staff' ELSE 'review' END AS flow,
             CASE flow WHEN 'intake' THEN {sql.error_array(sql.null_error("name"))} WHEN 'staff' THEN []
                       ELSE {sql.error_array(sql.empty("name"), sql.empty("office"), sql.null_error("office"))} END AS found
      FROM person_events)
"""


def route_events_in_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both branches as two partitions of one table, using a single scan and a single commit."""
    events = load_table(spark, data_dir, "person_events")
    stored_events = event_tables.route_in_one_pass(
        events, new_scratch_path(spark, "routed-events")
    )
    return stored_events.select("sink", "event_id", *person.FIELDS, ERRORS_COLUMN)


ROUTED_EVENTS_SQL = f"""
SELECT {_SINK_EXPR} AS sink, event_id, name, age, office, if({sql.IS_VALID}, NULL, {sql.PERSON_ERRORS}) AS {ERRORS_COLUMN}
FROM person_events
"""


def write_discards_to_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the same discards to the discard folder and an audit folder."""
    sink = FileSink(
        person.KO_SINK,
        "validation_ko",
        [person.DISCARD_PATH, "/data/audit/discards/person/"],
    )
    discards = _write_to_sinks(
        load_table(spark, data_dir, "person_events"), sink
    ).stored(sink.name, label="location")
    return discards.select("location", "event_id", *person.FIELDS, ERRORS_COLUMN)


DISCARDS_BY_LOCATION_SQL = f"""
SELECT unnest(['/data/output/discards/person/raw-ko', '/data/audit/discards/person/raw-ko']) AS location, *
FROM ({_DISCARDS_SQL})
"""


def write_discards_in_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the discards in each built-in file format. All formats round-trip to the same rows."""
    events = load_table(spark, data_dir, "person_events").select(
        "event_id", *person.FIELDS
    )
    formats = ("JSON", "PARQUET", "ORC", "CSV")
    run = _write_to_sinks(
        events,
        *(
            FileSink(fmt, "validation_ko", [person.DISCARD_PATH], fmt)
            for fmt in formats
        ),
    )
    return union_with_label({fmt: run.stored(fmt) for fmt in formats}, "file_format")


DISCARDS_BY_FORMAT_SQL = f"SELECT unnest(['JSON', 'PARQUET', 'ORC', 'CSV']) AS file_format, * FROM ({_DISCARDS_SQL})"


def write_discards_save_modes(
    spark: SparkSession, data_dir: str, new_from: date = date(2025, 3, 15)
) -> DataFrame:
    """Write a second batch of discards to an existing path in each save mode and return the stored rows."""
    is_new = F.col("arrived_at") >= start_of_day(new_from)

    def write_batches(mode: str) -> DataFrame:
        files = json_files(new_scratch_path(spark, "discards"))
        write_rejected = False
        files.write(discards.filter(~is_new))
        try:
            files.write(discards.filter(is_new), mode)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            write_rejected = True
        return files.read(spark, discards.schema).select(
            F.lit(write_rejected).alias("refused"), "event_id", "arrived_at"
        )

    modes = ["OVERWRITE", "APPEND", "IGNORE", "ERRORIFEXISTS"]
    with cache_if_small(
        person.split_by_validity(load_table(spark, data_dir, "person_events")).invalid
    ) as discards:
        return union_with_label(
            dict(zip(modes, run_concurrently(spark, write_batches, modes))), "save_mode"
        )


DISCARDS_BY_SAVE_MODE_SQL = f"""
SELECT save_mode, save_mode = 'ERRORIFEXISTS' AS refused, event_id, arrived_at
FROM (SELECT event_id, arrived_at,
             unnest(if(arrived_at < '2025-03-15', ['APPEND', 'IGNORE', 'ERRORIFEXISTS'], ['APPEND', 'OVERWRITE']))
                 AS save_mode
      FROM person_events WHERE NOT {sql.IS_VALID})
"""


def upsert_valid_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each person's latest valid event into a stored copy of the registry and return the result."""
    registry = Registry(spark, Endpoints.scratch(spark))
    registry.load(load_table(spark, data_dir, "person_registry"))
    registry.merge(load_table(spark, data_dir, "person_events"))
    return registry.outcomes()


MERGED_REGISTRY_SQL = f"""
WITH winners AS (
    SELECT person_id, name, age, office, coalesce(event_time, arrived_at) AS updated_at
    FROM person_events WHERE {sql.IS_VALID} AND person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, event_id DESC) = 1),
changed AS (
    SELECT w.*, if(r.person_id IS NULL, 'inserted', 'updated') AS outcome
    FROM winners w LEFT JOIN person_registry r ON r.person_id = w.person_id
    WHERE r.updated_at IS NULL OR r.updated_at < w.updated_at)
SELECT * FROM changed
UNION ALL
SELECT person_id, name, age, office, updated_at, 'kept' FROM person_registry ANTI JOIN changed USING (person_id)
"""


def replay_fixed_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the discards, replay them with the corrections in `person_fixes`, and report which are now valid."""
    events = load_table(spark, data_dir, "person_events")
    endpoints = Endpoints.scratch(spark)
    person.get_discard_files(endpoints).write(person.split_by_validity(events).invalid)
    replayed = replay_discards(
        load_table(spark, data_dir, "person_fixes"), endpoints, events.schema
    )
    return replayed.select(
        "event_id", *person.FIELDS, "fixed_fields", ERRORS_COLUMN, "released"
    )


REPLAYED_DISCARDS_SQL = f"""
WITH fixes AS (
    SELECT * FROM person_fixes
    QUALIFY row_number() OVER (PARTITION BY event_id, field ORDER BY fixed_at DESC, fix_id DESC) = 1),
corrected AS (
    SELECT e.event_id, if(n.fix_id IS NULL, e.name, n.new_value) AS name,
           if(a.fix_id IS NULL, e.age, {sql.try_cast_bigint("a.new_value")}) AS age,
           if(o.fix_id IS NULL, e.office, o.new_value) AS office,
           list_count([n.fix_id, a.fix_id, o.fix_id])::INT AS fixed_fields
    FROM (SELECT * FROM {sql.DISTINCT_EVENTS} WHERE NOT {sql.IS_VALID}) e
    LEFT JOIN fixes n ON n.event_id = e.event_id AND n.field = 'name'
    LEFT JOIN fixes a ON a.event_id = e.event_id AND a.field = 'age'
    LEFT JOIN fixes o ON o.event_id = e.event_id AND o.field = 'office')
SELECT *, {sql.PERSON_ERRORS} AS {ERRORS_COLUMN}, {sql.IS_VALID} AS released FROM corrected
"""

STRICTER_VALIDATIONS = (
    Validation("office", ["notEmpty", "notNull"]),
    Validation("age", ["notNull"]),
    Validation("name", ["notEmpty", "notNull"]),
)


def backfill_discard_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 16),
) -> DataFrame:
    """Backfill a date range using stricter validation rules and return the full discard table."""
    events = load_table(spark, data_dir, "person_events")
    table_path = new_scratch_path(spark, "discard-table")
    event_tables.overwrite_discards(events, table_path, person.VALIDATIONS, "old")
    event_tables.backfill_discards(
        events, table_path, STRICTER_VALIDATIONS, "new", first_day, last_day
    )
    schema = f"arrival_day date, event_id bigint, rule_version string, {ERRORS_COLUMN} array<{ERROR_TYPE}>"
    return event_tables.get_day_partitioned_table(table_path).read(spark, schema)


_STRICTER_ERRORS = sql.error_array(
    sql.empty("office"),
    sql.null_error("office"),
    sql.null_error("age"),
    sql.empty("name"),
    sql.null_error("name"),
)
BACKFILLED_DISCARDS_SQL = f"""
SELECT arrived_at::DATE AS arrival_day, event_id,
       if(arrival_day BETWEEN '2025-03-10' AND '2025-03-16', 'new', 'old') AS rule_version,
       if(rule_version = 'new', {_STRICTER_ERRORS}, {sql.PERSON_ERRORS}) AS {ERRORS_COLUMN}
FROM person_events WHERE len({ERRORS_COLUMN}) > 0
"""
