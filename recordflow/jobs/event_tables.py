"""Write typed person events to tables partitioned by arrival day, and backfill past days with different rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recordflow.functions.times import day_of, start_of_day
from recordflow.operators.add_fields import NewField, add_fields
from recordflow.operators.validate import (
    ERRORS_COLUMN,
    Validation,
    error_list,
    validate,
)
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.plans.runner import RunResult
from recordflow.plans.spec import FileSink
from recordflow.sinks.files import OVERWRITE, FileSet
from recordflow.storage import join_path

TABLES_PATH = "/data/output/tables/person/"
DAY_COLUMN = "arrival_day"


def with_arrival_day(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn(DAY_COLUMN, day_of("arrived_at"))


def route_to_tables(
    events_df: DataFrame, endpoints: Endpoints, rows_per_file: int = 2_000_000
) -> RunResult:
    """Overwrite the valid event and discard tables.

    Both are rebalanced by day, which also splits skewed days. Otherwise every task would write a file to every partition.
    """
    flow = person.flow()
    options = {"maxRecordsPerFile": str(rows_per_file)}
    sinks = [
        FileSink(
            sink.name,
            sink.input,
            [TABLES_PATH],
            "PARQUET",
            OVERWRITE,
            [DAY_COLUMN],
            rebalance=True,
            options=options,
        )
        for sink in flow.sinks
    ]
    return person.route_records(
        with_arrival_day(events_df), endpoints, replace(flow, sinks=sinks)
    )


def route_in_one_pass(records_df: DataFrame, location: str) -> DataFrame:
    """Write valid and invalid records in a single scan, to the `sink=raw-ok` and `sink=raw-ko` partitions of one table.

    Nothing is cached or read twice, and one commit covers both partitions. The trade-off is a shared schema:
    `dt` is null for discards and the error list is null for valid records. Returns the written table.
    """
    is_valid = person.is_valid()
    routed_df = add_fields(
        records_df, [NewField("dt", "current_timestamp")]
    ).withColumns(
        {
            "dt": F.when(is_valid, F.col("dt")),
            ERRORS_COLUMN: F.when(~is_valid, error_list(person.checks())),
            "sink": F.when(is_valid, person.OK_SINK).otherwise(person.KO_SINK),
        }
    )
    table = FileSet(location, partition_by=["sink"])
    table.write(routed_df, OVERWRITE)
    return table.read(records_df.sparkSession, routed_df.schema)


def build_versioned_discards(
    events_df: DataFrame, validations: Sequence[Validation], rule_version: str
) -> DataFrame:
    """Return the events that fail `validations`, with their arrival day and rule version."""
    return validate(
        with_arrival_day(events_df).withColumn("rule_version", F.lit(rule_version)),
        validations,
    ).invalid


def get_day_partitioned_table(location: str) -> FileSet:
    return FileSet(location, partition_by=[DAY_COLUMN])


def get_event_table(endpoints: Endpoints, sink: str) -> FileSet:
    """Return the table that `route_to_tables` writes for `sink`."""
    return get_day_partitioned_table(endpoints.location(TABLES_PATH + sink))


def overwrite_discards(
    events_df: DataFrame,
    location: str,
    validations: Sequence[Validation],
    rule_version: str,
) -> None:
    """Overwrite the entire discard table."""
    discards_df = build_versioned_discards(events_df, validations, rule_version)
    get_day_partitioned_table(location).write(
        discards_df.hint("rebalance", DAY_COLUMN), OVERWRITE
    )


def backfill_discards(
    events_df: DataFrame,
    location: str,
    validations: Sequence[Validation],
    rule_version: str,
    first_day: date,
    last_day: date,
) -> int:
    """Revalidate events in an inclusive date range, overwrite only those partitions, and return the discard count."""
    arrived_at = F.col("arrived_at")
    in_range_df = events_df.filter(
        (arrived_at >= start_of_day(first_day))
        & (arrived_at < start_of_day(last_day + timedelta(1)))
    )
    days = (
        str(first_day + timedelta(offset))
        for offset in range((last_day - first_day).days + 1)
    )
    discards_df = build_versioned_discards(in_range_df, validations, rule_version)
    return replace_days(
        get_day_partitioned_table(location),
        discards_df.hint("rebalance", DAY_COLUMN),
        days,
    )


def replace_days(table: FileSet, df: DataFrame, days: Iterable[str]) -> int:
    """Overwrite the partitions for `days` with `df` and return the row count. Other partitions are left untouched."""
    observation = Observation()
    dynamic_overwrite_table = replace(
        table, format=table.format.with_options({"partitionOverwriteMode": "dynamic"})
    )
    observed_df = df.observe(
        observation, F.collect_set(F.col(DAY_COLUMN).cast("string")).alias("days")
    )
    written_count = dynamic_overwrite_table.write(observed_df, OVERWRITE)

    # Dynamic overwrite skips partitions with no new rows, so clear their stale rows explicitly.
    for day in sorted(set(days).difference(observation.get["days"])):
        FileSet(join_path(table.location, f"{DAY_COLUMN}={day}")).write(
            df.drop(DAY_COLUMN).limit(0), OVERWRITE
        )
    return written_count
