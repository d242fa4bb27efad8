"""Streaming record and error counts per sender and event hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.tables import TotalsTable
from recordflow.streaming.micro_batches import for_each_batch, start

COUNTS_PATH = "/data/output/tables/hourly-error-counts"
QUARANTINE_PATH = "/data/output/set-aside/person"

MAX_LATENESS = timedelta(hours=24)
MAX_CLOCK_SKEW = timedelta(minutes=5)


def is_within_time_tolerance() -> Column:
    """Check whether `event_time` is within the allowed lateness and clock skew of `arrived_at`. Never null."""
    arrived_at = F.col("arrived_at")
    earliest = arrived_at - _interval(MAX_LATENESS)
    latest = arrived_at + _interval(MAX_CLOCK_SKEW)
    return F.coalesce(F.col("event_time").between(earliest, latest), F.lit(False))


def count_errors_by_hour(
    events_df: DataFrame, endpoints: Endpoints, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Update the hourly counts incrementally and quarantine records whose event time is out of tolerance.

    Lateness is measured against each record's arrival time, and every batch adds its counts to a persisted table.
    No watermark is used, so the results don't depend on event order or batch boundaries.
    """

    def update_counts(batch_df: DataFrame, batch_id: str) -> None:
        hourly_df = batch_df.groupBy("sender", F.window("event_time", "1 hour")).agg(
            *person.reject_count_aggs()
        )
        counts_df = hourly_df.withColumn("hour_start", F.col("window.start")).drop(
            "window"
        )
        _get_counts_table(batch_df.sparkSession, endpoints).add(counts_df, batch_id)

    on_time_df = events_df.filter(is_within_time_tolerance()).select(
        "sender", "event_time", *person.FIELDS
    )
    counts_query = for_each_batch(
        on_time_df,
        endpoints.progress("error-counts", "counts"),
        update_counts,
        trigger_interval,
    )
    writer = events_df.filter(~is_within_time_tolerance()).writeStream
    quarantine_writer = writer.format("parquet").option(
        "path", endpoints.location(QUARANTINE_PATH)
    )
    return [
        counts_query,
        start(
            quarantine_writer,
            endpoints.progress("error-counts", "set-aside"),
            trigger_interval,
        ),
    ]


def hourly_error_counts(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Return the current counts, including hours that may still receive records."""
    return _get_counts_table(spark, endpoints).read()


def _get_counts_table(spark: SparkSession, endpoints: Endpoints) -> TotalsTable:
    counts_ddl = "records bigint, discards bigint, empty_office bigint, null_age bigint"
    schema = f"sender string, hour_start timestamp_ntz, {counts_ddl}"
    return TotalsTable(
        spark, endpoints.location(COUNTS_PATH), schema, ["sender", "hour_start"]
    )


def _interval(duration: timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(int(duration.total_seconds())))
