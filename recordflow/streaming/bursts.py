"""Sessionize each sender's discards into bursts, so that one incident raises one alert.

A watermark would silently drop older records when a backlog spans several micro-batches. Instead, all discard sessions
are persisted in a state table, and each batch is merged into the sessions it affects, regardless of their age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.frames import temporary_table
from recordflow.functions.times import to_instant, to_utc_time
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.files import FileSet
from recordflow.sinks.tables import UpsertTable
from recordflow.streaming.micro_batches import for_each_batch

ALERTS_PATH = "/data/output/alerts/discard-bursts"
RUNS_PATH = "/data/output/tables/discard-runs"

MAX_GAP = "10 minutes"
MIN_DISCARDS = 3

_COUNT_COLUMNS = ("discards", "empty_office", "null_age")
_BURST_DDL = f"sender string, first_at timestamp_ntz, last_at timestamp_ntz, {' bigint, '.join(_COUNT_COLUMNS)} bigint"
_STATE_COLUMNS = ("piece_at", "alerted")


def alert_on_bursts(
    events_df: DataFrame, endpoints: Endpoints, trigger_interval: str | None = None
) -> StreamingQuery:
    """Emit one alert per closed burst. A burst closes once any record arrives more than `MAX_GAP` after its end.

    Events may be out of order. Late records for an alerted burst count in `all_bursts` but don't raise another alert.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table = _get_sessions_table(batch_df.sparkSession, endpoints)
        arrival_us = F.unix_micros(to_instant(F.col("arrived_at")))
        metadata, (earliest_us, latest_us) = (
            table.facts(),
            batch_df.agg(F.min(arrival_us), F.max(arrival_us)).first(),
        )
        if metadata.get("batch_id") == batch_id or latest_us is None:
            return
        prev_max_arrival_us = metadata.get("clock", earliest_us)
        max_arrival_us = max(prev_max_arrival_us, latest_us)

        candidates_df = _deduplicate_sessions(
            table.read_where(
                F.col("last_at")
                >= _session_cutoff(min(prev_max_arrival_us, earliest_us))
            )
        )
        is_closed_burst = (F.col("discards") >= MIN_DISCARDS) & (
            F.col("last_at") < _session_cutoff(max_arrival_us)
        )
        with temporary_table(
            _merge_sessions(
                candidates_df.unionByName(_preaggregate_discards(batch_df))
            ),
            "discard-runs",
        ) as sessions_df:
            alerts_df = (
                _deduplicate_sessions(sessions_df)
                .filter(is_closed_burst & ~F.col("alerted"))
                .drop(*_STATE_COLUMNS)
            )
            if not alerts_df.isEmpty():
                FileSet(endpoints.location(ALERTS_PATH)).append_once(
                    alerts_df, batch_id
                )
            table.upsert(
                sessions_df.withColumn("alerted", F.col("alerted") | is_closed_burst),
                batch_id=batch_id,
                clock=max_arrival_us,
            )

    arrivals_df = events_df.select("sender", "arrived_at", *person.FIELDS)
    return for_each_batch(
        arrivals_df,
        endpoints.progress("discard-bursts"),
        process_batch,
        trigger_interval,
    )


def read_burst_alerts(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Read the alerts emitted so far."""
    return FileSet(endpoints.location(ALERTS_PATH)).read(spark, _BURST_DDL)


def all_bursts(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Return all bursts detected so far, both open and closed."""
    return (
        _deduplicate_sessions(_get_sessions_table(spark, endpoints).read())
        .filter(F.col("discards") >= MIN_DISCARDS)
        .drop(*_STATE_COLUMNS)
    )


def _get_sessions_table(spark: SparkSession, endpoints: Endpoints) -> UpsertTable:
    """Return the state table, which maps each partial session's sender and start time to its merged session.

    Sessions only grow, so the version with the most discards is the latest.
    """
    schema = f"{_BURST_DDL}, piece_at timestamp_ntz, alerted boolean"
    return UpsertTable(
        spark,
        endpoints.location(RUNS_PATH),
        schema,
        ["sender", "piece_at"],
        ["discards", "alerted"],
    )


def _deduplicate_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return one row per session."""
    return sessions_df.filter(F.col("piece_at") == F.col("first_at"))


def _session_cutoff(timestamp_us: int) -> Column:
    return to_utc_time(F.timestamp_micros(F.lit(timestamp_us))) - F.expr(
        f"INTERVAL {MAX_GAP}"
    )


def _preaggregate_discards(batch_df: DataFrame) -> DataFrame:
    """Aggregate discards into partial sessions before the shuffle.

    A sender's discards within one `MAX_GAP` window always belong to the same session.
    """
    grouped = batch_df.filter(~person.is_valid()).groupBy(
        "sender", F.window("arrived_at", MAX_GAP)
    )
    time_bounds = F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias(
        "last_at"
    )
    partial_sessions_df = grouped.agg(
        *time_bounds, F.count("*").alias("discards"), *person.error_count_aggs()
    ).drop("window")
    return partial_sessions_df.withColumns(
        {"piece_at": F.col("first_at"), "alerted": F.lit(False)}
    )


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Update each partial session with the time bounds, counts and alert flag of its merged session.

    Skew is limited because even a high-volume sender has only about two partial sessions per `MAX_GAP`.
    """
    sender_window = Window.partitionBy("sender").orderBy("first_at", "last_at")
    session_expiry = F.max("last_at").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.expr(f"INTERVAL {MAX_GAP}")
    flagged_df = partial_sessions_df.withColumn(
        "starts", F.col("first_at") > session_expiry
    )
    sessionized_df = flagged_df.withColumn(
        "run", F.count_if("starts").over(sender_window)
    )
    aggs = {"first_at": F.min, "last_at": F.max, "alerted": F.max} | dict.fromkeys(
        _COUNT_COLUMNS, F.sum
    )
    session_window = Window.partitionBy("sender", "run")
    return sessionized_df.withColumns(
        {name: agg(name).over(session_window) for name, agg in aggs.items()}
    ).drop("starts", "run")
