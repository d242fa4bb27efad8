"""Reports on the invalid records in `person_events`, and on ways to repair them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.times import start_of_day
from recordflow.models.office import OfficeModel
from recordflow.operators.skew import lookup
from recordflow.queries import sql_parts as sql
from recordflow.reports import estimates, fixes, follow_up, rejects, volumes
from recordflow.session import new_scratch_path
from recordflow.sources.tables import load_table


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "person_events")


def summarize_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, discards and discard reasons by sender and day, with subtotals and a grand total."""
    return rejects.compute_reject_summary(_load_events(spark, data_dir))


REJECT_SUMMARY_SQL = f"""
SELECT ['sender_day', 'sender', 'day', 'all'][grouping(sender, arrival_day) + 1] AS grain, sender, arrival_day,
       count(*) AS records, count(*) FILTER (NOT {sql.IS_VALID}) AS discards,
       count(*) FILTER (office = '') AS empty_office, count(*) FILTER (age IS NULL) AS null_age,
       discards / records AS reject_rate
FROM (SELECT *, arrived_at::DATE AS arrival_day FROM person_events)
GROUP BY CUBE (sender, arrival_day) HAVING records > 0
"""


def flag_reject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a sender's reject rate spikes above its trailing 7-day baseline."""
    return rejects.detect_reject_spikes(_load_events(spark, data_dir))


REJECT_SPIKES_SQL = f"""
WITH days AS (
    SELECT sender, arrived_at::DATE AS arrival_day, count(*) AS records, count(*) FILTER (NOT {sql.IS_VALID}) AS discards
    FROM person_events GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(sum(b.records), 0)::BIGINT AS base_records,
           coalesce(sum(b.discards), 0)::BIGINT AS base_discards
    FROM days d LEFT JOIN days b ON b.sender = d.sender AND d.arrival_day - b.arrival_day BETWEEN 1 AND 7
    GROUP BY ALL)
SELECT *, records >= 5 AND base_records >= 5
          AND 4 * (discards * base_records - base_discards * records) > records * base_records AS spike
FROM compared
"""


def flag_missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volumes and delivery gaps per sender, flagging those far below its usual share of records."""
    return volumes.compute_delivery_volumes(_load_events(spark, data_dir))


DELIVERY_VOLUMES_SQL = """
WITH days AS (SELECT sender, arrived_at::DATE AS arrival_day, count(*) AS delivered FROM person_events GROUP BY ALL),
calendar AS (
    SELECT sender, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS arrival_day
    FROM (SELECT sender, min(arrival_day) AS first_day, max(max(arrival_day)) OVER () AS last_day
          FROM days GROUP BY sender)),
shares AS (
    SELECT sender, arrival_day, coalesce(delivered, 0) AS sent, coalesce(total, 0) AS everyone,
           sum(sent) OVER base / nullif(sum(total) OVER base, 0) AS share,
           count(delivered) OVER (PARTITION BY sender ORDER BY arrival_day) AS deliveries
    FROM calendar LEFT JOIN days USING (sender, arrival_day)
    LEFT JOIN (SELECT arrival_day, sum(delivered) AS total FROM days GROUP BY 1) USING (arrival_day)
    WINDOW base AS (PARTITION BY sender ORDER BY arrival_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT sender, min(arrival_day) AS first_day, max(arrival_day) AS last_day, sent AS records,
       sum(everyone) * first(share ORDER BY arrival_day) AS expected,
       CASE WHEN records < expected / 2 AND expected - records > 3 * sqrt(expected)
            THEN if(records = 0, 'silent', 'low') ELSE 'normal' END AS status
FROM shares GROUP BY sender, deliveries, sent
"""


def latest_discard_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest discards per sender and error, as examples for a defect report."""
    return rejects.get_latest_error_examples(_load_events(spark, data_dir))


LATEST_DISCARDS_SQL = f"""
SELECT sender, field, error,
       (row_number() OVER (PARTITION BY sender, field ORDER BY arrived_at DESC, event_id DESC))::INT AS example_no,
       event_id, name, age, office, count(*) OVER (PARTITION BY sender, field) AS failed_events
FROM (SELECT *, unnest({sql.PERSON_ERRORS}, recursive := true) FROM {sql.DISTINCT_EVENTS})
QUALIFY example_no <= 3
"""


def track_open_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each discard to the same person's next valid event, if any, and report the elapsed time."""
    return follow_up.match_discards_to_next_valid(_load_events(spark, data_dir))


_ORDERED_EVENTS_CTE = f"""
events AS (
    SELECT *, {sql.IS_VALID} AS is_valid, row_number() OVER (ORDER BY arrived_at, event_id) AS place
    FROM {sql.DISTINCT_EVENTS})"""

OPEN_DISCARDS_SQL = f"""
WITH {_ORDERED_EVENTS_CTE}
SELECT d.event_id, d.person_id, v.event_id AS closed_by,
       (epoch_us(v.arrived_at) - epoch_us(d.arrived_at)) // 1000000 AS wait_seconds
FROM (SELECT * FROM events WHERE NOT is_valid) d
ASOF LEFT JOIN (SELECT * FROM events WHERE is_valid) v ON v.person_id = d.person_id AND d.place < v.place
"""


def repair_from_last_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each discard's null age or empty office from the person's last valid event."""
    return follow_up.fill_discards_from_history(_load_events(spark, data_dir))


REPAIRED_DISCARDS_SQL = f"""
WITH {_ORDERED_EVENTS_CTE}
SELECT d.event_id, d.person_id, v.event_id AS donor_id, coalesce(d.age, v.age) AS age,
       if(d.office = '' AND v.event_id IS NOT NULL, v.office, d.office) AS office
FROM (SELECT * FROM events WHERE NOT is_valid) d
ASOF LEFT JOIN (SELECT * FROM events WHERE is_valid AND office IS NOT NULL) v
    ON v.person_id = d.person_id AND d.place > v.place
"""


def audit_staff_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a replay would apply each correction in `person_fixes`, and the reason if not."""
    return fixes.compute_fix_outcomes(
        load_table(spark, data_dir, "person_fixes"), _load_events(spark, data_dir)
    )


FIX_OUTCOMES_SQL = f"""
SELECT fix_id, event_id, field,
       CASE WHEN field IS NULL OR field NOT IN ('name', 'age', 'office') THEN 'unknown field'
            WHEN is_valid IS NULL THEN 'unknown event' WHEN is_valid THEN 'not discarded'
            WHEN winner <> fix_id THEN 'superseded'
            WHEN field = 'office' AND new_value = '' OR field = 'age' AND {sql.try_cast_bigint("new_value")} IS NULL
                THEN 'still invalid'
            ELSE 'applied' END AS outcome,
       if(outcome = 'superseded', winner, NULL) AS superseded_by
FROM (SELECT *, first(fix_id) OVER (PARTITION BY event_id, field ORDER BY fixed_at DESC, fix_id DESC) AS winner
      FROM person_fixes)
LEFT JOIN (SELECT DISTINCT event_id, {sql.IS_VALID} AS is_valid FROM person_events) USING (event_id)
"""


def trace_resend_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's original submission, its depth in the resend chain, and whether the last attempt is valid."""
    return follow_up.resolve_resend_chains(_load_events(spark, data_dir))


RESEND_CHAINS_SQL = f"""
WITH RECURSIVE events AS (
    SELECT DISTINCT event_id, {sql.IS_VALID} AS is_valid,
           if(replaces_id < event_id AND replaces_id IN (SELECT event_id FROM person_events), replaces_id, NULL)
               AS parent
    FROM person_events),
placed AS (
    SELECT event_id, event_id AS root_id, 0 AS depth, is_valid FROM events WHERE parent IS NULL
    UNION ALL
    SELECT e.event_id, p.root_id, p.depth + 1, e.is_valid FROM events e JOIN placed p ON p.event_id = e.parent)
SELECT event_id, root_id, depth, count(*) OVER chain AS chain_events, arg_max(is_valid, event_id) OVER chain AS settled
FROM placed WINDOW chain AS (PARTITION BY root_id)
"""


def approx_rejected_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct persons, and of those with discards, per day and overall."""
    return estimates.rejected_persons(_load_events(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delays per sender, for tuning schedules and late-data thresholds."""
    return estimates.estimate_arrival_delays(_load_events(spark, data_dir))


def predict_missing_office(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2025, 3, 22),
    model_location: str | None = None,
) -> DataFrame:
    """Train a model on events before `test_from` that have a listed office, save it, and predict offices.

    `kind` is `repair` for events with an empty office, and `test` for later events with a known office,
    which serve as a holdout set for evaluating the predictions.
    """
    offices_df = load_table(spark, data_dir, "offices").select(
        "office", F.lit(True).alias("is_listed")
    )
    events_df = lookup(_load_events(spark, data_dir), offices_df, ["office"])
    is_listed = F.col("is_listed").isNotNull()
    in_test_period = F.col("arrived_at") >= start_of_day(test_from)

    model = OfficeModel(
        spark, model_location or new_scratch_path(spark, "office-model")
    )
    model.train(events_df.filter(is_listed & ~in_test_period))

    kind = F.when(is_listed & in_test_period, "test").when(
        ~is_listed & (F.col("office") == ""), "repair"
    )
    return model.predict(
        events_df.withColumn("kind", kind).filter(kind.isNotNull()).drop("office"),
        keep=("kind",),
    )
