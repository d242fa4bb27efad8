"""Queries that encode, publish and audit valid `person_events` as broker messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.publishing import publish_and_reconcile, publish_changes
from recordflow.operators.messages import header, to_messages
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.queries import sql_parts as sql
from recordflow.reports.partitions import compute_partition_health
from recordflow.reports.reconcile import reconcile
from recordflow.sinks.topics import KafkaBroker
from recordflow.sources.tables import load_table

BROKER_CONF = "spark.recordflow.broker"


def _load_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return person.split_by_validity(load_table(spark, data_dir, "person_events")).valid


def encode_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid events as messages keyed by the person's name."""
    return to_messages(
        _load_valid_events(spark, data_dir), person.FIELDS, key="name"
    ).drop("headers")


KEYED_MESSAGES_SQL = f"SELECT name AS key, {sql.PERSON_MESSAGE} AS value FROM person_events WHERE {sql.IS_VALID}"


def encode_whole_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid events as messages keyed by `person_id`, including event time, contact details and assignments."""
    payload_columns = [
        "event_id",
        "event_time",
        *person.FIELDS,
        "contact",
        "assignments",
    ]
    return to_messages(
        _load_valid_events(spark, data_dir), payload_columns, key="person_id"
    ).drop("headers")


_EVENT_JSON = sql.json_object(
    event_id="event_id",
    event_time="to_json(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%g'))",
    name="to_json(name)",
    age="age",
    office="to_json(office)",
    contact="if(contact IS NULL, NULL, json_merge_patch('{}', to_json(contact)))",
    assignments="to_json([if(one IS NULL, NULL, json_merge_patch('{}', to_json(one))) FOR one IN assignments])",
)
WHOLE_RECORD_MESSAGES_SQL = f"""
SELECT person_id::VARCHAR AS key, {_EVENT_JSON} AS value FROM person_events WHERE {sql.IS_VALID}
"""


def publish_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid events to three topics and read the messages back."""
    flow = person.flow()
    fan_out_sink = replace(
        flow.sink(person.OK_SINK), topics=["person", "person-audit", "person-search"]
    )
    events = load_table(spark, data_dir, "person_events")
    run = person.route_records(
        events, Endpoints.scratch(spark), replace(flow, sinks=[fan_out_sink])
    )
    return run.stored(person.OK_SINK, label="topic").select("topic", "value")


TOPIC_MESSAGES_SQL = f"""
SELECT unnest(['person', 'person-audit', 'person-search']) AS topic, {sql.PERSON_MESSAGE} AS value
FROM person_events WHERE {sql.IS_VALID}
"""


def publish_to_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid events to the broker set in `spark.recordflow.broker` and confirm delivery per sender.

    If no broker is configured, messages are written to a fallback folder. This cannot verify delivery, so `confirmed`
    is null. The `transport` column records which destination was used.
    """
    bootstrap_servers = spark.conf.get(BROKER_CONF, None)
    endpoints = Endpoints.scratch(
        spark, KafkaBroker(bootstrap_servers) if bootstrap_servers else None
    )
    delivery_report = publish_and_reconcile(
        load_table(spark, data_dir, "person_events"), endpoints
    )
    confirmed = F.col("confirmed") if bootstrap_servers else F.lit(None).cast("boolean")
    return delivery_report.withColumns(
        {
            "confirmed": confirmed,
            "transport": F.lit("kafka" if bootstrap_servers else "stand-in folder"),
        }
    )


def publish_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the valid events that change a person's record and return the published messages."""
    endpoints = Endpoints.scratch(spark)
    publish_changes(load_table(spark, data_dir, "person_events"), endpoints)
    person_id = F.col("key").cast("bigint").alias("person_id")
    return person.read_published_messages(spark, endpoints).select(
        header("event_id", "bigint"), person_id, "value"
    )


CHANGE_MESSAGES_SQL = f"""
SELECT event_id, person_id, {sql.PERSON_MESSAGE} AS value
FROM {sql.DISTINCT_EVENTS} WHERE {sql.IS_VALID}
QUALIFY person_id IS NULL
     OR value IS DISTINCT FROM lag(value) OVER (PARTITION BY person_id ORDER BY arrived_at, event_id)
"""


def reconcile_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic against valid events, flagging missing, surplus and unmatched person records."""
    return reconcile(
        load_table(spark, data_dir, "person_events"),
        load_table(spark, data_dir, "topic_log"),
    )


TOPIC_RECONCILIATION_SQL = f"""
SELECT name, age, office, count(*) FILTER (is_event) AS valid_events, count(*) FILTER (NOT is_event) AS messages,
       CASE WHEN messages = valid_events THEN 'matched' WHEN messages < valid_events THEN 'missing'
            WHEN valid_events = 0 THEN 'foreign' ELSE 'surplus' END AS status
FROM (SELECT name, age, office, true AS is_event FROM {sql.DISTINCT_EVENTS} WHERE {sql.IS_VALID}
      UNION ALL
      SELECT name, age, office, false FROM {sql.LOGGED_MESSAGES} WHERE topic = 'person' AND doc IS NOT NULL)
GROUP BY name, age, office
"""


def audit_topic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, producer retries and maximum out-of-order lag for each partition."""
    return compute_partition_health(load_table(spark, data_dir, "topic_log"))


PARTITION_HEALTH_SQL = """
SELECT topic, log_partition, count(*) AS messages, max(log_offset) - min(log_offset) + 1 - messages AS missing_offsets,
       messages - count(DISTINCT (msg_key, msg_value, logged_at)) AS retries,
       (max(epoch_us(latest) - epoch_us(logged_at)) + 999999) // 1000000 AS max_lag_seconds
FROM (SELECT *, max(logged_at) OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS latest FROM topic_log)
GROUP BY topic, log_partition
"""
