"""Streaming queries over unvalidated person messages from external producers.

A message log has the schema `LOG_DDL`. A null value is a tombstone that deletes its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.frames import cache_or_materialize, union_with_label
from recordflow.functions.times import to_utc_time
from recordflow.operators.messages import header, header_map
from recordflow.operators.validate import ERROR_TYPE, ERRORS_COLUMN, error_list
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.files import json_files
from recordflow.sinks.tables import UpsertTable
from recordflow.sinks.topics import KafkaBroker
from recordflow.sources.json_lines import with_parsed_record
from recordflow.streaming.micro_batches import for_each_batch

CHECKED_TOPIC = "person-checked"
DISCARD_PATH = "/data/output/discards/person-messages"
DEAD_LETTER_PATH = "/data/output/dead-letters/person"
LATEST_PATH = "/data/output/tables/latest-person-messages"

_POSITION_COLUMN_TYPES = {
    "topic": "string",
    "log_partition": "int",
    "log_offset": "bigint",
}
_MESSAGE_DDL = "topic string, log_partition int, log_offset bigint, msg_key string"

LOG_DDL = f"{_MESSAGE_DDL}, msg_value string, logged_at timestamp_ntz"


def consume(
    spark: SparkSession,
    broker: KafkaBroker,
    topics: Sequence[str],
    messages_per_batch: int = 50_000_000,
) -> DataFrame:
    """Stream Kafka topics as a message log. A batch size in the broker's options overrides `messages_per_batch`."""
    reader = spark.readStream.format("kafka").option(
        "maxOffsetsPerTrigger", messages_per_batch
    )
    return as_message_log(reader.options(**broker.consumer_options(topics)).load())


def as_message_log(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        to_utc_time(F.col("timestamp")).alias("logged_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def classify_messages(log_df: DataFrame) -> DataFrame:
    """Add each message's parsed person fields and its `route`: delete, dead_letter, discard or forward."""
    route = (
        F.when(F.col("msg_value").isNull(), "delete")
        .when(~F.col("is_object"), "dead_letter")
        .when(person.is_valid(), "forward")
        .otherwise("discard")
    )
    return (
        with_parsed_record(log_df, "msg_value", person.SCHEMA)
        .withColumn("route", route)
        .drop("is_object", "mistyped")
    )


def validate_messages(
    log_df: DataFrame, endpoints: Endpoints, every: str | None = None
) -> StreamingQuery:
    """Forward valid messages and tombstones with their keys; store validation failures and dead letters separately."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        route = F.col("route")
        metadata_columns = (*_POSITION_COLUMN_TYPES, "msg_key")
        with cache_or_materialize(
            classify_messages(batch_df), "parsed-messages"
        ) as messages_df:
            errors = error_list(person.checks()).alias(ERRORS_COLUMN)
            discards_df = messages_df.filter(route == "discard").select(
                *metadata_columns, *person.FIELDS, errors
            )
            json_files(endpoints.location(DISCARD_PATH)).append_once(
                discards_df, batch_id
            )

            dead_letters_df = messages_df.filter(route == "dead_letter").select(
                *metadata_columns, "msg_value"
            )
            json_files(endpoints.location(DEAD_LETTER_PATH)).append_once(
                dead_letters_df, batch_id
            )

            # Publish last, because the broker is the only sink that isn't idempotent when a batch is replayed.
            forwarded_df = messages_df.filter(route.isin("forward", "delete")).select(
                F.col("msg_key").alias("key"),
                F.when(route == "forward", person.message_value()).alias("value"),
                header_map(
                    {name: F.col(name) for name in _POSITION_COLUMN_TYPES}
                ).alias("headers"),
            )
            endpoints.topics.publish(forwarded_df, [CHECKED_TOPIC], batch_id)

    return for_each_batch(
        log_df, endpoints.progress("validate-messages"), write_batch, every
    )


def validated_messages(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Read every message from the three sinks of `validate_messages`, with its log position and route."""
    forwarded_df = endpoints.topics.read(spark, [CHECKED_TOPIC]).select(
        *(
            header(name, data_type)
            for name, data_type in _POSITION_COLUMN_TYPES.items()
        ),
        F.col("key").alias("msg_key"),
        F.when(F.col("value").isNull(), "delete").otherwise("forward").alias("route"),
        "value",
    )
    discard_sink = json_files(endpoints.location(DISCARD_PATH))
    dead_letter_sink = json_files(endpoints.location(DEAD_LETTER_PATH))
    dfs_by_route = {
        "discard": discard_sink.read(
            spark, f"{_MESSAGE_DDL}, {ERRORS_COLUMN} array<{ERROR_TYPE}>"
        ),
        "dead_letter": dead_letter_sink.read(spark, _MESSAGE_DDL),
    }
    return forwarded_df.unionByName(
        union_with_label(dfs_by_route, "route"), allowMissingColumns=True
    )


def keep_latest_messages(
    log_df: DataFrame, endpoints: Endpoints, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into a table of the latest valid message per key.

    Deletes are retained as tombstones so that a late-arriving older message can't restore a deleted key.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: str) -> None:
        keyed_df = classify_messages(batch_df.filter(F.col("msg_key").isNotNull()))
        valid_df = keyed_df.filter(F.col("route").isin("forward", "delete"))
        changes_df = valid_df.withColumn("deleted", F.col("route") == "delete").drop(
            "route", "msg_value"
        )
        _get_latest_messages_table(batch_df.sparkSession, endpoints).upsert(changes_df)

    return for_each_batch(
        log_df, endpoints.progress("latest-messages"), upsert_batch, every
    )


def latest_messages(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Return the current person record for each topic and key, excluding deleted keys."""
    current_df = (
        _get_latest_messages_table(spark, endpoints).read().filter(~F.col("deleted"))
    )
    return current_df.select("topic", "msg_key", *person.FIELDS, "logged_at")


def _get_latest_messages_table(
    spark: SparkSession, endpoints: Endpoints
) -> UpsertTable:
    return UpsertTable(
        spark,
        endpoints.location(LATEST_PATH),
        f"{_MESSAGE_DDL}, logged_at timestamp_ntz, name string, age bigint, office string, deleted boolean",
        key=["topic", "msg_key"],
        order=["logged_at", "log_partition", "log_offset"],
    )
