"""Kafka topic sinks, with a Parquet fallback for when no broker is configured."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import union_with_label, cache_if_small
from recordflow.operators.messages import MESSAGE_SCHEMA
from recordflow.sinks.files import FileSet
from recordflow.storage import join_path


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka sink with at-least-once delivery: producer retries are idempotent, but task retries can add duplicates.

    `options` are passed to Spark's Kafka connector, for example `kafka.security.protocol`.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def producer_options(self) -> dict[str, str]:
        defaults = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def consumer_options(self, topics: Sequence[str]) -> dict[str, str]:
        defaults = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def publish(
        self, messages_df: DataFrame, topics: Sequence[str], batch_id: str | None = None
    ) -> int:
        """Publish all messages to each topic in a single write and return the message count per topic."""
        # The connector evaluates its input outside the write query, so an Observation would block indefinitely.
        with cache_if_small(messages_df):
            kafka_df = to_kafka_rows(messages_df, topics)
            kafka_df.write.format("kafka").options(**self.producer_options()).mode(
                "append"
            ).save()
            return messages_df.count()

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages from `topics` as `topic`, `key`, `value` and `headers` columns."""
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.consumer_options(topics)).load()
        )


@dataclass(frozen=True)
class ParquetTopicStore:
    """A message store with one Parquet directory per topic. Publishing is idempotent per batch ID."""

    location: str

    def _folder(self, topic: str) -> FileSet:
        return FileSet(join_path(self.location, f"topic={topic}"))

    def publish(
        self, messages_df: DataFrame, topics: Sequence[str], batch_id: str | None = None
    ) -> int:
        """Append all messages to each topic and return the message count per topic."""
        batch_id = batch_id or uuid.uuid4().hex
        first_sink, *other_sinks = map(self._folder, topics)
        message_count = first_sink.append_once(messages_df, batch_id)
        # Copy the written messages to the other topics to avoid reading and encoding the source records again.
        for sink in other_sinks:
            sink.append_once(
                first_sink.batch(batch_id).read(
                    messages_df.sparkSession, MESSAGE_SCHEMA
                ),
                batch_id,
            )
        return message_count

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages from `topics` as `topic`, `key`, `value` and `headers` columns."""
        return union_with_label(
            {
                topic: self._folder(topic).read(spark, MESSAGE_SCHEMA)
                for topic in topics
            },
            "topic",
        )


def to_kafka_rows(messages_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, with one row per message and topic."""
    return messages_df.select(
        F.explode(F.lit(list(topics))).alias("topic"),
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.map_entries(F.col("headers").cast("map<string,binary>")).alias("headers"),
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages, keeping the first value of any duplicate header key."""
    headers = F.col("headers")

    def is_first_occurrence(header: Column, index: Column) -> Column:
        return F.array_position(headers["key"], header["key"]) == index + 1

    return kafka_df.select(
        "topic",
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        F.map_from_entries(F.filter(headers, is_first_occurrence))
        .cast("map<string,string>")
        .alias("headers"),
    )
