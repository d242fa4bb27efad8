"""File system and broker configuration for a run."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from recordflow.session import new_scratch_path
from recordflow.sinks.topics import KafkaBroker, ParquetTopicStore
from recordflow.storage import join_path, literal_pattern


@dataclass(frozen=True)
class Endpoints:
    """Storage and broker addresses, kept out of the metadata so that a flow runs unchanged in every environment.

    base: the base URI, such as `hdfs://namenode:9000`, that metadata paths are appended to.
    broker: the Kafka broker. If None, messages are written to a Parquet topic store at `<base>/topics`.
    input_base: the base URI for source paths. Defaults to `base`.
    """

    base: str
    broker: KafkaBroker | None = None
    input_base: str | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, broker: KafkaBroker | None = None
    ) -> Endpoints:
        """Create endpoints with a new, empty base path in the cluster's shared scratch directory."""
        return cls(new_scratch_path(spark, "run"), broker)

    @property
    def topics(self) -> KafkaBroker | ParquetTopicStore:
        return self.broker or ParquetTopicStore(self.location("topics"))

    def location(self, path: str) -> str:
        return join_path(self.base, path)

    def input_pattern(self, path: str) -> str:
        return join_path(literal_pattern(self.input_base or self.base), path)

    def progress(self, *names: str) -> str:
        """Return the checkpoint path where a job stores the state it needs to resume."""
        return join_path(
            self.base, "progress", *(quote(name, safe="") for name in names)
        )
