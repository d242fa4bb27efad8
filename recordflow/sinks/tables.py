"""Versioned Parquet tables backed by immutable data files.

Each write creates a new directory (a part), then commits a journal entry listing the parts that make up the
table. A failed write is never committed, so readers still see the previous version. Directories that the latest
commit doesn't reference are left for the storage retention policy to delete.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.frames import create_empty_df
from recordflow.operators.sequences import get_latest_per_key
from recordflow.sinks.files import FileSet
from recordflow.sinks.journal import Journal


class OverwriteTable:
    """A table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._data = storage.join_path(location, "data")
        self._journal = Journal(spark, storage.join_path(location, "versions"))

    def read(self) -> DataFrame:
        return self._read(self._parts())

    def replace(self, rows: DataFrame) -> None:
        self._journal.add(parts=[self._write(rows)])

    def unused_folders(self) -> list[str]:
        """List directories from old versions and failed writes. They can be deleted while no job uses the table."""
        active_folders = {part["folder"] for part in self._parts()}
        names = storage.list_subfolders(self.spark, self._data)
        return [
            storage.join_path(self._data, name)
            for name in names
            if name not in active_folders
        ]

    def _parts(self) -> list[dict]:
        return (self._journal.last() or {"parts": []})["parts"]

    def _read(self, parts: Sequence[dict]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        folders = [
            storage.literal_pattern(storage.join_path(self._data, part["folder"]))
            for part in parts
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame) -> dict:
        folder = uuid.uuid4().hex
        row_count = FileSet(storage.join_path(self._data, folder)).write(
            rows.to(self.schema)
        )
        return {"folder": folder, "rows": row_count}


class IncrementalTable(OverwriteTable, ABC):
    """A merge-on-read table with one row per `key`, updated in batches.

    Each batch writes only its own rows, so write cost scales with batch size rather than table size.
    When the part count exceeds `max_parts`, the newest parts are compacted into one, along with each preceding
    part that is no larger than their combined size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        max_parts: int = 16,
    ):
        super().__init__(spark, location, schema)
        self.key, self.max_parts = key, max_parts

    def read(self) -> DataFrame:
        parts = self._parts()
        return (
            self._combined(self._read(parts)) if len(parts) > 1 else self._read(parts)
        )

    def facts(self) -> dict:
        """Return the latest batch's metadata, which was committed atomically with its rows."""
        return (self._journal.last() or {}).get("facts", {})

    @abstractmethod
    def _combined(self, rows: DataFrame) -> DataFrame:
        """Merge `rows` into one row per key."""

    def _extend(self, rows: DataFrame, metadata: dict) -> None:
        new_part = self._write(self._combined(rows))
        if not new_part["rows"] and not metadata:
            return
        parts = [part for part in (*self._parts(), new_part) if part["rows"]]
        if len(parts) > self.max_parts:
            parts_to_compact = [parts.pop(), parts.pop()]
            while parts and parts[-1]["rows"] <= sum(
                part["rows"] for part in parts_to_compact
            ):
                parts_to_compact.append(parts.pop())
            parts.append(self._write(self._combined(self._read(parts_to_compact))))
        self._journal.add(parts=parts, facts=metadata)


class UpsertTable(IncrementalTable):
    """A table that keeps the latest row per key, ranked by `order`. Duplicate or stale rows have no effect."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
        max_parts: int = 16,
    ):
        super().__init__(spark, location, schema, key, max_parts)
        self.order = order

    def upsert(self, rows: DataFrame, **metadata) -> None:
        self._extend(rows, metadata)

    def read_where(self, condition: Column) -> DataFrame:
        """Read with predicate pushdown. If a row matches `condition`, all newer rows for its key must match too."""
        return self._combined(self._read(self._parts()).filter(condition))

    def _combined(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.key, self.order)


class TotalsTable(IncrementalTable):
    """A table of running totals per key across all batches."""

    def add(self, rows: DataFrame, batch_id: str) -> None:
        """Add a batch to the totals, unless it is a replay of the last committed batch."""
        if self.facts().get("batch_id") != batch_id:
            self._extend(rows, {"batch_id": batch_id})

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in rows.columns if name not in self.key)
        )
