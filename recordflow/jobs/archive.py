"""Compact small JSON discard files into a Parquet archive with a retention period."""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.errors import CountMismatch
from recordflow.formats import find_format
from recordflow.frames import create_empty_df
from recordflow.jobs.event_tables import DAY_COLUMN
from recordflow.operators.skew import lookup
from recordflow.sinks.files import FileSet, json_files
from recordflow.sinks.journal import Journal
from recordflow.storage import join_path, literal_pattern, list_subfolders

_FILE_COLUMN = "_file"
_MANIFEST_SCHEMA = (
    StructType()
    .add(_FILE_COLUMN, "string")
    .add(DAY_COLUMN, "date")
    .add("records", "long")
)


class DiscardArchive:
    """Parquet archive that retains `retention_days` of discards, relative to the latest arrival day.

    Each compaction adds a part: the rows of the uncompacted JSON files and a manifest of those files. A part is
    committed once its journal entry exists. It then supersedes the files in its manifest, which are never read
    again. The archive deletes nothing: `replaced_files` and `expired_folders` list the paths that an external
    storage cleanup can remove.

    folder: Path to the JSON discards, partitioned by `arrival_day`.
    schema: Schema of the discards, including `arrival_day`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        location: str,
        schema: StructType,
        retention_days: int = 14,
        rows_per_file: int = 2_000_000,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.retention_days = retention_days
        self._folder = json_files(folder, [DAY_COLUMN])
        self._format = find_format("PARQUET").with_options(
            {"maxRecordsPerFile": str(rows_per_file)}
        )
        self._journal = Journal(spark, join_path(location, "compactions"))

    def compact(self) -> int:
        """Archive the unexpired discards from all new JSON files and return the archived row count."""
        part_id, state = uuid.uuid4().hex, self._state()
        pending_df = self._pending()
        if not self._manifest(part_id).write(
            pending_df.groupBy(_FILE_COLUMN, DAY_COLUMN).agg(
                F.count("*").alias("records")
            )
        ):
            return 0

        daily_counts_df = (
            self._manifest(part_id)
            .read(self.spark, _MANIFEST_SCHEMA)
            .groupBy(DAY_COLUMN)
            .agg(F.sum("records"))
        )
        recent_counts_by_day = dict(
            daily_counts_df.orderBy(F.desc(DAY_COLUMN)).take(self.retention_days)
        )
        latest_day = max(
            [*recent_counts_by_day, *map(date.fromisoformat, state.values())]
        )
        retention_start = self._keep_from(latest_day)
        expected_count = sum(
            count
            for day, count in recent_counts_by_day.items()
            if day >= retention_start
        )

        self._records(part_id).write(
            pending_df.filter(F.col(DAY_COLUMN) >= retention_start)
            .drop(_FILE_COLUMN)
            .hint("rebalance", DAY_COLUMN)
        )
        archived_count = self._records(part_id).read(self.spark, self.schema).count()
        if archived_count != expected_count:
            raise CountMismatch(
                f"the JSON files hold {expected_count} retained discards, the new archive {archived_count}"
            )
        self._journal.add(
            newest_days={**state, part_id: max(recent_counts_by_day).isoformat()}
        )
        return archived_count

    def read(self) -> DataFrame:
        """Read the archived discards that are within the retention period."""
        latest_day_by_part = {
            part_id: date.fromisoformat(day) for part_id, day in self._state().items()
        }
        if not latest_day_by_part:
            return create_empty_df(self.spark, self.schema)
        retention_start = self._keep_from(max(latest_day_by_part.values()))
        parts = [
            self._records(part_id)
            for part_id, latest_day in latest_day_by_part.items()
            if latest_day >= retention_start
        ]
        archived_df = reduce(
            DataFrame.unionByName,
            (file_set.read(self.spark, self.schema) for file_set in parts),
        )
        return archived_df.filter(F.col(DAY_COLUMN) >= retention_start)

    def uncompacted(self) -> DataFrame:
        """Return the discards from JSON files that have not been compacted yet."""
        return self._pending().drop(_FILE_COLUMN)

    def replaced_files(self) -> DataFrame:
        """Return the `path` of every JSON file whose discards are archived or expired."""
        manifest_paths = [
            literal_pattern(self._manifest(part_id).location)
            for part_id in self._state()
        ]
        manifest_df = (
            self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*manifest_paths)
            if manifest_paths
            else create_empty_df(self.spark, _MANIFEST_SCHEMA)
        )
        return manifest_df.select(F.col(_FILE_COLUMN).alias("path"))

    def expired_folders(self) -> list[str]:
        """List the archive's partition directories that have expired since they were written."""
        state = self._state()
        first_retained_partition = (
            state
            and f"{DAY_COLUMN}={self._keep_from(date.fromisoformat(max(state.values())))}"
        )
        part_paths = (self._records(part_id).location for part_id in state)
        return [
            join_path(path, partition)
            for path in part_paths
            for partition in list_subfolders(self.spark, path)
            if partition < first_retained_partition
        ]

    def _pending(self) -> DataFrame:
        new_files_df = lookup(
            self._folder.listing(self.spark),
            self.replaced_files().toDF("uri"),
            ["uri"],
            "left_anti",
        )
        # Safe to collect: Spark's own file index for the folder holds at least this many paths.
        paths = [path for (path,) in new_files_df.select("path").collect()]
        return self._folder.read(
            self.spark, self.schema, file_column=_FILE_COLUMN, only=paths
        )

    def _state(self) -> dict[str, str]:
        """Return the latest arrival day of each committed part, keyed by part ID."""
        return (self._journal.last() or {}).get("newest_days", {})

    def _keep_from(self, latest_day: date) -> date:
        return latest_day - timedelta(self.retention_days - 1)

    def _records(self, part_id: str) -> FileSet:
        return FileSet(
            join_path(self.location, "records", part_id), self._format, [DAY_COLUMN]
        )

    def _manifest(self, part_id: str) -> FileSet:
        return FileSet(join_path(self.location, "replaced", part_id))
