"""Read and write file-based datasets."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.errors import SpecError
from recordflow.formats import BUILT_IN_FORMATS, FileFormat
from recordflow.frames import create_empty_df
from recordflow.functions.fields import quoted

OVERWRITE = "overwrite"
APPEND = "append"
IGNORE = "ignore"
ERROR_IF_EXISTS = "errorifexists"

_BATCH_PARTITION_PREFIX = "flow_batch="

# Save mode names and aliases accepted by Spark.
_SAVE_MODES = {
    "overwrite": OVERWRITE,
    "append": APPEND,
    "ignore": IGNORE,
    "errorifexists": ERROR_IF_EXISTS,
    "error": ERROR_IF_EXISTS,
    "default": ERROR_IF_EXISTS,
}


def parse_save_mode(name: str) -> str:
    """Return the canonical save mode for a case-insensitive name."""
    if name.lower() not in _SAVE_MODES:
        raise SpecError(f"unknown save mode {name!r}; known are {sorted(_SAVE_MODES)}")
    return _SAVE_MODES[name.lower()]


@dataclass(frozen=True)
class FileSet:
    """A dataset stored as files of a single format under one location."""

    location: str
    format: FileFormat = BUILT_IN_FORMATS["PARQUET"]
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, mode: str = ERROR_IF_EXISTS) -> int:
        """Write `df` with the given save mode and return the number of records written."""
        mode = parse_save_mode(mode)
        if mode == IGNORE and storage.exists(df.sparkSession, self.location):
            return 0
        observation = Observation()
        encoded_df = self.format.encode(df, self.partition_by).observe(
            observation, F.count("*").alias("records")
        )
        options = {"partitionOverwriteMode": "static", **self.format.options}
        writer = (
            encoded_df.write.format(self.format.source).options(**options).mode(mode)
        )
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).save(
            self.location
        )
        return observation.get["records"]

    def batch(self, batch_id: str) -> FileSet:
        """Return the partition for one run or micro-batch. Reads of the parent location include it."""
        partition_dir = _BATCH_PARTITION_PREFIX + quote(batch_id, safe="")
        return replace(self, location=storage.join_path(self.location, partition_dir))

    def append_once(self, df: DataFrame, batch_id: str) -> int:
        """Append `df` as one batch. Retries are idempotent because they overwrite the batch's partition."""
        return self.batch(batch_id).write(df, OVERWRITE)

    def append(self, df: DataFrame, batch_id: str | None = None) -> int:
        """Append `df` using the existing layout. A new location is partitioned by batch if `batch_id` is given.

        Layouts are never mixed, because Spark's readers ignore files stored alongside partition directories.
        """

        def has_matches(name_glob: str) -> bool:
            pattern = storage.join_path(
                storage.literal_pattern(self.location), name_glob
            )
            return storage.count_matches(df.sparkSession, pattern) > 0

        if has_matches(f"{_BATCH_PARTITION_PREFIX}*") or (
            batch_id and not has_matches("[!_.]*")
        ):
            return self.append_once(df, batch_id or uuid.uuid4().hex)
        return self.write(df, APPEND)

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        file_column: str | None = None,
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the dataset, or return an empty DataFrame if nothing has been written yet.

        `file_column` adds a column with each record's source file URI. `only` restricts the read to the given paths.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [self.location] if only is None else only
        if paths and storage.exists(spark, self.location):
            reader = spark.read.format(self.format.source).options(
                **self.format.options
            )
            reader = reader.option("basePath", self.location) if only else reader
            raw_df = reader.load(
                list(map(storage.literal_pattern, paths)),
                schema=self.format.stored_schema(schema),
            )
            df = self.format.decode(raw_df, schema, self.partition_by)
            file_path = F.col("_metadata.file_path")
        else:
            df = create_empty_df(spark, schema)
            file_path = F.lit("")
        return df.select(
            *map(quoted, schema.names),
            *([file_path.alias(file_column)] if file_column else []),
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the `path` and `uri` of every data file without opening it."""
        if not storage.exists(spark, self.location):
            return create_empty_df(spark, StructType.fromDDL("path string, uri string"))
        files_df = spark.read.format("binaryFile").load(
            storage.literal_pattern(self.location)
        )
        return files_df.select("path", F.col("_metadata.file_path").alias("uri"))


def json_files(location: str, partition_by: Sequence[str] = ()) -> FileSet:
    return FileSet(location, BUILT_IN_FORMATS["JSON"], partition_by)
