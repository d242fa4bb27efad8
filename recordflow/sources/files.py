"""Batch and streaming readers for files that match a glob pattern."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow.frames import create_empty_df

Options = Mapping[str, str]

RECURSIVE_LOOKUP_OPTIONS: Options = {"recursiveFileLookup": "true"}
LINE_SCHEMA = StructType().add("line", "string")

# By default, a file stream skips files over a week older than the newest one, which could drop late uploads.
_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Split a large backlog into several micro-batches to limit reprocessing after a failure.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(500 * 2**30)}


def read_files(
    spark: SparkSession,
    pattern: str,
    source: str,
    schema: StructType | None,
    options: Options | None = None,
) -> DataFrame:
    """Read files with a Spark data source. Return an empty DataFrame if nothing matches and `schema` is given."""
    try:
        return spark.read.load(pattern, source, schema, **options or {})
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, schema)


def read_file_stream(
    spark: SparkSession,
    pattern: str,
    source: str,
    schema: StructType,
    options: Options | None = None,
) -> DataFrame:
    """Return a stream that processes each file once. Files must arrive complete, via a rename or an atomic upload."""
    options = options or {}
    has_batch_limit = any(
        name.lower() in ("maxfilespertrigger", "maxbytespertrigger") for name in options
    )
    defaults = (
        _FILE_AGE_OPTIONS
        if has_batch_limit
        else _FILE_AGE_OPTIONS | _BATCH_LIMIT_OPTIONS
    )
    return spark.readStream.load(pattern, source, schema, **{**defaults, **options})
