"""Helpers for creating, unioning, sizing and persisting DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from recordflow.formats import PRECISE_TIMESTAMP_OPTIONS
from recordflow.session import new_scratch_path, temporary_folder
from recordflow.storage import literal_pattern

MAX_CACHE_BYTES_KEY = "spark.recordflow.maxCacheBytes"
"""Session config key for the maximum input size to cache. Larger inputs would fill the executors' disks."""

_CACHE_BYTES_PER_CORE = 2 * 2**30


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without the Python workers that `createDataFrame([])` requires."""
    return spark.range(0).select(
        *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings, such as run totals, without Python workers."""
    schema = StructType.fromDDL(ddl)
    return _from_json(
        spark, [json.dumps(dict(zip(schema.names, row))) for row in rows], schema
    )


def take_rows(rows: DataFrame, count: int) -> DataFrame:
    """Eagerly fetch up to `count` rows, scanning as few partitions as possible. Rows must be JSON-serializable.

    A `limit` inside a larger plan would start a task on every partition.
    """
    json_rows = rows.select(F.to_json(F.struct("*"), PRECISE_TIMESTAMP_OPTIONS)).take(
        count
    )
    return _from_json(rows.sparkSession, [text for (text,) in json_rows], rows.schema)


def _from_json(
    spark: SparkSession, json_rows: Sequence[str], schema: StructType
) -> DataFrame:
    parsed = F.from_json(
        F.lit(f"[{','.join(json_rows)}]"), ArrayType(schema), PRECISE_TIMESTAMP_OPTIONS
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, storing each one's key in `label_col`. Missing columns are filled with null."""
    union_df, *remaining_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    for other_df in remaining_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `value` once per row however often it is referenced.

    Catalyst inlines a projected expression into every filter on it, but can't inline a generator's output.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage of `rows` by writing a Parquet table to the shared directory and reading it back.

    The table survives executor loss and provides accurate size statistics for planning downstream joins.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit. The DataFrame must not be read afterwards."""
    with temporary_folder(rows.sparkSession, purpose) as path:
        yield _materialize_to_parquet(rows, path)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_pattern(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context for reuse across writes. Blocks on a lost executor are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def cache_if_small(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache `rows` only if within the `MAX_CACHE_BYTES_KEY` limit. Use for data that is cheap to reread."""
    return cached(rows) if _fits_cache(rows) else nullcontext(rows)


def cache_or_materialize(
    rows: DataFrame, purpose: str
) -> AbstractContextManager[DataFrame]:
    """Cache expensive results such as parsed text, using a `temporary_table` above the `MAX_CACHE_BYTES_KEY` limit."""
    return cached(rows) if _fits_cache(rows) else temporary_table(rows, purpose)


def _fits_cache(rows: DataFrame) -> bool:
    spark = rows.sparkSession
    max_bytes = spark.conf.get(
        MAX_CACHE_BYTES_KEY,
        str(_CACHE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    return estimate_size_bytes(rows) <= int(max_bytes)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
