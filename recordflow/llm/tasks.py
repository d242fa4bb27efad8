"""Helpers for running NumPy and Arrow code in Spark tasks, slicing text batches to bound worker memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow.session import new_scratch_path
from recordflow.storage import resolve_hadoop_path

SLICE_BYTES = 4 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | Sequence]
"""Equal-length columns, ordered to match the output schema."""


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to workers and cap Arrow batches at `SLICE_BYTES` unless the session already sets a limit.

    The executor and its Python worker each hold several off-heap copies of a batch.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable by Python workers without installing it on the executors."""
    shipped_files = _get_shipped_files(spark.sparkContext)
    package_dir = Path(__file__).parents[1]
    if shipped_files or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in (*package_dir.rglob("*.py"), *package_dir.rglob("*.json")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    location = new_scratch_path(spark, "library") + ".zip"
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(zip_buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(as_uri(spark, location))
    shipped_files.append(location)


def as_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as the fully qualified, escaped URI that Spark expects when distributing files."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


@cache
def _get_shipped_files(_context: SparkContext) -> list[str]:
    return []


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices holding about `SLICE_BYTES` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    return iter_equal_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slice_bounds(batch["text"])
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through `func`."""
    prepare_workers(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from (to_batch(columns, schema) for columns in func(batches))
        _release_memory()

    return df.mapInArrow(apply, ddl)


def _release_memory() -> None:
    """Release unused memory that the Arrow and NumPy allocators would retain when a worker is reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to size-bounded slices of rows. The `text` column must not contain nulls."""
    return map_partitions(df, lambda batches: map(func, iter_text_slices(batches)), ddl)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    prepare_workers(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(func(group), schema)])

    return df.groupBy(*key_cols).applyInArrow(apply, ddl)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], ddl: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that returns a struct per row. Its first argument must be a non-null text column."""
    prepare_workers(spark)
    schema = ddl_to_arrow_schema(ddl)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(values[row_slice] for values in arrays))
            for row_slice in iter_slice_bounds(arrays[0])
        )
        return pa.concat_arrays(
            [to_batch(columns, schema).to_struct_array() for columns in results]
        )

    return F.arrow_udf(apply, StructType.fromDDL(ddl))
