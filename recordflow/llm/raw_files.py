"""Binary file I/O. Reads use bounded memory, and writes use Spark's commit protocol so that retries are safe."""

from __future__ import annotations

import io
import re
from collections.abc import Mapping, Sequence
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import run_concurrently
from recordflow.storage import join_path, literal_pattern, resolve_hadoop_path

_MAX_CONCURRENT_RENAMES = 16
# Use a large buffer, since every read from an object store is a separate request.
_FETCH_BYTES = 4 * 2**20


def write_raw(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> None:
    """Write each row's `content` bytes, followed by a NUL byte, to a directory that must not already exist.

    Spark's text sink writes a string's bytes unchanged, even if they aren't valid text.
    """
    writer = df.select(
        *partition_by, F.col("content").cast("string")
    ).write.partitionBy(*partition_by)
    writer.option("maxRecordsPerFile", rows_per_file).text(
        location, compression="none", lineSep="\0"
    )


def list_files(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return the full paths under `location` that match the glob `pattern`."""
    file_system, path = resolve_hadoop_path(
        spark, join_path(literal_pattern(location), pattern)
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def replace_file_extensions(spark: SparkSession, location: str, extension: str) -> None:
    """Replace the `.txt` extension of the part files that `write_raw` wrote directly under `location`."""

    def rename_files(files: Sequence[str]) -> None:
        for file in files:
            file_system, path = resolve_hadoop_path(spark, file)
            if not file_system.rename(
                path,
                resolve_hadoop_path(spark, file.removesuffix(".txt") + extension)[1],
            ):
                raise OSError(f"could not give {file} the ending {extension}")

    part_files = list_files(spark, location, "part-*.txt")
    batches = [
        part_files[offset::_MAX_CONCURRENT_RENAMES]
        for offset in range(min(len(part_files), _MAX_CONCURRENT_RENAMES))
    ]
    run_concurrently(spark, rename_files, batches, _MAX_CONCURRENT_RENAMES)


def read_raw(spark: SparkSession, location: str, max_inline_bytes: int) -> DataFrame:
    """Return the `path`, `uri` and `content` of each file under `location`, for use with `open_raw`.

    `content` is null for files larger than `max_inline_bytes`.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(literal_pattern(location)).withColumn(
        "uri", F.col("_metadata.file_path")
    )
    # Spark pushes down the length filter, evaluating it before opening a file.
    inline_files = files.filter(F.col("length") <= max_inline_bytes).select(
        "path", "uri", "content"
    )
    streamed_files = files.filter(F.col("length") > max_inline_bytes).select(
        "path", "uri"
    )
    # Skip the union if possible: even an empty scan would occupy a Python worker for each of its tasks.
    return (
        inline_files
        if streamed_files.isEmpty()
        else inline_files.unionByName(streamed_files, allowMissingColumns=True)
    )


def open_raw(file_row: Mapping) -> BinaryIO:
    """Open a `read_raw` row as a binary stream, reading from storage if its content wasn't loaded inline."""
    if file_row["content"] is not None:
        return io.BytesIO(file_row["content"])
    # Unlike Hadoop, Arrow accepts only the s3: scheme for S3 and requires non-ASCII characters to be percent-encoded.
    file_system, path = FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", quote(file_row["uri"], punctuation))
    )
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_FETCH_BYTES
    )
