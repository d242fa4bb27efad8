"""Utilities for paths and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Join path parts with single slashes. If `base` is empty, the first part is used unchanged."""
    for part in parts:
        base = f"{base.removesuffix('/')}/{part.lstrip('/')}" if base else part
    return base


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def folder_key(path: str) -> str:
    """Normalize `path` for prefix matching, so that its key starts with the key of every ancestor directory."""
    return posixpath.normpath("/" + path.lstrip("/")).removesuffix("/") + "/"


def pattern_key(pattern: str) -> str:
    """Return the `folder_key` of the deepest directory that contains every possible match of a glob pattern."""
    literal_prefix, wildcard = re.match(r"((?:\\.|[^*?\[{])*)(.?)", pattern).groups()
    return folder_key(
        re.sub(
            r"\\(.)",
            r"\1",
            literal_prefix.rpartition("/")[0] if wildcard else literal_prefix,
        )
    )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_valid_glob(spark: SparkSession, pattern: str) -> bool:
    """Check whether Hadoop can parse a glob pattern. Unclosed brackets or braces make it invalid."""
    try:
        spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    except Py4JJavaError:
        return False
    return True


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the non-hidden directories directly under `location`."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    names = (
        status.getPath().getName()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    temp_path = path.getParent().suffix(f"/.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise FileExistsError(location)
