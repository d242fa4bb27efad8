"""Ingest the files that senders upload to a drop folder."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.frames import create_empty_df
from recordflow.sources.files import (
    RECURSIVE_LOOKUP_OPTIONS,
    LINE_SCHEMA,
    read_files,
    read_file_stream,
)
from recordflow.sources.json_lines import parse_lines

ORIGIN_COLUMNS = ("folder", "file_name")
"""Columns that identify the source upload of each line."""

# Globbing folders costs one listing per folder. Globbing their files would add one request per file.
_ALL_FOLDERS_GLOB = "*"


def matches_upload_patterns(*patterns: str) -> Column:
    """Check whether `folder/file_name` fully matches any pattern. The only wildcard is `*`, which excludes `/`."""
    if midpoint := len(patterns) // 2:
        return matches_upload_patterns(*patterns[:midpoint]) | matches_upload_patterns(
            *patterns[midpoint:]
        )
    segments = patterns[0].split("/")
    matches = F.lit(len(segments) == len(ORIGIN_COLUMNS))
    for col_name, segment in zip(ORIGIN_COLUMNS, segments):
        if segment != "*":
            matches &= F.col(col_name).like(
                re.sub(r"\*+", "%", re.sub(r"[\\%_]", r"\\\g<0>", segment))
            )
    return matches


@dataclass(frozen=True)
class DropFolder:
    """A landing zone with uploads at `root/folder/file_name`. A large upload may be a directory of part files.

    Files directly under the root are also read, with the file name used as `folder`.
    """

    root: str

    def folders(self, spark: SparkSession) -> list[str]:
        return storage.list_subfolders(spark, self.root)

    def lines(self, spark: SparkSession, pattern: str = _ALL_FOLDERS_GLOB) -> DataFrame:
        """Read uploads whose `folder/file_name` matches `pattern` as `folder`, `file_name` and `line` columns."""
        path_glob = self._selection(pattern)
        if not storage.count_matches(spark, path_glob):
            return create_empty_df(
                spark,
                StructType.fromDDL("folder string, file_name string, line string"),
            )
        return self._with_origin(
            read_files(spark, path_glob, "text", LINE_SCHEMA, RECURSIVE_LOOKUP_OPTIONS)
        )

    def records(
        self, spark: SparkSession, schema: StructType, pattern: str = _ALL_FOLDERS_GLOB
    ) -> DataFrame:
        """Parse the matching uploads into records, keeping the `folder` and `file_name` columns."""
        return parse_lines(self.lines(spark, pattern), schema, keep=ORIGIN_COLUMNS)

    def new_lines(
        self, spark: SparkSession, pattern: str = _ALL_FOLDERS_GLOB
    ) -> DataFrame:
        """Return a streaming equivalent of `lines` that processes each file once."""
        return self._with_origin(
            read_file_stream(
                spark,
                self._selection(pattern),
                "text",
                LINE_SCHEMA,
                RECURSIVE_LOOKUP_OPTIONS,
            )
        )

    def _selection(self, pattern: str) -> str:
        return storage.join_path(storage.literal_pattern(self.root), pattern)

    def _with_origin(self, df: DataFrame) -> DataFrame:
        root_depth = (
            storage.qualified_path(df.sparkSession, self.root)
            .removesuffix("/")
            .count("/")
            + 1
        )

        def get_segment(depth: int) -> Column:
            # The path is a URI, so escape plus signs to stop url_decode from turning them into spaces.
            encoded = F.substring_index(
                F.substring_index("_metadata.file_path", "/", depth + 1), "/", -1
            )
            decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
            return F.when(encoded.contains("%"), decoded).otherwise(encoded)

        return df.select(
            get_segment(root_depth).alias("folder"),
            get_segment(root_depth + 1).alias("file_name"),
            "line",
        )
