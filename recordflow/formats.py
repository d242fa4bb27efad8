"""File formats configured for lossless write/read round trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from recordflow.errors import SpecError
from recordflow.functions.fields import quoted

# By default, Spark's text formats truncate timestamps to milliseconds.
PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_NESTED_TYPES = (ArrayType, MapType, StructType)


@dataclass(frozen=True)
class FileFormat:
    """A file-based Spark data source and the options used for both writing and reading."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    def with_options(self, options: Mapping[str, str]) -> FileFormat:
        return replace(self, options={**self.options, **options})

    def as_source(self, options: Mapping[str, str]) -> FileFormat:
        """Return a copy for flow input, where corrupt records must reach validation and timestamp formats vary."""
        base_options = {
            name: value
            for name, value in self.options.items()
            if _TEXT_OPTIONS.get(name) != value
        }
        return replace(self, options={**base_options, **options})

    def stored_schema(self, schema: StructType) -> StructType:
        return schema

    def encode(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return df

    def decode(
        self, df: DataFrame, schema: StructType, partition_by: Sequence[str]
    ) -> DataFrame:
        return df


class CsvFormat(FileFormat):
    """CSV with one record per line, so that large files can be split across tasks.

    Arrays, maps and structs are serialized as JSON. Strings use JSON backslash escapes, which avoids embedded
    newlines and collisions with the null marker.
    """

    def stored_schema(self, schema: StructType) -> StructType:
        return StructType(
            [
                (
                    StructField(column.name, StringType())
                    if isinstance(column.dataType, _NESTED_TYPES)
                    else column
                )
                for column in schema
            ]
        )

    def encode(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        data_columns = [
            column for column in df.schema if column.name not in partition_by
        ]
        return df.withColumns(
            {column.name: _encode_cell(column) for column in data_columns}
        )

    def decode(
        self, df: DataFrame, schema: StructType, partition_by: Sequence[str]
    ) -> DataFrame:
        data_columns = [column for column in schema if column.name not in partition_by]
        return df.withColumns(
            {column.name: _decode_cell(column) for column in data_columns}
        )


def _encode_cell(column: StructField) -> Column:
    value = F.col(quoted(column.name))
    if isinstance(column.dataType, _NESTED_TYPES):
        return F.to_json(value, PRECISE_TIMESTAMP_OPTIONS)
    if isinstance(column.dataType, StringType):
        escaped = F.regexp_extract(F.to_json(F.array(value)), r'(?s)\A\["(.*)"\]\z', 1)
        # Escape byte order marks, since readers strip one at the start of a file.
        return F.when(
            value.isNotNull(), F.replace(escaped, F.lit("\ufeff"), F.lit(r"\ufeff"))
        )
    return value


def _decode_cell(column: StructField) -> Column:
    text = F.col(quoted(column.name))
    if isinstance(column.dataType, _NESTED_TYPES):
        return F.from_json(text, column.dataType, PRECISE_TIMESTAMP_OPTIONS)
    if isinstance(column.dataType, StringType):
        unescaped = F.from_json(
            F.concat(F.lit('["'), text, F.lit('"]')), "array<string>"
        )[0]
        return F.coalesce(F.when(text.contains("\\"), unescaped), text)
    return text


# Fail the read on a corrupt file, and treat a stored _corrupt_record as a regular column.
_TEXT_OPTIONS = {
    **PRECISE_TIMESTAMP_OPTIONS,
    "mode": "FAILFAST",
    "columnNameOfCorruptRecord": "_recordflow_unused",
}
_JSON = FileFormat("json", {**_TEXT_OPTIONS, "ignoreNullFields": "true"})
_CSV = CsvFormat(
    "csv",
    {
        **_TEXT_OPTIONS,
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)

BUILT_IN_FORMATS: Mapping[str, FileFormat] = MappingProxyType(
    {
        "JSON": _JSON,
        "JSONL": _JSON,
        "PARQUET": FileFormat("parquet"),
        "ORC": FileFormat("orc"),
        "CSV": _CSV,
        # For exchanging files with external tools that treat backslashes as literal characters.
        "PLAIN_CSV": FileFormat("csv"),
    }
)


def find_format(
    name: str, formats: Mapping[str, FileFormat] = BUILT_IN_FORMATS
) -> FileFormat:
    """Look up a format by case-insensitive name."""
    if name.upper() not in formats:
        raise SpecError(f"unknown format {name!r}; known are {sorted(formats)}")
    return formats[name.upper()]
