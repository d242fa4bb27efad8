"""Serialize records as broker messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.errors import SpecError
from recordflow.functions.fields import find_field

MESSAGE_SCHEMA = "key string, value string, headers map<string,string>"


def to_messages(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    key: str | None = None,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Convert each record to a message with `key`, `value` and `headers`.

    The value is compact JSON of `columns` in the given order (all columns by default), omitting null fields. The
    key and headers are the specified fields cast to strings, or null if not specified.
    """

    def resolve_field(path: str) -> Column:
        field = find_field(df.schema, path)
        if field is None:
            raise SpecError(
                f"unknown message field {path!r}; the input has {df.columns}"
            )
        return field.column

    payload = F.struct(
        *(resolve_field(name).alias(name) for name in columns or df.columns)
    )
    return df.select(
        (resolve_field(key) if key else F.lit(None)).cast("string").alias("key"),
        compact_json(payload).alias("value"),
        header_map({name: resolve_field(name) for name in headers}).alias("headers"),
    )


def compact_json(payload: Column) -> Column:
    return F.to_json(payload, {"ignoreNullFields": "true"})


def header_map(values: Mapping[str, Column]) -> Column:
    map_args = [
        item
        for name, value in values.items()
        for item in (F.lit(name), value.cast("string"))
    ]
    return (
        F.create_map(*map_args) if map_args else F.lit(None).cast("map<string,string>")
    )


def header(name: str, data_type: str = "string") -> Column:
    """Extract a message header as a column of type `data_type`."""
    return F.col("headers")[name].cast(data_type).alias(name)
