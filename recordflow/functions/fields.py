"""Helpers for resolving field names and dotted paths to columns."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_NAME_PATTERN = r"`((?:[^`]|``)*)`|([^.`]+)"
_PATH_PATTERN = re.compile(rf"(?:{_NAME_PATTERN})(?:\.(?:{_NAME_PATTERN}))*")


class Field(NamedTuple):
    column: Column
    data_type: DataType


def quoted(*names: str) -> str:
    """Build a backtick-quoted column path, treating dots and backticks within each name as literal characters."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def find_struct_field(struct: DataType, name: str) -> StructField | None:
    """Find a struct field by name, preferring an exact match to a case-insensitive one."""
    if not isinstance(struct, StructType):
        return None
    matches = [field for field in struct if field.name.lower() == name.lower()]
    return min(matches, key=lambda field: field.name != name, default=None)


def find_field(schema: StructType, path: str) -> Field | None:
    """Resolve a path such as `contact.address.city` to a column or nested field, or return None if not found.

    As in Spark, a path segment may be backtick-quoted, and may select a map value or a field of every array element.
    """
    if path in schema.names:
        return Field(F.col(quoted(path)), schema[path].dataType)
    if not _PATH_PATTERN.fullmatch(path):
        return None
    names, data_type = [], schema
    for quoted_name, unquoted_name in re.findall(_NAME_PATTERN, path):
        field = _find_child_field(
            data_type, unquoted_name or quoted_name.replace("``", "`")
        )
        if field is None:
            return None
        names.append(field.name)
        data_type = field.dataType
    return Field(F.col(quoted(*names)), data_type)


def _find_child_field(data_type: DataType, name: str) -> StructField | None:
    if isinstance(data_type, MapType) and isinstance(data_type.keyType, StringType):
        return StructField(name, data_type.valueType)
    if isinstance(data_type, ArrayType):
        field = find_struct_field(data_type.elementType, name)
        return field and StructField(field.name, ArrayType(field.dataType))
    return find_struct_field(data_type, name)


def get_string_columns(schema: StructType) -> list[str]:
    """Return the names of the top-level string columns."""
    return [column.name for column in schema if isinstance(column.dataType, StringType)]
