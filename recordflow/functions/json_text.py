"""Strict parsing of strings that must contain exactly one JSON object.

Spark's parsers stop after the first value, so concatenated records or a record with trailing garbage would be
accepted and silently lose data. To detect this, a sentinel field, `END_MARKER`, is inserted before the last
brace: the parser reaches it only if that brace closes the first object. Its name is randomly generated at job
startup so that senders can't spoof it.
"""

from __future__ import annotations

import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

END_MARKER = f"e{secrets.token_hex(7)}"

_CORRUPT_RECORD_COLUMN = f"{END_MARKER}_damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_STRING_LITERAL_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING_TAG = "s"
_NEXT_NUMBER_PATTERN = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\d-]++)*+)([\d.eE+-]++)'

_KEY_PATTERN = rf'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?={_WHITESPACE_PATTERN}:)'
_VALID_STRING_CHARS_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})++'
_NEXT_VALUE_PATTERN = rf'\G((?:[^"1-9]++|{_KEY_PATTERN}|"")*+)(?:("){_VALID_STRING_CHARS_PATTERN}"|\d{{1,18}}+(?!\d))'


def add_end_marker(text: Column) -> Column:
    """Insert the `END_MARKER` field before the last closing brace."""
    suffix = f'"{END_MARKER}":true}}'
    without_last_byte = F.substring(
        text.cast("binary"), 1, F.octet_length(text) - 1
    ).cast("string")
    is_empty_object = text.rlike(
        rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
    )
    return (
        F.when(~text.contains('"'), F.when(is_empty_object, "{" + suffix))
        .when(text.endswith("}"), F.concat(without_last_byte, F.lit("," + suffix)))
        .otherwise(F.regexp_replace(text, rf"\}}{_WHITESPACE_PATTERN}\z", "," + suffix))
    )


def parse_struct(marked_text: Column, schema: StructType) -> Column:
    """Parse JSON with `schema`, setting mistyped fields to null. The result is valid only where `is_object` is true."""
    internal_fields = [
        StructField(END_MARKER, BooleanType()),
        StructField(_CORRUPT_RECORD_COLUMN, StringType()),
    ]
    return F.from_json(
        marked_text, StructType([*schema, *internal_fields]), _STRICT_JSON_OPTIONS
    )


def preserve_number_literals(text: Column, name: str, parsed: Column) -> Column:
    """Restore the original number literals from `text` in `parsed`, a string field returned by `parse_struct`.

    Spark formats fractional numbers as doubles, so 1.50 becomes 1.5 and long values lose precision. The few values
    that may be affected are reparsed from a copy of the JSON in which every number is wrapped in a marked string.
    """
    if not re.fullmatch(r"[^'?*]+", name):
        return parsed
    may_be_json = (parsed < ":") | parsed.startswith("[") | parsed.startswith("{")
    marked_text = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"<{END_MARKER}$2{END_MARKER}>"'
    )
    raw_value = F.regexp_replace(
        F.get_json_object(marked_text, f"$['{name}']"),
        f'"?<{END_MARKER}|{END_MARKER}>"?',
        "",
    )
    return F.when(
        may_be_json & parsed.rlike(r"\d\.\d|Infinity|\b0\b"), raw_value
    ).otherwise(parsed)


def is_corrupt(struct: Column) -> Column:
    """Check whether `parse_struct` hit a syntax error or type mismatch. Spark doesn't distinguish the two."""
    return struct[_CORRUPT_RECORD_COLUMN].isNotNull()


def is_object(text: Column, struct: Column) -> Column:
    """Check whether `text`, parsed as `struct`, is exactly one JSON object. Only corrupt records are reparsed."""
    return struct[END_MARKER].isNotNull() & (
        ~is_corrupt(struct) | F.try_parse_json(text).isNotNull()
    )


def parse_variant(text: Column) -> Column:
    """Parse `text` as a variant, which contains `END_MARKER` if and only if `text` is a single JSON object."""
    return F.try_parse_json(add_end_marker(text))


def extract_keys(text: Column) -> Column:
    """Return the top-level keys, which include `END_MARKER` if and only if `text` is a single JSON object."""
    return F.map_keys(
        F.from_json(add_end_marker(text), "map<string,string>", _STRICT_JSON_OPTIONS)
    )


def mask_values(text: Column) -> Column:
    """Mask string values and digit sequences with 1. Return null if `text` doesn't end with a closing brace.

    Keys, value types and syntax errors are preserved, so a sender's lines reduce to a few distinct patterns.
    Masking stops at the first malformed string or number that may exceed 64 bits.
    """
    ends_with_brace = F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    return F.when(
        ends_with_brace, F.regexp_replace(text, _NEXT_VALUE_PATTERN, r"$1$2\1$2")
    )


def parse_tagged_map(text: Column) -> Column:
    """Parse the top-level fields into a map for use with `has_end_marker`, `strip_tag` and `infer_value_type`.

    Map values are strings, making "36" and 36 indistinguishable, so every JSON string is first prefixed with a tag.
    """
    tagged = F.regexp_replace(
        add_end_marker(text), _STRING_LITERAL_PATTERN, f'"{_STRING_TAG}$1'
    )
    return F.from_json(tagged, "map<string,string>", _STRICT_JSON_OPTIONS)


def has_end_marker(tagged_map: Column) -> Column:
    """Check whether a `parse_tagged_map` result came from exactly one JSON object."""
    return tagged_map[_STRING_TAG + END_MARKER].isNotNull()


def strip_tag(name: Column) -> Column:
    return F.substr(name, F.lit(len(_STRING_TAG) + 1))


def infer_value_type(tagged_value: Column) -> Column:
    """Infer a value's type: string, struct, array, boolean, bigint, decimal (an integer beyond 64 bits) or double.

    Return null for null and '', which carry no type information.
    """
    return (
        F.when(tagged_value.isNull() | (tagged_value == _STRING_TAG), None)
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("{"), "struct")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(~tagged_value.rlike(r"\A-?\d+\z"), "double")
        .when(tagged_value.try_cast("bigint").isNull(), "decimal")
        .otherwise("bigint")
    )
