"""JSON Lines reader. Every non-blank line produces exactly one record, even if it is malformed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from recordflow.frames import with_column_evaluated_once
from recordflow.functions import json_text
from recordflow.functions.fields import quoted
from recordflow.functions.text import is_blank
from recordflow.session import clone_session
from recordflow.sources.files import LINE_SCHEMA, Options, read_files

CORRUPT_RECORD = "_corrupt_record"
"""Optional schema column that holds the raw line if it is corrupt, or else the record's own field of this name."""

_CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}


def read_lines(
    spark: SparkSession, pattern: str, options: Options | None = None
) -> DataFrame:
    """Read the files matching `pattern` into a `line` column. Return an empty DataFrame if nothing matches."""
    return read_files(spark, pattern, "text", LINE_SCHEMA, options)


def read_records(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read records from the files matching `pattern`. If `schema` is omitted, inferring it costs an extra pass."""
    schema = schema or infer_schema(spark, pattern, options)
    if _has_case_collisions(schema):
        spark = clone_session(spark, _CASE_SENSITIVE)
    return parse_lines(read_lines(spark, pattern, options), schema)


def with_parsed_record(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse `json_col` and add its fields as columns, along with the `is_object` and `mistyped` flags.

    Missing or mistyped fields are null. All fields are null if the value is not a single JSON object.
    """
    mistyped = (F.col("is_object") & json_text.is_corrupt(F.col("_parsed"))).alias(
        "mistyped"
    )
    field_cols = (_extract_field(json_col, field) for field in schema)
    return _parse(df, json_col, schema).select(
        *map(quoted, df.columns), *field_cols, "is_object", mistyped
    )


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~is_blank(F.col("line")))


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    unfit_as: str | None = None,
) -> DataFrame:
    """Parse each non-blank `line` and return the `keep` columns followed by the `schema` fields.

    `unfit_as` names an extra last column that holds the raw line if it is not a JSON object or has a mistyped field.
    """
    corrupt_line = F.when(
        ~F.col("is_object") | json_text.is_corrupt(F.col("_parsed")), F.col("line")
    )
    columns = {field.name: _extract_field("line", field) for field in schema}
    if CORRUPT_RECORD in columns:
        columns[CORRUPT_RECORD] = F.coalesce(
            corrupt_line, columns[CORRUPT_RECORD]
        ).alias(CORRUPT_RECORD)
    if unfit_as:
        columns[unfit_as] = corrupt_line.alias(unfit_as)
    return _parse(drop_blank_lines(lines_df), "line", schema).select(
        *keep, *columns.values()
    )


def _parse(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    # A separate projection enables codegen for this expression. As an argument of from_json it would be interpreted.
    marked_df = df.withColumn("_with_end", json_text.add_end_marker(F.col(json_col)))
    parsed_df = with_column_evaluated_once(
        marked_df, "_parsed", json_text.parse_struct(F.col("_with_end"), schema)
    )
    return with_column_evaluated_once(
        parsed_df, "is_object", json_text.is_object(F.col(json_col), F.col("_parsed"))
    )


def _extract_field(json_col: str, field: StructField) -> Column:
    value = F.col("_parsed").getField(field.name)
    if isinstance(field.dataType, StringType):
        value = json_text.preserve_number_literals(F.col(json_col), field.name, value)
    return F.when(F.col("is_object"), value).alias(field.name)


def infer_schema(
    spark: SparkSession, pattern: str, options: Options | None = None
) -> StructType:
    """Infer a schema that covers every field in the matching files, in one distributed pass.

    Fields are sorted alphabetically. Mixed integers and fractions widen to double, and other type conflicts to string.
    This includes '' mixed with numbers or objects, a value that Spark's built-in inference would lose.
    """
    lines_df = drop_blank_lines(
        read_lines(clone_session(spark, _CASE_SENSITIVE), pattern, options)
    )
    parsed_df = with_column_evaluated_once(
        lines_df, "value", json_text.parse_variant(F.col("line"))
    )
    is_object = F.try_variant_get(
        "value", f"$.{json_text.END_MARKER}", "boolean"
    ).isNotNull()
    objects = F.when(is_object, F.col("value"))
    variant_schema, corrupt_count = parsed_df.agg(
        F.schema_of_variant_agg(objects), F.count_if(~is_object)
    ).first()

    @cache
    def has_long_numbers() -> bool:
        return not lines_df.filter(F.col("line").rlike(r"\d{19}")).isEmpty()

    def widen_type(data_type: DataType) -> DataType:
        if isinstance(data_type, (VariantType, NullType)) or data_type == StructType():
            return StringType()
        if isinstance(data_type, StructType):
            return StructType(
                [
                    StructField(field.name, widen_type(field.dataType))
                    for field in data_type
                ]
            )
        if isinstance(data_type, ArrayType):
            return ArrayType(widen_type(data_type.elementType))
        # Variants store both fractions and integers beyond 64 bits as decimals. Keep decimal only for the latter.
        if isinstance(data_type, DecimalType) and (
            data_type.scale or not has_long_numbers()
        ):
            return DoubleType()
        return data_type

    # A variant schema is DDL with OBJECT in place of STRUCT. Replace the keyword, skipping quoted identifiers.
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    fields = () if ddl == "VOID" else DataType.fromDDL(ddl)
    field_types = {
        field.name: widen_type(field.dataType)
        for field in fields
        if field.name != json_text.END_MARKER
    }
    if corrupt_count or not field_types or CORRUPT_RECORD in field_types:
        field_types[CORRUPT_RECORD] = StringType()
    return StructType(
        [StructField(name, field_types[name]) for name in sorted(field_types)]
    )


def _has_case_collisions(data_type: DataType) -> bool:
    """Check whether any struct has field names that differ only in case, which requires a case-sensitive session."""
    if isinstance(data_type, ArrayType):
        return _has_case_collisions(data_type.elementType)
    if not isinstance(data_type, StructType):
        return False
    has_collision = len({name.lower() for name in data_type.names}) < len(data_type)
    return has_collision or any(
        _has_case_collisions(field.dataType) for field in data_type
    )
