"""Validate records against rules and split them into valid and invalid DataFrames.

Validation uses only narrow projections and filters: there is no shuffle, the plan grows linearly with the
number of rules, and it works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from recordflow.errors import SpecError
from recordflow.frames import take_rows, union_with_label
from recordflow.functions.fields import Field, find_field
from recordflow.functions.rules import BUILT_IN_RULES, Rule

log = logging.getLogger(__name__)

# Downstream consumers of rejected records depend on this column name and element type.
ERRORS_COLUMN = "arraycoderrorbyfield"
ERROR_TYPE = "struct<field:string,error:string>"


class Validation(NamedTuple):
    """Metadata entry naming a column or dotted field path and the rules to apply to it."""

    field: str
    rules: Sequence[str]


class Check(NamedTuple):
    """A rule bound to a field. `failed` is never null."""

    field: str
    rule: str
    error: str
    failed: Column

    @property
    def label(self) -> str:
        return f"{self.field}:{self.rule}"


class ValidationSplit(NamedTuple):
    valid: DataFrame
    invalid: DataFrame


def bind_checks(
    schema: StructType,
    validations: Iterable[Validation],
    rules: Mapping[str, Rule] = BUILT_IN_RULES,
    *,
    absent_is_null: bool = False,
    strict: bool = False,
) -> list[Check]:
    """Build checks from `validations`, preserving order and deduplicating by field and rule.

    A field missing from the schema raises SpecError, or is treated as null if `absent_is_null` is set. An unknown
    rule is logged and skipped, or raises SpecError if `strict` is set.
    """
    checks: dict[tuple[str, str], Check] = {}
    for path, rule_names in validations:
        field = find_field(schema, path)
        if field is None:
            if not absent_is_null:
                raise SpecError(f"unknown field {path!r}; the input has {schema.names}")
            field = Field(F.lit(None), NullType())
        for name in rule_names:
            if name in rules:
                checks.setdefault(
                    (path, name),
                    Check(path, name, rules[name].error, rules[name].failed(field)),
                )
            elif strict:
                raise SpecError(
                    f"unknown rule {name!r} for field {path!r}; known are {sorted(rules)}"
                )
            else:
                log.warning("ignoring unknown rule %r for field %r", name, path)
    return list(checks.values())


def any_failed(checks: Sequence[Check]) -> Column:
    """Return a predicate for failing any check. A balanced tree avoids stack overflow with thousands of rules."""
    if len(checks) <= 1:
        return checks[0].failed if checks else F.lit(False)
    middle = len(checks) // 2
    return any_failed(checks[:middle]) | any_failed(checks[middle:])


def error_entry(field: str, error: str) -> Column:
    return F.named_struct(F.lit("field"), F.lit(field), F.lit("error"), F.lit(error))


def error_list(checks: Sequence[Check]) -> Column:
    """Return a record's distinct `(field, error)` pairs in check order, or an empty array if it is valid."""
    null_entry = F.lit(None).cast(ERROR_TYPE)
    entries = [
        F.when(check.failed, error_entry(check.field, check.error)) for check in checks
    ]
    # array_except drops nulls and duplicates, preserves order and, unlike array_compact, supports codegen.
    return F.array_except(F.array(*entries or [null_entry]), F.array(null_entry))


def add_errors_to_schema(schema: StructType) -> StructType:
    """Append the errors column to `schema`, giving the schema of the invalid records."""
    return StructType(
        [*schema, *StructType.fromDDL(f"{ERRORS_COLUMN} array<{ERROR_TYPE}>")]
    )


def with_validation_results(
    df: DataFrame, checks: Sequence[Check], errors_col: str = ERRORS_COLUMN
) -> DataFrame:
    """Add `is_valid` and the error list to every record."""
    return df.withColumns(
        {"is_valid": ~any_failed(checks), errors_col: error_list(checks)}
    )


def split(
    df: DataFrame, checks: Sequence[Check], errors_col: str = ERRORS_COLUMN
) -> ValidationSplit:
    """Split `df` into valid and invalid records. Only invalid records get the error list, as their last column.

    Filters use the rule predicates rather than the error list to allow predicate pushdown to columnar scans.
    """
    is_invalid = any_failed(checks)
    df = df.drop(errors_col)
    return ValidationSplit(
        df.filter(~is_invalid),
        df.filter(is_invalid).withColumn(errors_col, error_list(checks)),
    )


def validate(
    df: DataFrame,
    validations: Iterable[Validation],
    rules: Mapping[str, Rule] = BUILT_IN_RULES,
) -> ValidationSplit:
    """Split `df` into valid and invalid records according to `validations`."""
    return split(df, bind_checks(df.schema, validations, rules))


def validate_array_elements(
    df: DataFrame,
    key_cols: Sequence[str],
    array_col: str,
    validations: Iterable[Validation],
    rules: Mapping[str, Rule] = BUILT_IN_RULES,
) -> DataFrame:
    """Validate the fields of each element in an array of structs.

    Returns one row per element and failed rule, with `key_cols`, `element_no` (zero-based), `field` and `error`.
    """
    elements_df = df.select(
        *key_cols, F.posexplode(array_col).alias("element_no", array_col)
    )
    nested_validations = [
        Validation(f"{array_col}.{field}", rule_names)
        for field, rule_names in validations
    ]
    return validate(elements_df, nested_validations, rules).invalid.select(
        *key_cols, "element_no", F.inline(ERRORS_COLUMN)
    )


def preview(branches: Mapping[str, DataFrame], rows: int = 20) -> DataFrame:
    """Return up to `rows` complete records from each branch. Scans stop once the limit is reached."""
    return union_with_label(
        {name: take_rows(df, rows) for name, df in branches.items()}, "branch"
    )
