"""Validation rules. Each is a native column expression, so Catalyst can also optimize custom rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from recordflow.functions.fields import Field
from recordflow.functions.text import is_blank


@dataclass(frozen=True)
class Rule:
    """A validation rule for a single field.

    error: the error message reported for a failing record.
    fails: builds the failure predicate for the field's column. A null result counts as a pass.
    applies_to: the column types the rule checks. Any other type always passes.
    two_valued: whether `fails` never returns null. If so, it needs no `coalesce`, which allows predicate pushdown.
    """

    error: str
    fails: Callable[[Column], Column]
    applies_to: type[DataType] | tuple[type[DataType], ...] = DataType
    two_valued: bool = False

    def failed(self, field: Field) -> Column:
        """Return a non-null failure predicate, so that splitting on it drops no records."""
        if not isinstance(field.data_type, self.applies_to):
            return F.lit(False)
        condition = self.fails(field.column)
        return condition if self.two_valued else F.coalesce(condition, F.lit(False))


# Metadata references these rule names, and downstream consumers of the discards depend on the error messages.
# Null and whitespace pass notEmpty, and '' passes notNull: list both rules to require a value.
BUILT_IN_RULES: Mapping[str, Rule] = MappingProxyType(
    {
        "notEmpty": Rule(
            "Error: empty field",
            lambda text: text.eqNullSafe(""),
            StringType,
            two_valued=True,
        ),
        "notNull": Rule("Error: null field", F.isnull, two_valued=True),
    }
)


def not_blank() -> Rule:
    """Return a rule that rejects strings that are empty or contain only spaces and tabs."""
    return Rule("Error: blank field", is_blank, StringType)


def in_range(lower_bound, upper_bound) -> Rule:
    """Return a rule that rejects values outside the inclusive bounds."""
    return Rule(
        "Error: out of range", lambda value: ~value.between(lower_bound, upper_bound)
    )


def has_format(pattern: str) -> Rule:
    """Return a rule that rejects values that, cast to string, don't fully match a Java regular expression."""
    return Rule(
        "Error: bad format",
        lambda value: ~value.cast("string").rlike(rf"\A(?:{pattern})\z"),
    )


def not_after(other_column: str) -> Rule:
    """Return a rule that rejects timestamps later than the same record's `other_column`."""
    return Rule("Error: future time", lambda timestamp: timestamp > F.col(other_column))


def readable() -> Rule:
    """Return a rule for `_corrupt_record` that rejects lines that were malformed or didn't match the schema."""
    return Rule("Error: unreadable line", F.isnotnull, two_valued=True)
