"""Functions that `add_fields` steps can reference by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

FieldFunction = Callable[[datetime], Column]
"""Takes the run's start time and returns the column expression for a derived field."""


def run_time(started_at: datetime) -> Column:
    """Return the run's start time as a literal. Unlike Spark's `current_timestamp`, it is the same in every sink."""
    return F.lit(started_at)


def expression(sql: str) -> FieldFunction:
    """Return a field function that evaluates a Spark SQL expression on the record's fields."""
    return lambda _started_at: F.expr(sql)


BUILT_IN_FUNCTIONS: Mapping[str, FieldFunction] = MappingProxyType(
    {"current_timestamp": run_time}
)
