"""Add computed fields to records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from recordflow.errors import SpecError
from recordflow.functions.derived import BUILT_IN_FUNCTIONS, FieldFunction


class NewField(NamedTuple):
    """Metadata entry naming a column to add and the function that computes it."""

    name: str
    function: str


def add_fields(
    df: DataFrame,
    fields: Iterable[NewField],
    functions: Mapping[str, FieldFunction] = BUILT_IN_FUNCTIONS,
    started_at: datetime | None = None,
) -> DataFrame:
    """Add the fields in order, so each can reference earlier ones.

    A field replaces any existing column with the same name (case-insensitive).
    """
    started_at = started_at or datetime.now(timezone.utc)
    for name, function in fields:
        if function not in functions:
            raise SpecError(
                f"unknown function {function!r} for field {name!r}; known are {sorted(functions)}"
            )
        df = df.withColumn(name, functions[function](started_at))
    return df
