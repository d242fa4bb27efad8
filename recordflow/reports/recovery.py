"""Recover records by tolerating two common sender errors: a quoted age and a renamed office field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.text import parse_integer
from recordflow.plans import person
from recordflow.sources.json_lines import with_parsed_record


def recover_records(
    lines: DataFrame, keep: Sequence[str], office_alias: str = "site"
) -> DataFrame:
    """Return the records that lenient parsing changes, with their new values and validation result.

    `age_unquoted` flags an age such as "36" converted to a number, and `office_renamed` a missing office filled
    from `office_alias`. `was_valid` and `is_valid` are the validation results before and after. A record can become
    invalid if the renamed field holds an empty office that previously bypassed validation.
    """
    parsed = with_parsed_record(
        lines, "line", StructType([*person.SCHEMA]).add(office_alias, "string")
    )
    # Only the few lines with a type mismatch are parsed a second time.
    quoted_age = F.when(
        F.col("mistyped"), parse_integer(F.get_json_object("line", "$.age"))
    )
    fallback_office = F.when(F.col("office").isNull(), F.col(office_alias))
    changed = parsed.filter(
        quoted_age.isNotNull() | fallback_office.isNotNull()
    ).select(
        *keep,
        "name",
        F.coalesce("age", quoted_age).alias("age"),
        F.coalesce("office", fallback_office).alias("office"),
        quoted_age.isNotNull().alias("age_unquoted"),
        fallback_office.isNotNull().alias("office_renamed"),
        person.is_valid().alias("was_valid"),
    )
    return changed.withColumn("is_valid", person.is_valid())
