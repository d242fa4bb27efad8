"""String predicates and conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces and tabs. Return null for null input."""
    # Blank strings sort before "!", so this comparison short-circuits the regex for nearly all values.
    return (text < "!") & text.rlike(r"\A[ \t]*\z")


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits as a bigint. Return null for padded or other input."""
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))
