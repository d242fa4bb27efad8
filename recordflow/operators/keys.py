"""Cross-record checks: anti joins, set differences and duplicate key detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.skew import lookup
from recordflow.operators.validate import ERRORS_COLUMN, Check, any_failed, error_entry

REPEATED_KEY = "Error: repeated key"


def anti_join_valid_keys(df: DataFrame, checks: Sequence[Check], key: str) -> DataFrame:
    """Return records whose key does not appear in any valid record. Null keys never match."""
    is_invalid = any_failed(checks)
    has_null_key = F.col(key).isNull()
    valid_keys_df = df.filter(~is_invalid & ~has_null_key).select(key).distinct()
    # Valid records with a key always match themselves, so most records can be filtered out before the join.
    return lookup(
        df.filter(is_invalid | has_null_key), valid_keys_df, [key], "left_anti"
    ).select(*df.columns)


def subtract_valid_records(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the set difference between all records and the valid ones, for sources without a key.

    Identical records have the same validation result, so this needs neither a join nor a second scan.
    """
    return df.filter(any_failed(checks)).distinct()


def find_duplicate_keys(
    df: DataFrame, key: str, id_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return all but the first record for each key, as ordered by `order_by` and then `id_col`.

    Adds `kept_id` (the first record's ID), the `key_records` count and the error list. Null keys are ignored.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    key_stats_df = keyed_df.groupBy(key).agg(
        F.min_by(id_col, F.struct(*order_by, id_col)).alias("kept_id"),
        F.count("*").alias("key_records"),
    )
    non_unique_df = lookup(
        keyed_df, key_stats_df.filter(F.col("key_records") > 1), [key], "inner"
    )
    duplicates_df = non_unique_df.filter(F.col(id_col) != F.col("kept_id"))
    return duplicates_df.withColumn(
        ERRORS_COLUMN, F.array(error_entry(key, REPEATED_KEY))
    )
