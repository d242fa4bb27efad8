"""Helpers for the document schema shared by all operators: `doc_id` and `text`, both nullable and non-unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions in operators. Null text becomes empty."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key(*extra_cols: Column) -> Column:
    """Build a key for joining results back to their rows, even when ids are null or shared by different texts."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("content"),
    )


def anti_join_by_key(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Return the rows whose `key` is not in the single-column `excluded_keys`, preserving all columns."""
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return keyed.join(excluded_keys.toDF("key"), "key", "left_anti").select("row.*")
