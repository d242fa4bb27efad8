"""Schema inference and schema drift detection for the senders' JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.frames import materialize, with_column_evaluated_once
from recordflow.functions import json_text
from recordflow.functions.times import day_of
from recordflow.operators.skew import lookup
from recordflow.sources.json_lines import CORRUPT_RECORD, drop_blank_lines


def count_member_kinds(lines: DataFrame, source_col: str) -> DataFrame:
    """Count values per source, top-level key (`member`) and type (`kind`). The type is null for null and ''.

    Lines that are not JSON objects count as strings under `_corrupt_record`. If a line has duplicate keys, the type
    of every value is reported, but only the first value is counted.

    Lines are pre-aggregated with their values masked, so only each task's distinct shapes are shuffled and parsed.
    """
    shapes = lines.groupBy(
        source_col, json_text.mask_values(F.col("line")).alias("outline")
    ).agg(F.count("*").alias("lines"))
    parsed = with_column_evaluated_once(
        shapes, "members", json_text.parse_tagged_map(F.col("outline"))
    )
    objects = F.when(json_text.has_end_marker(F.col("members")), F.col("members"))
    keys = F.map_keys("members")
    keys_with_dups = F.when(F.size(F.array_distinct(keys)) < F.size(keys), keys)
    values = parsed.withColumn("repeating", keys_with_dups).select(
        source_col, "lines", "repeating", F.posexplode_outer(objects)
    )
    is_first = F.col("repeating").isNull() | (
        F.array_position("repeating", F.col("key")) == F.col("pos") + 1
    )
    by_type = values.groupBy(
        source_col, "key", json_text.infer_value_type(F.col("value")).alias("kind")
    )
    type_counts = by_type.agg(
        F.sum(F.when(is_first, F.col("lines")).otherwise(0)).alias("count")
    )

    is_corrupt = F.col("key").isNull()
    member = F.when(is_corrupt, CORRUPT_RECORD).otherwise(
        json_text.strip_tag(F.col("key"))
    )
    value_type = F.when(is_corrupt, "string").otherwise(F.col("kind"))
    return type_counts.select(
        source_col, member.alias("member"), value_type.alias("kind"), "count"
    ).filter(F.col("member") != json_text.END_MARKER)


def count_member_sets(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count JSON objects per group and list of distinct top-level keys (`members`). Other lines are ignored."""
    parsed = with_column_evaluated_once(
        lines, "members", json_text.extract_keys(F.col("line"))
    )
    key_sets = (
        parsed.filter(F.array_contains("members", json_text.END_MARKER))
        .groupBy(*group_cols, "members")
        .count()
    )
    return key_sets.withColumn(
        "members", F.array_except("members", F.lit([json_text.END_MARKER]))
    )


def infer_json_field_types(lines: DataFrame, source_col: str = "folder") -> DataFrame:
    """Infer the narrowest common type (`member_type`) and count `occurrences` per source and top-level key."""
    type_counts = count_member_kinds(drop_blank_lines(lines), source_col)
    per_key = type_counts.groupBy(source_col, "member").agg(
        F.collect_set("kind").alias("kinds"), F.sum("count").alias("occurrences")
    )
    # The numeric type names sort alphabetically from narrowest to widest.
    is_numeric = (
        F.size(F.array_except("kinds", F.lit(["bigint", "decimal", "double"]))) == 0
    )
    common_type = F.when((F.size("kinds") == 1) | is_numeric, F.array_max("kinds"))
    return per_key.select(
        source_col,
        "member",
        F.coalesce(common_type, F.lit("string")).alias("member_type"),
        "occurrences",
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the keys that each sender `added` or `removed` since its previous day with parseable lines."""
    key_sets = count_member_sets(
        lines.withColumn("day", day_of("landed_at")), "sender", "day"
    )
    # A null sentinel key marks the day as active even if all its objects are empty.
    exploded = key_sets.withColumn(
        "member", F.explode(F.array_append("members", F.lit(None).cast("string")))
    )
    counts = exploded.groupBy("sender", "day", "member").agg(
        F.sum("count").alias("member_lines")
    )
    daily = materialize(counts, "members")

    # Each window partition holds at most one row per calendar day.
    by_day = Window.partitionBy("sender", "member").orderBy("day")
    timeline = daily.withColumns(
        {
            "last_seen": F.lag("day").over(by_day),
            "next_seen": F.lead("day").over(by_day),
        }
    )
    active_days = timeline.filter(F.col("member").isNull()).select(
        "sender",
        "day",
        F.col("last_seen").alias("last_active"),
        F.col("next_seen").alias("next_active"),
    )
    joined = lookup(
        timeline.filter(F.col("member").isNotNull()),
        active_days,
        ["sender", "day"],
        "inner",
    )

    def build_change(
        drift: str, active_col: str, seen_col: str, from_col: str, to_col: str
    ):
        is_absent = F.col(active_col).isNotNull() & ~F.col(active_col).eqNullSafe(
            F.col(seen_col)
        )
        day_cols = F.col(to_col).alias("landing_day"), F.col(from_col).alias(
            "previous_day"
        )
        return F.when(is_absent, F.struct(*day_cols, F.lit(drift).alias("drift")))

    added = build_change(
        "added", "last_active", "last_seen", from_col="last_active", to_col="day"
    )
    removed = build_change(
        "removed", "next_active", "next_seen", from_col="day", to_col="next_active"
    )
    changes = joined.select("*", F.inline(F.array_compact(F.array(added, removed))))
    return changes.select(
        "sender", "landing_day", "member", "previous_day", "drift", "member_lines"
    )
