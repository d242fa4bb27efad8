"""Validation rule reports: failure counts, co-occurring failures and suggested rules."""

from __future__ import annotations

import json
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow import storage
from recordflow.functions.fields import get_string_columns
from recordflow.operators.validate import Check, Validation, any_failed, bind_checks


def failure_labels(checks: Sequence[Check]) -> Column:
    """Return a record's failed checks as sorted `field:rule` labels joined by `|`, or '' if it passes."""
    sorted_checks = sorted(checks, key=lambda check: check.label)
    return F.concat_ws(
        "|", *(F.when(check.failed, check.label) for check in sorted_checks)
    )


def compute_failures_by_rule(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Compute each check's `failures`, `sole_failures` (records that fail no other check) and `failure_rate`."""
    is_sole_failure = F.size(F.array_remove("failed", False)) == 1
    counts = _count_check_failures(
        df.select(_failure_flags(checks)), checks, is_sole_failure
    )
    return counts.select(
        "field",
        "rule",
        "failures",
        F.col("flagged_failures").alias("sole_failures"),
        F.try_divide("failures", "records").alias("failure_rate"),
    )


def compute_error_combinations(
    df: DataFrame, checks: Sequence[Check], id_col: str
) -> DataFrame:
    """Count `records` per observed `combination` of failures, with the lowest record id as `first_id`."""
    combinations = df.filter(any_failed(checks)).groupBy(
        failure_labels(checks).alias("combination")
    )
    return combinations.agg(
        F.count("*").alias("records"), F.min(id_col).alias("first_id")
    )


def diff_validation_results(
    df: DataFrame, current: Sequence[Check], proposed: Sequence[Check], id_col: str
) -> DataFrame:
    """Return the records whose failures differ between two rule sets, with the failures `gained` and `lost`.

    Only added or removed checks can change the result, so the scan filters on those alone.
    """

    def subtract_checks(
        checks: Sequence[Check], other_checks: Sequence[Check]
    ) -> list[Check]:
        other_labels = {check.label for check in other_checks}
        return [check for check in checks if check.label not in other_labels]

    added = subtract_checks(proposed, current)
    removed = subtract_checks(current, proposed)
    return df.filter(any_failed([*added, *removed])).select(
        id_col,
        (~any_failed(current)).alias("valid_now"),
        (~any_failed(proposed)).alias("valid_proposed"),
        failure_labels(added).alias("gained"),
        failure_labels(removed).alias("lost"),
    )


def infer_rules(
    df: DataFrame,
    is_baseline: Column,
    exclude: Sequence[str] = (),
    tolerance: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Suggest notNull and notEmpty rules that nearly all baseline records pass, and whether each `holds` afterwards."""
    candidates = [
        Validation(name, ["notNull"]) for name in df.columns if name not in exclude
    ]
    candidates += [
        Validation(name, ["notEmpty"])
        for name in get_string_columns(df.schema)
        if name not in exclude
    ]
    checks = bind_checks(df.schema, candidates)
    check_results = df.select(_failure_flags(checks), is_baseline.alias("is_past"))

    def is_within_tolerance(failures: Column, total: Column) -> Column:
        return failures * tolerance.denominator <= total * tolerance.numerator

    baseline_count = F.col("flagged_records")
    baseline_failures = F.col("flagged_failures")
    later_count = F.col("records") - baseline_count
    later_failures = F.col("failures") - baseline_failures
    return (
        _count_check_failures(check_results, checks, F.col("is_past"))
        .filter(
            (baseline_count > 0)
            & is_within_tolerance(baseline_failures, baseline_count)
        )
        .select(
            "field",
            "rule",
            baseline_failures.alias("past_failures"),
            later_failures.alias("later_failures"),
            is_within_tolerance(later_failures, later_count).alias("holds"),
        )
    )


def write_validations(suggestions: DataFrame, path: str) -> None:
    """Write `field` and `rule` pairs, at most two per column, as a step's JSON `validations` list."""
    rules_by_field: dict[str, list[str]] = {}
    for field, rule in sorted(suggestions.select("field", "rule").collect()):
        rules_by_field.setdefault(field, []).append(rule)
    entries = [
        {"field": field, "validations": rules}
        for field, rules in rules_by_field.items()
    ]
    storage.create_text_file(
        suggestions.sparkSession, path, json.dumps(entries, indent=2)
    )


def _failure_flags(checks: Sequence[Check]) -> Column:
    """Build the `failed` column, a boolean array with one failure flag per check."""
    return (
        F.array(*(check.failed for check in checks))
        .cast("array<boolean>")
        .alias("failed")
    )


def _count_check_failures(
    check_results: DataFrame, checks: Sequence[Check], flag: Column
) -> DataFrame:
    """Count each check's `failures` among all `records`, and `flagged_failures` among the `flagged_records`.

    Grouping the failures keeps the aggregation narrow regardless of the number of checks. It yields one row per
    check, so the size of the collected map is bounded by the metadata.
    """
    # Index 0 is a sentinel that every record "fails", so its count is the total record count.
    outcomes = F.posexplode(F.concat(F.lit([True]), "failed")).alias("place", "fails")
    by_check = (
        check_results.withColumn("flag", flag)
        .select("flag", outcomes)
        .filter("fails")
        .groupBy("place")
    )
    counts = by_check.agg(
        F.struct(F.count("*").alias("all"), F.count_if("flag").alias("flagged")).alias(
            "count"
        )
    )
    collected = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("place", "count"))).alias("counts")
    )

    def get_count(index: Column | int, subset: str) -> Column:
        return F.coalesce(F.col("counts")[index][subset], F.lit(0))

    entries = [
        {"place": index, "field": check.field, "rule": check.rule}
        for index, check in enumerate(checks, 1)
    ]
    check_rows = F.inline(
        F.from_json(
            F.lit(json.dumps(entries)),
            "array<struct<place int, field string, rule string>>",
        )
    )
    return collected.select("counts", check_rows).select(
        "field",
        "rule",
        get_count(F.col("place"), "all").alias("failures"),
        get_count(F.col("place"), "flagged").alias("flagged_failures"),
        get_count(0, "all").alias("records"),
        get_count(0, "flagged").alias("flagged_records"),
    )
