"""Tests that compare sketch-based and sample-based estimates with exact results."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from recordflow import validate
from recordflow.functions.fields import get_string_columns
from recordflow.plans.spec import parse_validations
from recordflow.queries import discards, forms, lines
from recordflow.queries import sql_parts as sql
from recordflow.reports import estimates, fields
from recordflow.sources.tables import load_table
from tests.support import to_multiset, database


def test_approx_distinct_persons_within_tolerance(spark, tables):
    exact = database(tables).sql(
        f"""SELECT arrived_at::DATE AS day, count(DISTINCT person_id),
                   count(DISTINCT person_id) FILTER (NOT {sql.IS_VALID})
            FROM person_events GROUP BY ROLLUP (day)"""
    )
    expected = {day: counts for day, *counts in exact.fetchall()}
    actual = {
        day: counts
        for day, *counts in discards.approx_rejected_persons(spark, tables).collect()
    }
    assert actual.keys() == expected.keys()
    for day in expected:
        for estimate, count in zip(actual[day], expected[day]):
            assert abs(estimate - count) <= (max(0.05 * count, 3) if count else 0)


def test_approx_distinct_persons_beyond_sketch_exact_range(spark):
    events = spark.range(2_000_000).selectExpr(
        "id div 2 AS person_id",
        "date'2025-03-01' + int(id % 2) AS arrived_at",
        "1 AS age",
        "'RIO' AS office",
    )
    for row in estimates.rejected_persons(events).collect():
        assert abs(row.persons - 1_000_000) <= 50_000
        assert row.rejected_persons == 0


def assert_quantiles(row, delays):
    assert row.records == len(delays)
    for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        min_rank = max(1, math.floor((quantile - 0.005) * len(delays)))
        max_rank = min(len(delays), math.ceil((quantile + 0.005) * len(delays)))
        assert delays[min_rank - 1] - 0.001 <= estimate <= delays[max_rank - 1] + 0.001


def test_approx_arrival_delays_within_tolerance(spark, tables):
    exact = database(tables).sql(
        """SELECT sender, list_sort(list((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6))
           FROM person_events WHERE event_time IS NOT NULL GROUP BY sender"""
    )
    delays = dict(exact.fetchall())
    actual = discards.approx_arrival_delays(spark, tables).collect()
    assert sorted(row.sender for row in actual) == sorted(delays)
    for row in actual:
        assert_quantiles(row, delays[row.sender])


def test_approx_arrival_delays_beyond_sketch_exact_range(spark):
    start = "timestamp_ntz'2025-03-01 00:00:00'"
    events = spark.range(1_000_000).selectExpr(
        "'s' AS sender",
        f"{start} AS event_time",
        f"{start} + id * INTERVAL 1 SECOND AS arrived_at",
    )
    assert_quantiles(
        estimates.estimate_arrival_delays(events).first(), range(1_000_000)
    )


def assert_frequent_values(actual_df, records):
    total = records.count()
    reported = {(field, value): count for field, value, count in actual_df.collect()}
    values = records.unpivot(
        [], get_string_columns(records.schema), "field", "value"
    ).filter("value <> ''")
    counts = (
        values.groupBy("field", "value").count().filter(F.col("count") >= 0.005 * total)
    )
    allowed = {(field, value): count for field, value, count in counts.collect()}
    assert (
        {pair for pair, count in allowed.items() if count >= 0.01 * total}
        <= reported.keys()
        <= allowed.keys()
    )
    assert all(
        abs(estimate - allowed[pair]) <= 0.005 * total
        for pair, estimate in reported.items()
    )


def test_approx_frequent_values_within_tolerance(spark, tables):
    assert_frequent_values(
        forms.approx_frequent_values(spark, tables),
        load_table(spark, tables, "person_forms"),
    )


def test_approx_frequent_values_with_high_cardinality(spark):
    records = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'N/A' WHEN id % 201 = 1 THEN 'n/a' ELSE string(id) END AS mostly_rare",
        "string(id % 100) AS all_frequent",
    )
    assert_frequent_values(fields.estimate_frequent_values(records), records)


def test_sampled_reject_rate_within_tolerance(spark, tables):
    exact_sql = f"SELECT folder, count(*), avg((NOT {sql.IS_VALID})::INT) FROM {sql.LINE_RECORDS} GROUP BY 1"
    expected = {
        folder: stats for folder, *stats in database(tables).sql(exact_sql).fetchall()
    }
    actual = lines.sample_reject_rate(spark, tables).collect()
    assert sorted(row.folder for row in actual) == sorted(expected)
    for row in actual:
        record_count, rate = expected[row.folder]
        assert row.records == record_count
        assert abs(row.sampled - record_count / 10) <= 2 * math.sqrt(record_count) + 3
        assert (
            abs(row.reject_rate - rate) <= 2.5 / math.sqrt(row.sampled)
            if row.sampled
            else row.reject_rate is None
        )


def test_sampling_is_independent_of_partitioning(spark, sample):
    lines_df = load_table(spark, sample, "person_lines")
    assert to_multiset(estimates.estimate_reject_rate(lines_df)) == to_multiset(
        estimates.estimate_reject_rate(lines_df.repartition(5))
    )


def test_suggested_rules_are_stored_as_valid_metadata(spark, awkward, tmp_path):
    suggestions = forms.suggest_rules(
        spark, awkward, validations_file=str(tmp_path / "rules.json")
    )
    validations = parse_validations(json.loads((tmp_path / "rules.json").read_text()))
    assert to_multiset(suggestions.select("field", "rule")) == to_multiset(
        (field, rule) for field, rules in validations for rule in rules
    )
    rejected_count = validate(
        load_table(spark, awkward, "person_forms"), validations
    ).invalid.count()
    assert (
        rejected_count
        == suggestions.agg(
            F.sum(F.col("past_failures") + F.col("later_failures"))
        ).first()[0]
        > 0
    )
