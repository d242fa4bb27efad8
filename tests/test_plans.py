"""Test the physical plan properties that determine how the library scales."""

from __future__ import annotations

import re

import pytest

from recordflow import Validation, validate
from recordflow.plans import person
from recordflow.queries import discards, forms, lines, messages, validation
from recordflow.sources.json_lines import parse_lines
from recordflow.sources.tables import load_table
from tests.support import data_dir, get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        forms.compare_rule_sets,
        forms.validate_wide_forms,
        lines.load_person_lines,
        messages.encode_keyed_messages,
        messages.encode_whole_records,
        validation.add_derived_fields,
        validation.stamp_valid_records,
        validation.validate_custom_rules,
        validation.validate_nested_fields,
        validation.validate_required_fields,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, query):
    for scale in ("sf0.01", "sf0.1"):
        assert not re.search(
            "Exchange|Python|Arrow", get_physical_plan(query(spark, data_dir(scale)))
        )


@pytest.mark.parametrize("branch", ["valid", "invalid"])
def test_rule_predicates_and_projections_are_pushed_down(spark, sample, branch):
    records_df = getattr(
        person.split_by_validity(load_table(spark, sample, "person_events")), branch
    )
    plan = get_physical_plan(records_df.select("event_id"))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "office" in pushed_filters and "age" in pushed_filters
    assert "ReadSchema: struct<event_id:bigint,age:bigint,office:string>" in plan


def test_plan_size_grows_linearly_with_rule_count(spark, sample):
    records_df = load_table(spark, sample, "person_forms")
    validations = [
        Validation(name, ["notEmpty", "notNull"]) for name in records_df.columns
    ]
    rule_count = len(records_df.columns) + sum(
        data_type == "string" for _, data_type in records_df.dtypes
    )
    plan = get_physical_plan(validate(records_df, validations).invalid)
    assert rule_count > 50
    assert plan.count("CASE WHEN") == rule_count
    assert "* Project" in plan


def test_validate_handles_thousands_of_rules(spark):
    records_df = spark.range(3).selectExpr(
        *(f"if(id = {i}, '', 'x') AS c{i}" for i in range(2, 1002))
    )
    valid_df, invalid_df = validate(
        records_df,
        [Validation(name, ["notEmpty", "notNull"]) for name in records_df.columns],
    )
    assert (len(valid_df.collect()), len(invalid_df.collect())) == (2, 1)


def test_each_line_is_parsed_once_per_branch(spark, sample):
    records_df = parse_lines(load_table(spark, sample, "person_lines"), person.SCHEMA)
    assert [
        get_physical_plan(branch_df).count("from_json(")
        for branch_df in person.split_by_validity(records_df)
    ] == [1, 1]


def test_discard_examples_are_limited_before_shuffle(spark, sample):
    assert "row_number(), 3, Partial" in get_physical_plan(
        discards.latest_discard_examples(spark, sample)
    )


def test_file_novelty_shuffles_digests_instead_of_raw_lines(
    large_scale, sample, monkeypatch
):
    monkeypatch.setattr(
        "recordflow.reports.resent_files.materialize", lambda df, _purpose: df
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        get_physical_plan(lines.measure_file_novelty(large_scale, sample)),
    )
    assert any("digest#" in columns for columns in shuffle_inputs)
    assert not any("line#" in columns for columns in shuffle_inputs)
