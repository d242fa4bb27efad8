from __future__ import annotations

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow import (
    NewField,
    Rule,
    SpecError,
    Validation,
    Vocabulary,
    add_fields,
    to_messages,
    validate,
)
from recordflow.functions import rules
from recordflow.functions.derived import expression
from recordflow.operators.validate import (
    ERRORS_COLUMN,
    with_validation_results,
    bind_checks,
    validate_array_elements,
    preview,
    split,
)
from tests.awkward_tables import TEXTS
from tests.support import (
    EMPTY,
    NULL,
    assert_same_rows,
    to_multiset,
    column,
    make_df,
    march_datetime,
)

NOT_EMPTY_AND_NOT_NULL = ["notEmpty", "notNull"]


@pytest.fixture
def cities(spark):
    return make_df(
        spark,
        [(1, "", 0), (2, None, None), (3, "  ", 5), (4, "Oslo", 5)],
        "id int, city string, n bigint",
    )


def errors_by_id(df, *validations, **options):
    checks = bind_checks(df.schema, validations, **options)
    return {
        row.id: [tuple(error) for error in row[ERRORS_COLUMN]]
        for row in with_validation_results(df, checks).collect()
    }


def test_not_empty_rejects_only_empty_strings(cities):
    valid_df, invalid_df = validate(cities, [Validation("city", ["notEmpty"])])
    assert column(valid_df, "id") == [2, 3, 4]
    assert_same_rows(invalid_df, [(1, "", 0, [("city", EMPTY)])])


def test_not_null_rejects_only_nulls(cities):
    valid_df, invalid_df = validate(cities, [Validation("city", ["notNull"])])
    assert column(valid_df, "id") == [1, 3, 4]
    assert_same_rows(invalid_df, [(2, None, None, [("city", NULL)])])


def test_errors_column_is_last_and_only_in_invalid_output(cities):
    valid_df, invalid_df = validate(
        cities, [Validation("city", NOT_EMPTY_AND_NOT_NULL)]
    )
    assert valid_df.columns == cities.columns
    assert invalid_df.dtypes[-1] == (
        ERRORS_COLUMN,
        "array<struct<field:string,error:string>>",
    )

    revalidated = validate(
        invalid_df.withColumn("note", F.lit(1)),
        [Validation("n", NOT_EMPTY_AND_NOT_NULL)],
    )
    assert revalidated.valid.columns == [*cities.columns, "note"]
    assert_same_rows(revalidated.invalid, [(2, None, None, 1, [("n", NULL)])])


def test_errors_column_name_is_configurable(cities):
    checks = bind_checks(cities.schema, [Validation("city", NOT_EMPTY_AND_NOT_NULL)])
    assert split(cities, checks, "faults").invalid.columns[-1] == "faults"


def test_errors_are_deduplicated_in_validation_order(cities):
    validations = (
        Validation("n", ["notNull", "notNull"]),
        Validation("city", NOT_EMPTY_AND_NOT_NULL),
        Validation("n", ["notNull"]),
    )
    assert errors_by_id(cities, *validations)[2] == [("n", NULL), ("city", NULL)]


def test_identical_errors_from_different_rules_are_deduplicated(cities):
    rule_registry = Vocabulary(
        {"a": rules.in_range(1, 9), "b": rules.in_range(2, 8)}
    ).rules
    assert errors_by_id(cities, Validation("n", ["a", "b"]), rules=rule_registry)[
        1
    ] == [("n", "Error: out of range")]


@pytest.mark.parametrize(
    "value",
    [
        "0",
        "double('NaN')",
        "false",
        "1.5BD",
        "date'2025-03-01'",
        "now()",
        "array()",
        "map()",
        "struct('')",
        "x''",
    ],
)
def test_non_string_types_always_pass_not_empty(spark, value):
    df = spark.sql(f"SELECT id, if(id = 0, {value}, NULL) AS v FROM range(2)")
    assert errors_by_id(df, Validation("v", NOT_EMPTY_AND_NOT_NULL)) == {
        0: [],
        1: [("v", NULL)],
    }


def test_nested_paths_resolve_case_insensitively_and_are_reported_verbatim(spark):
    df = make_df(
        spark,
        [(1, {"city": ""}), (2, None), (3, {"city": "x"})],
        "id int, o struct<city string>",
    )
    assert errors_by_id(df, Validation("O.City", NOT_EMPTY_AND_NOT_NULL)) == {
        1: [("O.City", EMPTY)],
        2: [("O.City", NULL)],
        3: [],
    }


@pytest.mark.parametrize("path", ["a.b", "`a.b`"])
def test_supports_column_names_containing_dots(spark, path):
    assert errors_by_id(
        make_df(spark, [(1, "")], "id int, `a.b` string"),
        Validation(path, NOT_EMPTY_AND_NOT_NULL),
    ) == {1: [(path, EMPTY)]}


def test_field_paths_traverse_maps_and_arrays(spark):
    df = spark.sql(
        "SELECT id, map('city', if(id = 0, '', NULL)) AS m, if(id = 0, array(struct('' AS x)), NULL) AS l FROM range(2)"
    )
    errors = errors_by_id(
        df,
        Validation("m.city", NOT_EMPTY_AND_NOT_NULL),
        Validation("l.x", NOT_EMPTY_AND_NOT_NULL),
    )
    assert errors == {0: [("m.city", EMPTY)], 1: [("m.city", NULL), ("l.x", NULL)]}


def test_unknown_field_raises_unless_treated_as_null(cities):
    with pytest.raises(SpecError, match="town"):
        validate(cities, [Validation("town", NOT_EMPTY_AND_NOT_NULL)])
    assert errors_by_id(
        cities, Validation("town", NOT_EMPTY_AND_NOT_NULL), absent_is_null=True
    )[4] == [("town", NULL)]


def test_unknown_rule_is_logged_by_default_and_raises_in_strict_mode(cities, caplog):
    assert errors_by_id(cities, Validation("city", ["notempty"]))[1] == []
    assert "notempty" in caplog.text
    with pytest.raises(SpecError, match="notempty"):
        bind_checks(cities.schema, [Validation("city", ["notempty"])], strict=True)


def test_all_records_are_valid_without_rules(cities):
    valid_df, invalid_df = validate(cities, [])
    assert (valid_df.count(), invalid_df.count()) == (4, 0)
    assert invalid_df.dtypes[-1] == (
        ERRORS_COLUMN,
        "array<struct<field:string,error:string>>",
    )


def test_rule_evaluating_to_null_does_not_drop_records(cities):
    valid_df, invalid_df = validate(
        cities,
        [Validation("n", ["positive"])],
        {"positive": Rule("Error", lambda n: n <= 0)},
    )
    assert (column(valid_df, "id"), column(invalid_df, "id")) == ([2, 3, 4], [1])


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            *[st.sampled_from([None, "", " ", "x"])] * 2, st.sampled_from([None, 0])
        ),
        max_size=12,
    ),
    entries=st.lists(
        st.builds(
            Validation,
            st.sampled_from("abn"),
            st.lists(st.sampled_from([*NOT_EMPTY_AND_NOT_NULL, "odd"])),
        ),
        max_size=5,
    ),
)
def test_validate_splits_input_without_losing_or_duplicating_rows(spark, rows, entries):
    def get_expected_errors(row):
        values_by_field = dict(zip("abn", row))
        rule_specs = {"notEmpty": ("", EMPTY), "notNull": (None, NULL)}
        checks = [
            (field, *rule_specs[name])
            for field, rule_names in entries
            for name in rule_names
            if name in rule_specs
        ]
        return list(
            dict.fromkeys(
                (field, error)
                for field, invalid_value, error in checks
                if values_by_field[field] == invalid_value
            )
        )

    valid_df, invalid_df = validate(
        make_df(spark, rows, "a string, b string, n bigint"), entries
    )
    assert_same_rows(valid_df, [row for row in rows if not get_expected_errors(row)])
    assert_same_rows(
        invalid_df,
        [(*row, get_expected_errors(row)) for row in rows if get_expected_errors(row)],
    )


def test_validates_every_element_of_large_array(spark):
    df = make_df(
        spark,
        [(1, [{"x": "a"}] * 999 + [None]), (2, None)],
        "id int, items array<struct<x string>>",
    )
    assert_same_rows(
        validate_array_elements(
            df, ["id"], "items", [Validation("x", NOT_EMPTY_AND_NOT_NULL)]
        ),
        [(1, 999, "items.x", NULL)],
    )


def test_preview_limits_rows_per_branch(spark):
    preview_df = preview({"many": spark.range(100), "few": spark.range(3)})
    assert to_multiset(preview_df.select("branch")) == {("many",): 20, ("few",): 3}


def test_preview_preserves_values(spark):
    rows = [
        (text, 2**63 - 1, march_datetime(9, 2, 30, 0, 1), [None, {"x": None}])
        for text in [*TEXTS, "long" * 100_000]
    ]
    df = make_df(
        spark,
        rows,
        "`a.b` string, n bigint, at timestamp_ntz, items array<struct<x string>>",
    )
    assert_same_rows(preview({"all": df}, rows=100).drop("branch"), rows)


def test_preview_does_not_scan_later_partitions(spark):
    df = spark.range(0, 10_000, 1, 100).selectExpr(
        "if(id < 100, id, raise_error('read too far')) AS id"
    )
    assert column(preview({"one": df, "other": df}), "id") == sorted([*range(20)] * 2)


def test_add_fields_applies_in_order_and_replaces_columns_case_insensitively(cities):
    function_registry = Vocabulary(
        functions={"twice": expression("n * 2"), "next": expression("n + 1")}
    ).functions
    result_df = add_fields(
        cities.filter("id = 4"),
        [NewField("N", "twice"), NewField("m", "next")],
        function_registry,
    )
    assert result_df.columns == ["id", "city", "N", "m"]
    assert_same_rows(result_df, [(4, "Oslo", 10, 11)])


def test_current_timestamp_is_stable_across_actions(cities):
    start_time = datetime.now(timezone.utc)
    timestamped_df = add_fields(cities, [NewField("dt", "current_timestamp")])
    (run_timestamp,) = {*column(timestamped_df, "dt"), *column(timestamped_df, "dt")}
    assert (
        start_time
        <= run_timestamp.astimezone(timezone.utc)
        <= datetime.now(timezone.utc)
    )


def test_add_fields_rejects_unknown_function(cities):
    with pytest.raises(SpecError, match="time_of_day"):
        add_fields(cities, [NewField("dt", "time_of_day")])


def test_messages_omit_nulls_and_preserve_requested_field_order(cities):
    messages_df = to_messages(
        cities.filter("id <= 2"), ["n", "city"], key="city", headers=["id"]
    )
    assert {
        (row.key, row.value, row.headers["id"]) for row in messages_df.collect()
    } == {
        ("", '{"n":0,"city":""}', "1"),
        (None, "{}", "2"),
    }


def test_messages_use_minimal_json_escaping(spark):
    text = '"\\/\n\x1f\N{LATIN SMALL LETTER E WITH ACUTE}\N{GRINNING FACE}'
    escaped = '\\"\\\\/\\n\\u001F\N{LATIN SMALL LETTER E WITH ACUTE}\N{GRINNING FACE}'
    assert_same_rows(
        to_messages(make_df(spark, [(text,)], "t string")),
        [(None, f'{{"t":"{escaped}"}}', None)],
    )
