"""Test JSON Lines parsing on synthetic data, much of it intentionally malformed."""

from __future__ import annotations

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow import Validation, validate
from recordflow.functions.json_text import mask_values
from recordflow.functions.rules import readable
from recordflow.plans import person
from recordflow.reports.members import (
    count_member_kinds,
    count_member_sets,
    infer_json_field_types,
)
from recordflow.sources.json_lines import (
    infer_schema,
    parse_lines,
    read_records,
    with_parsed_record,
)
from tests.awkward_tables import LINES
from tests.support import (
    MISSING_AGE_LINE,
    VALID_LINE,
    assert_same_rows,
    column,
    make_df,
    upload_file,
)


def lines(spark, texts):
    return make_df(spark, [(text,) for text in texts], "line string")


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def mutants():
    """Return fuzz inputs: every prefix and suffix of a record, thousands of random mutations of it, and `LINES`."""
    record = (
        '{"name":"A\\"}b","x":[1,{"age":2}],"age":31,"y":{"z":null},"office":"RIO"}'
    )
    rng = random.Random(0)
    texts = {
        part
        for offset in range(len(record))
        for part in (record[:offset], record[offset:])
    }
    for _ in range(6000):
        text = record
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *'{}[]",:\\ 0.\t'])
                + text[position + rng.randint(0, 2) :]
            )
        texts.add(text)
    return sorted({*texts, *LINES})


def test_parsed_records_match_strict_parser(spark, mutants):
    for row in with_parsed_record(
        lines(spark, mutants), "line", person.SCHEMA
    ).collect():
        fields = parse_json_object(row.line)
        assert row.is_object == (fields is not None), row.line
        name = (fields or {}).get("name")
        age = (fields or {}).get("age")
        is_bigint = type(age) is int and -(2**63) <= age < 2**63
        assert (row.age, row.mistyped) == (
            age if is_bigint else None,
            age is not None and not is_bigint,
        ), row.line
        if name is None or isinstance(name, str):
            assert row.name == name, row.line


def test_field_names_and_types_match_strict_parser(spark, mutants):
    type_names = {
        str: "string",
        dict: "struct",
        list: "array",
        bool: "boolean",
        float: "double",
        int: "bigint",
    }

    def infer_type(value):
        overflows_bigint = type(value) is int and not -(2**63) <= value < 2**63
        return (
            None
            if value in (None, "")
            else "decimal" if overflows_bigint else type_names[type(value)]
        )

    objects = {
        text: parse_json_object(text)
        for text in mutants
        if parse_json_object(text) is not None
    }
    expected_types = [
        (text, name, infer_type(value), 1)
        for text, fields in objects.items()
        for name, value in fields.items()
    ]
    expected_corrupt = [
        (text, "_corrupt_record", "string", 1)
        for text in mutants
        if text not in objects
    ]
    assert_same_rows(
        count_member_kinds(lines(spark, mutants), "line"),
        expected_types + expected_corrupt,
    )
    expected_names = [(text, list(fields), 1) for text, fields in objects.items()]
    assert_same_rows(count_member_sets(lines(spark, mutants), "line"), expected_names)


def test_mask_values_preserves_field_names_types_and_syntax_errors(spark):
    expected = {
        '{"a2" : "x\\"y:\\u00e9","b":[-20.75e12,0,""],"c":null} ': '{"a2" : "1","b":[-1.1e1,0,""],"c":null} ',
        '{"a":7,"b":9223372036854775808,"c":7}': '{"a":1,"b":9223372036854775808,"c":7}',
        '{"a":007}': '{"a":001}',
        '{"a":"\\x"}': '{"a":"\\x"}',
        '{"a":"\t"}': '{"a":"\t"}',
        '{"a":"cut o': None,
    }
    assert_same_rows(
        lines(spark, expected).select("line", mask_values(F.col("line"))),
        list(expected.items()),
    )


def test_single_outlier_among_same_shape_lines_widens_inferred_type(spark):
    texts = [
        *(f'{{"age":{age},"id":{age}}}' for age in range(1, 100)),
        '{"age":1.5,"id":9223372036854775808}',
    ]
    types_df = infer_json_field_types(
        lines(spark, texts).selectExpr("'hr' AS folder", "line")
    )
    assert_same_rows(
        types_df, [("hr", "age", "double", 100), ("hr", "id", "decimal", 100)]
    )


def test_non_string_values_in_string_fields_are_read_as_json_text(spark):
    records_df = parse_lines(
        lines(spark, ['{"name": {"a": [1, true]}, "office": 344}']), person.SCHEMA
    )
    assert_same_rows(records_df, [('{"a":[1,true]}', None, "344")])


def test_numbers_in_string_fields_keep_original_formatting(spark):
    numbers = [
        "12345678.9",
        "1.50",
        "1e400",
        "-0",
        "2E-3",
        "0.1234567890123456789012",
        '{"a 1.0":[1.10,"2.50 \\" 3"]}',
    ]
    texts = [
        f'{{"x":"7.0\\\\","age":1, "name": {number} ,"office":"1.50"}}'
        for number in numbers
    ]
    assert_same_rows(
        parse_lines(lines(spark, texts), person.SCHEMA),
        [(number, 1, "1.50") for number in numbers],
    )


def test_input_field_cannot_spoof_end_of_record_sentinel(spark):
    spoofed_line = '{"age":1,"_recordflow_end":true} junk'
    valid_line = '{"age":5,"_recordflow_end":"x","_corrupt_record":"y"}'
    records_df = parse_lines(
        lines(spark, [spoofed_line, valid_line]), person.SCHEMA, unfit_as="unfit"
    )
    assert_same_rows(
        records_df, [(None, None, None, spoofed_line), (None, 5, None, None)]
    )


def test_duplicate_key_is_counted_once_per_line(spark):
    lines_df = lines(spark, ['{"age":1,"age":2.5}', '{"age":3}']).selectExpr(
        "'hr' AS folder", "line"
    )
    assert_same_rows(infer_json_field_types(lines_df), [("hr", "age", "double", 2)])


def test_reuploaded_discard_preserves_corrupt_record_value(spark, endpoints):
    path = upload_file(
        endpoints,
        "hr/a.jsonl",
        '{"_corrupt_record":"old junk"}',
        '{"_corrupt_record":7}',
        "new junk",
    )
    assert column(read_records(spark, str(path)), "_corrupt_record") == [
        "7",
        "new junk",
        "old junk",
    ]


def test_long_line_is_not_truncated(spark):
    name = '\\"x' * 300_000
    lines_df = lines(spark, [json.dumps({"name": name, "age": 1})])
    assert_same_rows(parse_lines(lines_df, person.SCHEMA), [(name, 1, None)])
    assert_same_rows(
        count_member_kinds(lines_df, "line").drop("line"),
        [("name", "string", 1), ("age", "bigint", 1)],
    )


def test_readable_rule_rejects_malformed_lines(spark):
    schema = StructType.fromDDL("office string, _corrupt_record string")
    records_df = parse_lines(lines(spark, [VALID_LINE, "junk", " "]), schema)
    assert validate(records_df, [Validation("office", ["notEmpty"])]).valid.count() == 2
    invalid_df = validate(
        records_df,
        [Validation("_corrupt_record", ["readable"])],
        {"readable": readable()},
    ).invalid
    assert column(invalid_df, "_corrupt_record") == ["junk"]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([VALID_LINE, MISSING_AGE_LINE, ""], "age bigint, name string, office string"),
        (['{"a":1}', '{"a":1.5}'], "a double"),
        (['{"a":1}', '{"a":2.0}'], "a double"),
        (['{"a":1}', '{"a":1e3}'], "a double"),
        (['{"a":1}', '{"a":123456789012345678901234}'], "a decimal(24,0)"),
        (['{"a":1}', '{"a":true}'], "a string"),
        (['{"a":1}', '{"a":""}'], "a string"),
        (['{"a":null,"b":[],"c":{}}'], "a string, b array<string>, c string"),
        (
            ['{"a":{"y":[1]}}', '{"a":{"x":true}}'],
            "a struct<x boolean, y array<bigint>>",
        ),
        (['{"OBJECT<`":1,"select":1}'], "`OBJECT<``` bigint, select bigint"),
        (['{"a":1}', "[1]", '{"b":1} junk'], "_corrupt_record string, a bigint"),
        (['{"a":1}', '{"A":1}'], "A bigint, a bigint"),
        ([], "_corrupt_record string"),
    ],
)
def test_schema_inference(spark, endpoints, texts, expected):
    assert infer_schema(
        spark, str(upload_file(endpoints, "hr/a.jsonl", *texts))
    ) == StructType.fromDDL(expected)


def test_field_names_are_case_sensitive(spark, endpoints):
    records_df = read_records(
        spark, str(upload_file(endpoints, "hr/a.jsonl", '{"age":1,"Age":"old"}'))
    )
    assert records_df.first().asDict() == {"Age": "old", "age": 1}


def test_read_records_handles_gzip_bom_and_crlf(spark, tmp_path):
    (tmp_path / "a.jsonl.gz").write_bytes(gzip.compress(VALID_LINE.encode()))
    (tmp_path / "b.jsonl").write_bytes(
        f"{VALID_LINE}\r\n\r\n{VALID_LINE}".encode("utf-8-sig")
    )
    assert_same_rows(
        read_records(spark, f"{tmp_path}/*", person.SCHEMA), [("Ada", 31, "RIO")] * 3
    )


def test_drop_folder_records_include_folder_and_file_name(spark, endpoints):
    names = ["a b+c%41.jsonl", "k=v", "\N{LATIN SMALL LETTER N WITH TILDE}#?.json"]
    for name in names:
        upload_file(endpoints, f"hr/{name}", VALID_LINE)
    upload_file(endpoints, "hr/large.jsonl/part-0", VALID_LINE)
    upload_file(endpoints, "hr/large.jsonl/part-1", VALID_LINE)
    upload_file(endpoints, "hr/.hidden", VALID_LINE)

    records_df = person.get_drop_folder(endpoints).records(spark, person.SCHEMA)
    assert_same_rows(
        records_df.select("folder", "file_name"),
        [("hr", name) for name in names + ["large.jsonl"] * 2],
    )


def test_drop_folder_reads_top_level_files(spark, endpoints):
    upload_file(endpoints, "loose.jsonl", VALID_LINE)
    assert_same_rows(
        person.get_drop_folder(endpoints).lines(spark),
        [("loose.jsonl", "loose.jsonl", VALID_LINE)],
    )


@pytest.mark.parametrize(
    ("pattern", "names"),
    [
        ("*/*.jsonl", ["a1.jsonl", "b2.jsonl"]),
        ("{hr,x}/[ab]?.*", ["a1.jsonl", "a3.JSONL"]),
        ("none/*", []),
    ],
)
def test_glob_patterns_filter_uploads(spark, endpoints, pattern, names):
    for path in ("hr/a1.jsonl", "portal/b2.jsonl", "hr/a3.JSONL"):
        upload_file(endpoints, path, VALID_LINE)
    assert (
        column(
            person.get_drop_folder(endpoints).records(spark, person.SCHEMA, pattern),
            "file_name",
        )
        == names
    )
