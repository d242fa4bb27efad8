"""Tests for file ingestion jobs. The malformed lines are synthetic test data."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from recordflow.jobs import gate, new_files, original_files, person_files, quarantine
from recordflow.plans import person
from recordflow.reports.resent_files import compute_file_novelty, resent_files
from tests.support import (
    EMPTY,
    EMPTY_OFFICE_LINE,
    MISSING_AGE_LINE,
    NULL,
    VALID_LINE,
    assert_same_rows,
    blocked,
    column,
    make_lines_df,
    read_stored_lines,
    upload_file,
)


def test_routes_each_drop_folder_record_to_exactly_one_sink(spark, endpoints):
    upload_file(endpoints, "hr/a.jsonl", VALID_LINE, VALID_LINE, "", EMPTY_OFFICE_LINE)
    upload_file(endpoints, "portal/a.jsonl", f"[{VALID_LINE},{VALID_LINE}]")
    person_files.route_drop_folder(spark, endpoints)
    assert_same_rows(
        person_files.read_routed_records(spark, endpoints),
        [
            *[("raw-ok", VALID_LINE, None, None, None, None)] * 2,
            ("raw-ko", None, "Cy", 39, "", [("office", EMPTY)]),
            ("raw-ko", None, None, None, None, [("age", NULL)]),
        ],
    )
    corrupt_record = json.loads(
        read_stored_lines(person.get_discard_files(endpoints).location)[0]
    )
    assert corrupt_record["_corrupt_record"] == f"[{VALID_LINE},{VALID_LINE}]"


def test_discards_are_isolated_per_source(spark, endpoints):
    upload_file(endpoints, "hr/a.jsonl", VALID_LINE, MISSING_AGE_LINE, '{"office":""}')
    upload_file(endpoints, "portal/a.jsonl", EMPTY_OFFICE_LINE)
    upload_file(endpoints, "quiet/a.jsonl", "")
    for _run in range(2):
        source_counts = person_files.route_each_source(spark, endpoints)
        assert_same_rows(
            source_counts,
            [
                ("hr", 3, 1, 2, 1, 2),
                ("portal", 1, 0, 1, 1, 0),
                ("quiet", 0, 0, 0, 0, 0),
            ],
        )


def test_discards_preserve_all_fields_with_inferred_schema(spark, endpoints):
    upload_file(
        endpoints,
        "hr/a.jsonl",
        '{"age":""}',
        '{"age":1,"fax":null}',
        '{"tags":[],"home":{"office":""}}',
        "junk",
    )
    assert_same_rows(
        person_files.route_with_inferred_schemas(spark, endpoints),
        [
            ("hr", "age", 2, 0),
            ("hr", "tags", 0, 1),
            ("hr", "home", 0, 1),
            ("hr", "_corrupt_record", 0, 1),
        ],
    )
    errors = '"arraycoderrorbyfield":[{"field":"age","error":"Error: null field"}]'
    assert read_stored_lines(
        endpoints.location(person_files.DISCARDS_BY_SOURCE_PATH)
    ) == [
        f'{{"_corrupt_record":"junk",{errors}}}',
        f'{{"home":{{"office":""}},"tags":[],{errors}}}',
    ]


def test_processes_only_new_files_regardless_of_name_or_mtime(spark, endpoints):
    upload_file(endpoints, "hr/b-20250310.jsonl", VALID_LINE, MISSING_AGE_LINE)
    assert new_files.route_new_files(spark, endpoints) == 1
    assert new_files.route_new_files(spark, endpoints) == 2
    os.utime(
        upload_file(endpoints, "hr/a-20010101.jsonl", VALID_LINE, VALID_LINE),
        (1e9, 1e9),
    )
    upload_file(endpoints, "portal/b-20250310.jsonl", "")
    new_files.route_new_files(spark, endpoints)
    assert_same_rows(
        new_files.get_processed_files(spark, endpoints),
        [
            ("hr", "b-20250310.jsonl", 1, 1, 1),
            ("hr", "a-20010101.jsonl", 3, 2, 0),
            ("portal", "b-20250310.jsonl", 3, 0, 0),
        ],
    )


def test_failed_run_is_retried_without_data_loss_or_duplicates(spark, endpoints):
    upload_file(endpoints, "hr/a.jsonl", VALID_LINE, MISSING_AGE_LINE)
    with blocked(endpoints.location("data/output")), pytest.raises(
        StreamingQueryException
    ):
        new_files.route_new_files(spark, endpoints)
    upload_file(endpoints, "hr/b.jsonl", VALID_LINE)
    new_files.route_new_files(spark, endpoints)
    assert_same_rows(
        new_files.get_processed_files(spark, endpoints),
        [("hr", "a.jsonl", 2, 1, 1), ("hr", "b.jsonl", 2, 1, 0)],
    )


def test_routes_unparseable_lines_only_to_quarantine(spark, endpoints):
    quarantine.route_with_quarantine(
        make_lines_df(
            spark, a=[VALID_LINE, "", MISSING_AGE_LINE, '{"cut', '{"age":"3"}']
        ),
        endpoints,
    )
    quarantined_lines = map(
        json.loads, read_stored_lines(endpoints.location(quarantine.QUARANTINE_PATH))
    )
    assert [
        (line["file_name"], line["line_no"], line["reason"], line["raw_line"])
        for line in quarantined_lines
    ] == [
        ("a", 4, "malformed", '{"cut'),
        ("a", 5, "mistyped age", '{"age":"3"}'),
    ]
    assert column(person.read_published_messages(spark, endpoints), "value") == [
        VALID_LINE
    ]
    assert column(
        person.read_discards(spark, endpoints, job=quarantine.JOB), "name"
    ) == ["Bo"]


def test_held_file_is_stored_unchanged_and_not_published(spark, endpoints):
    over_threshold_lines = [VALID_LINE, " ", VALID_LINE, VALID_LINE, EMPTY_OFFICE_LINE]
    gate_results = gate.gate_files(
        make_lines_df(
            spark,
            fifth=[VALID_LINE] * 4 + [MISSING_AGE_LINE],
            quarter=over_threshold_lines,
            blank=[""],
        ),
        endpoints,
    )
    assert_same_rows(
        gate_results.drop("folder"),
        [
            ("fifth", 5, 1, "accepted", 4),
            ("quarter", 4, 1, "held", 0),
            ("blank", 0, 0, "empty", 0),
        ],
    )
    assert person.read_published_messages(spark, endpoints).count() == 4
    assert column(
        person.read_discards(spark, endpoints, job=gate.JOB_NAME), "name"
    ) == ["Bo"]
    held_df = spark.read.parquet(endpoints.location(gate.HOLDING_PATH))
    assert [
        row.line for row in held_df.orderBy("line_no").collect()
    ] == over_threshold_lines


def test_line_table_jobs_do_not_modify_shared_discards(spark, endpoints):
    upload_file(endpoints, "hr/a.jsonl", EMPTY_OFFICE_LINE)
    new_files.route_new_files(spark, endpoints)
    for job in (
        gate.gate_files,
        quarantine.route_with_quarantine,
        original_files.route_original_files,
    ):
        job(make_lines_df(spark, a=[VALID_LINE] * 4 + [MISSING_AGE_LINE]), endpoints)
    assert column(person.read_discards(spark, endpoints), "name") == ["Cy"]
    for job in (gate.JOB_NAME, quarantine.JOB, original_files.JOB):
        assert column(person.read_discards(spark, endpoints, job=job), "name") == ["Bo"]


def test_detects_duplicate_files_spanning_multiple_line_blocks(spark):
    lines = [str(i) for i in range(20)]
    swapped_blocks = lines[:3] + lines[7:11] + lines[3:7] + lines[11:]
    distinct_files = {
        "swapped": swapped_blocks,
        "last": [*lines[:-1], "x"],
        "pairs": ["x", "x"],
        "other": ["y", "y"],
    }
    for line_no_expr in ("line_no", "if(file_name = 'a', line_no, 3 * line_no - 7)"):
        lines_df = make_lines_df(spark, a=lines, b=lines, **distinct_files).withColumn(
            "line_no", F.expr(line_no_expr)
        )
        duplicates_df = resent_files(lines_df, block_bits=2).filter("is_resend")
        assert_same_rows(
            duplicates_df.select("file_name", "line_count", "original_name"),
            [("b", 20, "a")],
        )


def test_duplicate_file_is_recorded_as_skipped_and_not_published(spark, endpoints):
    lines_df = make_lines_df(
        spark,
        a=[VALID_LINE, MISSING_AGE_LINE],
        b=[VALID_LINE, MISSING_AGE_LINE],
        reordered=[MISSING_AGE_LINE, VALID_LINE],
    )
    assert_same_rows(
        original_files.route_original_files(lines_df, endpoints), [("hr", 1, 2, 2)]
    )
    assert_same_rows(
        spark.read.parquet(endpoints.location(original_files.SKIPPED_PATH)),
        [("hr", "b", 2, "a")],
    )


def test_reordered_and_truncated_resends_are_flagged_as_stale(spark):
    lines = [f"record {i}" for i in range(40)]
    lines_df = make_lines_df(
        spark,
        a=lines,
        cut=[*lines[:25], "rec"],
        half_new=[lines[0], "", "new"],
        reordered=lines[::-1],
    )
    assert_same_rows(
        compute_file_novelty(lines_df).drop("folder"),
        [
            ("a", 40, 40, None, 0, False),
            ("cut", 26, 1, "a", 25, True),
            ("half_new", 2, 1, "a", 1, False),
            ("reordered", 40, 0, "a", 40, True),
        ],
    )
