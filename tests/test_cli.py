from __future__ import annotations

import json
from pathlib import Path

import pytest

from recordflow import SinkFailure, Vocabulary
from recordflow.cli import REFUSED, main
from recordflow.jobs.event_tables import DAY_COLUMN, with_arrival_day
from recordflow.plans import person
from recordflow.sinks.files import json_files
from recordflow.streaming import bursts, error_counts, topics
from tests.awkward_tables import SCHEMAS
from tests.support import (
    MISSING_AGE_LINE,
    VALID_LINE,
    blocked,
    column,
    make_events_df,
    make_df,
    make_lines_df,
    march_datetime,
    read_stored_lines,
    upload_file,
)

STRICT = Vocabulary(strict=True)


@pytest.fixture
def launch(spark, endpoints, capsys):
    upload_file(endpoints, "hr/a.jsonl", VALID_LINE, MISSING_AGE_LINE)

    def run(command, *options):
        status = main([command, "--base", endpoints.base, *options])
        return status, capsys.readouterr().out

    return run


def test_run_reports_record_count_per_sink(launch):
    status, output = launch("run")
    assert status == 0
    assert [
        (line["sink"], line["records"]) for line in map(json.loads, output.splitlines())
    ] == [
        ("raw-ok", 1),
        ("raw-ko", 1),
    ]


def test_run_raises_on_write_failure(launch, endpoints):
    with blocked(endpoints.location("topics")), pytest.raises(SinkFailure):
        launch("run")


@pytest.mark.parametrize("command", ["run", "check", "watch"])
def test_invalid_flow_sets_exit_status(launch, tmp_path, command):
    metadata = tmp_path / "flows.json"
    metadata.write_text(
        json.dumps({"dataflows": [person.METADATA]}).replace("notNull", "notnull")
    )
    status, output = launch(
        command, "--metadata", str(metadata), "--vocabulary", f"{__name__}:STRICT"
    )
    assert status == REFUSED
    assert "notnull" in output


@pytest.mark.parametrize("command", ["run", "check"])
def test_unused_source_requires_allow_flag(spark, launch, endpoints, tmp_path, command):
    metadata, (source,) = tmp_path / "flows.json", person.METADATA["sources"]
    metadata.write_text(
        json.dumps(
            person.METADATA | {"sources": [source, source | {"name": "forgotten"}]}
        )
    )
    status, output = launch(command, "--metadata", str(metadata))
    assert (
        status,
        "forgotten" in output,
        person.read_published_messages(spark, endpoints).count(),
    ) == (REFUSED, True, 0)
    assert (
        launch(command, "--metadata", str(metadata), "--allow-unused-sources")[0] == 0
    )


def test_check_previews_untruncated_records_and_writes_nothing(
    spark, launch, endpoints
):
    long_name = "n" * 500
    upload_file(endpoints, "hr/b.jsonl", json.dumps({"name": long_name}))
    status, output = launch("check", "--preview")
    assert status == 0
    assert all(
        text in output
        for text in (
            "validation_ok",
            "Ada",
            "validation_ko",
            long_name,
            "Error: null field",
        )
    )
    assert person.read_published_messages(spark, endpoints).count() == 0


def test_check_counts_failures_per_rule_and_writes_nothing(spark, launch, endpoints):
    *rule_stats, _accepted = map(json.loads, launch("check", "--count")[1].splitlines())
    assert [
        (stats["field"], stats["failures"], stats["failure_rate"])
        for stats in rule_stats
    ] == [
        ("office", 0, 0),
        ("age", 1, 0.5),
    ]
    assert person.read_discards(spark, endpoints).count() == 0


@pytest.mark.parametrize("command", ["watch", "new-files"])
def test_incremental_commands_process_each_file_once(spark, launch, endpoints, command):
    assert [launch(command)[0] for _ in range(2)] == [0, 0]
    assert column(person.read_published_messages(spark, endpoints), "value") == [
        VALID_LINE
    ]


@pytest.fixture
def launch_on(launch, endpoints):
    """Return a function that runs a command on a DataFrame and parses its JSON output, if any."""

    def run(input_df, command, *options):
        input_df.write.parquet(endpoints.location(f"tables/{command}"))
        status, output = launch(command, "--input", f"tables/{command}", *options)
        assert status == 0
        return output and json.loads(output)

    return run


@pytest.fixture
def feed(spark):
    """Return one valid event, its duplicate, and three events with a null age."""
    return make_events_df(
        spark,
        {},
        {"event_id": 1},
        *[{"age": None, "event_time": march_datetime(1)}] * 3,
    )


@pytest.mark.parametrize(
    ("command", "reported"),
    [
        ("original-files", {"skipped_files": 1, "messages": 1, "discards": 2}),
        ("gate", {"files": {"accepted": 2, "held": 1}}),
        ("quarantine", {"lines": {"discard": 1, "message": 2, "quarantine": 1}}),
    ],
)
def test_line_commands_report_counts(spark, launch_on, command, reported):
    # The malformed line is synthetic test data.
    assert (
        launch_on(
            make_lines_df(
                spark,
                a=[VALID_LINE],
                again=[VALID_LINE],
                broken=[MISSING_AGE_LINE, "junk"],
            ),
            command,
        )
        == reported
    )


@pytest.mark.parametrize(
    ("command", "reported"),
    [
        ("publish-changes", {"messages": 1}),
        ("merge-registry", {"persons": {"inserted": 1}}),
    ],
)
def test_event_commands_report_counts(launch_on, feed, command, reported):
    assert launch_on(feed, command) == reported


def test_streaming_discards_can_be_replayed(spark, launch_on, feed, endpoints):
    launch_on(feed, "route-events")
    fixes = make_df(
        spark, [(1, 3, "age", "44", march_datetime(2))], SCHEMAS["person_fixes"]
    )
    assert launch_on(fixes, "replay") == {"released": 1, "kept": 2}
    assert column(person.read_published_messages(spark, endpoints), "key") == ["1", "3"]


def test_stored_events_can_be_erased(spark, launch_on, feed):
    assert launch_on(feed, "store-events") == {"stored": {"raw-ok": 2, "raw-ko": 3}}
    requests = make_df(
        spark, [(0, "person", 0, march_datetime(2), "Ada", None)], SCHEMAS["topic_log"]
    )
    assert launch_on(requests, "erase") == {"erased": {"raw-ok": 2, "raw-ko": 3}}


def test_backfill_loads_rules_from_file(spark, launch_on, feed, endpoints, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"field": "contact", "validations": ["notNull"]}])
    )
    options = (
        "--table",
        "discards",
        "--validations",
        str(rules_path),
        "--rule-version",
        "v2",
    )
    assert launch_on(
        feed, "backfill", *options, "--days", "2025-03-01", "2025-03-02"
    ) == {"discards": 5}
    assert (
        column(spark.read.parquet(endpoints.location("discards")), "rule_version")
        == ["v2"] * 5
    )


def test_compact_archives_each_discard_once(launch, feed, endpoints):
    json_files(endpoints.location("json"), [DAY_COLUMN]).write(
        person.split_by_validity(with_arrival_day(feed)).invalid
    )
    outputs = [
        launch("compact", "--folder", "json", "--archive", "archive")[1]
        for _ in range(2)
    ]
    assert [json.loads(output)["archived"] for output in outputs] == [3, 0]
    launch(
        "compact",
        "--folder",
        "json",
        "--archive",
        "archive",
        "--removable",
        "removable",
    )
    replaced_files = [
        f"file:{file}"
        for file in sorted(Path(endpoints.location("json")).rglob("part-*"))
    ]
    assert read_stored_lines(endpoints.location("removable")) == replaced_files


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("count-errors", error_counts.hourly_error_counts),
        ("alert-on-bursts", bursts.all_bursts),
    ],
)
def test_event_stream_commands_count_discards(
    spark, launch_on, feed, endpoints, command, result
):
    launch_on(feed, command)
    assert column(result(spark, endpoints), "discards") == [3]


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("validate-messages", topics.validated_messages),
        ("keep-latest-messages", topics.latest_messages),
    ],
)
def test_message_stream_commands_write_messages(
    spark, launch_on, endpoints, command, result
):
    launch_on(
        make_df(
            spark,
            [(0, "person", 0, march_datetime(1), "Ada", VALID_LINE)],
            SCHEMAS["topic_log"],
        ),
        command,
    )
    assert column(result(spark, endpoints), "msg_key") == ["Ada"]


def test_query_writes_result_to_output_path(spark, awkward, tmp_path):
    output = str(tmp_path / "summary")
    assert (
        main(["query", "summarize_rejects", "--data", awkward, "--output", output]) == 0
    )
    assert spark.read.parquet(output).filter("grain = 'all'").count() == 1


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["preview_branches"] == "Up to 20 whole events of each branch."
    assert "load_table" not in descriptions


def test_query_accepts_date_and_path_parameters(spark, awkward, tmp_path):
    command = ["query", "suggest_rules", "--data", awkward]
    rules_path = tmp_path / "rules.json"
    assert (
        main(
            [
                *command,
                "--set",
                "later_from=2000-01-01",
                "--set",
                f"validations_file={rules_path}",
            ]
        )
        == 0
    )
    assert json.loads(rules_path.read_text()) == []
    with pytest.raises(SystemExit, match="later_from"):
        main([*command, "--set", "since=2000-01-01"])
