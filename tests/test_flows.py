from __future__ import annotations

import copy
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from recordflow import (
    Dataflow,
    Endpoints,
    FileFormat,
    SinkFailure,
    SpecError,
    Vocabulary,
    parse_flow,
    run_flow,
)
from recordflow.frames import MAX_CACHE_BYTES_KEY
from recordflow.functions.derived import expression
from recordflow.functions.rules import in_range
from recordflow.jobs.chained import REVIEW_CHAIN_METADATA, run_chain
from recordflow.jobs.configured import run_flow_table, run_flows
from recordflow.operators.validate import add_errors_to_schema
from recordflow.plans import person
from recordflow.plans.spec import FileSink, Flow, Source, get_flow_specs
from recordflow.session import clone_session
from recordflow.streaming.routing import start_flow_streams
from tests.support import (
    EMPTY,
    EMPTY_OFFICE_LINE,
    MISSING_AGE_LINE,
    NULL,
    VALID_LINE,
    assert_same_rows,
    blocked,
    column,
    make_df,
    get_physical_plan,
    read_stored_lines,
    upload_file,
)


@pytest.fixture
def endpoints(endpoints):
    upload_file(
        endpoints, "people.jsonl", EMPTY_OFFICE_LINE, MISSING_AGE_LINE, VALID_LINE
    )
    return endpoints


def make_flow_metadata(overrides: dict[str, object]) -> dict:
    """The person flow's metadata with new values at paths such as `sinks.1.format`."""
    metadata = copy.deepcopy(person.METADATA)
    for path, value in overrides.items():
        *parent_keys, leaf_key = (
            int(part) if part.isdigit() else part for part in path.split(".")
        )
        node = metadata
        for part in parent_keys:
            node = node[part]
        node[leaf_key] = value
    return metadata


def outputs(endpoints) -> list[Path]:
    return [
        path
        for path in Path(endpoints.base).rglob("*")
        if path.is_file() and path.name != "people.jsonl"
    ]


def test_person_flow_runs_with_inferred_schema(spark, endpoints):
    run = run_flow(
        spark, parse_flow(make_flow_metadata({"sources.0.schema": None})), endpoints
    )
    assert column(run.stored("raw-ok"), "value") == [
        '{"name":"Ada","age":31,"office":"RIO"}'
    ]
    assert read_stored_lines(
        endpoints.base + "/data/output/discards/person/raw-ko"
    ) == [
        '{"age":39,"name":"Cy","office":"","arraycoderrorbyfield":[{"field":"office","error":"Error: empty field"}]}',
        '{"name":"Bo","office":"RIO","arraycoderrorbyfield":[{"field":"age","error":"Error: null field"}]}',
    ]
    assert run.deliveries == [
        ("raw-ok", "person", 1, 1),
        ("raw-ko", "/data/output/discards/person/raw-ko", 2, 1),
    ]


def test_rerun_appends_to_topic_and_overwrites_discards(spark, endpoints):
    run_flow(spark, person.flow(), endpoints)
    upload_file(endpoints, "people.jsonl", VALID_LINE, MISSING_AGE_LINE)
    run = run_flow(spark, person.flow(), endpoints)
    assert run.stored("raw-ok").count() == 2
    assert column(run.stored("raw-ko"), "name") == ["Bo"]


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"sinks.1.input": "check_ko"}, "unknown input 'check_ko'"),
        (
            {"transformations.0.params.input": "ok_with_date"},
            "unknown input 'ok_with_date'",
        ),
        (
            {"transformations.0.params.validations.0.field": "ofice"},
            "unknown field 'ofice'",
        ),
        ({"transformations.0.type": "filter"}, "unknown type 'filter'"),
        (
            {"transformations.1.params.addFields.0.function": "today"},
            "unknown function 'today'",
        ),
        ({"transformations.1.name": "validation_ok"}, "given twice"),
        ({"sources.0.format": "EXCEL"}, "unknown format 'EXCEL'"),
        ({"sources.0.schema": "name strung"}, "unreadable schema"),
        ({"sources.0.path": "hr/x[.jsonl"}, "no valid pattern"),
        ({"sources.0.path": "{hr,portal/*"}, "no valid pattern"),
        ({"sources": "people"}, "must be a list"),
        ({"sinks.0": 7}, "expected an object"),
        ({"sinks.0.topics": ["../up"]}, "would refuse"),
        ({"sinks.0.key": "badge"}, "unknown message field 'badge'"),
        ({"sinks.1.format": "EXCEL"}, "unknown format 'EXCEL'"),
        ({"sinks.1.saveMode": "SWAP"}, "unknown save mode 'SWAP'"),
        ({"sinks.1.partitionBy": ["day"]}, "unknown partition column 'day'"),
        ({"sinks.1.paths": ["/../"]}, "no folder of its own"),
        ({"sinks.1.name": ""}, "no folder of its own"),
        ({"sinks.1.paths": ["/a/", "a//"]}, "would replace"),
        ({"sinks.1.paths": ["/a/raw-ko/inner/", "/a/"]}, "would replace"),
        (
            {"sinks.1.paths": ["/data/input/"], "sinks.1.name": "events"},
            "would replace",
        ),
    ],
)
def test_invalid_flow_is_rejected_before_any_write(
    spark, endpoints, changes, complaint
):
    with pytest.raises(SpecError, match=complaint):
        run_flow(spark, parse_flow(make_flow_metadata(changes)), endpoints, run_id="r")
    assert outputs(endpoints) == []


def test_custom_rules_functions_and_formats_resolve_by_name(spark, endpoints):
    overrides = {
        "transformations.0.params.validations.1.validations": ["young"],
        "transformations.1.params.addFields.0": {"name": "name", "function": "shout"},
        "sinks.1.format": "xml",
    }
    formats = {"xml": FileFormat("xml", {"rowTag": "person"})}
    vocabulary = Vocabulary(
        {"young": in_range(0, 35)}, {"shout": expression("upper(name)")}, formats
    )
    run = run_flow(
        spark,
        parse_flow(make_flow_metadata(overrides)),
        endpoints,
        vocabulary=vocabulary,
    )
    assert [
        json.loads(value)["name"] for value in column(run.stored("raw-ok"), "value")
    ] == ["ADA", "BO"]
    assert column(run.stored("raw-ko"), "name") == ["Cy"]


def test_function_referencing_missing_column_is_rejected(spark, endpoints):
    flow = parse_flow(
        make_flow_metadata({"transformations.1.params.addFields.0.function": "badge"})
    )
    with pytest.raises(SpecError, match="doesn't fit"):
        Dataflow(
            spark,
            flow,
            endpoints,
            vocabulary=Vocabulary(functions={"badge": expression("badge_no")}),
        )


@pytest.mark.parametrize("file_format", ["parquet", "ORC", "json", "csv"])
def test_source_reads_supported_file_formats(spark, endpoints, file_format):
    people_df = make_df(
        spark,
        [("Ada", 31, "RIO"), ("Bo", None, "RIO")],
        "name string, age bigint, office string",
    )
    people_df.write.save(endpoints.location("in"), file_format, header=True)
    flow = replace(
        person.flow(),
        sources=[Source(person.SOURCE, "in", file_format, options={"header": "true"})],
    )
    assert [
        delivery.records for delivery in run_flow(spark, flow, endpoints).deliveries
    ] == [1, 1]


@pytest.mark.parametrize("file_format", ["CSV", "JSON", "JSONL", "ORC", "PARQUET"])
def test_sink_output_round_trips_as_source(spark, endpoints, file_format):
    rows = [
        ('say "hi", \\N\n', None, ""),
        ("\\N", None, None),
        (None, 3, ""),
        (" ", None, "\\"),
    ]
    people_df = make_df(spark, rows, "name string, age bigint, office string")
    person.route_records(
        people_df,
        endpoints,
        person.flow().with_sink(person.KO_SINK, format=file_format),
    )
    source = Source(
        "discards",
        person.DISCARD_PATH + person.KO_SINK,
        file_format,
        add_errors_to_schema(person.SCHEMA),
    )
    copy_flow = Flow(
        "again", [source], [], [FileSink("copy", "discards", ["/"], "PARQUET")]
    )
    run = run_flow(spark, copy_flow, endpoints)
    start_flow_streams(spark, copy_flow, endpoints)[0].awaitTermination()
    assert_same_rows(
        run.stored("copy"), person.split_by_validity(people_df).invalid.collect() * 2
    )


def test_unmatched_glob_delivers_no_records(spark, endpoints):
    run = run_flow(
        spark, parse_flow(make_flow_metadata({"sources.0.path": "/none/*"})), endpoints
    )
    assert [delivery.records for delivery in run.deliveries] == [0, 0]


@pytest.mark.parametrize("file_format", ["JSONL", "PARQUET"])
def test_schema_inference_fails_without_input_files(spark, endpoints, file_format):
    with pytest.raises(SpecError, match="selects no file"):
        Dataflow(
            spark, Flow("f", [Source("s", "/none/*", file_format)], [], []), endpoints
        )


def test_failed_write_reports_completed_sinks_and_clears_cache(spark, endpoints):
    output_path = endpoints.location("data/output")
    with blocked(output_path), pytest.raises(
        SinkFailure, match="completed sinks: raw-ok"
    ) as exc_info:
        run_flow(spark, person.flow(), endpoints)
    assert (exc_info.value.sink, exc_info.value.completed) == ("raw-ko", ("raw-ok",))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_resumed_run_skips_completed_writes_and_reuses_run_timestamp(spark, endpoints):
    flow = person.flow()
    copy_sink = FileSink(
        "copy", "ok_with_date", ["/early/", "/late/"], "PARQUET", "APPEND"
    )
    flow = replace(flow, sinks=[flow.sinks[0], copy_sink, flow.sinks[1]])
    with blocked(endpoints.location("late")), pytest.raises(SinkFailure):
        run_flow(spark, flow, endpoints, run_id="night")

    resumed = run_flow(spark, flow, endpoints, run_id="night")
    assert [delivery.attempt for delivery in resumed.deliveries] == [1, 1, 2, 2]
    assert resumed.stored("raw-ok").count() == 1
    first_timestamp, second_timestamp = column(resumed.stored("copy"), "dt")
    assert first_timestamp == second_timestamp

    data_files = {path for path in outputs(endpoints) if "progress" not in path.parts}
    assert (
        run_flow(spark, flow, endpoints, run_id="night").deliveries
        == resumed.deliveries
    )
    assert {
        path for path in outputs(endpoints) if "progress" not in path.parts
    } == data_files
    assert (
        run_flow(spark, flow, endpoints, run_id="next night").stored("raw-ok").count()
        == 2
    )


@pytest.mark.parametrize("mode", ["OVERWRITE", "APPEND", "IGNORE", "ERRORIFEXISTS"])
def test_failed_write_exposes_no_partial_output_and_is_resumable(
    spark, endpoints, mode
):
    flow = Flow(
        "f",
        [Source("s", "", cache=False)],
        [],
        [FileSink("out", "s", ["/"], "JSON", mode)],
    )
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id = 8, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(SinkFailure):
        run_flow(spark, flow, endpoints, inputs={"s": failing_df}, run_id="r")
    assert (
        Dataflow(spark, flow, endpoints, {"s": failing_df}).stored("out").count() == 0
    )
    assert (
        run_flow(spark, flow, endpoints, inputs={"s": spark.range(9)}, run_id="r")
        .stored("out")
        .count()
        == 9
    )


def test_resumed_errorifexists_write_preserves_preexisting_output(spark, endpoints):
    flow = Flow(
        "f",
        [Source("s", "")],
        [],
        [FileSink("out", "s", ["/"], "JSON", "ERRORIFEXISTS")],
    )
    run_flow(spark, flow, endpoints, inputs={"s": spark.range(1)})
    for _attempt in range(2):
        with pytest.raises(SinkFailure):
            run_flow(spark, flow, endpoints, inputs={"s": spark.range(5)}, run_id="r")
    assert read_stored_lines(endpoints.location("out")) == ['{"id":0}']


def test_rejected_flow_does_not_stop_other_flows(spark, endpoints):
    specs = [
        '{"name": "cut',
        json.dumps(make_flow_metadata({"sinks.1.saveMode": "SWAP"})),
        json.dumps(person.METADATA),
    ]
    report_df = run_flow_table(
        make_df(spark, list(enumerate(specs)), "flow_id bigint, spec string"),
        endpoints,
        None,
    )
    assert_same_rows(
        report_df,
        [
            (0, None, None, None),
            (1, None, None, None),
            (2, "raw-ok", "person", 1),
            (2, "raw-ko", "/data/output/discards/person/raw-ko", 2),
        ],
    )


@pytest.fixture
def text_scans(monkeypatch):
    """Capture the physical plan of each write that scans text files."""
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        plans.extend(plan for plan in [get_physical_plan(df)] if "Scan text" in plan)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return plans


def test_text_source_over_cache_limit_is_parsed_once(spark, endpoints, text_scans):
    run = run_flow(
        clone_session(spark, {MAX_CACHE_BYTES_KEY: "0"}), person.flow(), endpoints
    )
    assert len(text_scans) == 1
    assert (
        column(run.stored("raw-ok"), "value"),
        column(run.stored("raw-ko"), "name"),
    ) == ([VALID_LINE], ["Bo", "Cy"])


def test_drop_folder_flows_match_full_names_and_parse_uploads_once(
    spark, tmp_path, text_scans
):
    tmp_endpoints = Endpoints(str(tmp_path))
    upload_file(tmp_endpoints, "hr/a.jsonl", VALID_LINE, VALID_LINE)
    upload_file(tmp_endpoints, "hr/b[1].jsonl", VALID_LINE)
    for part in range(2):
        upload_file(tmp_endpoints, f"hr/large.jsonl/part-{part}", *[VALID_LINE] * 5)
    expected = dict.fromkeys(
        [
            "*",
            "hr",
            "*/*/*",
            "hr/?.jsonl",
            "hr/_.jsonl",
            "hr/%",
            "HR/*",
            "hr/x[.jsonl",
            "hr/\\",
        ],
        0,
    )
    expected |= {"hr/b[1].jsonl": 1, "*/*": 13, "h*/*a*.jsonl": 12}
    specs = [
        json.dumps(
            make_flow_metadata(
                {"sources.0.path": path, "sinks": person.METADATA["sinks"][:1]}
            )
        )
        for path in expected
    ]
    specs_df = make_df(spark, list(enumerate(specs)), "flow_id bigint, spec string")
    report_df = run_flow_table(
        specs_df, tmp_endpoints, None, person.get_drop_folder(tmp_endpoints)
    )
    assert_same_rows(
        report_df.select("flow_id", "records"), enumerate(expected.values())
    )
    assert len(text_scans) == 1


def test_errorifexists_conflict_rejects_only_conflicting_flows(spark, endpoints):
    exclusive_spec = make_flow_metadata({"sinks.1.saveMode": "ERRORIFEXISTS"})
    duplicate_path_spec = make_flow_metadata(
        {"sinks.1.saveMode": "ERRORIFEXISTS", "sinks.1.paths": ["/other/", "other//"]}
    )
    outcomes = run_flows(
        spark,
        [exclusive_spec, exclusive_spec, duplicate_path_spec, person.METADATA],
        endpoints,
        workers=4,
    )
    assert [bool(outcome.refusal) for outcome in outcomes] == [False, True, True, False]
    assert person.read_published_messages(spark, endpoints).count() == 2


def test_flow_table_has_no_row_limit(spark, endpoints, caplog):
    caplog.set_level("CRITICAL", "recordflow")
    malformed_specs_df = spark.range(10_001).selectExpr("id AS flow_id", "'{' AS spec")
    assert run_flow_table(malformed_specs_df, endpoints, None).count() == 10_001


def test_flows_that_share_a_folder_run_in_order(spark, endpoints):
    downstream_spec = make_flow_metadata(
        {
            "sources.0.path": "/data/output/discards/*/raw-ko",
            "sinks.1.paths": ["/second/"],
        }
    )
    outcomes = run_flows(
        spark, [person.METADATA, downstream_spec], endpoints, workers=2
    )
    assert [delivery.records for delivery in outcomes[1].deliveries] == [0, 2]


def test_chained_flows_preserve_records_and_drop_upstream_errors(spark, endpoints):
    special_chars = ' "a", \\N\r\n\N{SNOWMAN} '
    rows = [
        (1, None, None, ""),
        (2, special_chars, 3, None),
        (3, special_chars, None, "RIO"),
        (4, "", None, None),
        (5, "Ada", 3, ""),
    ]
    people_df = make_df(
        spark, rows, "event_id bigint, name string, age bigint, office string"
    )
    people_df.write.parquet(endpoints.location(person.EVENTS_PATH))
    assert_same_rows(
        run_chain(spark, REVIEW_CHAIN_METADATA, endpoints),
        [
            ("intake", "ko", *rows[0], [("name", NULL)]),
            ("staff", "ok", *rows[1], None),
            ("review", "ok", *rows[2], None),
            ("review", "ko", *rows[3], [("name", EMPTY), ("office", NULL)]),
            ("review", "ko", *rows[4], [("office", EMPTY)]),
        ],
    )
    assert (
        spark.read.parquet(endpoints.location("/data/review/ok")).columns
        == people_df.columns
    )


def test_each_source_option_applies_steps_and_sinks_to_every_source(
    spark, endpoints, caplog
):
    upload_file(endpoints, "agency.jsonl", VALID_LINE, VALID_LINE, MISSING_AGE_LINE)
    files = {person.SOURCE: "people.jsonl", "agency": "agency.jsonl"}
    sources = [
        {"name": name, "path": f"{person.LANDING_PATH}/{file}"}
        for name, file in files.items()
    ]
    run = run_flow(
        spark,
        parse_flow(make_flow_metadata({"sources": sources, "eachSource": True})),
        endpoints,
    )
    assert [
        (delivery.destination, delivery.records) for delivery in run.deliveries
    ] == [
        ("person", 1),
        ("/data/output/discards/person/person_inputs/raw-ko", 2),
        ("person", 2),
        ("/data/output/discards/person/agency/raw-ko", 1),
    ]
    assert person.read_published_messages(spark, endpoints).count() == 3
    assert column(run.stored("raw-ko"), "name") == ["Bo", "Bo", "Cy"]
    assert "reaches no sink" not in caplog.text

    Dataflow(spark, parse_flow(make_flow_metadata({"sources": sources})), endpoints)
    assert "'agency' reaches no sink" in caplog.text


def test_task_retries_do_not_lose_or_duplicate_records(spark, endpoints):
    @F.udf("bigint", useArrow=False)
    def fail_on_first_attempt(row_id):
        if row_id % 1000 == 999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return row_id

    records_df = spark.range(0, 3000, 1, 3).select(
        fail_on_first_attempt("id").alias("age")
    )
    records_df = records_df.selectExpr(
        "'Ada' AS name", "age", "if(age % 3 = 0, '', 'RIO') AS office"
    )
    run = person.route_records(records_df, endpoints)
    assert [delivery.records for delivery in run.deliveries] == [2000, 1000]
    published_ages = [
        json.loads(value)["age"] for value in column(run.stored("raw-ok"), "value")
    ]
    assert sorted(published_ages + column(run.stored("raw-ko"), "age")) == list(
        range(3000)
    )


def test_sources_can_use_separate_input_base(spark, endpoints, tmp_path_factory):
    split_endpoints = Endpoints(
        tmp_path_factory.mktemp("out").as_uri(), input_base=endpoints.base
    )
    assert run_flow(spark, person.flow(), split_endpoints).stored("raw-ko").count() == 2
    assert outputs(endpoints) == []


def test_get_flow_specs_accepts_single_flow_or_list():
    assert get_flow_specs({"dataflows": [1, 2]}) == [1, 2]
    assert get_flow_specs('{"name": "x"}') == [{"name": "x"}]
