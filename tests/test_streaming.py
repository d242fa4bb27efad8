from __future__ import annotations

import itertools
import os
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from recordflow import KafkaBroker, SpecError, run_flow
from recordflow.plans import person
from recordflow.plans.spec import FileSink, Flow, Source
from recordflow.session import clone_session, create_job_session
from recordflow.sinks.journal import Journal
from recordflow.sources.files import read_file_stream
from recordflow.streaming import bursts, error_counts, topics
from recordflow.streaming.routing import (
    route_stream,
    start_flow_streams,
    deduplicate_stream,
)
from tests.awkward_tables import SCHEMAS
from tests.support import (
    EVENT_SCHEMA,
    MISSING_AGE_LINE,
    NULL,
    VALID_LINE,
    make_arrow_table,
    assert_same_rows,
    blocked,
    column,
    make_event_rows,
    march_datetime,
    read_stored_lines,
    upload_file,
)


@pytest.fixture
def feed(spark, tmp_path_factory):
    """Provide a function that adds a Parquet file to a source directory and returns a stream over that directory."""
    source_dir = tmp_path_factory.mktemp("feed")
    file_counter = itertools.count()
    session = create_job_session(
        clone_session(spark, {"spark.sql.shuffle.partitions": "2"})
    )

    def append_batch(rows, ddl=EVENT_SCHEMA):
        pyarrow.parquet.write_table(
            make_arrow_table(rows, ddl), source_dir / f"{next(file_counter)}.parquet"
        )
        return session.readStream.schema(ddl).parquet(str(source_dir))

    return append_batch


def finish(*queries):
    for query in queries:
        query.awaitTermination()


def test_micro_batches_append_to_earlier_streaming_and_batch_output(spark, endpoints):
    upload_file(endpoints, "hr/a.jsonl", VALID_LINE, MISSING_AGE_LINE)
    run_flow(spark, person.flow(), endpoints)
    finish(*start_flow_streams(spark, person.flow(), endpoints))
    upload_file(endpoints, "portal/a.jsonl", VALID_LINE, MISSING_AGE_LINE)
    finish(*start_flow_streams(spark, person.flow(), endpoints))
    assert (
        column(person.read_published_messages(spark, endpoints), "value")
        == [VALID_LINE] * 3
    )
    assert column(person.read_discards(spark, endpoints), "name") == ["Bo"] * 3


def test_running_stream_picks_up_new_files(spark, endpoints):
    upload_file(endpoints, "hr/a.jsonl", VALID_LINE)
    (query,) = start_flow_streams(
        spark, person.flow(), endpoints, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        staged_file = upload_file(endpoints, "hr/.draft", VALID_LINE)
        staged_file.rename(staged_file.with_name("b.jsonl"))
        # Wait twice: a file listing that started before the rename can satisfy the first call.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert person.read_published_messages(spark, endpoints).count() == 2


def test_each_streaming_source_routes_only_to_its_own_sinks(spark, endpoints):
    upload_file(endpoints, "hr/a.jsonl", VALID_LINE)
    upload_file(endpoints, "portal/a.jsonl", MISSING_AGE_LINE)
    names = ("hr", "portal")
    sources = [
        Source(name, f"{person.LANDING_PATH}/{name}/*", schema=person.SCHEMA)
        for name in names
    ]
    finish(
        *start_flow_streams(
            spark,
            Flow(
                "two", sources, [], [FileSink(name, name, ["/out/"]) for name in names]
            ),
            endpoints,
        )
    )
    assert [read_stored_lines(endpoints.location(f"out/{name}")) for name in names] == [
        [VALID_LINE],
        [MISSING_AGE_LINE],
    ]


@pytest.mark.parametrize("bound", ["maxFilesPerTrigger", "maxBytesPerTrigger"])
def test_source_options_limit_micro_batch_size(spark, endpoints, bound):
    for name in "ab":
        upload_file(endpoints, f"hr/{name}.jsonl", VALID_LINE)
    (source,) = person.flow().sources
    flow = replace(
        person.flow(), sources=[replace(source, options={**source.options, bound: "1"})]
    )
    (query,) = start_flow_streams(spark, flow, endpoints)
    finish(query)
    assert (
        query.lastProgress.batchId,
        person.read_published_messages(spark, endpoints).count(),
    ) == (1, 2)


def test_streaming_source_requires_schema(spark, endpoints):
    with pytest.raises(SpecError, match="needs a schema"):
        start_flow_streams(
            spark,
            replace(person.flow(), sources=[Source(person.SOURCE, "*")]),
            endpoints,
        )


def test_routes_events_exactly_once_across_batches_after_failure_between_sinks(
    spark, endpoints, feed
):
    def route_events(*rows):
        flow = person.flow().with_sink(person.OK_SINK, key="event_id")
        finish(
            route_stream(
                deduplicate_stream(feed(make_event_rows(*rows)), "event_id"),
                flow,
                endpoints,
            )
        )

    event_1 = {"event_id": 1}
    event_2 = {"event_id": 2, "age": None}
    event_3 = {"event_id": 3}
    with blocked(endpoints.location("data/output")), pytest.raises(
        StreamingQueryException
    ):
        route_events(event_1, event_1, event_2)
    assert column(person.read_published_messages(spark, endpoints), "key") == ["1"]
    route_events(event_2, event_3)
    route_events(event_1, event_2, event_3)
    assert column(person.read_published_messages(spark, endpoints), "key") == ["1", "3"]
    assert person.read_discards(spark, endpoints).count() == 1


def test_deduplication_state_survives_failure_after_last_sink(
    spark, endpoints, feed, monkeypatch
):
    def route_events(*rows):
        finish(
            route_stream(
                deduplicate_stream(feed(make_event_rows(*rows)), "event_id"),
                person.flow(),
                endpoints,
            )
        )

    def run_flow_then_fail(*args, **kwargs):
        run_flow(*args, **kwargs)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("recordflow.streaming.routing.run_flow", run_flow_then_fail)
        route_events({"event_id": 1})
    route_events({"event_id": 1}, {"event_id": 2})
    assert person.read_published_messages(spark, endpoints).count() == 2


def make_log_rows(*messages):
    return [
        (offset, "person", 0, march_datetime(day), key, value)
        for offset, day, key, value in messages
    ]


def test_messages_are_forwarded_discarded_or_dead_lettered(spark, endpoints, feed):
    for batch in (
        [(0, 1, "a", VALID_LINE), (1, 1, "b", MISSING_AGE_LINE)],
        [(2, 1, None, "not json"), (3, 1, "a", None)],
    ):
        finish(
            topics.validate_messages(
                feed(make_log_rows(*batch), SCHEMAS["topic_log"]), endpoints
            )
        )
    assert_same_rows(
        topics.validated_messages(spark, endpoints).drop("topic", "log_partition"),
        [
            (0, "a", "forward", VALID_LINE, None),
            (1, "b", "discard", None, [("age", NULL)]),
            (2, None, "dead_letter", None, None),
            (3, "a", "delete", None, None),
        ],
    )
    assert read_stored_lines(endpoints.location(topics.DEAD_LETTER_PATH)) == [
        '{"topic":"person","log_partition":0,"log_offset":2,"msg_value":"not json"}'
    ]


def test_stale_message_does_not_overwrite_newer_row_or_tombstone(
    spark, endpoints, feed
):
    def upsert_and_get_ages(*batch):
        finish(
            topics.keep_latest_messages(
                feed(make_log_rows(*batch), SCHEMAS["topic_log"]), endpoints
            )
        )
        return {
            row.msg_key: row.age
            for row in topics.latest_messages(spark, endpoints).collect()
        }

    assert upsert_and_get_ages((0, 5, "a", '{"age":1}'), (1, 5, "b", '{"age":2}')) == {
        "a": 1,
        "b": 2,
    }
    assert upsert_and_get_ages((2, 6, "a", None), (3, 6, "b", MISSING_AGE_LINE)) == {
        "b": 2
    }
    assert upsert_and_get_ages((4, 4, "a", '{"age":3}'), (5, 4, "b", '{"age":4}')) == {
        "b": 2
    }
    assert upsert_and_get_ages((6, 6, "a", '{"age":5}')) == {"a": 5, "b": 2}


def test_converts_kafka_rows_to_message_log(spark):
    kafka_df = spark.sql(
        "SELECT 't' AS topic, 1 AS partition, 2L AS offset, timestamp'2025-03-09 02:30:00Z' AS timestamp,"
        " binary('k') AS key, binary(NULL) AS value"
    )
    assert_same_rows(
        topics.as_message_log(kafka_df),
        [("t", 1, 2, march_datetime(9, 2, 30), "k", None)],
    )


def test_hourly_counts_allow_one_day_of_lateness_despite_clock_skew(
    spark, endpoints, feed
):
    def run_hourly_counts(*timestamp_pairs):
        rows = make_event_rows(
            *(
                {"arrived_at": arrived_at, "event_time": event_time, "age": None}
                for arrived_at, event_time in timestamp_pairs
            )
        )
        finish(*error_counts.count_errors_by_hour(feed(rows), endpoints))

    end_of_hour = march_datetime(1, 9, 59, 59, 999_999)
    now = march_datetime(2, 9, 59, 59, 999_999)
    run_hourly_counts(
        (end_of_hour, end_of_hour),
        (now, march_datetime(28)),
        (now, None),
        (now, now + timedelta(minutes=5)),
    )
    run_hourly_counts((now, now))
    run_hourly_counts((now, end_of_hour), (now, march_datetime(1, 9, 59, 59)))
    assert_same_rows(
        error_counts.hourly_error_counts(spark, endpoints).drop("sender"),
        [
            (march_datetime(1, 9), 2, 2, 0, 2),
            (march_datetime(2, 9), 1, 1, 0, 1),
            (march_datetime(2, 10), 1, 1, 0, 1),
        ],
    )
    quarantined_df = spark.read.parquet(
        endpoints.location(error_counts.QUARANTINE_PATH)
    )
    assert column(quarantined_df, "event_time") == [
        None,
        march_datetime(1, 9, 59, 59),
        march_datetime(28),
    ]


def test_burst_stays_open_across_restarts_and_alerts_once(spark, endpoints, feed):
    def process_events(discard_minutes=(), valid_minutes=()):
        rows = [
            {"arrived_at": march_datetime(9, 2, minute), "office": ""}
            for minute in discard_minutes
        ]
        rows += [
            {"arrived_at": march_datetime(9, 2, minute)} for minute in valid_minutes
        ]
        finish(bursts.alert_on_bursts(feed(make_event_rows(*rows)), endpoints))

    expected_bursts = [
        ("s", march_datetime(9, 2, 0), march_datetime(9, 2, 20), 3, 3, 0)
    ]
    process_events(discard_minutes=[0, 10], valid_minutes=[20])
    process_events(discard_minutes=[20])
    assert_same_rows(bursts.all_bursts(spark, endpoints), expected_bursts)
    assert bursts.read_burst_alerts(spark, endpoints).count() == 0

    process_events(valid_minutes=[31])
    assert_same_rows(bursts.read_burst_alerts(spark, endpoints), expected_bursts)
    process_events(discard_minutes=[31, 32])
    assert_same_rows(bursts.all_bursts(spark, endpoints), expected_bursts)


@pytest.mark.parametrize("bound", [{}, {"maxBytesPerTrigger": "1"}])
def test_out_of_order_backlog_aggregates_are_independent_of_batch_size(
    spark, endpoints, tmp_path, bound
):
    timestamps_per_file = [
        [march_datetime(20, 0, minute) for minute in (0, 1, 2)],
        [march_datetime(20, 0, minute) for minute in (22, 23, 24)]
        + [march_datetime(25)],
        [march_datetime(1, 0, minute) for minute in (0, 10, 20, 31)],
        [march_datetime(20, 0, 12)],
    ]
    (tmp_path / "backlog").mkdir()
    for index, timestamps in enumerate(timestamps_per_file):
        rows = make_event_rows(
            *({"arrived_at": ts, "event_time": ts, "age": None} for ts in timestamps)
        )
        pyarrow.parquet.write_table(
            make_arrow_table(rows, EVENT_SCHEMA), tmp_path / f"backlog/{index}.parquet"
        )
        os.utime(tmp_path / f"backlog/{index}.parquet", (1e9 + index, 1e9 + index))
    backlog_df = read_file_stream(
        spark, str(tmp_path / "backlog"), "parquet", EVENT_SCHEMA, bound
    )
    alert_query = bursts.alert_on_bursts(backlog_df, endpoints)
    finish(alert_query, *error_counts.count_errors_by_hour(backlog_df, endpoints))

    assert alert_query.lastProgress.batchId == (3 if bound else 0)
    assert_same_rows(
        bursts.all_bursts(spark, endpoints),
        [
            ("s", march_datetime(1), march_datetime(1, 0, 20), 3, 0, 3),
            ("s", march_datetime(20), march_datetime(20, 0, 24), 7, 0, 7),
        ],
    )
    assert column(bursts.read_burst_alerts(spark, endpoints), "discards") == (
        [3, 3, 3] if bound else [3, 7]
    )
    counts_df = error_counts.hourly_error_counts(spark, endpoints).select(
        "hour_start", "records"
    )
    assert_same_rows(
        counts_df,
        [(march_datetime(1), 4), (march_datetime(20), 7), (march_datetime(25), 1)],
    )


@pytest.mark.parametrize(
    ("start", "result"),
    [
        (lambda *args: [bursts.alert_on_bursts(*args)], bursts.all_bursts),
        (
            lambda *args: error_counts.count_errors_by_hour(*args)[::-1],
            error_counts.hourly_error_counts,
        ),
    ],
)
def test_replaying_uncommitted_batch_does_not_double_count(
    spark, endpoints, feed, monkeypatch, start, result
):
    stream_df = feed(
        make_event_rows(*[{"event_time": march_datetime(1), "age": None}] * 3)
    )
    original_add = Journal.add

    def add_then_fail(journal, **entry):
        original_add(journal, **entry)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "add", add_then_fail)
        finish(*start(stream_df, endpoints))
    finish(*start(stream_df, endpoints))
    assert column(result(spark, endpoints), "discards") == [3]


@pytest.mark.parametrize(
    ("chosen", "bound"), [({}, 50_000_000), ({"maxOffsetsPerTrigger": "7"}, "7")]
)
def test_consume_limits_offsets_per_trigger(spark, monkeypatch, chosen, bound):
    options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "option",
        lambda reader, key, value: options.update({key: value}) or reader,
    )
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **kwargs: options.update(kwargs) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda _reader: None)
    monkeypatch.setattr(topics, "as_message_log", lambda df: df)
    topics.consume(spark, KafkaBroker("broker:9092", chosen), ["person"])
    assert options["maxOffsetsPerTrigger"] == bound
