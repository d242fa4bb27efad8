from __future__ import annotations

from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from recordflow import CountMismatch, SinkFailure, SpecError, Validation
from recordflow.jobs import event_tables
from recordflow.jobs.archive import DiscardArchive
from recordflow.jobs.publishing import publish_and_reconcile
from recordflow.jobs.registry import Registry
from recordflow.jobs.replay import replay_discards
from recordflow.plans import person
from recordflow.queries import messages, stores, validation
from recordflow.queries import sql_parts as sql
from recordflow.session import clone_session
from recordflow.sinks.files import APPEND, FileSet, json_files
from recordflow.sinks.topics import ParquetTopicStore
from tests.support import (
    EMPTY,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    column,
    database,
    make_events_df,
    march_datetime,
)


def list_part_files(location) -> set[Path]:
    return set(Path(location).rglob("part-*"))


def inject_read_error(df):
    return df.withColumn("name", F.raise_error("name").cast("string"))


def assert_single_recent_timestamp(df, start_time):
    timestamps = {timestamp.astimezone(timezone.utc) for timestamp in column(df, "dt")}
    assert len(timestamps) <= 1
    assert all(
        start_time <= timestamp <= datetime.now(timezone.utc)
        for timestamp in timestamps
    )


def test_adds_timestamp_to_valid_records(spark, tables):
    start_time = datetime.now(timezone.utc)
    result = validation.stamp_valid_records(spark, tables)
    expected_sql = f"SELECT event_id, person_id, name, age, office FROM person_events WHERE {sql.IS_VALID}"
    assert_matches_sql(result.drop("dt"), expected_sql, tables)
    assert_single_recent_timestamp(result, start_time)


def test_adds_derived_fields(spark, tables):
    start_time = datetime.now(timezone.utc)
    result = validation.add_derived_fields(spark, tables)
    expected_sql = f"""
        SELECT event_id, name, age, trimmed AS office, arrived_at::DATE AS arrival_day,
               sender || '/' || coalesce(trimmed, 'none') AS route
        FROM (SELECT *, nullif(trim(office, ' '), '') AS trimmed FROM person_events WHERE {sql.IS_VALID})"""
    assert_matches_sql(result.drop("dt"), expected_sql, tables)
    assert_single_recent_timestamp(result, start_time)


def test_routes_each_event_to_exactly_one_table(spark, tables):
    start_time = datetime.now(timezone.utc)
    result = stores.route_events_to_tables(spark, tables)
    assert_matches_sql(
        result.drop("dt", "arrival_day"), stores.ROUTED_EVENTS_SQL, tables
    )
    arrival_days_sql = (
        "SELECT event_id, arrived_at::DATE AS arrival_day FROM person_events"
    )
    assert_matches_sql(
        result.select("event_id", "arrival_day"), arrival_days_sql, tables
    )
    assert_single_recent_timestamp(result.filter("sink = 'raw-ok'"), start_time)
    assert result.filter("sink = 'raw-ko' AND dt IS NOT NULL").count() == 0


def test_preview_returns_subset_of_each_branch(spark, sample):
    preview_df = validation.preview_branches(spark, sample)
    assert to_multiset(preview_df.select("branch")) == {
        ("validation_ok",): 20,
        ("validation_ko",): 20,
    }
    relabeled_df = preview_df.replace(
        {"validation_ok": "raw-ok", "validation_ko": "raw-ko"}, subset="branch"
    )
    assert to_multiset(relabeled_df) <= to_multiset(
        database(sample).sql(stores.ROUTED_EVENTS_SQL).fetchall()
    )


def test_rerun_replaces_both_tables_despite_dynamic_partition_overwrite(
    spark, endpoints
):
    session = clone_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    event_tables.route_to_tables(make_events_df(session, {}, {"age": None}), endpoints)
    event_tables.route_to_tables(
        make_events_df(session, {"arrived_at": march_datetime(2)}), endpoints
    )
    (file,) = list_part_files(endpoints.location(event_tables.TABLES_PATH))
    assert file.parts[-3:-1] == ("raw-ok", "arrival_day=2025-03-02")
    assert spark.read.parquet(str(file)).columns == [
        *make_events_df(spark).columns,
        "dt",
    ]


def test_files_per_partition_depend_on_row_count_not_task_count(spark, endpoints):
    events = make_events_df(
        spark, *({"arrived_at": march_datetime(1 + i % 3 // 2)} for i in range(300))
    ).repartition(16)
    event_tables.route_to_tables(events, endpoints, rows_per_file=100)
    days = sorted(
        file.parent.name[-2:]
        for file in list_part_files(endpoints.location(event_tables.TABLES_PATH))
    )
    assert days == ["01", "01", "02"]


def test_missing_validated_column_raises_spec_error(spark, endpoints):
    with pytest.raises(SpecError, match="age"):
        event_tables.route_to_tables(make_events_df(spark, {}).drop("age"), endpoints)


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    null_age_events = [
        {"arrived_at": march_datetime(day), "age": None} for day in (1, 2, 3, 4)
    ]
    history = make_events_df(
        spark, *null_age_events, {"arrived_at": march_datetime(3), "name": ""}
    )
    location = str(tmp_path / "discards")
    event_tables.overwrite_discards(history, location, person.VALIDATIONS, "old")
    unaffected_files = {
        file for file in list_part_files(location) if file.parent.name[-1] in "14"
    }

    for _run in range(2):
        new_rules = [Validation("name", ["notEmpty"])]
        event_tables.backfill_discards(
            history, location, new_rules, "new", date(2025, 3, 2), date(2025, 3, 3)
        )
        stored_df = spark.read.parquet(location).select("event_id", "rule_version")
        assert_same_rows(stored_df, [(1, "old"), (4, "old"), (5, "new")])
    assert len(unaffected_files) == 2 and unaffected_files <= list_part_files(location)


@pytest.fixture
def registry(spark, endpoints):
    seeded_registry = Registry(spark, endpoints)
    seeded_registry.merge(make_events_df(spark, {"arrived_at": march_datetime(5)}))
    return seeded_registry


def test_late_and_invalid_events_do_not_update_registry(spark, endpoints, registry):
    registry.merge(
        make_events_df(
            spark,
            {"name": "Late", "event_time": march_datetime(4)},
            {"arrived_at": march_datetime(9), "office": ""},
        )
    )
    assert_same_rows(
        registry.outcomes(), [(1, "Ada", 30, "RIO", march_datetime(5), "kept")]
    )
    assert_same_rows(
        person.read_discards(spark, endpoints), [("Ada", 30, "", [("office", EMPTY)])]
    )


def test_merge_is_idempotent(spark, registry):
    updates = make_events_df(
        spark, {"name": None, "arrived_at": march_datetime(6)}, {"person_id": 2}
    )
    for expected_outcomes in (["inserted", "updated"], ["kept", "kept"]):
        registry.merge(updates)
        assert_same_rows(
            registry.persons(),
            [
                (1, None, 30, "RIO", march_datetime(6)),
                (2, "Ada", 30, "RIO", march_datetime(1)),
            ],
        )
        assert column(registry.outcomes(), "outcome") == expected_outcomes


def test_merge_appends_to_streaming_discards_idempotently(spark, endpoints, registry):
    streaming_discards = person.split_by_validity(
        make_events_df(spark, {"name": "streamed", "age": None})
    ).invalid
    person.get_discard_files(endpoints).append_once(streaming_discards, "batch-0")
    for name in ("first", "second", "first"):
        registry.merge(make_events_df(spark, {"name": name, "age": None}))
    assert column(person.read_discards(spark, endpoints), "name") == [
        "first",
        "second",
        "streamed",
    ]


def test_failed_merge_leaves_registry_unchanged(spark, endpoints, registry):
    with pytest.raises(SparkRuntimeException):
        registry.merge(
            inject_read_error(
                make_events_df(spark, {"arrived_at": march_datetime(6)}).repartition(1)
            )
        )
    assert_same_rows(
        Registry(spark, endpoints).persons(), [(1, "Ada", 30, "RIO", march_datetime(5))]
    )


@pytest.fixture
def replay(spark, endpoints):
    discards = make_events_df(
        spark, {"age": None}, {"event_id": 1, "age": None}, {"age": None, "office": ""}
    )
    person.get_discard_files(endpoints).write(
        person.split_by_validity(discards).invalid
    )
    fixes = spark.sql(
        "SELECT id AS fix_id, id AS event_id, 'age' AS field, '31' AS new_value, 0 AS fixed_at FROM range(9)"
    )
    return lambda: replay_discards(fixes, endpoints, discards.schema)


def assert_replayed_once(spark, endpoints):
    assert column(person.read_published_messages(spark, endpoints), "value") == [
        '{"name":"Ada","age":31,"office":"RIO"}'
    ]
    assert_same_rows(
        person.read_discards(spark, endpoints), [("Ada", 31, "", [("office", EMPTY)])]
    )


def test_second_replay_publishes_nothing(spark, endpoints, replay):
    assert_same_rows(replay().select("event_id", "released"), [(1, True), (3, False)])
    assert_same_rows(replay().select("event_id", "released"), [(3, False)])
    assert_replayed_once(spark, endpoints)


def test_replay_fails_without_side_effects_on_missing_event_id(
    spark, endpoints, replay
):
    missing_id_df = make_events_df(spark, {"age": None}, {"age": None}).drop("event_id")
    person.get_discard_files(endpoints).write(
        person.split_by_validity(missing_id_df).invalid, APPEND
    )
    with pytest.raises(SparkRuntimeException, match="without an event_id"):
        replay()
    assert (
        person.read_published_messages(spark, endpoints).count(),
        person.read_discards(spark, endpoints).count(),
    ) == (0, 5)


def test_replay_retry_recovers_discards_after_failed_overwrite(
    spark, endpoints, replay, monkeypatch
):
    original_write = FileSet.write

    def fail_discard_write(files, records, *mode):
        is_discard_folder = (
            files.location == person.get_discard_files(endpoints).location
        )
        return original_write(
            files, inject_read_error(records) if is_discard_folder else records, *mode
        )

    with monkeypatch.context() as patch, pytest.raises(SinkFailure):
        patch.setattr(FileSet, "write", fail_discard_write)
        replay()
    replay()
    assert_replayed_once(spark, endpoints)


@pytest.fixture
def add_discards(spark, tmp_path):
    def add(*days):
        discards = make_events_df(
            spark,
            *(
                {"arrived_at": march_datetime(day, 1, 2, 3, 4), "office": ""}
                for day in days
            ),
        )
        discards = person.split_by_validity(
            event_tables.with_arrival_day(discards)
        ).invalid
        json_files(str(tmp_path / "json"), ["arrival_day"]).write(discards, APPEND)
        return discards

    return add


def open_archive(tmp_path, discards):
    source_path = str(tmp_path / "json")
    archive_path = str(tmp_path / "archive")
    return DiscardArchive(
        discards.sparkSession,
        source_path,
        archive_path,
        discards.schema,
        retention_days=3,
        rows_per_file=4,
    )


def test_compaction_preserves_discards_within_retention_and_limits_rows_per_file(
    tmp_path, add_discards
):
    discards = add_discards(1, 2, *[4] * 6)
    archive = open_archive(tmp_path, discards)
    assert archive.compact() == 7
    assert to_multiset(archive.read()) == to_multiset(discards.filter("event_id > 1"))
    assert len(archive.read().inputFiles()) == 3
    assert archive.uncompacted().count() == 0
    assert archive.replaced_files().count() == len(list_part_files(tmp_path / "json"))


def test_compaction_is_incremental_and_expires_old_partitions(tmp_path, add_discards):
    archive = open_archive(tmp_path, add_discards(2, 4))
    assert [archive.compact(), archive.compact()] == [2, 0]
    add_discards(4, 6)
    assert archive.compact() == 2
    add_discards(1)
    assert archive.compact() == 0
    assert [day.day for day in column(archive.read(), "arrival_day")] == [4, 4, 6]


def test_compaction_does_not_reread_replaced_files(tmp_path, add_discards):
    archive = open_archive(tmp_path, add_discards(1, 3, 5))
    assert (archive.compact(), archive.expired_folders()) == (2, [])
    for file in list_part_files(tmp_path / "json"):
        # Simulate file corruption.
        file.write_text("{ no longer readable")
    add_discards(6)
    assert archive.compact() == 1
    assert [day.day for day in column(archive.read(), "arrival_day")] == [5, 6]
    assert [Path(folder).name for folder in archive.expired_folders()] == [
        "arrival_day=2025-03-03"
    ]


def test_compaction_does_not_commit_on_count_mismatch(
    tmp_path, add_discards, monkeypatch
):
    archive = open_archive(tmp_path, add_discards(1, 1))
    original_write = FileSet.write

    def write_with_data_loss(files, df):
        return original_write(files, df.limit(1) if files.partition_by else df)

    monkeypatch.setattr(FileSet, "write", write_with_data_loss)
    with pytest.raises(CountMismatch):
        archive.compact()
    assert (archive.read().count(), archive.uncompacted().count()) == (0, 2)


def test_compaction_fails_on_corrupt_discard_file(tmp_path, add_discards):
    archive = open_archive(tmp_path, add_discards(1))
    # Simulate a truncated JSON line.
    (tmp_path / "json/arrival_day=2025-03-01/part-cut.json").write_text('{"event_id":')
    with pytest.raises(Py4JJavaError, match="part-cut"):
        archive.compact()
    assert archive.read().count() == 0


def test_delivery_is_reconciled_per_sender(spark, tables):
    expected_sql = f"""
        SELECT sender, count(*) AS sent, sent AS received, 0 AS missing, 0 AS repeated, NULL AS confirmed,
               'stand-in folder' AS transport
        FROM person_events WHERE {sql.IS_VALID} GROUP BY sender"""
    assert_matches_sql(messages.publish_to_broker(spark, tables), expected_sql, tables)


def test_reconciliation_detects_missing_and_duplicate_messages(
    spark, endpoints, monkeypatch
):
    events = make_events_df(spark, {"sender": "lost"}, {"sender": "repeated"})
    publish_and_reconcile(events, endpoints)
    original_publish = ParquetTopicStore.publish

    def publish_with_loss_and_duplicates(store, messages_df, topic_names):
        return sum(
            original_publish(store, messages_df.filter("key = '2'"), topic_names)
            for _ in range(2)
        )

    monkeypatch.setattr(ParquetTopicStore, "publish", publish_with_loss_and_duplicates)
    reconciliation_df = publish_and_reconcile(events, endpoints)
    assert_same_rows(
        reconciliation_df, [("lost", 1, 0, 1, 0, False), ("repeated", 1, 2, 0, 1, True)]
    )
