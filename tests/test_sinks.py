from __future__ import annotations

import random
import threading
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from recordflow import KafkaBroker, SpecError, storage, to_messages
from recordflow.formats import find_format
from recordflow.sinks.files import FileSet, json_files
from recordflow.sinks.journal import Journal
from recordflow.sinks.tables import OverwriteTable, UpsertTable
from recordflow.sinks.topics import ParquetTopicStore, from_kafka_rows, to_kafka_rows
from tests.awkward_tables import TEXTS
from tests.support import assert_same_rows, column, make_df, march_datetime


@pytest.mark.parametrize("name", ["json", "JSONL", "Parquet", "orc", "CSV"])
def test_file_formats_round_trip(spark, tmp_path, name):
    ddl = "text string, n bigint, pay decimal(5,2), day date, at timestamp_ntz, list array<struct<text string>>"
    typed_values = (
        2**63 - 1,
        Decimal("1.50"),
        date(2025, 3, 9),
        march_datetime(9, 2, 30, 0, 1),
    )
    rows = [(text, *typed_values, [{"text": text}]) for text in TEXTS]
    rows += [
        (None,) * 6,
        ("x", 0, None, None, None, [None]),
        ("x", 0, None, None, None, []),
    ]
    files = FileSet(str(tmp_path / "odd [name]*"), find_format(name))
    assert files.write(make_df(spark, rows, ddl)) == len(rows)
    assert_same_rows(files.read(spark, ddl), rows)


def test_csv_keeps_one_record_per_line(spark, tmp_path):
    files = FileSet(str(tmp_path / "csv"), find_format("csv"))
    files.write(make_df(spark, [(text,) for text in TEXTS], "text string").coalesce(1))
    (file,) = (tmp_path / "csv").glob("part-*")
    assert file.read_bytes().count(b"\n") == len(TEXTS) + 1
    assert_same_rows(files.read(spark, "text string"), [(text,) for text in TEXTS])


@pytest.mark.parametrize(
    ("mode", "written", "held"),
    [("Overwrite", 1, [2]), ("APPEND", 1, [1, 2]), ("ignore", 0, [1])],
)
def test_save_modes(spark, tmp_path, mode, written, held):
    files = json_files(str(tmp_path / "out"))
    assert files.write(spark.range(1, 2), mode) == 1
    assert files.write(spark.range(2, 3), mode) == written
    assert column(files.read(spark, "id bigint"), "id") == held


def test_error_if_exists_mode_rejects_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        json_files(str(tmp_path)).write(spark.range(1), "errorIfExists")


def test_rejects_unknown_formats_and_save_modes(spark, tmp_path):
    with pytest.raises(SpecError, match="EXCEL"):
        find_format("EXCEL")
    with pytest.raises(SpecError, match="SWAP"):
        json_files(str(tmp_path)).write(spark.range(1), "SWAP")


def test_append_once_is_idempotent_per_batch_id(spark, tmp_path):
    files = json_files(str(tmp_path / "out"))
    for batch_id in ("2025-03-01T00:00/a", "b", "b"):
        files.append_once(spark.range(2), batch_id)
    assert column(files.read(spark, "id bigint"), "id") == [0, 0, 1, 1]


@pytest.mark.parametrize("batch_ids", [(None, "b"), ("b", None)])
def test_appends_with_and_without_batch_id_are_visible_to_spark_reader(
    spark, tmp_path, batch_ids
):
    files = json_files(str(tmp_path / "out"))
    for index, batch_id in enumerate(batch_ids):
        files.append(spark.range(index, index + 1), batch_id)
    assert column(spark.read.json(files.location), "id") == [0, 1]


def test_parquet_topic_store_appends_and_skips_duplicate_batches(spark, tmp_path):
    topic_store = ParquetTopicStore(str(tmp_path))
    messages_df = to_messages(spark.range(1))
    for batch_id in (None, None, "b", "b"):
        assert topic_store.publish(messages_df, ["one", "two"], batch_id) == 1
    published_df = topic_store.read(spark, ["one", "two", "unused"]).select(
        "topic", "value"
    )
    assert_same_rows(published_df, [("one", '{"id":0}'), ("two", '{"id":0}')] * 3)


def test_kafka_rows_match_connector_schema_and_round_trip(spark):
    kafka_df = to_kafka_rows(
        to_messages(spark.range(1), key="id", headers=["id"]), ["one", "two"]
    )
    assert kafka_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    duplicate_headers_df = kafka_df.withColumn(
        "headers", F.concat("headers", "headers")
    )
    decoded_rows = from_kafka_rows(duplicate_headers_df).collect()
    assert decoded_rows == [
        (topic, "0", '{"id":0}', {"id": "0"}) for topic in ("one", "two")
    ]


def test_publishes_all_topics_in_one_write_with_acks_all(spark, tmp_path, monkeypatch):
    """Stub Spark's Kafka connector with a Parquet sink to capture the published rows."""
    calls = []
    original_format = DataFrameWriter.format
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: calls.append(name) or original_format(writer, "parquet"),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: calls.append(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: original_save(writer, str(tmp_path))
    )

    broker = KafkaBroker("broker:9092", {"kafka.security.protocol": "SSL"})
    assert broker.publish(to_messages(spark.range(3)), ["one", "two"]) == 3
    assert (
        column(spark.read.parquet(str(tmp_path)), "topic") == ["one"] * 3 + ["two"] * 3
    )
    assert calls[:2] == [
        "kafka",
        {
            "kafka.bootstrap.servers": "broker:9092",
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.security.protocol": "SSL",
        },
    ]


def test_reads_topics_from_earliest_offset_with_headers(spark, monkeypatch):
    kafka_df = to_kafka_rows(to_messages(spark.range(1), headers=["id"]), ["one"])
    calls = []
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **options: calls.append(options) or reader,
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda _reader: kafka_df)
    assert KafkaBroker("broker:9092").read(spark, ["one", "two"]).collect() == [
        ("one", None, '{"id":0}', {"id": "0"})
    ]
    expected_options = {
        "subscribe": "one,two",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert calls == [{"kafka.bootstrap.servers": "broker:9092", **expected_options}]


def test_publish_does_not_hang_when_connector_reports_no_metrics(spark, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "save", lambda _writer: None)
    broker = KafkaBroker("broker:9092")
    messages_df = to_messages(spark.range(3))
    counts = []
    publish_thread = threading.Thread(
        target=lambda: counts.append(broker.publish(messages_df, ["one"])), daemon=True
    )
    publish_thread.start()
    publish_thread.join(timeout=60)
    assert counts == [3]


def test_journal_preserves_entry_order(spark, tmp_path):
    location = str(tmp_path / "notes [1]")
    assert Journal(spark, location).last() is None
    assert [Journal(spark, location).add(step=step) for step in "ab"] == [1, 2]
    assert Journal(spark, location).notes() == [{"step": "a"}, {"step": "b"}]


def test_long_journal_assigns_consecutive_sequence_numbers(spark, tmp_path):
    assert [Journal(spark, str(tmp_path)).add() for _ in range(18)] == list(
        range(1, 19)
    )


def test_create_text_file_never_overwrites(spark, tmp_path):
    storage.create_text_file(spark, str(tmp_path / "note"), "first")
    with pytest.raises(FileExistsError):
        storage.create_text_file(spark, str(tmp_path / "note"), "second")
    assert storage.read_text(spark, str(tmp_path / "note")) == "first"


def test_failed_overwrite_preserves_previous_table_version(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.replace(spark.range(2))
    failing_expr = F.when(F.col("id") == 8, F.raise_error("disk full")).otherwise(0)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(spark.range(9).select(failing_expr.alias("id")))
    assert column(table.read(), "id") == [0, 1]
    assert len(table.unused_folders()) == 1


def test_upsert_keeps_highest_version_per_key_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, version int", ["key"], ["version"], max_parts=2
    )
    rng, max_version_by_key = random.Random(0), {}
    for batch_size in (40, 3, 3, 0, 3, 40, 3):
        batch = [(rng.randrange(30), rng.randrange(100)) for _ in range(batch_size)]
        table.upsert(make_df(spark, batch, "key int, version int"))
        for key, version in batch:
            max_version_by_key[key] = max(version, max_version_by_key.get(key, 0))
        assert_same_rows(table.read(), max_version_by_key.items())
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 2
