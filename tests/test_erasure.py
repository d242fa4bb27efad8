from __future__ import annotations

from pathlib import Path

import pyarrow.parquet
import pytest

from recordflow.jobs import erasure
from recordflow.jobs.erasure import erase_persons
from recordflow.jobs.event_tables import TABLES_PATH, replace_days, route_to_tables
from tests.awkward_tables import SCHEMAS
from tests.support import VALID_LINE, make_events_df, make_df, march_datetime

RETAINED_EVENT_IDS = [3, 5, 6, 7, 8]


@pytest.fixture
def requests(spark, endpoints):
    """Seed the event tables and return a topic log whose tombstones erase Ada up to noon on March 2 (events 1, 2, 4)."""
    event_overrides = [
        {"arrived_at": march_datetime(1)},
        {"arrived_at": march_datetime(2, 12)},
        {"arrived_at": march_datetime(2, 12, 0, 0, 1)},
        {"arrived_at": march_datetime(2), "age": None},
        {"arrived_at": march_datetime(2), "age": None, "name": "ada"},
        {"arrived_at": march_datetime(2), "name": None},
        {"arrived_at": march_datetime(3), "name": ""},
        {"arrived_at": march_datetime(3), "name": "Bo"},
    ]
    route_to_tables(make_events_df(spark, *event_overrides), endpoints)
    messages = [
        ("person", march_datetime(2, 12), "Ada", None),
        ("person", march_datetime(1), "Ada", None),
        *(("person", march_datetime(9), key, None) for key in ("", None, "Nobody")),
        ("person", march_datetime(9), "Bo", VALID_LINE),
        ("person-import", march_datetime(9), "Bo", None),
    ]
    return make_df(
        spark,
        [(0, topic, 0, *message) for topic, *message in messages],
        SCHEMAS["topic_log"],
    )


def read_event_ids(location: str) -> list[int]:
    files = (
        pyarrow.parquet.ParquetFile(file)
        for file in Path(location).rglob("part-*.parquet")
    )
    return sorted(
        event_id
        for file in files
        for event_id in file.read(["event_id"])[0].to_pylist()
    )


def test_erasure_purges_records_without_rewriting_unaffected_partitions(
    endpoints, requests
):
    unaffected_files = set(Path(endpoints.base).rglob("arrival_day=2025-03-03/part-*"))
    assert erase_persons(requests, endpoints) == {"raw-ok": 2, "raw-ko": 1}
    assert read_event_ids(endpoints.location(TABLES_PATH)) == RETAINED_EVENT_IDS
    assert set(read_event_ids(endpoints.base)) == set(RETAINED_EVENT_IDS)
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    assert erase_persons(requests, endpoints) == {"raw-ok": 0, "raw-ko": 0}


def test_erasure_retry_restores_retained_records_after_failed_overwrite(
    endpoints, requests, monkeypatch
):
    def truncate_partitions_and_fail(table, rows, days):
        replace_days(table, rows.limit(0), days)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(erasure, "replace_days", truncate_partitions_and_fail)
        erase_persons(requests, endpoints)
    erase_persons(requests, endpoints)
    assert read_event_ids(endpoints.location(TABLES_PATH)) == RETAINED_EVENT_IDS
