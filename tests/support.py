"""Helpers for building test input and comparing results. All personal data in the tests is synthetic."""

from __future__ import annotations

import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow import Endpoints
from recordflow.plans import person

EVENT_SCHEMA = person.EVENT_DDL
LINE_SCHEMA = (
    "line_id bigint, folder string, file_name string, line_no bigint, sender string, landed_at timestamp_ntz,"
    " line string"
)

VALID_LINE = '{"name":"Ada","age":31,"office":"RIO"}'
MISSING_AGE_LINE = '{"name":"Bo","office":"RIO"}'
EMPTY_OFFICE_LINE = '{"name":"Cy","age":39,"office":""}'

EMPTY = "Error: empty field"
NULL = "Error: null field"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows, ddl: str) -> pyarrow.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, rows, ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def plain(value):
    """Normalize a value to a hashable form for comparing Spark and DuckDB results."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return round(value, 12) if isinstance(value, float) else value


def to_multiset(rows) -> Counter:
    """Count normalized rows so that comparisons ignore order but account for duplicates."""
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (value for (value,) in df.select(name).collect()),
        key=lambda value: (value is not None, value),
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    expected = database(folder).sql(query)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def make_events_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one person event per dict of overrides. Events default to valid values and sequential IDs from 1."""
    return make_df(spark, make_event_rows(*overrides), EVENT_SCHEMA)


def make_event_rows(*overrides: dict) -> list[dict]:
    defaults = {
        "person_id": 1,
        "sender": "s",
        "arrived_at": march_datetime(1),
        "name": "Ada",
        "age": 30,
        "office": "RIO",
    }
    return [
        {"event_id": event_id, **defaults, **override}
        for event_id, override in enumerate(overrides, 1)
    ]


def make_lines_df(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Build a DataFrame with one row per line of each uploaded file. All files share a folder and landing time."""
    numbered_lines = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows = [
        (id_, "hr", name, line_no, "s", march_datetime(1), line)
        for id_, (name, line_no, line) in enumerate(numbered_lines)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def march_datetime(day: int, *time_parts: int) -> datetime:
    return datetime(2025, 3, day, *time_parts)


def upload_file(endpoints: Endpoints, path: str, *lines: str) -> Path:
    """Write a file to the person drop folder."""
    file = Path(person.get_drop_folder(endpoints).root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(line + "\n" for line in lines))
    return file


def read_stored_lines(location: str) -> list[str]:
    """Return the sorted lines of all part files under `location`, including those in temporary directories."""
    return sorted(
        line
        for file in Path(location).rglob("part-*")
        for line in file.read_text().splitlines()
    )


@contextmanager
def blocked(location: str):
    """Make writes under `location` fail by creating a file in place of the directory."""
    blocking_file = Path(location)
    blocking_file.parent.mkdir(parents=True, exist_ok=True)
    blocking_file.touch(exist_ok=False)
    try:
        yield
    finally:
        blocking_file.unlink()
