"""Apply delete requests (tombstones) from the person topic to the valid event and discard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.errors import CountMismatch
from recordflow.frames import temporary_table
from recordflow.jobs.event_tables import (
    DAY_COLUMN,
    get_day_partitioned_table,
    get_event_table,
    replace_days,
)
from recordflow.operators.skew import lookup
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.files import OVERWRITE
from recordflow.sinks.journal import Journal

_ERASE_UNTIL_COLUMN = "_erase_until"


def delete_requests(log_df: DataFrame) -> DataFrame:
    """Return each `name` that has a tombstone in the message log, with its latest tombstone's timestamp."""
    is_tombstone = (
        (F.col("topic") == person.TOPIC)
        & F.col("msg_value").isNull()
        & (F.col("msg_key") != "")
    )
    return (
        log_df.filter(is_tombstone)
        .groupBy(F.col("msg_key").alias("name"))
        .agg(F.max("logged_at").alias(_ERASE_UNTIL_COLUMN))
    )


def erase_persons(log_df: DataFrame, endpoints: Endpoints) -> dict[str, int]:
    """Erase records that arrived at or before a delete request for their name, and return the erased count per table.

    Only the affected day partitions are rewritten, leaving no erased record in any of the table's files. The retained
    records of those partitions are staged and counted before the table is modified, and an interrupted erasure is
    first completed from the staged data. No other job may write to the tables until it completes.
    """
    with temporary_table(delete_requests(log_df), "delete-requests") as requests_df:
        return {
            sink: _erase_from_table(requests_df, endpoints, sink)
            for sink in (person.OK_SINK, person.KO_SINK)
        }


def _erase_from_table(requests_df: DataFrame, endpoints: Endpoints, sink: str) -> int:
    spark = requests_df.sparkSession
    table = get_event_table(endpoints, sink)
    # Each erasure overwrites the staging table, so it never retains erased records either.
    staging_table = get_day_partitioned_table(
        endpoints.progress("erasure", sink, "staged")
    )
    journal = Journal(spark, endpoints.progress("erasure", sink, "journal"))

    def commit_staged(days: list[str], schema: dict) -> None:
        replace_days(
            table, staging_table.read(spark, StructType.fromJson(schema)), days
        )
        journal.add()

    if pending_entry := journal.last():
        commit_staged(**pending_entry)
    if not storage.list_subfolders(spark, table.location):
        return 0

    stored_df = spark.read.parquet(storage.literal_pattern(table.location))
    should_erase = F.coalesce(
        F.col("arrived_at") <= F.col(_ERASE_UNTIL_COLUMN), F.lit(False)
    )
    matched_df = lookup(
        stored_df.select("name", "arrived_at", DAY_COLUMN),
        requests_df,
        ["name"],
        "inner",
    )
    erased_counts_by_day = dict(
        matched_df.filter(should_erase).groupBy(DAY_COLUMN).count().collect()
    )
    if not erased_counts_by_day:
        return 0

    affected_df = stored_df.filter(F.col(DAY_COLUMN).isin(*erased_counts_by_day))
    retained_df = (
        lookup(affected_df, requests_df, ["name"])
        .filter(~should_erase)
        .to(stored_df.schema)
    )
    staged_count = staging_table.write(
        retained_df.hint("rebalance", DAY_COLUMN), OVERWRITE
    )
    expected_count = affected_df.count() - sum(erased_counts_by_day.values())
    if staged_count != expected_count:
        raise CountMismatch(
            f"{expected_count} records of {sink} should stay, but {staged_count} were staged"
        )
    journal.add(
        days=sorted(map(str, erased_counts_by_day)), schema=stored_df.schema.jsonValue()
    )
    commit_staged(**journal.last())
    return sum(erased_counts_by_day.values())
