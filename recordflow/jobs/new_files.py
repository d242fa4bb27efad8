"""Scheduled incremental runs that route only unprocessed uploads.

Each run is a file stream that stops once all available files are processed. The checkpoint records a batch's files
before they are read, so an interrupted run is retried with the same files and writes no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import cache_or_materialize, union_with_label
from recordflow.functions.text import is_blank
from recordflow.operators.messages import header
from recordflow.plans import person
from recordflow.plans.dataflow import with_append_mode
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.files import FileSet
from recordflow.sinks.journal import Journal
from recordflow.sources.drop_folder import ORIGIN_COLUMNS
from recordflow.sources.json_lines import with_parsed_record
from recordflow.streaming.micro_batches import for_each_batch

_JOB_NAME = "new-files"


def route_new_files(spark: SparkSession, endpoints: Endpoints) -> int:
    """Route the uploads added since the last run, regardless of file name, and return the run number.

    Messages and discards include their source `folder` and `file_name`.
    """
    run_no = Journal(spark, endpoints.progress(_JOB_NAME, "runs")).add()
    flow = with_append_mode(person.flow()).with_sink(
        person.OK_SINK, headers=ORIGIN_COLUMNS
    )

    def process_batch(lines_df: DataFrame, batch_id: str) -> None:
        is_record = (~is_blank(F.col("line"))).alias("is_record")
        records_df = with_parsed_record(lines_df, "line", person.SCHEMA).select(
            *ORIGIN_COLUMNS, *person.FIELDS, is_record
        )
        with cache_or_materialize(records_df, "parsed-lines") as parsed_df:
            files_df = (
                parsed_df.select(*ORIGIN_COLUMNS)
                .distinct()
                .withColumn("run_no", F.lit(run_no))
            )
            _get_processed_files_table(endpoints).append_once(files_df, batch_id)
            person.route_records(
                parsed_df.filter("is_record").drop("is_record"),
                endpoints,
                flow,
                run_id=batch_id,
            )

    stream_df = person.get_drop_folder(endpoints).new_lines(spark)
    for_each_batch(
        stream_df, endpoints.progress(_JOB_NAME, "checkpoint"), process_batch
    ).awaitTermination()
    return run_no


def get_processed_files(spark: SparkSession, endpoints: Endpoints) -> DataFrame:
    """Return each processed upload with its run number and its message and discard counts in the sinks."""
    dfs_by_label = {
        "ledger": _get_processed_files_table(endpoints).read(
            spark, "folder string, file_name string, run_no int"
        ),
        "message": person.read_published_messages(spark, endpoints).select(
            *map(header, ORIGIN_COLUMNS)
        ),
        "discard": person.get_discard_files(endpoints).read(
            spark, "folder string, file_name string"
        ),
    }
    return (
        union_with_label(dfs_by_label, "trace")
        .groupBy(*ORIGIN_COLUMNS)
        .agg(
            F.min("run_no").alias("run_no"),
            F.count_if(F.col("trace") == "message").alias("messages"),
            F.count_if(F.col("trace") == "discard").alias("discards"),
        )
    )


def _get_processed_files_table(endpoints: Endpoints) -> FileSet:
    return FileSet(endpoints.progress(_JOB_NAME, "taken"))
