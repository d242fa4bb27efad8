"""Deduplicate uploaded files before routing them, so that no export is published twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.frames import union_with_label
from recordflow.operators.messages import header
from recordflow.operators.skew import lookup
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.reports.resent_files import resent_files
from recordflow.sinks.files import OVERWRITE, FileSet
from recordflow.sources.drop_folder import ORIGIN_COLUMNS
from recordflow.sources.json_lines import parse_lines

JOB = "original-files"
SKIPPED_PATH = "/data/output/skipped-files/person"


def route_original_files(lines: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Route the first file in each group of duplicates, and write a list of the skipped files with their originals.

    Returns per-folder counts of `skipped_files` and of the `messages` and `discards` in the sinks after the run.
    """
    duplicates_df = resent_files(lines).filter("is_resend").drop("is_resend")
    skip_list = FileSet(endpoints.location(SKIPPED_PATH))
    skip_list.write(duplicates_df, OVERWRITE)
    skipped_df = skip_list.read(lines.sparkSession, duplicates_df.schema).select(
        *ORIGIN_COLUMNS
    )

    originals_df = lookup(
        lines.select(*ORIGIN_COLUMNS, "line"), skipped_df, ORIGIN_COLUMNS, "left_anti"
    )
    flow = person.build_job_flow(JOB).with_sink(person.OK_SINK, headers=ORIGIN_COLUMNS)
    result = person.route_records(
        parse_lines(originals_df, person.SCHEMA, ORIGIN_COLUMNS),
        endpoints,
        flow,
        cache=None,
    )

    dfs_by_label = {
        "skipped_files": skipped_df.select("folder"),
        "messages": result.stored(person.OK_SINK).select(header("folder")),
        "discards": result.stored(person.KO_SINK).select("folder"),
    }
    count_aggs = (
        F.count_if(F.col("trace") == label).alias(label) for label in dfs_by_label
    )
    return union_with_label(dfs_by_label, "trace").groupBy("folder").agg(*count_aggs)
