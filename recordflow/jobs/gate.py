"""File-level quality gate that holds files with too many invalid records, so a broken export publishes nothing."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.errors import CountMismatch
from recordflow.frames import materialize, temporary_table
from recordflow.functions.text import is_blank
from recordflow.operators.skew import lookup
from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.files import OVERWRITE, FileSet
from recordflow.sources.drop_folder import ORIGIN_COLUMNS
from recordflow.sources.json_lines import with_parsed_record

JOB_NAME = "gate"
HOLDING_PATH = "/data/output/held/person"
MAX_INVALID_RATIO = Fraction(1, 5)


def evaluate_quality_gate(
    record_count: Column, invalid_count: Column, tolerated: Fraction = MAX_INVALID_RATIO
) -> Column:
    """Return `empty` if there are no records, `held` if the invalid ratio exceeds `tolerated`, else `accepted`."""
    exceeds_threshold = (
        invalid_count * tolerated.denominator > record_count * tolerated.numerator
    )
    return (
        F.when(record_count == 0, "empty")
        .when(exceeds_threshold, "held")
        .otherwise("accepted")
    )


def gate_files(
    lines: DataFrame, endpoints: Endpoints, tolerated: Fraction = MAX_INVALID_RATIO
) -> DataFrame:
    """Route accepted files and write all lines of held files, unchanged, to the holding path.

    Returns each file's `records`, `invalid_records`, `verdict` and published `messages`. Lines are parsed once
    into a columnar table that feeds both the quality gate and the sinks.
    """
    is_record = (~is_blank(F.col("line"))).alias("is_record")
    records_df = with_parsed_record(lines, "line", person.SCHEMA).select(
        *ORIGIN_COLUMNS, *person.FIELDS, is_record
    )
    with temporary_table(records_df, "parsed-lines") as parsed_df:
        gate_results_df = materialize(
            _evaluate_files(parsed_df, tolerated), "file-verdicts"
        )
        held_files_df = gate_results_df.filter(F.col("verdict") == "held").select(
            *ORIGIN_COLUMNS
        )

        FileSet(endpoints.location(HOLDING_PATH)).write(
            lookup(lines, held_files_df, ORIGIN_COLUMNS, "left_semi"), OVERWRITE
        )
        accepted_df = lookup(
            parsed_df.filter("is_record").drop("is_record"),
            held_files_df,
            ORIGIN_COLUMNS,
            "left_anti",
        )
        published, _discarded = person.route_records(
            accepted_df, endpoints, person.build_job_flow(JOB_NAME)
        ).deliveries

    expected_count = gate_results_df.agg(F.sum("messages")).first()[0] or 0
    if published.records != expected_count:
        raise CountMismatch(
            f"{published.records} messages were published, but the verdicts allow {expected_count}"
        )
    return gate_results_df


def _evaluate_files(parsed_df: DataFrame, tolerated: Fraction) -> DataFrame:
    file_stats_df = parsed_df.groupBy(*ORIGIN_COLUMNS).agg(
        F.count_if("is_record").alias("records"),
        F.count_if(F.col("is_record") & ~person.is_valid()).alias("invalid_records"),
    )
    record_count = F.col("records")
    invalid_count = F.col("invalid_records")
    message_count = F.when(
        F.col("verdict") == "accepted", record_count - invalid_count
    ).otherwise(0)
    return file_stats_df.withColumn(
        "verdict", evaluate_quality_gate(record_count, invalid_count, tolerated)
    ).withColumn("messages", message_count)
