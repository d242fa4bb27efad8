"""Quarantine unparseable lines separately from records that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.plans import person
from recordflow.plans.endpoints import Endpoints
from recordflow.sinks.files import OVERWRITE, FileSet, json_files
from recordflow.sources.json_lines import with_parsed_record, drop_blank_lines

JOB = "quarantine"
QUARANTINE_PATH = "/data/output/quarantine/person"
ROUTING_LOG_PATH = "/data/output/routing-log/person"

POSITION_COLUMNS = ("line_id", "folder", "file_name", "line_no")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank line's position, fields and `route`: quarantine, discard or message.

    Quarantined lines also include a `reason` and their `raw_line`.
    """
    parsed_df = with_parsed_record(drop_blank_lines(lines), "line", person.SCHEMA)
    # String fields accept any JSON value, so only age can have a type mismatch.
    reason = F.when(~F.col("is_object"), "malformed").when(
        F.col("mistyped"), "mistyped age"
    )
    route = (
        F.when(reason.isNotNull(), "quarantine")
        .when(person.is_valid(), "message")
        .otherwise("discard")
    )
    raw_line = F.when(reason.isNotNull(), F.col("line"))
    return parsed_df.select(
        *POSITION_COLUMNS,
        route.alias("route"),
        reason.alias("reason"),
        raw_line.alias("raw_line"),
        *person.FIELDS,
    )


def route_with_quarantine(lines: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Quarantine unparseable lines for their senders to fix, route the rest, and return each line's route.

    Lines are parsed once into a routing log that feeds all three sinks.
    """
    classified_df = classify_lines(lines)
    log_files = FileSet(endpoints.location(ROUTING_LOG_PATH))
    log_files.write(classified_df, OVERWRITE)
    routing_log_df = log_files.read(lines.sparkSession, classified_df.schema)

    is_quarantined = F.col("route") == "quarantine"
    quarantined_df = routing_log_df.filter(is_quarantined).select(
        *POSITION_COLUMNS, "reason", "raw_line"
    )
    json_files(endpoints.location(QUARANTINE_PATH)).write(quarantined_df, OVERWRITE)
    person.route_records(
        routing_log_df.filter(~is_quarantined).select(
            *POSITION_COLUMNS, *person.FIELDS
        ),
        endpoints,
        person.build_job_flow(JOB),
    )
    return routing_log_df.drop(*person.FIELDS)
