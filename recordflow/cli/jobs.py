"""Commands for the person feed's batch and maintenance jobs."""

from __future__ import annotations

import json
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.cli.common import (
    add_subcommand,
    build_endpoint_parser,
    endpoints,
    print_json_report,
    get_spark_session,
)
from recordflow.frames import create_small_df
from recordflow.jobs import event_tables, publishing
from recordflow.jobs.archive import DiscardArchive
from recordflow.jobs.erasure import erase_persons
from recordflow.jobs.gate import gate_files
from recordflow.jobs.new_files import route_new_files
from recordflow.jobs.original_files import route_original_files
from recordflow.jobs.quarantine import route_with_quarantine
from recordflow.jobs.registry import Registry
from recordflow.jobs.replay import replay_discards
from recordflow.operators.validate import add_errors_to_schema
from recordflow.plans import person
from recordflow.plans.spec import parse_validations


def add_commands(subparsers) -> None:
    input_parser = build_endpoint_parser()
    input_parser.add_argument(
        "--input",
        required=True,
        help="path of the Parquet table to read, below the base",
    )

    add_subcommand(subparsers, new_files, build_endpoint_parser())
    for handler in (
        original_files,
        gate,
        quarantine,
        publish_changes,
        merge_registry,
        store_events,
        erase,
    ):
        add_subcommand(subparsers, handler, input_parser)

    schema_option = {
        "default": person.EVENT_DDL,
        "help": "all columns of the events that were discarded",
    }
    add_subcommand(subparsers, replay, input_parser).add_argument(
        "--schema", **schema_option
    )

    parser = add_subcommand(subparsers, backfill, input_parser)
    parser.add_argument("--table", required=True, help="path of the discard table")
    parser.add_argument(
        "--validations",
        required=True,
        help="JSON file with a step's list of validations",
    )
    parser.add_argument(
        "--rule-version",
        required=True,
        help="name under which the new discards are stored",
    )
    parser.add_argument(
        "--days",
        required=True,
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
    )

    parser = add_subcommand(subparsers, compact, build_endpoint_parser())
    parser.add_argument(
        "--folder",
        required=True,
        help="path of the JSON discards, partitioned by arrival_day",
    )
    parser.add_argument("--archive", required=True, help="path of the Parquet archive")
    parser.add_argument("--retention-days", type=int, default=14)
    parser.add_argument(
        "--removable",
        help="path of a new text folder that lists the files and folders that can go",
    )
    parser.add_argument("--schema", **schema_option)


def new_files(args: Namespace) -> None:
    """Route unprocessed person uploads, recording each record's source file."""
    print_json_report(run_no=route_new_files(get_spark_session(), endpoints(args)))


def original_files(args: Namespace) -> None:
    """Route a table of uploaded lines, skipping duplicates of earlier files."""
    counts_df = route_original_files(_input(args), endpoints(args)).drop("folder")
    print_json_report(
        **counts_df.agg(*(F.sum(name).alias(name) for name in counts_df.columns))
        .fillna(0)
        .first()
        .asDict()
    )


def gate(args: Namespace) -> None:
    """Route a table of uploaded lines, blocking files with more than 20 percent invalid records."""
    print_json_report(
        files=_count_by_outcome(gate_files(_input(args), endpoints(args)), "verdict")
    )


def quarantine(args: Namespace) -> None:
    """Route a table of uploaded lines, quarantining malformed lines for their senders to fix."""
    print_json_report(
        lines=_count_by_outcome(
            route_with_quarantine(_input(args), endpoints(args)), "route"
        )
    )


def publish_changes(args: Namespace) -> None:
    """Publish the valid events that differ from the same person's previous one."""
    print_json_report(
        messages=publishing.publish_changes(_input(args), endpoints(args))
    )


def merge_registry(args: Namespace) -> None:
    """Upsert each person's latest valid event into the registry."""
    events_df = _input(args)
    registry = Registry(events_df.sparkSession, endpoints(args))
    registry.merge(events_df)
    print_json_report(persons=_count_by_outcome(registry.outcomes(), "outcome"))


def store_events(args: Namespace) -> None:
    """Overwrite the valid event and discard tables, partitioned by arrival day."""
    result = event_tables.route_to_tables(_input(args), endpoints(args))
    print_json_report(
        stored={delivery.sink: delivery.records for delivery in result.deliveries}
    )


def erase(args: Namespace) -> None:
    """Apply person deletion requests from a message log to both event tables."""
    print_json_report(erased=erase_persons(_input(args), endpoints(args)))


def replay(args: Namespace) -> None:
    """Apply a table of manual corrections to the stored discards and publish those that now pass validation."""
    corrections_df = _input(args)
    counts = _count_by_outcome(
        replay_discards(
            corrections_df, endpoints(args), StructType.fromDDL(args.schema)
        ),
        "released",
    )
    print_json_report(released=counts.get(True, 0), kept=counts.get(False, 0))


def backfill(args: Namespace) -> None:
    """Revalidate events in a date range and overwrite only those days in a discard table."""
    events_df = _input(args)
    table_path = endpoints(args).location(args.table)
    validations = parse_validations(
        json.loads(storage.read_text(events_df.sparkSession, args.validations))
    )
    print_json_report(
        discards=event_tables.backfill_discards(
            events_df, table_path, validations, args.rule_version, *args.days
        )
    )


def compact(args: Namespace) -> None:
    """Compact small JSON discard files into a Parquet archive and expire discards past the retention period."""
    spark = get_spark_session()
    job_endpoints = endpoints(args)
    schema = add_errors_to_schema(
        StructType.fromDDL(args.schema).add(event_tables.DAY_COLUMN, "date")
    )
    source_path = job_endpoints.location(args.folder)
    archive_path = job_endpoints.location(args.archive)
    archive = DiscardArchive(
        spark, source_path, archive_path, schema, args.retention_days
    )
    print_json_report(archived=archive.compact())
    if args.removable:
        expired_df = create_small_df(
            spark, zip(archive.expired_folders()), "path string"
        )
        archive.replaced_files().union(expired_df).write.text(
            job_endpoints.location(args.removable)
        )


def _input(args: Namespace) -> DataFrame:
    return get_spark_session().read.parquet(endpoints(args).input_pattern(args.input))


def _count_by_outcome(rows: DataFrame, outcome_col: str) -> dict:
    """Return the row count for each value of `outcome_col`, which must have low cardinality."""
    return dict(sorted(rows.groupBy(outcome_col).count().collect()))
