"""Commands for streaming jobs on person events and messages."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from recordflow.cli.common import (
    add_subcommand,
    build_endpoint_parser,
    endpoints,
    get_spark_session,
)
from recordflow.plans import person
from recordflow.sources.files import read_file_stream
from recordflow.streaming import bursts, error_counts, topics
from recordflow.streaming.micro_batches import await_all
from recordflow.streaming.routing import route_stream, deduplicate_stream

_INPUT_HELP = "path of the folder in which Parquet files appear, below the base"


def add_commands(subparsers) -> None:
    event_parser = _build_stream_parser()
    event_parser.add_argument("--input", required=True, help=_INPUT_HELP)
    for handler in (route_events, count_errors, alert_on_bursts):
        add_subcommand(subparsers, handler, event_parser)

    message_parser = _build_stream_parser()
    source_group = message_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help=_INPUT_HELP)
    source_group.add_argument(
        "--topics", nargs="+", help="topics to consume from the broker"
    )
    for handler in (validate_messages, keep_latest_messages):
        add_subcommand(subparsers, handler, message_parser)


def route_events(args: Namespace) -> None:
    """Deduplicate an event stream by event id and route it through the person flow."""
    events_df = deduplicate_stream(
        _read_file_stream(args, person.EVENT_DDL), "event_id"
    )
    await_all(
        [
            route_stream(
                events_df, person.build_event_flow(), endpoints(args), every=args.every
            )
        ]
    )


def count_errors(args: Namespace) -> None:
    """Maintain streaming record and error counts per sender and event hour."""
    await_all(
        error_counts.count_errors_by_hour(
            _read_file_stream(args, person.EVENT_DDL), endpoints(args), args.every
        )
    )


def alert_on_bursts(args: Namespace) -> None:
    """Write one alert for each burst of discards in an event stream."""
    await_all(
        [
            bursts.alert_on_bursts(
                _read_file_stream(args, person.EVENT_DDL), endpoints(args), args.every
            )
        ]
    )


def validate_messages(args: Namespace) -> None:
    """Forward a stream's valid messages, storing validation failures and malformed values separately."""
    await_all(
        [
            topics.validate_messages(
                _read_message_stream(args), endpoints(args), args.every
            )
        ]
    )


def keep_latest_messages(args: Namespace) -> None:
    """Maintain a table of the latest valid message per key, applying deletes."""
    await_all(
        [
            topics.keep_latest_messages(
                _read_message_stream(args), endpoints(args), args.every
            )
        ]
    )


def _build_stream_parser() -> ArgumentParser:
    parser = build_endpoint_parser()
    parser.add_argument(
        "--every",
        help="keep running, e.g. '30 seconds'; by default stop when caught up",
    )
    return parser


def _read_file_stream(args: Namespace, ddl: str) -> DataFrame:
    spark = get_spark_session()
    return read_file_stream(
        spark,
        endpoints(args).input_pattern(args.input),
        "parquet",
        StructType.fromDDL(ddl),
    )


def _read_message_stream(args: Namespace) -> DataFrame:
    if args.input:
        return _read_file_stream(args, topics.LOG_DDL)
    if not args.broker:
        raise SystemExit("--topics needs --broker")
    return topics.consume(get_spark_session(), endpoints(args).broker, args.topics)
