"""Commands for metadata-driven dataflows."""

from __future__ import annotations

import pkgutil
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.cli.common import (
    add_subcommand,
    build_endpoint_parser,
    endpoints,
    print_json_report,
    get_spark_session,
)
from recordflow.errors import SpecError
from recordflow.jobs.configured import run_flows
from recordflow.plans import person
from recordflow.plans.dataflow import Dataflow
from recordflow.plans.spec import Flow, ValidateFields, get_flow_specs, parse_flow
from recordflow.plans.vocabulary import DEFAULT_VOCABULARY
from recordflow.reports.rules import compute_failures_by_rule
from recordflow.streaming.micro_batches import await_all
from recordflow.streaming.routing import start_flow_streams

REFUSED = 3
"""Exit code for a rejected flow spec. A write failure terminates the process with its exception instead."""


def add_commands(subparsers) -> None:
    flow_parser = build_endpoint_parser()
    flow_parser.add_argument(
        "--metadata", help="JSON file of dataflows; by default the person flow"
    )
    flow_parser.add_argument(
        "--schema",
        help="columns of the sources that declare none; by default they are inferred",
    )
    flow_parser.add_argument(
        "--vocabulary",
        type=_import_object,
        default=DEFAULT_VOCABULARY,
        metavar="MODULE:NAME",
        help="your own rules and functions",
    )
    flow_parser.add_argument(
        "--allow-unused-sources",
        action="store_true",
        help="accept sources that reach no sink",
    )

    parser = add_subcommand(subparsers, run, flow_parser)
    parser.add_argument(
        "--run-id", help="launch again with the same id to finish a failed run"
    )
    parser.add_argument(
        "--workers", type=int, default=1, help="independent flows to run at a time"
    )

    parser = add_subcommand(subparsers, check, flow_parser)
    parser.add_argument(
        "--count",
        action="store_true",
        help="read all input and count what each rule rejects",
    )
    parser.add_argument(
        "--preview",
        type=int,
        nargs="?",
        const=20,
        default=0,
        metavar="ROWS",
        help="show records of each branch",
    )

    add_subcommand(subparsers, watch, flow_parser).add_argument(
        "--every", help="keep running, e.g. '30 seconds'"
    )


def run(args: Namespace) -> int:
    """Run each flow as a batch over its full input."""
    spark = get_spark_session()
    results = run_flows(
        spark,
        _load_flow_specs(spark, args),
        endpoints(args),
        default_schema=_parse_default_schema(args),
        vocabulary=args.vocabulary,
        run_id=args.run_id,
        workers=args.workers,
        allow_unused_sources=args.allow_unused_sources,
    )
    for flow_no, result in enumerate(results, 1):
        if result.refusal:
            print_json_report(flow=flow_no, refused=result.refusal)
        for delivery in result.deliveries:
            print_json_report(flow=flow_no, **delivery._asdict())
    return REFUSED if any(result.refusal for result in results) else 0


def check(args: Namespace) -> int:
    """Validate each flow against its input without writing output."""
    spark = get_spark_session()

    def check_flow(flow: Flow) -> None:
        dataflow = Dataflow(spark, flow, endpoints(args), vocabulary=args.vocabulary)
        for step in (step for step in flow.steps if isinstance(step, ValidateFields)):
            if args.preview:
                for branch in step.outputs:
                    print(branch)
                    dataflow.frames[branch].show(args.preview, truncate=False)
            if args.count:
                for row in compute_failures_by_rule(
                    dataflow.frames[step.input], dataflow.checks[step.name]
                ).collect():
                    print_json_report(step=step.name, **row.asDict())

    return _for_each_flow(spark, args, check_flow)


def watch(args: Namespace) -> int:
    """Incrementally route files not processed by earlier watch runs, once or continuously."""
    spark, queries = get_spark_session(), []

    def start_streams(flow: Flow) -> None:
        queries.extend(
            start_flow_streams(
                spark,
                flow,
                endpoints(args),
                vocabulary=args.vocabulary,
                every=args.every,
            )
        )

    exit_code = _for_each_flow(spark, args, start_streams)
    await_all(queries)
    return exit_code


def _for_each_flow(
    spark: SparkSession, args: Namespace, act: Callable[[Flow], None]
) -> int:
    exit_code = 0
    for flow_no, spec in enumerate(_load_flow_specs(spark, args), 1):
        try:
            flow = parse_flow(spec, _parse_default_schema(args))
            if not args.allow_unused_sources:
                flow.require_used_sources()
            act(flow)
            print_json_report(flow=flow_no, accepted=flow.name)
        except SpecError as error:
            print_json_report(flow=flow_no, refused=str(error))
            exit_code = REFUSED
    return exit_code


def _load_flow_specs(spark: SparkSession, args: Namespace) -> list:
    return get_flow_specs(
        storage.read_text(spark, args.metadata) if args.metadata else person.METADATA
    )


def _parse_default_schema(args: Namespace) -> StructType | None:
    return StructType.fromDDL(args.schema) if args.schema else None


def _import_object(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from error
