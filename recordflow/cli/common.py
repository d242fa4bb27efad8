"""What all commands share: the session, the endpoint options and the way results are printed."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from recordflow.plans.endpoints import Endpoints
from recordflow.session import job_session
from recordflow.sinks.topics import KafkaBroker


def add_command(
    commands, action: Callable[[Namespace], int | None], *shared: ArgumentParser
) -> ArgumentParser:
    """Add a command that has the name and the description of the function that runs it."""
    name = action.__name__.replace("_", "-")
    command = commands.add_parser(
        name, parents=shared, help=action.__doc__, description=action.__doc__
    )
    command.set_defaults(command=action)
    return command


def endpoint_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--base", required=True, help="location that all paths are appended to"
    )
    options.add_argument("--input-base", help="base of the input paths, if it differs")
    options.add_argument(
        "--broker", help="Kafka bootstrap servers; without them, topics are folders"
    )
    options.add_argument(
        "--broker-option",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    return options


def endpoints(args: Namespace) -> Endpoints:
    broker = KafkaBroker(args.broker, dict(args.broker_option)) if args.broker else None
    return Endpoints(args.base, broker, args.input_base)


def session() -> SparkSession:
    return job_session(SparkSession.builder.getOrCreate())


def report(**facts) -> None:
    """Print one JSON line, for people and schedulers alike."""
    print(json.dumps(facts), flush=True)


def setting(text: str) -> tuple[str, str]:
    """An argument of the form `KEY=VALUE`."""
    key, value = text.split("=", 1)
    return key, value
