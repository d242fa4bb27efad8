"""Command-line interface for manual and scheduled runs. Pass cluster settings to `spark-submit`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from recordflow.cli import flows, jobs, queries, streams
from recordflow.cli.flows import REFUSED

__all__ = ["REFUSED", "main"]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="recordflow", description="Validate records and route them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (flows, jobs, streams, queries):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    return args.command(args) or 0
