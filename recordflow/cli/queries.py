"""Commands for the ready-made queries."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import date

from recordflow.cli.common import add_command, report, session, setting
from recordflow.queries import discards, forms, lines, messages, stores, validation
from recordflow.sinks.files import FileSet

_QUERIES = {
    name: function
    for module in (validation, lines, forms, messages, stores, discards)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def add_commands(commands) -> None:
    add_command(commands, queries)
    command = add_command(commands, query)
    command.add_argument(
        "name",
        choices=_QUERIES,
        metavar="NAME",
        help="one of those that `queries` lists",
    )
    command.add_argument("--data", required=True, help="folder of the Parquet tables")
    command.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are shown",
    )
    command.add_argument(
        "--set",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )


def queries(_args: Namespace) -> None:
    """List the ready-made queries, with what each is for and its parameters."""
    for name, function in _QUERIES.items():
        purpose = inspect.getdoc(function).splitlines()[0]
        print(
            f"{name:30}{purpose}", *(f"[{parameter}]" for parameter in _options(name))
        )


def query(args: Namespace) -> None:
    """Run one of the ready-made queries over a folder of person tables."""
    options, chosen = _options(args.name), {}
    for parameter, text in args.set:
        if parameter not in options:
            raise SystemExit(
                f"{args.name} has no parameter {parameter!r}; known are {list(options)}"
            )
        chosen[parameter] = (
            date.fromisoformat(text) if options[parameter].startswith("date") else text
        )

    result = _QUERIES[args.name](session(), args.data, **chosen)
    if args.output:
        report(records=FileSet(args.output).write(result), location=args.output)
    else:
        result.show(truncate=False)


def _options(name: str) -> dict[str, str]:
    """A query's optional parameters, which are days and locations, with their declared types."""
    parameters = inspect.signature(_QUERIES[name]).parameters.values()
    return {
        option.name: option.annotation
        for option in parameters
        if option.default is not option.empty
    }
