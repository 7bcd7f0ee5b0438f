"""CLI for jobs and queries. Options are generated from the function signatures in `commands`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any, Literal, get_args, get_origin

from hazeworks.catalog import QUERIES
from hazeworks.commands import COMMANDS
from hazeworks.session import build_session


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(annotation) is Literal:
        return {**options, "choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {**options, "nargs": "*", "type": get_args(annotation)[0]}
    return {
        **options,
        "type": {int: int, float: float, datetime: _parse_timestamp}.get(
            annotation, str
        ),
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazeworks", description="Run a job or a query."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=inspect.getdoc(handler),
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, **_get_argument_options(parameter))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazeworks").setLevel(logging.INFO)
    COMMANDS[command](build_session(), **options)
