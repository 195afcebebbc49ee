"""Command-line interface with one subcommand per query, import and stream.

Options are generated from each function's signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from fieldbook.jobs import imports
from fieldbook.plans import (
    edits,
    geography,
    planning,
    portfolio,
    predictions,
    products,
    refresh,
    routes,
    sales,
    territory,
    visits,
)
from fieldbook.session import build_session
from fieldbook.sources.tables import Database, Source
from fieldbook.streaming import access as access_streams
from fieldbook.streaming import edits as edit_streams
from fieldbook.streaming import sales as sales_streams
from fieldbook.streaming import visits as visit_streams

logger = logging.getLogger("fieldbook")

COMMAND_MODULES = [
    refresh,
    portfolio,
    sales,
    products,
    visits,
    territory,
    routes,
    edits,
    geography,
    planning,
    predictions,
    imports,
    sales_streams,
    visit_streams,
    edit_streams,
    access_streams,
]

# These options are required even when the function has a default, so that a scheduled run never
# publishes a stale date or writes to an unused directory.
EXPLICIT_OPTIONS = {
    "source": "a folder of Parquet tables, or a JSON file that describes a database",
    "output": "the folder that the job keeps its results and log in",
    "as_of": "the last day whose orders count, as YYYY-MM-DD",
    "month": "any day of the month, as YYYY-MM-DD",
    "months": "any day of each month, as YYYY-MM-DD",
    "dates": "the days whose portfolios are wanted, as YYYY-MM-DD",
    "old_period": "the first and last day of the period to compare with, as YYYY-MM-DD",
    "new_period": "the first and last day of the period to explain, as YYYY-MM-DD",
    "exported_at": "the stamp to put in each document",
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the command modules, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for module in COMMAND_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_source(text: str) -> Source:
    """Parse a source path: a directory of Parquet tables or a local JSON `Database` config."""
    return (
        Database(**json.loads(Path(text).read_text()))
        if text.endswith(".json")
        else text
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="fieldbook", description="Field-sales jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="a new Parquet folder for the result; else it is shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result_df = function(build_session(f"fieldbook {function.__name__}"), **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show()
    except Exception:
        logger.exception("%s failed", function.__name__)
        return 1
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    required = (
        parameter.default is parameter.empty or parameter.name in EXPLICIT_OPTIONS
    )
    default_help = (
        None if required or parameter.default is None else "default: %(default)s"
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type={date: date.fromisoformat, Source: parse_source}.get(
            value_type, value_type
        ),
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=parameter.default,
        help=EXPLICIT_OPTIONS.get(parameter.name, default_help),
    )
