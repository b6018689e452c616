"""Command-line interface for listing queries or running one against a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallystar.catalog import PACKAGES, all_queries
from tallystar.session import build_session

_HELP = {"root": "folder for the stored tables; without it, a trial run keeps nothing"}


def _get_arg_converter(default: object) -> Callable[[str], object]:
    if default is None:
        return str
    return type(default).fromisoformat if isinstance(default, date) else type(default)


def _add_query_subcommand(
    subparsers, name: str, query: Callable[..., DataFrame]
) -> None:
    """Add a subcommand with an option per query-specific parameter, typed from its default."""
    description = inspect.getdoc(query)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(query=query)
    command.add_argument(
        "data_dir", help="folder with the source tables as <name>.parquet"
    )
    command.add_argument(
        "--output", help="new folder for the result, instead of showing its top"
    )
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        is_multi_value = isinstance(parameter.default, tuple)
        defaults = parameter.default if is_multi_value else (parameter.default,)
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            type=_get_arg_converter(defaults[0]),
            nargs="+" if is_multi_value else None,
            help=_HELP.get(parameter.name, f"default: {', '.join(map(str, defaults))}"),
        )


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Run the query selected on the command line and show or write its result."""
    parser = argparse.ArgumentParser(
        prog="tallystar", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in all_queries(packages).items():
        _add_query_subcommand(subparsers, name, query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    result = query(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
