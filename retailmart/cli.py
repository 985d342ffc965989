"""Command-line interface: ``retailmart --warehouse PATH COMMAND [OPTIONS]``.

Every public function in :mod:`retailmart.commands` is a command. Its parameters are the command's options, and those
without a default are required.
"""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from pathlib import Path

from retailmart.commands import loading, recommender, sales, streams, tables
from retailmart.functions.times import PYTHON_DAY_FORMAT
from retailmart.jobs.entities import SKUS, USERS, Entity
from retailmart.session import get_or_create_session
from retailmart.sources import scratch
from retailmart.sources.jdbc import Database
from retailmart.sources.warehouse import Warehouse


def _entity(name: str) -> Entity:
    if name not in ("users", "skus"):
        raise argparse.ArgumentTypeError("must be users or skus")
    return USERS if name == "users" else SKUS


def _partition_day(text: str) -> str:
    return date.fromisoformat(text).strftime(PYTHON_DAY_FORMAT)


def _database(path: str) -> Database:
    """Read connection settings from a TOML file to keep the password out of process lists and shell history."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return Database(**settings)


def _location(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


# Maps each option name to its argument type and help text.
_OPTIONS = {
    "batch": (int, "number under which the rows are stored"),
    "cutoff": (date.fromisoformat, "train only on purchases before this date"),
    "data_dir": (str, "folder with one <table>.parquet per table"),
    "entity": (_entity, "users or skus"),
    "etl_date": (_partition_day, "partition day, as yyyyMMdd"),
    "every": (
        str,
        "keep running at this interval, such as '1 minute'; by default stop once caught up",
    ),
    "file_format": (str, "parquet or orc"),
    "first_month": (date.fromisoformat, "any day of the first month"),
    "folder": (str, "folder of pair files"),
    "header_inbox": (str, "folder in which Parquet files of order headers arrive"),
    "high": (int, "highest id shown"),
    "inbox": (str, "folder in which the input files arrive"),
    "keep": (int, "number of snapshots to keep"),
    "keep_insert_time": (bool, "let updated ids keep their first insert time"),
    "last_month": (date.fromisoformat, "any day of the last month"),
    "low": (int, "show ids above this one"),
    "n": (int, "length of a list"),
    "now": (
        datetime.fromisoformat,
        "time for the audit columns; by default the present, in UTC",
    ),
    "rank": (int, "number of factors"),
    "reporting": (_database, "TOML file describing the reporting database"),
    "run_date": (date.fromisoformat, "date of the run, which loads the day before"),
    "shop": (
        _database,
        "TOML file describing the shop's database; by default read the source layer",
    ),
    "since": (datetime.fromisoformat, "reload rows changed at or after this time"),
    "statement": (str, "SQL over the daily tables, addressed by their names"),
    "target": (str, "new folder for the converted tables"),
    "through": (
        _partition_day,
        "last delivery day to load, as yyyyMMdd; by default all",
    ),
    "user": (str, "account named in the audit columns"),
    "year": (int, "calendar year of the report"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the global options and all subcommands."""
    parser = argparse.ArgumentParser(
        "retailmart", description="Jobs of a retail warehouse.", allow_abbrev=False
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--database",
        default="retailmart",
        help="catalog database in which tables are registered",
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_location,
        metavar="NAME=PATH",
        help="a table that lies elsewhere",
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; by default show its first rows",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in _discover_commands():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        _, *parameters = inspect.signature(command).parameters.values()
        subparser.set_defaults(
            command=command, options=[parameter.name for parameter in parameters]
        )
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _discover_commands() -> Iterator[tuple[str, Callable]]:
    for module in (tables, loading, sales, recommender, streams):
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                yield name, member


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, help_text = _OPTIONS[parameter.name]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True, help=help_text)
    else:
        default_suffix = (
            "" if parameter.default is None else f" (default: {parameter.default})"
        )
        parser.add_argument(
            flag,
            type=arg_type,
            default=parameter.default,
            help=help_text + default_suffix,
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result or write it to Parquet."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("retailmart").setLevel(logging.INFO)
    warehouse = Warehouse.open(
        get_or_create_session(), args.warehouse, args.database, dict(args.table)
    )
    with scratch.scope():
        result = args.command(
            warehouse, **{name: getattr(args, name) for name in args.options}
        )
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(truncate=False)
