"""Command-line interface with one subcommand per job, plus one to run any query."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hirestream.catalog import QUERIES
from hirestream.cli import batch_commands, stream_commands
from hirestream.cli.options import CommandContext
from hirestream.plans.scratch import scratch_scope
from hirestream.session import build_session

_COMMANDS = batch_commands.COMMANDS | stream_commands.COMMANDS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirestream", description="Recruitment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def _print_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    writer.writerows(string_df.fillna("NULL").toLocalIterator())


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _print_rows(df)
    if getattr(args, "expect_empty", False) and not df.isEmpty():
        raise SystemExit(f"{args.name} found rows, but should have found none.")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hirestream").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    with scratch_scope():
        result = handler(
            CommandContext(spark or build_session(f"hirestream {args.command}"), args)
        )
        if result is not None:
            _output_result(result, args)
