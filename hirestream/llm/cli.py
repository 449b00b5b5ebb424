"""Apply one training-data operator to a data folder, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hirestream.llm import queries
from hirestream.plans.scratch import scratch_scope
from hirestream.session import build_session

COMMANDS = {
    "languages": queries.predicted_languages,
    "lines": queries.deduplicated_lines,
    "near-duplicates": queries.near_duplicate_classes,
    "fingerprints": queries.document_fingerprints,
    "quality": queries.quality_verdicts,
    "weak-quality": queries.weakly_labelled_quality,
    "secrets": queries.secret_findings,
    "mix": queries.source_mix,
    "chats": queries.training_windows,
    "tokens": queries.document_tokens,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="python -m hirestream.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds each table as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    with scratch_scope():
        session = spark or build_session(f"hirestream {args.command}")
        COMMANDS[args.command](session, args.data).write.parquet(args.output)
