"""The registry, options and execution context shared by the CLI commands."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirestream.sources.dataset import read_input
from hirestream.sources.folders import Folder
from hirestream.sources.store import Store
from hirestream.sources.topics import Source, open_source, stream_parquet
from hirestream.streaming.runner import StreamOptions


@dataclass(frozen=True)
class CommandContext:
    """The SparkSession and parsed arguments for a command invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def store(self) -> Store:
        """The store configured by the ``STORE`` options."""
        return Store(
            Folder(self.spark, self.args.store), self.args.topics, self.args.database
        )

    @property
    def options(self) -> StreamOptions:
        """The streaming query settings from the ``STREAM`` options."""
        args = self.args
        return StreamOptions(
            args.checkpoint, args.interval, args.single_batch, args.state_partitions
        )

    def rows(self, location: str, schema: StructType) -> DataFrame:
        """Read a Parquet input with the given schema."""
        return read_input(self.spark, location, schema)

    def arriving_rows(self, location: str, schema: StructType) -> DataFrame:
        """Read a Parquet input as a stream, picking up new files as they arrive."""
        return stream_parquet(self.spark, location, schema, self.args.batch_size)

    def source(self, topic: str, arg_name: str = "source") -> Source:
        """Open the source set by the CLI argument ``arg_name``, falling back to the store's ``topic``."""
        location = getattr(self.args, arg_name)
        batch_size = getattr(self.args, "batch_size", None)
        if location:
            return open_source(self.spark, location, batch_size)
        return self.store.topic(topic, batch_size)


# Maps each flag to its keyword arguments for argparse's add_argument. Combine options with |.
Options = dict[str, dict]
Command = Callable[[CommandContext], DataFrame | None]


class CommandRegistry(dict[str, tuple[Command, Options]]):
    """Mapping from command name to its handler and options."""

    def add(self, name: str, options: Options) -> Callable[[Command], Command]:
        """Register the decorated function as a command, using its docstring as the help text."""

        def register(handler: Command) -> Command:
            self[name] = (handler, options | _OUTPUT)
            return handler

        return register


def option(flag: str, help_text: str, **kwargs) -> Options:
    """Define a CLI option with its help text."""
    return {flag: {"help": help_text, **kwargs}}


def parquet_input(flag: str, description: str) -> Options:
    """Define a required option for a Parquet input path."""
    return option(flag, f"Parquet file or folder of {description}", required=True)


def _topic_option(flag: str, description: str) -> Options:
    return option(
        flag,
        f"{description}: kafka://host:port/topic, a topic folder or a .parquet archive",
    )


_OUTPUT = option(
    "--output", "new folder for the result as Parquet; without it the result is printed"
)
STORE = (
    option("--store", "folder for tables, topics and checkpoints", required=True)
    | option(
        "--topics", "keep the topics in this folder or at kafka://host:port instead"
    )
    | option("--database", "keep the three stored tables at this JDBC URL instead")
)
BATCH_SIZE = option(
    "--batch-size", "most messages (Kafka) or files in one batch", type=int
)
STREAM = (
    STORE
    | option("--checkpoint", "keep the checkpoint in this folder instead")
    | option(
        "--interval", 'keep running, with a batch this often, such as "10 seconds"'
    )
    | BATCH_SIZE
    | option(
        "--single-batch",
        "end after one batch, even if input is left",
        action="store_true",
    )
    | option(
        "--state-partitions", "number of state stores of a new checkpoint", type=int
    )
)
SOURCE = _topic_option("--source", "read this instead of the store's topic")
METRIC_SOURCE = option("--source", "read this archive of the metric topics instead")
BOTH_TOPICS = _topic_option("--candidates", "candidate messages") | _topic_option(
    "--applications", "application messages"
)
RESPONSES = parquet_input("--responses", "profile responses")
