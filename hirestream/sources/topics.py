"""Topics backed by Kafka, a directory or a read-only Parquet archive.

Batch and streaming reads return messages with the ``schemas.MESSAGE`` schema for every backend,
so jobs are independent of the backend in use.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hirestream.plans.scratch import create_scratch_folder
from hirestream.plans.sizing import list_input_files, repartition_for_decoding
from hirestream.schemas import MESSAGE
from hirestream.sources.batches import commit_batch
from hirestream.sources.folders import Folder
from hirestream.sources.tables import FolderTable, conform_to_schema

KAFKA_SCHEME = "kafka://"
# Session configs with this prefix, such as authentication settings, are forwarded to the Kafka client.
KAFKA_CONF_PREFIX = "spark.hirestream.kafka."

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_OFFSETS_PER_BATCH = 1 << 33

_Client = TypeVar("_Client", DataFrameReader, DataStreamReader, DataFrameWriter)


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, directory or glob in place. Set at most one of the micro-batch limits."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file stream source accepts a single file only as a glob pattern, hence the braces.
    parent, separator, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. ``batch_size`` limits messages per micro-batch."""

    spark: SparkSession
    servers: str
    name: str
    batch_size: int | None = None

    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""
        return self._load(self.spark.read.option("endingOffsets", "latest"))

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""
        reader = self.spark.readStream
        if self.batch_size:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_size)
        return self._load(reader)

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish ``msg_key`` and ``msg_value``. Spark's Kafka sink provides at-least-once delivery."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        self._connect(records.write).option("topic", self.name).mode("append").save()

    def _connect(self, client: _Client) -> _Client:
        for key, value in self.spark.conf.getAll.items():
            if key.startswith(KAFKA_CONF_PREFIX):
                client = client.option(
                    f"kafka.{key.removeprefix(KAFKA_CONF_PREFIX)}", value
                )
        return client.format("kafka").option("kafka.bootstrap.servers", self.servers)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        records = (
            self._connect(reader)
            .option("subscribe", self.name)
            .option("startingOffsets", "earliest")
            # Split the offset range of a large Kafka partition across multiple tasks.
            .option("minPartitions", self.spark.sparkContext.defaultParallelism)
            .load()
        )
        messages = records.select(
            "topic", "partition", "offset", "timestamp", "key", "value"
        )
        return conform_to_schema(messages.toDF(*MESSAGE.names), MESSAGE)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet batches, for running without Kafka. ``batch_size`` limits files per micro-batch."""

    folder: Folder
    batch_size: int | None = None

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return FolderTable(self.folder, MESSAGE).read()

    def stream(self) -> DataFrame:
        """Stream messages from the beginning, unless resuming from a checkpoint."""
        return stream_parquet(
            self.folder.spark,
            (self.folder / "batch=*").location,
            MESSAGE,
            self.batch_size,
        )

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish ``msg_key`` and ``msg_value`` exactly once per batch name.

        Each write task maps to a topic partition, which avoids a shuffle. Offsets increase
        monotonically, with gaps between batches.
        """

        def write_batch(target: Folder, batch_number: int) -> None:
            row_index = monotonically_increasing_id().bitwiseAND(_OFFSETS_PER_BATCH - 1)
            metadata_columns = {
                "topic": lit(self.folder.name),
                "msg_partition": spark_partition_id(),
                "msg_offset": row_index + batch_number * _OFFSETS_PER_BATCH,
                "msg_time": current_timestamp(),
            }
            conform_to_schema(
                messages.withColumns(metadata_columns), MESSAGE
            ).write.parquet(target.location)

        commit_batch(self.folder, write_batch, batch_name)


@dataclass(frozen=True)
class ArchivedTopic:
    """Messages archived in a Parquet file or directory. ``batch_size`` limits files per micro-batch."""

    spark: SparkSession
    location: str
    batch_size: int | None = None

    def read(self) -> DataFrame:
        """Read all archived messages."""
        return self.spark.read.schema(MESSAGE).parquet(self.location)

    def stream(self) -> DataFrame:
        """Replay the archive in place as a stream."""
        return stream_parquet(self.spark, self.location, MESSAGE, self.batch_size)

    def in_batches(self, num_batches: int) -> ArchivedTopic:
        """Return a topic that replays the same messages in about ``num_batches`` micro-batches.

        A file cannot span micro-batches, so an archive with too few files is copied into smaller files.
        """
        location = self.location
        num_files = len(list_input_files(self.read()))
        if num_files < num_batches:
            location = (create_scratch_folder(self.spark) / "messages").location
            records_per_file = math.ceil(self.read().count() / num_batches)
            self._spread().write.option("maxRecordsPerFile", records_per_file).parquet(
                location
            )
            num_files = len(
                list_input_files(ArchivedTopic(self.spark, location).read())
            )
        return ArchivedTopic(self.spark, location, math.ceil(num_files / num_batches))

    def _spread(self) -> DataFrame:
        messages = self.read()
        return repartition_for_decoding(messages, list_input_files(messages))


Topic = KafkaTopic | FolderTopic
Source = Topic | ArchivedTopic


def open_topic(
    spark: SparkSession, location: str, batch_size: int | None = None
) -> Topic:
    """Open a topic from a ``kafka://host:port/topic`` URL or a directory path."""
    if location.startswith(KAFKA_SCHEME):
        servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name, batch_size)
    return FolderTopic(Folder(spark, location), batch_size)


def open_source(
    spark: SparkSession, location: str, batch_size: int | None = None
) -> Source:
    """Open a topic for reading, treating a location that ends in ``.parquet`` as an archive."""
    if location.rstrip("/").endswith(".parquet"):
        return ArchivedTopic(spark, location, batch_size)
    return open_topic(spark, location, batch_size)
