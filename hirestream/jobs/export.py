"""Export the stored tables as a verified snapshot, and the positions as JSON."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hirestream.functions.numbers import checksum
from hirestream.functions.payloads import json_payload
from hirestream.functions.times import utc_date
from hirestream.operators.groups import union_by_name
from hirestream.plans.scratch import create_scratch_folder
from hirestream.sources.batches import commit_batch, live_batches, read_head
from hirestream.sources.dataset import (
    SCHEMAS,
    STORED_TABLES,
    read_table,
    table_location,
)
from hirestream.sources.dimensions import position_names
from hirestream.sources.folders import Folder


def check_schema(name: str, df: DataFrame) -> None:
    """Raise ValueError unless the columns and types exactly match the table's declared schema."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[name]
    }
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"Table {name} has the columns {dict(df.dtypes)}, not {expected_types}."
        )


def manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, null count and checksum, with applications grouped by UTC date."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        submitted_on = (
            utc_date("submitted_at")
            if name == "applications"
            else lit(None).cast("date")
        )
        null_count = sum(col(column).isNull().cast("int") for column in df.columns)
        return df.groupBy(
            lit(name).alias("table_name"), submitted_on.alias("submitted_on")
        ).agg(
            count("*").alias("row_count"),
            F.sum(null_count).alias("null_cells"),
            checksum(*SCHEMAS[name].names).alias("checksum"),
        )

    return union_by_name(summarize_table(name, df) for name, df in tables.items())


def latest_snapshot(location: Folder) -> str:
    """Return the path of the latest snapshot, usable as the data directory for stored-table queries."""
    return live_batches(location)[-1].folder.location


def export_snapshot(tables: Mapping[str, DataFrame], location: Folder) -> DataFrame:
    """Write the tables as a new snapshot, and return the manifest read back from it.

    The snapshot replaces the previous one only if its manifest matches the source's.
    If the previous snapshot already matches, nothing is written.
    """
    spark = location.spark
    for name, df in tables.items():
        check_schema(name, df)
    expected = manifest(tables)

    def read_manifest(snapshot_dir: str) -> DataFrame:
        return spark.read.schema(expected.schema).parquet(
            table_location(snapshot_dir, "manifest")
        )

    def matches_source(snapshot_dir: str) -> bool:
        entry_counts = (
            read_manifest(snapshot_dir)
            .union(expected)
            .groupBy(expected.columns)
            .count()
        )
        return entry_counts.where(col("count") != 2).isEmpty()

    def write_snapshot(target: Folder, _batch_number: int) -> None:
        for name, df in tables.items():
            df.write.parquet(table_location(target.location, name))
        copies = {name: read_table(spark, target.location, name) for name in tables}
        manifest(copies).write.parquet(table_location(target.location, "manifest"))
        if not matches_source(target.location):
            raise OSError(f"The copy in {target.location} differs from its source.")

    head = read_head(location)
    if not (head.batch and matches_source(latest_snapshot(location))):
        commit_batch(location, write_snapshot, since=0, head=head)
    return read_manifest(latest_snapshot(location))


def export_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three stored tables to a scratch folder and return the snapshot's manifest."""
    # Infer the schemas from the files, so that validation sees what is actually stored.
    tables = {
        name: spark.read.parquet(table_location(data_dir, name))
        for name in STORED_TABLES
    }
    return export_snapshot(tables, create_scratch_folder(spark)).drop("checksum")


def positions_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each position as a JSON object, using the event field names."""
    positions = position_names(read_table(spark, data_dir, "positions"))
    return positions.withColumn("position_json", json_payload(*positions.columns))
