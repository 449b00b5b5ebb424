"""Read-only data directory that stores each table or archived topic as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirestream import schemas
from hirestream.plans.sizing import list_input_files, repartition_for_decoding
from hirestream.sources.topics import ArchivedTopic, stream_parquet

SCHEMAS = {
    "positions": schemas.POSITION,
    "candidates": schemas.CANDIDATE,
    "applications": schemas.APPLICATION,
    "application_messages": schemas.MESSAGE,
    "candidate_messages": schemas.MESSAGE,
    "metric_messages": schemas.MESSAGE,
    "profile_responses": schemas.PROFILE_RESPONSE,
    "candidate_loads": schemas.CANDIDATE_LOAD,
    "application_requests": schemas.APPLICATION_REQUEST,
    "delete_requests": schemas.DELETE_REQUEST,
    "dashboard_refreshes": schemas.DASHBOARD_REFRESH,
}
STORED_TABLES = ("applications", "candidates", "positions")
MESSAGE_TABLES = ("application_messages", "candidate_messages", "metric_messages")
_PAYLOAD_TABLES = (*MESSAGE_TABLES, "profile_responses")
# Large enough for several waves of tasks, while an interruption during a long backlog loses only one micro-batch.
_BATCH_BYTES_PER_CORE = 2**30


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a job's input, raising on missing schema columns, which Spark would otherwise read as null."""
    actual_columns = spark.read.parquet(location).columns
    if missing_columns := [name for name in schema.names if name not in actual_columns]:
        raise ValueError(f"{location} lacks the columns {', '.join(missing_columns)}.")
    return spark.read.schema(schema).parquet(location)


def _scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning payload tables as needed for parallel decoding."""
    df = _scan_table(spark, data_dir, name)
    return (
        repartition_for_decoding(df, list_input_files(df))
        if name in _PAYLOAD_TABLES
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole: bool = False
) -> DataFrame:
    """Read a table in place as a stream; the streaming equivalent of ``read_table``.

    The files are unordered, so jobs that depend on arrival order set ``whole`` to get a single micro-batch.
    """
    max_bytes = (
        None if whole else _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    df = stream_parquet(
        spark, table_location(data_dir, name), SCHEMAS[name], bytes_per_batch=max_bytes
    )
    if name not in _PAYLOAD_TABLES:
        return df
    return repartition_for_decoding(
        df, list_input_files(_scan_table(spark, data_dir, name))
    )


def open_archived_topic(spark: SparkSession, data_dir: str, name: str) -> ArchivedTopic:
    """Open a message table as a topic that is read in place, without a shuffle."""
    return ArchivedTopic(spark, table_location(data_dir, name))
