"""Size estimates used to choose an operator's execution strategy."""

import math
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from hirestream.plans.scratch import materialize
from hirestream.sources.folders import get_java_class

# Spark estimates a source without statistics at 2^63 bytes, and a projection of it at a fraction of that.
_UNKNOWN_SIZE_BYTES = 2**56

# Below this many payloads, launching another task takes longer than decoding them.
_MIN_PAYLOADS_PER_TASK = 4_000
# Parquet footers are read sequentially, so inputs with more files than this are not repartitioned.
_MAX_FOOTER_READS = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``.

    The size comes from file lengths and costs no job. Rows of unknown size never fit.
    """
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_known_size(df: DataFrame) -> DataFrame:
    """Return ``df``, materializing it if its source (such as Kafka) provides no size statistics.

    A small batch of known size can be broadcast to filter a large table without shuffling it.
    """
    return materialize(df) if _estimate_size_bytes(df) >= _UNKNOWN_SIZE_BYTES else df


def list_input_files(df: DataFrame) -> Sequence[str]:
    """Like ``inputFiles``, but keep the paths in the JVM until accessed, since there may be millions."""
    return df._jdf.inputFiles()


def _count_splits_and_rows(spark: SparkSession, file: str) -> tuple[int, int]:
    """Return a Parquet file's number of usable input splits and its row count."""
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(
        get_java_class(spark, "java.net.URI")(file)
    )
    input_file_cls = get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_cls.fromPath(path, spark._jsc.hadoopConfiguration())
    num_splits = math.ceil(
        input_file.getLength() / max(1, spark._jconf.filesOpenCostInBytes())
    )
    with closing(
        get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return min(num_splits, reader.getRowGroups().size()), reader.getRecordCount()


def repartition_for_decoding(
    df: DataFrame, files: Sequence[str], min_rows_per_task: int = _MIN_PAYLOADS_PER_TASK
) -> DataFrame:
    """Repartition ``df`` if its Parquet ``files`` would leave at least half of the cores idle.

    Spark does not split row groups or small files, and decoding a payload costs far more than
    shuffling it. Inputs with enough splits, including all large inputs, are not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) <= min(num_cores // 2, _MAX_FOOTER_READS):
        return df
    num_splits, num_rows = map(
        sum, zip(*(_count_splits_and_rows(spark, file) for file in files), strict=True)
    )
    num_partitions = min(num_cores, num_rows // min_rows_per_task)
    return (
        df.repartition(num_partitions) if 0 < 2 * num_splits <= num_partitions else df
    )
