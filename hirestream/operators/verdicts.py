"""Split validated rows by their ``reason`` column, which is null for valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason."""
    return validated_df.where(col("reason").isNull())


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason."""
    return validated_df.where(col("reason").isNotNull())


def keep_raw_if_rejected(validated_df: DataFrame, raw_col: str) -> DataFrame:
    """Set the large ``raw_col`` column to null in accepted rows, since only quarantined rows need it."""
    return validated_df.withColumn(
        raw_col, when(col("reason").isNotNull(), col(raw_col))
    )
