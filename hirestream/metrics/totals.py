"""Partial aggregates for means, stored as sums and counts so they are additive across batches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide
from pyspark.sql.types import StructType

from hirestream.schemas import LONG, build_schema


def totals_schema(fields: Iterable[str]) -> StructType:
    """Return the schema of the columns produced by ``as_totals``."""
    return build_schema(
        **{f"{field}_{suffix}": LONG for field in fields for suffix in ("sum", "count")}
    )


def as_totals(fields: Iterable[str]) -> list[Column]:
    """Return a row's contribution to each field's sum and non-null count."""
    return [
        contribution.cast("long").alias(f"{field}_{suffix}")
        for field in fields
        for suffix, contribution in (
            ("sum", col(field)),
            ("count", col(field).isNotNull()),
        )
    ]


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sums)


def mean_of(field: str) -> Column:
    """Compute a field's mean from its sum and count; null if it has no non-null values."""
    return try_divide(f"{field}_sum", f"{field}_count")
