"""Bins and percentages for metrics and reports, plus checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, isnull, lit, try_divide, xxhash64


def range_start(value: Column, width: int, origin: int) -> Column:
    """Assign ``value`` to a bin of size ``width``, aligned to ``origin``.

    The division truncates toward zero, so the bin at the origin extends in both directions:
    with width 10 and origin 30, all values from 21 to 39 map to 30.
    """
    bin_index = call_function("div", value.cast("long") - origin, lit(width))
    return (bin_index * width + origin).cast("int")


def score_range(score: Column) -> Column:
    """Return the ten-point bin for a score."""
    return range_start(score, width=10, origin=30)


def experience_range(years: Column) -> Column:
    """Return the two-year bin for an applicant's experience."""
    return range_start(years, width=2, origin=0)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part.cast("double") * 100, total.cast("double"))


def checksum(*columns: str) -> Column:
    """Compute an aggregate checksum of ``columns`` that is independent of row order."""
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)"))
