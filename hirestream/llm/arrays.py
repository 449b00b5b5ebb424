"""Array expressions whose cost stays near linear in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    get,
    length,
    lit,
    reverse,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def _strides(values: Column) -> Column:
    """Return the powers of two up to the array size, in ascending order."""
    powers = expr(f"array({', '.join(str(2**exponent) for exponent in range(31))})")
    return F.slice(powers, 1, length(F.bin(size(values))))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine``, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return aggregate(_strides(values), values, scan_step)


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_values, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(reverse(_strides(sorted_values)), lit(0), search_step)
