"""Skew-tolerant ordered window functions that split large groups across tasks.

Sampling identifies large groups and the boundaries that split them into slices of consecutive rows.
The window is evaluated within each slice. A second window, over one summary row per slice, computes
the value carried over from other slices. Boundaries affect only load balancing, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from hirestream.plans.sizing import get_shuffle_partitions

_SLICES_PER_TASK = 8
_MAX_SLICES = 10_000
_LEAST_SLICE_ROWS = 500
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and merged across slices."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null ``value``, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda place: F.sum(value),
        inherited=lambda slice_sum, window: F.sum(slice_sum).over(
            _preceding_rows(window)
        ),
        combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return replace(
        running_sum(lit(1)),
        within=lambda window: F.row_number().over(window).cast("long"),
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null ``value`` over the preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_rows(window)),
        summary=lambda place: F.max(value),
        inherited=lambda slice_max, window: F.max(slice_max).over(
            _preceding_rows(window)
        ),
        combine=greatest,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct, or null for the first row."""
    row = struct(*columns)
    return WindowMeasure(
        within=lambda window: lag(row).over(window),
        summary=lambda place: max_by(row, place),
        inherited=lambda last_row, window: lag(last_row).over(window),
        combine=coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct, or null for the last row."""
    row = struct(*columns)
    return WindowMeasure(
        within=lambda window: lead(row).over(window),
        summary=lambda place: min_by(row, place),
        inherited=lambda first_row, window: lead(first_row).over(window),
        combine=coalesce,
    )


def _to_long(df: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return unix_micros(name) if is_timestamp else col(name).cast("long")


def _sample_slice_boundaries(
    df: DataFrame, size: int, place: Column
) -> list[list[int]]:
    """Return the ordered sort keys at which new slices start, based on a sample of bounded size."""
    target_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    num_slices = min(target_slices, _MAX_SLICES, size // _LEAST_SLICE_ROWS)
    if num_slices < 2:
        return []
    sample_df = df.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / size), seed=0
    ).select(place)
    groups = groupby(
        sorted(row[0] for row in sample_df.collect()), key=lambda sort_key: sort_key[0]
    )
    return [
        bound
        for _, sort_keys in groups
        for bound in list(sort_keys)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]


def _with_slice_id(
    df: DataFrame, is_sliced: Column, place: Column, bounds: list[list[int]]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, or null for unsliced groups.

    The binary search is unrolled into one projection per step so that it uses code generation,
    whereas a loop over an array would be interpreted.
    """
    df = df.withColumns({"_place": place, "_slice": when(is_sliced, 0)})
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = f"from_json('{json.dumps(bounds[2**bit - 1 :: 2 ** (bit + 1)])}', 'array<array<bigint>>')"
        df = df.withColumn(
            "_slice", expr(f"2 * _slice + if(get({pivots}, _slice) <= _place, 1, 0)")
        )
    return df.drop("_place")


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures``, computed over a window partitioned by ``keys`` and sorted by ``order_by``.

    Sort columns must be non-null integers or timestamps and are sorted ascending. Null is a valid
    key, and with no keys all rows form one group. ``df`` is scanned several times, so materialize
    it first if it is expensive to compute. Pass its row ``count``, if known, to save a scan.
    """
    group_hash = xxhash64(lit(0), *keys)
    sort_key = array(group_hash, *(_to_long(df, name) for name in order_by))
    bounds = _sample_slice_boundaries(
        df, df.count() if count is None else count, sort_key
    )
    if not bounds:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: m.within(group_window) for name, m in measures.items()}
        )

    slice_keys = [*keys, "_slice"]
    is_sliced = group_hash.isin({bound[0] for bound in bounds})
    sliced_df = _with_slice_id(df, is_sliced, sort_key, bounds)
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    # One row per slice, so _MAX_SLICES bounds this table regardless of the input size.
    carryover_df = (
        sliced_df.where(is_sliced)
        .groupBy(slice_keys)
        .agg(
            *(m.summary(struct(*order_by)).alias(name) for name, m in measures.items())
        )
        .select(
            *(col(name).alias(f"_of_{name}") for name in slice_keys),
            *(
                m.inherited(col(name), summary_window).alias(f"_of_{name}")
                for name, m in measures.items()
            ),
        )
    )
    join_condition = [col(name).eqNullSafe(col(f"_of_{name}")) for name in slice_keys]
    combined_cols = [
        m.combine(col(name), col(f"_of_{name}")).alias(name)
        for name, m in measures.items()
    ]
    return (
        sliced_df.withColumns(
            {name: m.within(slice_window) for name, m in measures.items()}
        )
        .join(broadcast(carryover_df), join_condition, "left")
        .select(*df.columns, *combined_cols)
    )


def get_max_id(table: DataFrame, column: str = "id") -> int:
    """Return the maximum id, or 0 for an empty table, to use as the offset for new serial ids."""
    return table.agg(F.max(column)).first()[0] or 0


def with_serial_ids(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    after: int | Column,
    count: int | None = None,
) -> DataFrame:
    """Assign consecutive ids to all rows, sorted by ``order_by`` and starting at ``after + 1``."""
    numbered_df = with_window_measures(
        df, [], order_by, count, **{column: row_number()}
    )
    return numbered_df.withColumn(column, col(column) + after)
