"""Helpers for order-insensitive result comparison and running SQL against a data directory."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hirestream.sources.dataset import SCHEMAS, table_location

_JSON_COLUMNS = ("msg_value", "position_json")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            location = table_location(data_dir, name)
            files = f"{location}/*.parquet" if Path(location).is_dir() else location
            conn.read_parquet(files).create_view(name)
        return conn.sql(statement).to_arrow_table()


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a SQL statement and return its rows as tuples."""
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the records written by shuffles that include ``column``."""

    def count_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_subtree(node.plan())
        shuffles_column = name == "Exchange" and column in node.schema().fieldNames()
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return written + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _normalise_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    table = table.sort_by(sort_keys)
    columns = []
    for field in table.schema:
        values = table[field.name].to_pylist()
        if field.name in _JSON_COLUMNS and pa.types.is_string(field.type):
            values = [json.loads(value) for value in values]
        columns.append(values)
    return list(zip(*columns, strict=True))


def _is_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in schema
    ]


def assert_same_rows(df: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _normalise_rows(actual), _normalise_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
