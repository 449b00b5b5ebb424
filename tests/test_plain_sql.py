"""Tests that every query with a plain SQL equivalent returns the same rows as that SQL on four datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from hirestream.catalog import QUERIES
from hirestream.plain_sql import has_plain_sql, load_plain_sql
from tests.compare import assert_same_rows, physical_plan, run_sql

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _assert_matches_plain_sql(
    spark: SparkSession, name: str, data: str, data_dir: str
) -> None:
    session = spark.newSession()
    if data == "awkward_dir":
        # Disable auto-broadcast to exercise the join strategies used on large tables.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = QUERIES[name](session, data_dir)
    plan = physical_plan(result)
    assert not [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]
    if has_plain_sql(name):
        assert_same_rows(result, run_sql(load_plain_sql(name), data_dir))
    else:
        assert result.count() == 0


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run this module's selected checks concurrently, since each one leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            data = item.callspec.params["data"]
            futures[item.name] = pool.submit(
                _assert_matches_plain_sql,
                spark,
                name,
                data,
                request.getfixturevalue(data),
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_plain_sql(name)])
@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "awkward_dir", "empty_dir"])
def test_query_matches_plain_sql(request, checks, name, data):
    checks[request.node.name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_plain_sql(name)])
@pytest.mark.parametrize("data", ["empty_dir"])
def test_query_without_sql_returns_no_rows_for_empty_tables(
    request, checks, name, data
):
    checks[request.node.name].result()
