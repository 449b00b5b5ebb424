"""Test that sketches stay within their error bounds on data large enough to make them approximate."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, struct, timestamp_seconds, to_json, when

from hirestream.plans.scratch import materialize
from hirestream.reports.estimates import (
    approx_wait_quantiles,
    estimate_applicants,
    estimate_heavy_hitters,
    estimate_waits,
)
from hirestream.sources.dataset import read_table
from hirestream.sources.events import application_events
from tests.compare import collect_sorted, sql_rows


@pytest.fixture(scope="module")
def messages(spark, awkward_dir):
    """Return the edge-case messages plus 60,000 with one hot id, many rare ids, and a long tail of cities."""
    row_id = col("id")
    payload = struct(
        when(row_id % 3 == 0, "").otherwise(row_id.cast("string")).alias("id"),
        (row_id % 2).alias("position_id"),
        floor(60_000 / (row_id + 1)).cast("string").alias("city"),
    )
    generated_df = spark.range(60_000).select(
        timestamp_seconds(row_id * 10).alias("msg_time"),
        to_json(payload).cast("binary").alias("msg_value"),
    )
    edge_case_df = read_table(spark, awkward_dir, "application_messages")
    return materialize(generated_df.union(edge_case_df.select(generated_df.columns)))


@pytest.fixture(scope="module")
def events(messages):
    return (
        application_events(messages, "id", "position_id", "phone", "city")
        .toArrow()
        .to_pylist()
    )


def test_distinct_applicant_estimates_are_within_five_percent(messages, events):
    ids = defaultdict(list)
    for event in events:
        if event["id"] is not None and event["position_id"] is not None:
            week_start = event["msg_time"].date() - timedelta(
                days=event["msg_time"].weekday()
            )
            for position in (event["position_id"], None):
                for week in (week_start, None):
                    ids[position, week].append(event["id"])
    estimates = collect_sorted(estimate_applicants(messages))
    assert len(estimates) == len(ids)
    for position, week, message_count, estimate in estimates:
        assert message_count == len(ids[position, week])
        assert estimate == pytest.approx(len(set(ids[position, week])), rel=0.05)


def test_distinct_estimates_are_unaffected_by_duplicates_and_partitioning(messages):
    duplicated_df = messages.union(messages.sample(0.5, seed=1)).repartition(7)
    expected, actual = (
        collect_sorted(estimate_applicants(df).drop("message_count"))
        for df in (messages, duplicated_df)
    )
    assert expected == actual


def test_finds_all_heavy_hitters_and_excludes_rare_values(messages, events):
    heavy_hitters = collect_sorted(estimate_heavy_hitters(messages))
    for field in ("id", "phone", "city"):
        counts = Counter(event[field] for event in events if event[field] is not None)
        estimates = {
            value: (estimate, total)
            for name, value, estimate, total in heavy_hitters
            if name == field
        }
        threshold = 0.01 * counts.total()
        assert {value for value, count in counts.items() if count >= threshold} <= set(
            estimates
        )
        for value, (estimate, total) in estimates.items():
            assert total == counts.total()
            assert counts[value] >= 0.005 * total
            assert abs(estimate - counts[value]) <= 0.0025 * total


@pytest.mark.parametrize("large", [True, False], ids=["large sample", "awkward"])
def test_wait_quantiles_are_observed_values_within_rank_error(
    spark, data_root, awkward_dir, large
):
    data_dir = str(data_root / "sf0.1") if large else awkward_dir
    exact_sql = """
        SELECT position_id, list_sort(list((epoch_us(submitted_at) - epoch_us(registered_at)) // 1000000))
        FROM applications JOIN candidates c ON c.id = candidate_id
        WHERE submitted_at >= registered_at GROUP BY ALL"""
    waits = dict(sql_rows(exact_sql, data_dir))
    actual = collect_sorted(approx_wait_quantiles(spark, data_dir))
    assert len(actual) == len(waits)
    for position, count, *estimates in actual:
        assert count == len(waits[position])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, wait in enumerate(waits[position], start=1)
                if wait == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_wait_quantiles_stay_accurate_after_merging_many_full_sketches(spark):
    count = 400_000
    candidates_df = spark.sql(
        "SELECT 'only' AS id, timestamp_seconds(0) AS registered_at"
    )
    applications_df = spark.range(1, count + 1, 1, 20).selectExpr(
        "'only' AS candidate_id",
        "1 AS position_id",
        "timestamp_seconds(id) AS submitted_at",
    )
    _, wait_count, *estimates = estimate_waits(applications_df, candidates_df).first()
    assert wait_count == count
    assert estimates == pytest.approx(
        [quantile * count for quantile in (0.5, 0.9, 0.99)], abs=0.003 * count
    )
