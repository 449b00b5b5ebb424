"""Tests for column pruning, predicate pushdown and partition pruning in query plans."""

import re

import pytest
from pyspark.sql.functions import current_date, lit

from hirestream.catalog import QUERIES
from hirestream.schemas import DATE, LONG, build_schema
from hirestream.sources.outbox import Outbox
from hirestream.streaming import latency
from tests.compare import physical_plan


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session that does not truncate scan metadata in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("overview_totals", set()),
        ("application_metrics", {"msg_value"}),
        ("approx_distinct_applicants", {"msg_time", "msg_value"}),
        (
            "approx_wait_quantiles",
            {"id", "candidate_id", "position_id", "registered_at", "submitted_at"},
        ),
        ("decision_funnel", {"position_id", "status"}),
        ("audit_scores", {"id", "candidate_id", "score", "experience_years", "age"}),
        (
            "registration_cohorts",
            {"id", "candidate_id", "registered_at", "submitted_at"},
        ),
    ],
)
def test_query_reads_only_required_columns(verbose, sample_dir, name, columns):
    assert scanned_columns(QUERIES[name](verbose, sample_dir)) == columns


def test_salted_join_preserves_column_pruning(verbose, awkward_dir):
    session = verbose.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cohorts = QUERIES["registration_cohorts"](session, awkward_dir)
    assert "_salt" in physical_plan(cohorts)
    assert scanned_columns(cohorts) == {
        "id",
        "candidate_id",
        "registered_at",
        "submitted_at",
    }


def test_panel_query_pushes_down_topic_filter(verbose, sample_dir):
    plan = physical_plan(QUERIES["score_histogram"](verbose, sample_dir))
    assert "EqualTo(topic,applications_per_score_range)" in plan


def test_application_metrics_share_one_scan_and_one_shuffle(verbose, sample_dir):
    plan = physical_plan(QUERIES["application_metrics"](verbose, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_filters_are_pushed_down_to_partitioned_table(spark, store):
    table = store.growing_table(
        "events", build_schema(id=LONG, other=LONG, day=DATE), divided_by=["day"]
    )
    table.append(spark.range(3).withColumns({"other": lit(0), "day": current_date()}))
    filtered_df = table.read().where("day = DATE '2025-02-03' AND id > 1").select("id")
    assert re.search(
        r"PartitionFilters: \[[^]]*2025-02-03.*GreaterThan\(id,1\)",
        physical_plan(filtered_df),
    )
    assert scanned_columns(filtered_df) == {"id"}


def test_outbox_pushes_down_batch_id_range_to_journal_scan(spark, store):
    outbox = Outbox(store.table("journal", build_schema(id=LONG)))
    outbox.send(lambda: spark.range(100))
    unprocessed_df = outbox.undecided(spark.range(98, 102), "id")
    assert "GreaterThanOrEqual(id,98), LessThanOrEqual(id,101)" in physical_plan(
        unprocessed_df
    )
    assert sorted(row.id for row in unprocessed_df.collect()) == [100, 101]


def test_late_message_preserves_latency_log_partition_pruning(spark, store):
    def make_noon_events(days_df):
        columns = ("0 AS msg_partition", "id AS msg_offset", "'a' AS msg_key")
        return latency._to_timeline_events(
            days_df.selectExpr(
                *columns, "timestamp_seconds(86400 * id + 43200) AS msg_time"
            ),
            0,
        )

    event_log = latency._event_log_table(store)
    event_log.append(make_noon_events(spark.range(6)))
    matchable_df = latency._filter_matchable_events(
        event_log.read(), make_noon_events(spark.range(0, 6, 5))
    )
    assert re.search(
        r"PartitionFilters: \[day#\d+ IN \(1970-01-0[16],1970-01-0[16]\)",
        physical_plan(matchable_df),
    )
    assert matchable_df.count() == 2
