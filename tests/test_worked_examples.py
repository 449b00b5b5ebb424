"""Test reports against hand-calculated results on a small dataset. All personal data is fictional."""

import json
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from hirestream.catalog import QUERIES
from hirestream.sources.dataset import SCHEMAS
from tests import awkward

POSITION = "applications_per_position"
SCORE = "applications_per_score_range"
EXPERIENCE_METRIC = "applications_per_experience_years"


def make_timestamp(day, *time_parts):
    """Return a UTC timestamp in February 2025. The 3rd and 10th are Mondays."""
    return datetime(2025, 2, day, *time_parts, tzinfo=UTC)


def make_date(day):
    return date(2025, 2, day)


def table(name, *rows):
    return [dict(zip(SCHEMAS[name].names, row, strict=False)) for row in rows]


def make_message(partition, offset, timestamp, payload, topic=None):
    metadata = {"topic": topic, "msg_partition": partition, "msg_offset": offset}
    return metadata | {"msg_time": timestamp, "msg_value": json.dumps(payload).encode()}


ADA = {
    "id": "a",
    "full_name": "Ada",
    "gender": "female",
    "age": 25,
    "country": "Aland",
    "nationality": "XA",
}
BO = {"id": "b", "full_name": "Bo", "gender": "Female ", "age": 36, "country": "aland"}
ANALYST = {"position_id": 1, "position_name": "Analyst"}

TABLES = {
    "positions": table("positions", (1, "Analyst"), (2, None), (3, "Unwanted")),
    "candidates": [
        ADA | {"registered_at": make_timestamp(3, 9)},
        BO | {"registered_at": make_timestamp(9, 23, 59, 59)},
        {"id": "c"},
        {"id": "d", "age": 24, "registered_at": make_timestamp(10)},
    ],
    "applications": table(
        "applications",
        (1, "a", 1, "accepted", 55, 5, make_timestamp(3, 10)),
        (2, "a", 1, " Rejected", 56, 5, make_timestamp(3, 10)),
        (3, "a", 1, None, None, None, make_timestamp(4, 10, 0, 1, 900_000)),
        (4, "b", 1, "accepted", 55, 0, make_timestamp(9, 23)),
        (5, "b", 2, "withdrawn", 21, -1, make_timestamp(11)),
        (6, "c", 2, "rejected", 90, 1, None),
        (7, "A", 9, "submitted", 40, 2, make_timestamp(3, 11)),
        (8, None, None, "hired", 40, 3, make_timestamp(3, 12)),
    ),
    "application_requests": table(
        "application_requests",
        *[(1, "a", None, 5, -1)] * 2,
        (2, "a", 1, 3, 0),
        (3, "a", 1, 12, 5),
        (4, "d", 1, 5, 0),
        (5, "b", 1, 5, 5),
        (6, "c", 1, 5, 0),
        (7, "a", 1, 5, None),
    ),
    "dashboard_refreshes": table(
        "dashboard_refreshes",
        (1, 1, make_timestamp(3, 9, 59, 59), 10),
        (2, 1, make_timestamp(3, 10), 10),
        (3, 1, make_timestamp(3, 10), 10),
        (4, 1, make_timestamp(3, 10, 0, 35), None),
        (5, 1, make_timestamp(3, 11), 10),
        (6, 2, make_timestamp(10), 5),
    ),
    "metric_messages": [
        make_message(
            0, 0, make_timestamp(3, 9), ANALYST | {"application_count": 5}, POSITION
        ),
        make_message(
            0, 1, make_timestamp(5, 9), ANALYST | {"application_count": 3}, POSITION
        ),
        make_message(
            1,
            0,
            make_timestamp(3, 10),
            {"score_range": 50, "application_count": 2},
            SCORE,
        ),
        make_message(
            0,
            7,
            make_timestamp(3, 10),
            {"score_range": 50, "application_count": 1},
            SCORE,
        ),
        make_message(
            0, 8, make_timestamp(3, 10, 0, 30), {"application_count": 4}, SCORE
        ),
        make_message(
            0,
            9,
            make_timestamp(4),
            {"score_range": 50, "application_count": "9"},
            SCORE,
        ),
        make_message(
            0,
            0,
            make_timestamp(4),
            {"score_range": 50, "application_count": 9},
            "another_topic",
        ),
    ],
    "application_messages": [
        make_message(
            0,
            0,
            make_timestamp(3, 10),
            ADA | ANALYST | {"score": 55, "experience_years": 5},
        ),
        make_message(
            0,
            1,
            make_timestamp(3, 10, 59, 59),
            ADA | ANALYST | {"score": 55, "experience_years": 5},
        ),
        make_message(
            0,
            2,
            make_timestamp(3, 11),
            ADA | ANALYST | {"score": 70, "age": 31, "country": None},
        ),
        make_message(
            0,
            3,
            make_timestamp(3, 11, 30),
            {"id": "x", "position_id": 2, "position_name": "Former"},
        ),
        make_message(0, 4, make_timestamp(3, 11, 40), "no object"),
    ],
    "candidate_messages": [
        make_message(0, 0, make_timestamp(3, 9), {"id": "a", "city": "X"}),
        make_message(
            0, 1, make_timestamp(3, 9, 10), {"city": "X", "id": "a", "extra": 1}
        ),
        make_message(0, 2, make_timestamp(3, 9, 20), {"id": "a", "city": "x"}),
        make_message(1, 0, make_timestamp(3, 9, 20), {"id": "a", "city": "X"}),
        make_message(0, 3, make_timestamp(3, 11, 30), {"id": "x"}),
        make_message(0, 4, make_timestamp(3, 12), {"id": "b"}),
        make_message(0, 5, make_timestamp(3, 12), {"id": "b"}),
        make_message(0, 6, make_timestamp(3, 12), {"city": "No id"}),
    ],
}

# Compare only the columns of wide results, and the subtotals of the cube, that exercise the report logic.
PROJECTIONS = {
    "star_applications": lambda df: df.select(
        "application_id", "position_name", "full_name", "age"
    ),
    "candidate_version_history": lambda df: df.select(
        "id", "version_no", "valid_from", "valid_to", "city"
    ),
    "position_score_experience_cube": lambda df: df.where(
        col("rolled_up").isin(0, 5, 7)
    ),
    "refresh_deltas": lambda df: df.drop("session_id", "refreshed_at"),
    "dashboard_staleness": lambda df: df.drop("session_id", "refreshed_at"),
    "reconcile_published_metrics": lambda df: df.select(
        "topic", "group_value", "finding"
    ),
    "restore_tables_from_topics": lambda df: df.select(
        "msg_offset", "submitted_at", "position_name", "age", "city"
    ),
}

EXPECTED = {
    "star_applications": [
        *((key, "Analyst", "Ada", 25) for key in (1, 2, 3)),
        (4, "Analyst", "Bo", 36),
        (5, None, "Bo", 36),
        *((key, None, None, None) for key in (6, 7, 8)),
    ],
    "repeat_applications": [(2, "a", 1, 2, 1, 0, 1), (3, "a", 1, 3, 2, 86_401, None)],
    "score_standing": [
        (1, 1, 55, 2, 0.0, 55.333),
        (2, 1, 56, 1, 66.667, 55.333),
        (4, 1, 55, 2, 0.0, 55.333),
        (5, 2, 21, 2, 0.0, 55.5),
        (6, 2, 90, 1, 50.0, 55.5),
        (7, 9, 40, 1, 0.0, 40.0),
    ],
    "candidate_application_summary": [
        ("a", 3, 1, 56, 55.5, make_timestamp(3, 10), 3, 1, None),
        ("b", 2, 2, 55, 38.0, make_timestamp(9, 23), 5, 2, "withdrawn"),
        ("c", 1, 1, 90, 90.0, None, 6, 2, "rejected"),
        ("d", 0, 0, None, None, None, None, None, None),
    ],
    "registration_cohorts": [
        (make_date(3), 2, 2, 1, 1, 2, 100.0),
        (make_date(10), 1, 0, 0, 0, 0, 0.0),
    ],
    "candidate_version_history": [
        ("a", 1, make_timestamp(3, 9), make_timestamp(3, 9, 20), "X"),
        ("a", 2, make_timestamp(3, 9, 20), make_timestamp(3, 9, 20), "x"),
        ("a", 3, make_timestamp(3, 9, 20), None, "X"),
        ("b", 1, make_timestamp(3, 12), None, None),
        ("x", 1, make_timestamp(3, 11, 30), None, None),
    ],
    "decision_funnel": [
        (1, 0, 2, 1, 0, 1, 66.667),
        (2, 0, 0, 1, 1, 0, 0.0),
        (9, 1, 0, 0, 0, 0, None),
        (None, 0, 0, 0, 0, 1, None),
    ],
    "selection_rates": [
        (1, "gender", "female", 3, 66.667, 1.0),
        (1, "age_band", "25 to 35", 2, 50.0, 0.5),
        (1, "age_band", "over 35", 1, 100.0, 1.0),
    ],
    "position_scorecard": [
        (1, "Analyst", 4, 2, 50.0, 55.0, 55.0, 55.5),
        (2, None, 2, 2, 25.0, 38.25, 55.5, 72.75),
        (3, "Unwanted", 0, 0, 0.0, None, None, None),
    ],
    "position_score_experience_cube": [
        (0, 1, 50, 4, 2, 1, 55.5),
        (0, 1, 50, 0, 1, 1, 55.0),
        (0, 1, None, None, 1, 1, None),
        (0, 2, 30, 0, 1, 1, 21.0),
        (0, 2, 90, 0, 1, 1, 90.0),
        (0, 9, 40, 2, 1, 1, 40.0),
        (0, None, 40, 2, 1, 0, 40.0),
        (5, None, 30, None, 1, 1, 21.0),
        (5, None, 40, None, 2, 1, 40.0),
        (5, None, 50, None, 3, 2, 55.333),
        (5, None, 90, None, 1, 1, 90.0),
        (5, None, None, None, 1, 1, None),
        (7, None, None, None, 8, 4, 51.0),
    ],
    "applicant_demographics": [
        (1, "gender", "female", 3, 75.0, 55.5),
        (1, "gender", "Female ", 1, 25.0, 55.0),
        (1, "country", "Aland", 3, 75.0, 55.5),
        (1, "country", "aland", 1, 25.0, 55.0),
        (1, "nationality", "XA", 3, 75.0, 55.5),
        (1, "nationality", None, 1, 25.0, 55.0),
        (2, "gender", "Female ", 1, 50.0, 21.0),
        (2, "gender", None, 1, 50.0, 90.0),
        (2, "country", "aland", 1, 50.0, 21.0),
        (2, "country", None, 1, 50.0, 90.0),
        (2, "nationality", None, 2, 100.0, 55.5),
    ],
    "daily_position_trend": [
        (1, make_date(3), 2, 2, 2, 2),
        (1, make_date(4), 1, -1, 3, 3),
        (1, make_date(9), 1, 1, 4, 4),
        (1, make_date(11), 0, 0, 1, 4),
        *((2, make_date(day), 0, 0, 0, 0) for day in (3, 4, 9)),
        (2, make_date(11), 1, 1, 1, 1),
        *((3, make_date(day), 0, 0, 0, 0) for day in (3, 4, 9, 11)),
    ],
    "position_overlap": [(1, 2, 1, 2, 2, 0.333)],
    "metric_increments": [
        (POSITION, 0, 0, 1, "Analyst", 5, 5, False),
        (POSITION, 0, 1, 1, "Analyst", 3, -2, True),
        (SCORE, 0, 7, 50, None, 1, 1, False),
        (SCORE, 1, 0, 50, None, 2, 1, False),
        (SCORE, 0, 8, None, None, 4, 4, False),
    ],
    "daily_metric_snapshots": [
        (make_date(3), POSITION, 1, "Analyst", 5, make_timestamp(3, 9)),
        (make_date(5), POSITION, 1, "Analyst", 3, make_timestamp(5, 9)),
        *(
            (make_date(day), SCORE, 50, None, 2, make_timestamp(3, 10))
            for day in (3, 5)
        ),
        *(
            (make_date(day), SCORE, None, None, 4, make_timestamp(3, 10, 0, 30))
            for day in (3, 5)
        ),
    ],
    "running_position_changelog": [
        (make_timestamp(3, 10), 1, "Analyst", 2, 55.0, 5.0, 25.0),
        (make_timestamp(3, 11), 1, "Analyst", 3, 60.0, 5.0, 27.0),
        (make_timestamp(3, 11), 2, "Former", 1, None, None, None),
        (make_timestamp(3, 11), None, None, 0, None, None, None),
    ],
    "refresh_deltas": [
        (1, 1, 2, 3, 0, 0, 0),
        (2, 3, 2, 3, 2, 0, 0),
        (3, 3, 2, 3, 0, 0, 0),
        (4, 3, 2, 3, 0, 0, 0),
        (5, 4, 2, 3, 1, 0, 0),
        (6, 7, 4, 3, 0, 0, 0),
    ],
    # The message with a null score range, five seconds before the fourth refresh,
    # belongs to no panel, so it does not affect staleness.
    "dashboard_staleness": [
        (1, 3_599_000, None, None),
        (2, 3_600_000, 0, None),
        (3, 3_600_000, 0, None),
        (4, 3_635_000, 35_000, None),
        (5, 7_200_000, 3_600_000, None),
        (6, 399_600_000, 568_800_000, None),
    ],
    "dashboard_sessions": [
        (1, 5, make_timestamp(3, 9, 59, 59), make_timestamp(3, 11), 3565, 2),
        (2, 1, make_timestamp(10), make_timestamp(10), None, 0),
    ],
    "reconcile_table_and_topic": [
        ("a", 1, 55, 5, 1, 2, "overpublished"),
        ("a", 1, 56, 5, 1, 0, "unpublished"),
        ("a", 1, None, None, 1, 0, "unpublished"),
        ("a", 1, 70, None, 0, 1, "not_stored"),
        ("b", 1, 55, 0, 1, 0, "unpublished"),
        ("b", 2, 21, -1, 1, 0, "unpublished"),
        ("c", 2, 90, 1, 1, 0, "unpublished"),
        ("A", 9, 40, 2, 1, 0, "unpublished"),
        ("x", 2, None, None, 0, 1, "not_stored"),
    ],
    "unprocessed_candidates": [("b", make_timestamp(3, 12), 2)],
    "stale_event_attributes": [
        (0, 2, "age", "31", "25"),
        (0, 2, "country", None, "Aland"),
        (0, 3, "position_name", "Former", None),
    ],
    "audit_scores": [
        (2, 56, 5, 25, 45, 55),
        (4, 55, 0, 36, 30, 30),
        (5, 21, -1, 36, 30, 30),
    ],
    "age_bonus_impact": [
        (True, 30, 30, 1, 4.0),
        (True, 40, 30, 1, 10.0),
        (True, 100, 100, 1, 0.0),
        (False, 40, 40, 2, 0.0),
    ],
    "reconcile_published_metrics": [
        (POSITION, 1, "differs"),
        (POSITION, 2, "unpublished"),
        (POSITION, None, "unpublished"),
        (SCORE, 50, "equal"),
        (SCORE, 70, "unpublished"),
        (SCORE, None, "differs"),
        (EXPERIENCE_METRIC, 4, "unpublished"),
        (EXPERIENCE_METRIC, None, "unpublished"),
    ],
    "restore_tables_from_topics": [
        (0, make_timestamp(3, 10), "Analyst", None, "X"),
        (2, make_timestamp(3, 11), "Analyst", None, "X"),
        (3, make_timestamp(3, 11, 30), "Former", None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return awkward.write_data(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_rows(spark, data_dir, name):
    result_df = PROJECTIONS.get(name, lambda df: df)(QUERIES[name](spark, data_dir))
    actual_rows = [
        tuple(
            round(value, 3) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in result_df.toArrow().to_pylist()
    ]
    assert Counter(actual_rows) == Counter(EXPECTED[name])
