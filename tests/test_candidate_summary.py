"""Test the candidate summary's shuffle volume and edge cases with automatic broadcast joins disabled."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import unix_seconds

from hirestream.reports.candidates import summarise_candidates
from hirestream.schemas import APPLICATION
from tests.compare import collect_sorted, count_shuffled_rows

EARLY, LATE = (datetime.fromtimestamp(second, UTC) for second in (1, 2))


@pytest.fixture(scope="module")
def shuffling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def summary(session, ids, applications):
    candidates_df = session.createDataFrame([(key,) for key in ids], "id string")
    return summarise_candidates(
        candidates_df, session.createDataFrame(applications, APPLICATION).coalesce(3)
    )


@pytest.mark.parametrize("hot_rows", [0, 2_000])
def test_applications_are_shuffled_once_and_hot_keys_are_preaggregated(
    shuffling, hot_rows
):
    ids = [f"c{i}" for i in range(500)]
    applicant_ids = ids * 2 + ["c0"] * hot_rows
    applications = [
        (i, candidate_id, i % 3, "submitted", 50, 1, EARLY)
        for i, candidate_id in enumerate(applicant_ids)
    ]
    assert (
        1_000
        < count_shuffled_rows(summary(shuffling, ids, applications), "candidate_id")
        < 1_520
    )


@pytest.mark.parametrize("copies", [1, 100], ids=["ordinary", "hot"])
def test_null_join_keys_never_match_and_duplicate_rows_are_counted(shuffling, copies):
    applications = [
        (1, "a", 7, "accepted", 40, 1, LATE),
        (1, "a", -(2**63), "withdrawn", 60, 1, LATE),
        (2, "a", 7, "rejected", None, 1, EARLY),
        (3, "a", None, "submitted", 80, 1, None),
        (4, "", None, None, None, None, None),
        (5, None, 7, "submitted", 90, 1, LATE),
        (6, "A", 7, "submitted", 90, 1, LATE),
    ]
    summary_df = summary(
        shuffling, ["a", "a", "", "never", None, None], applications * copies
    )
    assert collect_sorted(
        summary_df.withColumn("first_submitted_at", unix_seconds("first_submitted_at"))
    ) == [
        *[(None, 0, 0, None, None, None, None, None, None)] * 2,
        ("", copies, 0, None, None, None, 4, None, None),
        *[("a", 4 * copies, 2, 80, 60.0, 1, 1, 7, "accepted")] * 2,
        ("never", 0, 0, None, None, None, None, None, None),
    ]


def test_handles_empty_candidates_or_applications(shuffling):
    assert collect_sorted(summary(shuffling, ["a"], [])) == [
        ("a", 0, 0, None, None, None, None, None, None)
    ]
    assert (
        collect_sorted(
            summary(shuffling, [], [(1, "a", 7, "accepted", 40, 1, LATE)] * 100)
        )
        == []
    )
