"""Tests comparing queries that apply sequential rules with direct reference implementations."""

import math
import uuid
from collections import Counter

import pytest

from hirestream.plain_sql import load_plain_sql
from hirestream.quality.constraints import replay_candidate_inserts
from hirestream.quality.identity import candidate_identity_clusters
from hirestream.reports.shortlists import stable_shortlists
from tests import awkward, brute_force
from tests.compare import collect_sorted, sql_rows


def make_uuid(number):
    return str(uuid.UUID(int=number))


@pytest.fixture(scope="module")
def chained_dir(tmp_path_factory):
    """Write synthetic tables that exercise each rule with one long dependency chain and one hot key."""
    candidates = [
        {"id": make_uuid(i), "email": f"{i // 2}@chain", "phone": str((i + 1) // 2)}
        for i in range(120)
    ]
    candidates += [
        {"id": make_uuid(i), "email": f"{i}@crowd", "phone": "999"}
        for i in range(200, 400)
    ]
    load_keys = [(1000 + i // 2, f"{(i + 1) // 2}@offered") for i in range(120)]
    load_keys += [(1030 + i, "placeholder") for i in range(200)]
    loads = [
        {"load_id": i, "id": make_uuid(number), "email": email}
        for i, (number, email) in enumerate(load_keys)
    ]
    # Each candidate in the chain falls back to their second choice, displacing the next candidate.
    preferences = [
        (99, 0, 100),
        *((i, i + step, 50 + 10 * step) for i in range(6) for step in (0, 1)),
    ]
    preferences += [(i, 50, i % 7) for i in range(200, 400)]
    applications = [
        {
            "id": i,
            "candidate_id": make_uuid(number),
            "position_id": position,
            "score": score,
        }
        for i, (number, position, score) in enumerate(preferences)
    ]
    tables = {
        "candidates": candidates,
        "candidate_loads": loads,
        "applications": applications,
    }
    return awkward.write_data(tmp_path_factory.mktemp("chained"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "chained_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_replay_outcomes_match_sequential_inserts(spark, data_dir):
    ids, emails = map(
        set, zip(*sql_rows("SELECT id, email FROM candidates", data_dir), strict=True)
    )
    loads_sql = f"SELECT load_id, id, email, is_valid FROM ({load_plain_sql('checked_loads')}) ORDER BY load_id"
    expected = []
    for load_id, candidate_id, email, is_valid in sql_rows(loads_sql, data_dir):
        if not is_valid:
            outcome = "invalid"
        elif candidate_id in ids:
            outcome = "duplicate_id"
        elif email is not None and email in emails:
            outcome = "duplicate_email"
        else:
            outcome = "accepted"
            ids.add(candidate_id)
            emails.add(email)
        expected.append((load_id, outcome))
    assert collect_sorted(replay_candidate_inserts(spark, data_dir)) == expected


def test_shortlists_equal_candidate_optimal_stable_matching(spark, data_dir):
    pairs = sql_rows(
        """SELECT candidate_id, position_id, min(id), -max(score::BIGINT) FROM applications
        WHERE candidate_id IS NOT NULL AND position_id IS NOT NULL AND score IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    capacities = {
        position_id: math.ceil(count / 10)
        for position_id, count in Counter(pair[1] for pair in pairs).items()
    }
    matches = brute_force.stable_matching(pairs, capacities)
    expected = [
        (candidate_id, position_id, -negated_score, application_id)
        for candidate_id, position_id, application_id, negated_score in matches
    ]
    assert collect_sorted(stable_shortlists(spark, data_dir)) == expected


def test_long_chain_and_shared_phone_each_form_one_cluster(spark, chained_dir):
    expected = [(make_uuid(i), make_uuid(0), 120) for i in range(120)] + [
        (make_uuid(i), make_uuid(200), 200) for i in range(200, 400)
    ]
    assert collect_sorted(candidate_identity_clusters(spark, chained_dir)) == expected
