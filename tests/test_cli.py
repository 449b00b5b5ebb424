"""Test the command-line interface end to end."""

from pathlib import Path

import pytest

from hirestream.catalog import QUERIES
from hirestream.cli import main
from hirestream.plain_sql import load_plain_sql
from hirestream.sources.dataset import table_location
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def run(spark, store, awkward_dir, capsys):
    """Run a command against the test store and return its stdout. ``@name`` expands to that table's location."""

    def run_command(line: str) -> str:
        args = [
            table_location(awkward_dir, arg[1:]) if arg.startswith("@") else arg
            for arg in line.split()
        ]
        main([*args, "--store", store.folder.location], spark)
        return capsys.readouterr().out

    return run_command


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_documentation_lists_every_query():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in documentation] == []


def test_query_output_is_written_before_scratch_cleanup(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "score_standing", "--data", awkward_dir, "--output", output], spark)
    assert_same_rows(
        spark.read.parquet(output),
        run_sql(load_plain_sql("score_standing"), awkward_dir),
    )


def test_printed_result_is_not_truncated(spark, awkward_dir, capsys):
    main(["query", "score_standing", "--data", awkward_dir], spark)
    _, *printed_rows = capsys.readouterr().out.splitlines()
    assert (
        len(printed_rows)
        == run_sql(load_plain_sql("score_standing"), awkward_dir).num_rows
        > 200
    )


def test_new_store_requires_no_setup(run, store):
    run("run-all --responses @profile_responses")
    assert store.positions.read().count() == 9
    assert not store.applications.read().isEmpty()


def test_expect_empty_fails_when_query_returns_rows(spark, awkward_dir, empty_dir):
    main(["query", "length_violations", "--data", empty_dir, "--expect-empty"], spark)
    with pytest.raises(SystemExit, match="should have found none"):
        main(
            ["query", "length_violations", "--data", awkward_dir, "--expect-empty"],
            spark,
        )


def test_job_rejects_wrong_input_schema_before_writing(run, store):
    with pytest.raises(ValueError, match="lacks the columns delete_id, requested_at"):
        run("delete --requests @application_requests")
    assert store.folder.children() == []


def test_pipeline_runs_from_empty_store_to_dashboard(run, awkward_dir):
    assert "UI/UX Designer" in run("setup")
    assert "applications: 0 (+0)" in run("refresh")
    assert "malformed_id" in run("ingest --responses @profile_responses")
    run("apply")
    run("metrics")
    (expected,) = run_sql(load_plain_sql("profiles_to_dashboard"), awkward_dir)[
        "total_applications"
    ].to_pylist()
    output = run("refresh")
    assert f"applications: {expected} (+{expected})" in output
    assert "Backend Developer" in output
    assert "applications_per_score_range" in run("current-metrics")


def test_maintenance_commands_work_on_imported_store(run, awkward_dir, tmp_path):
    assert "unknown_reference" in run(f"import --data {awkward_dir}")
    assert {line.split("\t")[4] for line in run("audit").splitlines()} == {
        "violation_count",
        "0",
    }
    assert "inserted" in run("upsert --loads @candidate_loads")
    assert "unknown_position" in run("submit --requests @application_requests")
    run("delete --requests @delete_requests")
    run("republish")
    run("backfill-metrics")
    run(f"backfill-applications --to {tmp_path}/new_topic")
    assert "best_score" in run(
        f"leaderboard --source {tmp_path}/new_topic --checkpoint {tmp_path}/saved"
    )
    assert (tmp_path / "saved" / "commits" / "0").exists()
    assert "application_messages" in run("erase --requests @delete_requests")
    assert "null_cells" in run(f"snapshot --to {tmp_path}/snapshots")
    assert "2025-03-10" in run("daily")
    assert "tables/application/batch=" in run(
        f"superseded --snapshots {tmp_path}/snapshots"
    )
    assert "predicted_score" in run("predict scores --cutoff 2025-03-12")
    assert "Borland" in run("countries --requests @application_requests")


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("screen --source @application_messages", "mistyped"),
        ("replica --source @candidate_messages", "Ada Example"),
        ("replay-safe-metrics --source @application_messages", "Former name"),
        ("hours --source @application_messages", "hour_start"),
        ("minutes --source @application_messages", "minute_start"),
        (
            "restore --candidates @candidate_messages --applications @application_messages",
            "total_positions",
        ),
        ("bursts --source @application_messages --batch-size 2", "message_count"),
        (
            "latency --candidates @candidate_messages --applications @application_messages",
            "latency_ms",
        ),
    ],
)
def test_archive_commands_print_expected_output(run, line, shown):
    assert shown in run(line)
