"""Tests for batch job output, recovery from interruptions and idempotent reruns."""

import json
import logging
import shutil
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, json_object_keys, lit

from hirestream.jobs import (
    backfill,
    deletes,
    end_to_end,
    export,
    ingest,
    restore,
    setup,
    submit,
    upsert,
)
from hirestream.jobs.importing import import_rows
from hirestream.metrics import daily, dashboard
from hirestream.metrics.changelog import published_messages
from hirestream.plain_sql import load_plain_sql
from hirestream.quality.audit import audit_tables
from hirestream.quality.messages import split_events
from hirestream.schemas import (
    APPLICATION,
    APPLICATION_REQUEST,
    CANDIDATE,
    CANDIDATE_LOAD,
    MESSAGE,
    MESSAGE_OFFSET_COLUMNS,
    POSITION,
    PROFILE_RESPONSE,
    STRING,
    build_schema,
)
from hirestream.sources.batches import ConcurrentWriteError, list_superseded_batches
from hirestream.sources.dataset import (
    STORED_TABLES,
    read_table,
    read_tables,
    stream_table,
    table_location,
)
from hirestream.sources.events import application_events, candidate_events
from hirestream.sources.store import APPLICATION_TOPIC, CANDIDATE_TOPIC
from hirestream.sources.topics import FolderTopic, stream_parquet
from hirestream.streaming.applications import run_application_stream
from hirestream.streaming.metrics import last_published
from tests import awkward
from tests.compare import assert_same_rows, physical_plan, collect_sorted, run_sql
from tests.failures import Stopped, list_data_files, fail_first_task_attempt, stop_after


def test_setup_creates_typed_tables_and_is_idempotent(spark, store):
    positions = spark.createDataFrame(
        [(7, "QA Engineer"), (3, "data analyst"), (4, None)], POSITION
    )
    files_per_run = []
    for _ in range(2):
        setup.create_tables(store, positions)
        setup.add_default_positions(store)
        files_per_run.append(list_data_files(store))
    assert files_per_run[0] == files_per_run[1]
    missing_defaults = [
        name for name in setup.DEFAULT_POSITIONS if name != "QA Engineer"
    ]
    assert collect_sorted(store.positions.read()) == [
        *collect_sorted(positions),
        *enumerate(missing_defaults, start=8),
    ]
    assert (
        spark.read.parquet(store.applications.folder.location).drop("batch").schema
        == APPLICATION
    )


def test_ingest_recovers_from_interruption_between_write_and_publish(
    spark, store, awkward_dir
):
    responses, candidates = read_tables(
        spark, awkward_dir, "profile_responses", "candidates"
    )
    store.candidates.append(candidates)
    with pytest.raises(Stopped), stop_after(FolderTopic, "publish"):
        ingest.admit_profiles(responses, store)
    ingest.admit_profiles(responses, store)

    expected_ids = sorted(
        run_sql(load_plain_sql("ingest_profiles"), awkward_dir)["id"].to_pylist()
    )
    assert collect_sorted(store.candidates.read().exceptAll(candidates), "id") == [
        (key,) for key in expected_ids
    ]
    published = store.topic(CANDIDATE_TOPIC).read()
    assert collect_sorted(candidate_events(published), "msg_key", "id") == [
        (key, key) for key in expected_ids
    ]
    payload_keys = published.select(
        json_object_keys(col("msg_value").cast("string"))
    ).distinct()
    assert collect_sorted(payload_keys) == [(CANDIDATE.names,)]
    quarantined = (
        store.quarantine("profiles", PROFILE_RESPONSE).read().dropna(subset="reason")
    )
    assert quarantined.count() + len(expected_ids) == responses.distinct().count()


def test_submit_resumes_with_new_requests_only(spark, store, awkward_dir):
    requests, applications, *parent_tables = read_tables(
        spark, awkward_dir, "application_requests", *STORED_TABLES
    )
    store.applications.append(applications)
    with pytest.raises(Stopped), stop_after(FolderTopic, "publish"):
        submit.submit_requests(
            requests.where("request_id < 100"), *parent_tables, store
        )
    submit.submit_requests(requests, *parent_tables, store)

    expected = run_sql(load_plain_sql("submit_application_requests"), awkward_dir)
    columns = ["candidate_id", "status", "score", "experience_years"]
    stored_df = store.applications.read()
    assert_same_rows(
        stored_df.exceptAll(applications).select(columns), expected.select(columns)
    )
    assert stored_df.select("id").distinct().count() == stored_df.count()
    events = application_events(store.topic(APPLICATION_TOPIC).read())
    assert_same_rows(
        events.where("msg_key = id").select(columns), expected.select(columns)
    )
    quarantined = store.quarantine("requests", APPLICATION_REQUEST).read()
    assert quarantined.count() + expected.num_rows == requests.distinct().count()


def test_deleted_application_ids_are_not_reused(spark, store, awkward_dir):
    requests, *parent_tables = read_tables(
        spark, awkward_dir, "application_requests", "candidates", "positions"
    )
    submit.submit_requests(requests.where("request_id < 30"), *parent_tables, store)
    deleted_ids = collect_sorted(store.applications.read(), "id")
    store.rewrite("application", store.applications.read().where("false"))
    submit.submit_requests(requests.where("request_id < 60"), *parent_tables, store)
    assert max(deleted_ids) < min(collect_sorted(store.applications.read(), "id"))


def test_write_task_retries_do_not_change_ids_or_duplicate_rows(
    spark, awkward_dir, monkeypatch
):
    flaky_writer = property(lambda df: DataFrameWriter(fail_first_task_attempt(df)))
    monkeypatch.setattr(type(spark.range(1)), "write", flaky_writer)
    submitted = submit.submit_application_requests(spark, awkward_dir)
    assert_same_rows(
        submitted, run_sql(load_plain_sql("submit_application_requests"), awkward_dir)
    )


def test_candidate_upsert_is_idempotent(spark, store, awkward_dir):
    loads, candidates = read_tables(spark, awkward_dir, "candidate_loads", "candidates")
    quarantine = store.quarantine("candidate_loads", CANDIDATE_LOAD)
    first = upsert.load_candidates(loads, candidates, store)
    rejected = collect_sorted(quarantine.read(), "load_id", "reason")
    second = upsert.load_candidates(loads, store.candidates.read(), store)

    assert_same_rows(store.candidates.read(), first.drop("outcome"))
    assert set(collect_sorted(second, "outcome")) == {("unchanged",)}
    assert collect_sorted(quarantine.read(), "load_id", "reason") == rejected
    assert {reason for _, reason in rejected} == {
        "missing_id",
        "malformed_id",
        "too_long",
    }


def test_deletes_are_idempotent(spark, store, awkward_dir):
    requests = read_table(spark, awkward_dir, "delete_requests")
    for name, table in store.stored_tables().items():
        table.append(read_table(spark, awkward_dir, name))
    states = []
    for _ in range(2):
        deletes.delete_candidates(
            requests, store.candidates.read(), store.applications.read(), store
        )
        deletes.delete_positions(
            requests, store.positions.read(), store.applications.read(), store
        )
        states.append(
            {name: collect_sorted(df) for name, df in store.read_stored().items()}
        )
    assert states[0] == states[1]
    for name, join_key in (
        ("candidates", "candidate_id"),
        ("positions", "position_id"),
    ):
        expected = run_sql(
            f"FROM {name} ANTI JOIN delete_requests ON id = {join_key}", awkward_dir
        )
        assert_same_rows(store.read_stored()[name], expected)


def test_erasure_leaves_other_messages_unchanged(spark, store, awkward_dir):
    requests, messages = read_tables(
        spark, awkward_dir, "delete_requests", "application_messages"
    )
    counts = deletes.erase_from_archives(requests, {"archive": messages}, store)
    retained_df = store.table("archive", MESSAGE).read()
    assert retained_df.exceptAll(messages).isEmpty()
    assert (
        0
        < counts.agg(F.sum("erased_count")).first()[0]
        == messages.count() - retained_df.count()
    )


def test_split_events_routes_each_message_to_exactly_one_output(
    spark, store, awkward_dir
):
    messages = read_table(spark, awkward_dir, "application_messages")
    invalid_df = split_events(messages, store)
    valid_df = store.table("screened_events", MESSAGE).read()
    offsets = collect_sorted(valid_df, *MESSAGE_OFFSET_COLUMNS) + collect_sorted(
        invalid_df, *MESSAGE_OFFSET_COLUMNS
    )
    assert sorted(offsets) == collect_sorted(messages, *MESSAGE_OFFSET_COLUMNS)
    assert invalid_df.drop("reason").exceptAll(messages).isEmpty()


def test_backfill_publishes_all_missing_candidates(spark, store, awkward_dir):
    candidates, messages = read_tables(
        spark, awkward_dir, "candidates", "candidate_messages"
    )
    topic = store.topic(CANDIDATE_TOPIC)
    assert not backfill.publish_missing_candidates(
        candidates, messages, topic
    ).isEmpty()
    assert backfill.publish_missing_candidates(
        candidates, messages.union(topic.read()), topic
    ).isEmpty()


def test_backfilled_metrics_round_trip(spark, store, sample_dir):
    metrics = backfill.publish_stored_metrics(
        *read_tables(spark, sample_dir, *STORED_TABLES), store
    )
    expected = metrics.drop("msg_value").withColumn(
        "group_value", col("group_value").cast("int")
    )
    assert_same_rows(last_published(store), expected)


def test_snapshot_export_is_idempotent(spark, store, awkward_dir):
    tables = {name: read_table(spark, awkward_dir, name) for name in STORED_TABLES}
    manifests = [export.export_snapshot(tables, store.folder) for _ in range(2)]
    assert_same_rows(*manifests)
    for name, df in tables.items():
        assert_same_rows(
            read_table(spark, export.latest_snapshot(store.folder), name), df
        )


def test_new_snapshot_is_written_only_when_data_changes(spark, store):
    def export_position(name):
        export.export_snapshot(
            {"positions": spark.range(1).withColumn("name", lit(name))}, store.folder
        )
        return list_data_files(store)

    assert export_position("old") == export_position("old") < export_position("new")
    assert collect_sorted(
        read_table(spark, export.latest_snapshot(store.folder), "positions")
    ) == [(0, "new")]
    assert len(list_superseded_batches(store.folder)) == 1


def test_backfill_returns_published_messages_and_rejects_non_empty_topic(
    spark, store, awkward_dir
):
    tables = read_tables(spark, awkward_dir, *STORED_TABLES)
    topic = store.topic(APPLICATION_TOPIC)
    result = backfill.publish_stored_applications(*tables, topic)
    assert "Join" not in physical_plan(result)
    assert collect_sorted(result, "msg_key", "msg_value") == collect_sorted(
        topic.read().selectExpr("msg_key", "string(msg_value)")
    )
    with pytest.raises(ValueError, match="new topic"):
        backfill.publish_stored_applications(*tables, topic)


def test_snapshot_export_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="positions"):
        export.export_snapshot({"positions": spark.range(1)}, store.folder)


def test_daily_metrics_handle_replayed_and_overlapping_batches(
    spark, store, awkward_dir
):
    applications = read_table(spark, awkward_dir, "applications")
    for batch_filter in (
        "false",
        "id < 0",
        "id < 500",
        "id BETWEEN 0 AND 499",
        "id >= 400",
    ):
        daily.merge_new_applications(applications.where(batch_filter), store)
    expected = run_sql(load_plain_sql("incremental_daily_metrics"), awkward_dir)
    assert_same_rows(daily.read_daily_metrics(store), expected)


def test_dashboard_refresh_reports_changes_and_empty_panels(store, caplog):
    def refresh():
        totals = dashboard.table_totals(**store.read_stored())
        return dashboard.refresh_dashboard(totals, published_messages(store), store)

    setup.add_default_positions(store)
    with caplog.at_level(logging.WARNING):
        first = refresh()
    store.positions.replace(store.positions.read().where("id > 2"))
    second = refresh()

    assert first.totals == {"applications": 0, "candidates": 0, "positions": 9}
    assert set(first.changes.values()) == {0}
    assert second.changes == {"applications": 0, "candidates": 0, "positions": -2}
    assert first.empty_panels == ["position", "score", "experience"]
    assert "score panel has no data" in caplog.text


def test_pipeline_rerun_writes_no_new_files(spark, store, awkward_dir):
    inputs = read_tables(spark, awkward_dir, "profile_responses", "positions")
    end_to_end.run_all_stages(*inputs, store)
    files_before = list_data_files(store)
    end_to_end.run_all_stages(*inputs, store)
    assert list_data_files(store) == files_before


def test_streaming_pipeline_propagates_each_new_file_to_metrics(
    spark, store, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    responses = stream_parquet(spark, str(landing_dir), PROFILE_RESPONSE)
    with end_to_end.running_stages(responses, store, "200 milliseconds") as queries:
        for file in sorted(
            Path(table_location(awkward_dir, "profile_responses")).iterdir()
        )[:2]:
            Path(shutil.copy(file, landing_dir / "_arriving")).rename(
                landing_dir / file.name
            )
            end_to_end.drain(queries)
    assert not any(query.isActive for query in queries)

    totals = end_to_end.stage_totals(store).first()
    candidates = store.candidates.read()
    assert totals.responses == spark.read.parquet(str(landing_dir)).distinct().count()
    assert (
        totals.responses - totals.rejected_responses
        == candidates.select("id").distinct().count()
    )
    assert (
        candidates.dropna(subset="email")
        .groupBy("email")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    assert totals.total_applications == candidates.dropna(subset="age").count() > 0
    assert (
        totals.total_applications == totals.position_total == totals.score_range_total
    )


def test_new_installation_ingests_same_candidates_regardless_of_restart_point(
    spark, tmp_path
):
    # Synthetic (id, email) pairs. The second, fourth and sixth have duplicate emails, which also excludes their ids.
    people = [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, "b"),
        (2, "c"),
        (5, "a"),
        (5, "d"),
        (6, "c"),
    ]
    profiles = [
        {"login": {"uuid": str(uuid.UUID(int=n))}, "email": email, "dob": {"age": n}}
        for n, email in people
    ]
    responses = [
        {
            "response_id": i,
            "fetched_at": awkward.START,
            "http_status": 200,
            "body": json.dumps({"results": [profile]}),
        }
        for i, profile in enumerate(profiles)
    ]
    data_dir = awkward.write_data(tmp_path, {"profile_responses": responses * 2})
    applications = end_to_end.serve_new_installation(spark, data_dir).collect()
    assert sorted(row.age for row in applications) == [1, 3, 6]
    counts = Counter(row.position_id for row in applications)
    for row in applications:
        assert row.position_name == setup.DEFAULT_POSITIONS[row.position_id - 1]
        assert (row.status, row.published_count) == (
            "submitted",
            counts[row.position_id],
        )


def test_ids_stay_unique_under_concurrent_batch_and_stream_writes(
    spark, store, awkward_dir, monkeypatch
):
    requests, candidates, positions = read_tables(
        spark, awkward_dir, "application_requests", "candidates", "positions"
    )
    original_review = submit.review_requests
    messages = stream_table(spark, awkward_dir, "candidate_messages")

    def review_after_concurrent_write(*args):
        run_application_stream(messages, lambda: candidates, positions, store)
        return original_review(*args)

    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(submit, "review_requests", review_after_concurrent_write)
        submit.submit_requests(requests, candidates, positions, store)
    streamed_count = store.applications.read().count()
    submit.submit_requests(requests, candidates, positions, store)
    ids = collect_sorted(store.applications.read(), "id")
    assert len(set(ids)) == len(ids) > streamed_count > 0


def test_import_validates_against_stored_rows_and_is_idempotent(spark, store):
    store.positions.append(spark.createDataFrame([(1, "Stored")], POSITION))
    incoming_rows = [
        (1, "Other"),
        (2, "Stored"),
        (2, None),
        (3, None),
        (4, "x" * 101),
        (None, "No id"),
    ]
    numbered_rows = [(*row, i) for i, row in enumerate(incoming_rows)]
    df = spark.createDataFrame(numbered_rows, "id long, name string, at int").coalesce(
        1
    )
    reasons = [
        reason
        for _, reason in collect_sorted(
            import_rows(df, "positions", store, ["at"]), "at", "reason"
        )
    ]
    assert reasons == [
        "duplicate_id",
        "duplicate_value",
        None,
        None,
        "too_long",
        "bad_id",
    ]
    assert collect_sorted(store.positions.read()) == [
        (1, "Stored"),
        (2, None),
        (3, None),
    ]
    assert store.quarantine("imported_positions", POSITION).read().count() == 4

    files_before = list_data_files(store)
    import_rows(df, "positions", store, ["at"])
    assert list_data_files(store) == files_before
    with pytest.raises(ValueError, match="has the columns"):
        import_rows(df, "positions", store)


def test_audit_reports_each_constraint_violation(spark, store, tmp_path):
    valid_id = str(uuid.UUID(int=0xABC))
    tables = {
        "positions": [
            {"id": 1, "name": ""},
            {"id": 1, "name": None},
            {"id": 2, "name": ""},
            {"id": 3, "name": None},
        ],
        "candidates": [
            {"id": valid_id, "gender": "😀" * 10},
            {"id": valid_id.upper()},
            {"id": "x", "gender": "g" * 11},
        ],
        "applications": [
            {"id": None, "position_id": 1},
            {"id": 5, "candidate_id": "X", "status": "s" * 21},
        ],
    }
    data_dir = awkward.write_data(tmp_path, tables)
    counts = audit_tables(
        {name: read_table(spark, data_dir, name) for name in tables}, store
    ).collect()
    assert (len(counts), sum(row.violation_count for row in counts)) == (16, 11)
    report = store.table(
        "constraint_offences", build_schema(column_name=STRING, rule=STRING, id=STRING)
    ).read()
    assert collect_sorted(report) == [
        ("candidate_id", "foreign_key", "5"),
        ("gender", "length", "x"),
        *(
            ("id", "primary_key", key)
            for key in (None, valid_id.upper(), valid_id, "1", "1", "x")
        ),
        *(("name", "unique", key) for key in "12"),
        ("status", "length", "5"),
    ]


def test_restore_preserves_referential_integrity_and_is_idempotent(
    spark, store, awkward_dir
):
    states = []
    for _ in range(2):
        restore.restore_tables(
            *read_tables(
                spark, awkward_dir, "candidate_messages", "application_messages"
            ),
            store,
        )
        states.append(
            {name: collect_sorted(df) for name, df in store.read_stored().items()}
        )
    assert states[0] == states[1]
    applications, candidates, positions = states[0].values()
    assert {row[1] for row in applications} < {row[0] for row in candidates}
    assert {row[2] for row in applications} - {None} == {row[0] for row in positions}
