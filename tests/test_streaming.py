"""Test that streaming results match batch results regardless of ordering, batch boundaries and restarts."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from hirestream.jobs.application_outbox import announcement_outbox
from hirestream.metrics.changelog import published_messages
from hirestream.metrics.definitions import PER_SCORE_RANGE
from hirestream.operators.verdicts import accepted
from hirestream.plain_sql import load_plain_sql
from hirestream.schemas import MESSAGE, MESSAGE_OFFSET_COLUMNS
from hirestream.sources import batches, dataset
from hirestream.sources.dataset import SCHEMAS, read_tables, table_location
from hirestream.sources.events import application_events
from hirestream.sources.store import APPLICATION_TOPIC
from hirestream.sources.topics import stream_parquet
from hirestream.streaming import (
    archive,
    bursts,
    deduplicated,
    latency,
    leaderboard,
    replicas,
    windows,
)
from hirestream.streaming.applications import run_application_stream
from hirestream.streaming.metrics import last_published, serve_metrics
from hirestream.streaming.runner import StreamOptions, run_stream
from tests import awkward
from tests.compare import assert_same_rows, collect_sorted, run_sql
from tests.failures import stop_after

APPLICATIONS = "application_messages"
CANDIDATES = "candidate_messages"

# Query name -> (job, streaming source tables, static lookup tables, result reader).
JOBS = {
    "stream_all_metrics_with_restart": (
        serve_metrics,
        [APPLICATIONS],
        [],
        last_published,
    ),
    "stream_candidate_upsert": (
        replicas.replicate_candidates,
        [CANDIDATES],
        [],
        replicas.read_candidate_replica,
    ),
    "stream_current_metrics_upsert": (
        replicas.track_current_metrics,
        ["metric_messages"],
        [],
        replicas.read_current_metrics,
    ),
    "stream_replay_safe_metrics": (
        deduplicated.track_distinct_events,
        [APPLICATIONS],
        [],
        deduplicated.read_replay_safe_metrics,
    ),
    "stream_country_metrics": (
        deduplicated.track_countries,
        ["application_requests"],
        ["candidates", "positions"],
        deduplicated.read_country_metrics,
    ),
    "stream_hourly_position_metrics": (
        windows.track_hours,
        [APPLICATIONS],
        [],
        windows.read_hours,
    ),
    "stream_application_latency": (
        latency.track_latency,
        [CANDIDATES, APPLICATIONS],
        [],
        latency.read_latencies,
    ),
    "stream_application_bursts": (
        bursts.track_bursts,
        [APPLICATIONS],
        [],
        bursts.read_bursts,
    ),
    "stream_position_leaderboard": (
        leaderboard.track_leaders,
        [APPLICATIONS],
        [],
        leaderboard.read_leaders,
    ),
    "stream_archive_events": (
        archive.archive_events,
        [APPLICATIONS],
        [],
        archive.read_archive,
    ),
}


def stream_one_file_per_batch(spark, data_dir, table_name):
    return stream_parquet(
        spark,
        table_location(data_dir, table_name),
        SCHEMAS[table_name],
        files_per_batch=1,
    )


def publish(spark, store, *payloads):
    rows = [("key", json.dumps({"id": "key"} | payload)) for payload in payloads]
    topic = store.topic(APPLICATION_TOPIC)
    topic.publish(
        spark.createDataFrame(rows, "msg_key string, msg_value string").coalesce(1)
    )
    return topic.stream()


@pytest.mark.parametrize("name", JOBS)
def test_crash_after_write_does_not_lose_or_duplicate_batch(
    spark, store, awkward_dir, name
):
    job, streaming_tables, lookup_tables, read_result = JOBS[name]
    inputs = [
        stream_one_file_per_batch(spark, awkward_dir, table_name)
        for table_name in streaming_tables
    ]
    inputs += read_tables(spark, awkward_dir, *lookup_tables)
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_after(
        batches, "_finish", calls=2
    ):
        job(*inputs, store)
    job(*inputs, store)
    expected = run_sql(load_plain_sql(name), awkward_dir)
    assert_same_rows(read_result(store).select(expected.column_names), expected)


def test_each_valid_candidate_message_creates_one_application(
    spark, store, awkward_dir
):
    candidates_df, positions_df, archived_df = read_tables(
        spark, awkward_dir, "candidates", "positions", CANDIDATES
    )
    inputs = (
        stream_one_file_per_batch(spark, awkward_dir, CANDIDATES),
        lambda: candidates_df,
        positions_df,
    )
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_after(
        batches, "_finish", calls=6
    ):
        run_application_stream(*inputs, store)
    run_application_stream(*inputs, store)

    accepted_df = accepted(announcement_outbox(store).journal.read())
    valid_messages_sql = f"""
        SELECT msg_partition, msg_offset, id AS candidate_id, age,
            'submitted' AS status, msg_time AS submitted_at
        FROM ({load_plain_sql("candidate_events")}) SEMI JOIN candidates USING (id) WHERE age IS NOT NULL"""
    expected = run_sql(valid_messages_sql, awkward_dir)
    assert_same_rows(accepted_df.select(expected.column_names), expected)

    possible_draws = {}
    for row in accepted_df.collect():
        base_score = 8 * row.experience_years + 10 * (25 <= row.age <= 35)
        matching_draws = {
            (row.position_id, row.experience_years, noise)
            for noise in range(-5, 6)
            if min(max(base_score + noise, 30), 100) == row.score
            and 0 <= row.experience_years <= 10
        }
        possible_draws[row.candidate_id] = (
            possible_draws.get(row.candidate_id, matching_draws) & matching_draws
        )
    assert all(possible_draws.values())
    assert set(collect_sorted(accepted_df, "position_id", "position_name")) == set(
        collect_sorted(positions_df)
    )

    assert collect_sorted(store.applications.read(), "id") == [
        (i + 1,) for i in range(expected.num_rows)
    ]
    events_df = application_events(store.topic(APPLICATION_TOPIC).read())
    assert collect_sorted(events_df, "msg_key", "score", "age") == collect_sorted(
        accepted_df, "candidate_id", "score", "age"
    )
    quarantined_df = store.quarantine("announcements", MESSAGE).read().drop("reason")
    assert_same_rows(
        quarantined_df,
        archived_df.join(accepted_df, list(MESSAGE_OFFSET_COLUMNS), "anti").select(
            MESSAGE.names
        ),
    )


def test_application_stream_warns_and_writes_nothing_without_positions(
    spark, store, awkward_dir, caplog
):
    messages_df = stream_one_file_per_batch(spark, awkward_dir, CANDIDATES)
    run_application_stream(
        messages_df, store.candidates.read, store.positions.read(), store
    )
    assert "no positions" in caplog.text
    assert store.applications.read().isEmpty()


def test_publishes_only_changed_groups_and_omits_null_fields(spark, store):
    for payloads in ([{"score": 35}, {"score": 55}, {}], [{"score": 36}]):
        serve_metrics(
            publish(spark, store, *payloads), store, metrics=[PER_SCORE_RANGE]
        )
    published_df = (
        published_messages(store)
        .orderBy("msg_time", "msg_value")
        .selectExpr("string(msg_value)")
    )
    assert [row[0] for row in published_df.collect()] == [
        '{"application_count":1}',
        '{"score_range":30,"application_count":1}',
        '{"score_range":50,"application_count":1}',
        '{"score_range":30,"application_count":2}',
    ]


def test_single_batch_run_stops_early_and_restores_session_config(
    spark, store, awkward_dir
):
    messages_df = stream_one_file_per_batch(spark, awkward_dir, APPLICATIONS)
    original_conf = spark.conf.getAll
    counts = []
    single_batch_options = StreamOptions(
        single_batch=True, interval="1 second", state_partitions=1
    )
    for options in (single_batch_options, StreamOptions()):
        serve_metrics(messages_df, store, options, [PER_SCORE_RANGE])
        counts.append(last_published(store).agg(F.sum("application_count")).first()[0])
    expected_total = sum(
        run_sql(load_plain_sql("stream_score_ranges"), awkward_dir)[
            "application_count"
        ].to_pylist()
    )
    assert 0 < counts[0] < counts[1] == expected_total
    assert spark.conf.getAll == original_conf


def test_large_backlog_is_processed_in_multiple_micro_batches(
    spark, store, awkward_dir, monkeypatch
):
    monkeypatch.setattr(dataset, "_BATCH_BYTES_PER_CORE", 1)
    messages_df = dataset.stream_table(spark, awkward_dir, APPLICATIONS)
    assert (
        serve_metrics(
            messages_df, store, metrics=[PER_SCORE_RANGE]
        ).lastProgress.batchId
        > 0
    )
    published_df = last_published(store).select(*PER_SCORE_RANGE.columns())
    assert_same_rows(
        published_df, run_sql(load_plain_sql("stream_score_ranges"), awkward_dir)
    )


def test_late_events_do_not_update_closed_minute_windows(spark, store):
    start = datetime(2025, 2, 3, 10, tzinfo=UTC)
    for event_seconds in ([0, 30, 70, 125], [10, 80, 300]):
        payloads = [
            {"submitted_at": (start + timedelta(seconds=seconds)).isoformat()}
            for seconds in event_seconds
        ]
        windows.run_minute_count_stream(publish(spark, store, *payloads), store)
    window_offset = unix_seconds("minute_start") - int(start.timestamp())
    closed_windows_df = windows.read_closed_minutes(store).select(
        window_offset, "application_count"
    )
    assert collect_sorted(closed_windows_df) == [(0, 2), (60, 2), (120, 1)]
    assert collect_sorted(
        windows.read_open_minutes(store).select(window_offset, "application_count")
    ) == [(300, 1)]
    assert collect_sorted(windows.dropped_events_table(store).read(), "reason") == [
        ("late",)
    ]


def test_watermark_advances_per_message_and_ignores_clock_skew(spark, store, tmp_path):
    start = datetime(2025, 2, 3, 10, tzinfo=UTC)
    seconds_per_year = 365 * 86_400
    # (partition, message time, event time, expected drop reason), with times in seconds after start.
    cases = [
        (0, 0, 0, None),
        (0, 5, 5 * seconds_per_year, "too_far_ahead"),
        (0, 500 * seconds_per_year, 500 * seconds_per_year, None),
        (0, 10, 600, None),
        (0, 100, 100, None),
        (0, 101, 40, None),
        (0, 102, 39, "late"),
        (1, 103, 20, None),
        (1, 180, 180, None),
    ]
    messages = [
        {
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_time": start + timedelta(seconds=message_seconds),
            "msg_value": json.dumps(
                {"id": "a", "submitted_at": int(start.timestamp()) + event_seconds}
            ).encode(),
        }
        for offset, (partition, message_seconds, event_seconds, _) in enumerate(cases)
    ]
    messages.append(messages[0] | {"msg_offset": 9, "msg_value": b""})
    data_dir = awkward.write_data(tmp_path, {APPLICATIONS: messages})
    window_offset = unix_seconds("minute_start") - int(start.timestamp())
    closed_windows_df = windows.stream_closed_minute_counts(spark, data_dir).select(
        window_offset, "application_count"
    )
    assert collect_sorted(closed_windows_df) == [(0, 3), (60, 1)]

    stream_df = dataset.open_archived_topic(spark, data_dir, APPLICATIONS).stream()
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_after(
        batches, "_finish"
    ):
        windows.run_minute_count_stream(stream_df, store)
    windows.run_minute_count_stream(stream_df, store)
    expected_dropped = [
        (offset, row[-1]) for offset, row in enumerate(cases) if row[-1]
    ] + [(9, "missing_id")]
    assert (
        collect_sorted(
            windows.dropped_events_table(store).read(), "msg_offset", "reason"
        )
        == expected_dropped
    )
    open_windows_df = windows.read_open_minutes(store).select(
        window_offset, "application_count"
    )
    assert collect_sorted(open_windows_df) == [
        (180, 1),
        (600, 1),
        (500 * seconds_per_year, 1),
    ]


def test_batch_names_are_unique_across_checkpoints(spark, store):
    messages_df = publish(spark, store, {})
    batch_names = []
    for job_name in ("one", "other"):
        run_stream(
            job_name,
            messages_df,
            lambda df, batch_name: batch_names.append(batch_name),
            store,
        )
    assert len(set(batch_names)) == 2
