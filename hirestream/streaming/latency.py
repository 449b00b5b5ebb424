"""Latency between a candidate message (an announcement) and the applications that follow it.

A stream-stream join would pair every announcement for a key with every application in its window,
which is quadratic for a hot key. Instead, both streams are unioned into one timeline, and each
application is matched to the latest preceding announcement (an as-of join).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hirestream.functions.times import HOUR, MILLISECOND, elapsed, utc_date
from hirestream.operators.joins import lookup_join
from hirestream.operators.running import max_before, with_window_measures
from hirestream.plans.scratch import materialize
from hirestream.schemas import (
    DATE,
    INT,
    LONG,
    MESSAGE,
    MESSAGE_OFFSET_COLUMNS,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from hirestream.sources.dataset import open_archived_topic
from hirestream.sources.store import Store
from hirestream.sources.tables import AppendTable, UpsertTable
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

MATCH_WINDOW = HOUR

# Announcements sort first so that they match applications with the same timestamp.
_ANNOUNCEMENT, _APPLICATION = 0, 1
_MESSAGE_REF_SCHEMA = build_schema(
    select_fields(MESSAGE, *MESSAGE_OFFSET_COLUMNS), candidate_id=STRING
)
_EVENT_SCHEMA = build_schema(_MESSAGE_REF_SCHEMA, moment=LONG, kind=INT, day=DATE)


def _to_timeline_events(messages: DataFrame, event_type: int) -> DataFrame:
    return messages.dropna(subset="msg_key").select(
        *MESSAGE_OFFSET_COLUMNS,
        col("msg_key").alias("candidate_id"),
        unix_micros("msg_time").alias("moment"),
        lit(event_type).alias("kind"),
        utc_date("msg_time").alias("day"),
    )


def _match_to_announcements(events: DataFrame) -> DataFrame:
    last_announced = max_before(when(col("kind") == _ANNOUNCEMENT, col("moment")))
    timeline = with_window_measures(
        events,
        ["candidate_id"],
        ["moment", "kind", *MESSAGE_OFFSET_COLUMNS],
        announced=last_announced,
    )
    within_window = col("moment") - col("announced") <= MATCH_WINDOW
    return timeline.where((col("kind") == _APPLICATION) & within_window).select(
        *_MESSAGE_REF_SCHEMA.names,
        timestamp_micros("announced").alias("announced_at"),
        timestamp_micros("moment").alias("applied_at"),
    )


def _filter_matchable_events(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return past events that share a key with a new event in the same or an adjacent time bucket.

    Only date partitions within the match window of a new event are read. The collected list is
    bounded by the number of calendar days.
    """
    boundary_dates = (
        utc_date(timestamp_micros(col("moment") + offset))
        for offset in (-MATCH_WINDOW, MATCH_WINDOW)
    )
    partition_dates = [
        row[0]
        for row in new_events.select(explode(array(*boundary_dates)))
        .distinct()
        .collect()
    ]
    pruned = history.where(col("day").isin(partition_dates))
    bucket = floor(col("moment") / MATCH_WINDOW)
    join_keys = new_events.select(
        "candidate_id", explode(sequence(bucket - 1, bucket + 1)).alias("period")
    )
    matchable = lookup_join(
        pruned.withColumn("period", bucket),
        join_keys.distinct(),
        join_keys.columns,
        "left_semi",
    )
    return matchable.drop("period")


def _event_log_table(store: Store) -> AppendTable:
    return store.growing_table("latency_sightings", _EVENT_SCHEMA, divided_by=["day"])


def _matches_table(store: Store) -> UpsertTable:
    def keep_latest(df: DataFrame) -> DataFrame:
        return df.groupBy(*_MESSAGE_REF_SCHEMA.names, "applied_at").agg(
            F.max("announced_at").alias("announced_at")
        )

    schema = build_schema(
        _MESSAGE_REF_SCHEMA, announced_at=TIMESTAMP, applied_at=TIMESTAMP
    )
    return UpsertTable(store.table("latency_matches", schema), keep_latest)


def track_latency(
    announcements: DataFrame,
    applications: DataFrame,
    store: Store,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Match each application to the latest candidate message with the same key in the preceding hour.

    The key and timestamp of every keyed message are logged, so a late message on either stream
    can still be matched or update an existing match.
    """
    event_log = _event_log_table(store)

    def upsert_matches(batch_df: DataFrame, batch_id: str) -> None:
        event_log.append(batch_df, batch_id)
        *previous_batches, latest_batch = event_log.live_batches()
        events = event_log.read([latest_batch])
        if previous_batches:
            events = events.unionByName(
                materialize(
                    _filter_matchable_events(event_log.read(previous_batches), events)
                )
            )
        _matches_table(store).upsert(_match_to_announcements(events), batch_id)

    timeline = _to_timeline_events(announcements, _ANNOUNCEMENT).union(
        _to_timeline_events(applications, _APPLICATION)
    )
    return run_stream("latency", timeline, upsert_matches, store, options)


def read_latencies(store: Store) -> DataFrame:
    """Return each matched application message with the milliseconds since its announcement."""
    latency = elapsed("announced_at", "applied_at", MILLISECOND)
    return _matches_table(store).read().withColumn("latency_ms", latency)


def stream_application_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both event topics and return the announcement-to-application latencies."""
    store = Store.scratch(spark)
    announcements = open_archived_topic(spark, data_dir, "candidate_messages").stream()
    applications = open_archived_topic(spark, data_dir, "application_messages").stream()
    track_latency(announcements, applications, store)
    return read_latencies(store)
