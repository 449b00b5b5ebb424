"""Event-time application counts: hourly windows that accept late data, and watermarked minute windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hirestream.functions.constraints import first_reason
from hirestream.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    elapsed,
    period_number,
    utc_hour,
)
from hirestream.metrics.totals import sum_by_keys
from hirestream.operators.groups import latest_per_key
from hirestream.operators.running import max_before, with_window_measures
from hirestream.operators.verdicts import accepted, filter_rejected
from hirestream.plans.scratch import materialize, materialize_with_metrics
from hirestream.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    MESSAGE,
    MESSAGE_ORDER_COLUMNS,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from hirestream.sources.dataset import stream_table
from hirestream.sources.events import (
    ALLOWED_LAG_SECONDS,
    application_events,
    event_time,
)
from hirestream.sources.store import Store
from hirestream.sources.tables import AppendTable, UpsertTable
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StateSize,
    StreamOptions,
    run_stream,
)

# An event time further ahead of its message timestamp than this would keep a window open for too long.
ALLOWED_LEAD = DAY

_HOUR_KEY_SCHEMA = build_schema(hour_start=TIMESTAMP, position_id=INT)
_MINUTE_COUNT_SCHEMA = build_schema(minute_start=TIMESTAMP, application_count=LONG)


def _decode_with_event_time(messages: DataFrame, *fields: str) -> DataFrame:
    events = application_events(messages, "id", "submitted_at", *fields)
    return events.select(
        *MESSAGE_ORDER_COLUMNS, "id", event_time().alias("event_time"), *fields
    )


def _hourly_metrics_table(store: Store) -> UpsertTable:
    """Return the table of metrics per hour and position. Counts only increase, so the highest is the latest."""
    table = store.table(
        "hourly_metrics",
        build_schema(_HOUR_KEY_SCHEMA, application_count=LONG, avg_score=DOUBLE),
    )
    return UpsertTable(
        table,
        lambda df: latest_per_key(df, _HOUR_KEY_SCHEMA.names, ["application_count"]),
    )


def track_hours(
    messages: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Maintain the hourly metrics, updating a window no matter how late its events arrive."""
    hourly_metrics = (
        _decode_with_event_time(messages, "position_id", "score")
        .dropna(subset="id")
        .groupBy(utc_hour("event_time").alias("hour_start"), "position_id")
        .agg(count("*").alias("application_count"), avg("score").alias("avg_score"))
    )
    return run_stream(
        "hourly_metrics",
        hourly_metrics,
        _hourly_metrics_table(store).upsert,
        store,
        options,
        StateSize.LARGE,
    )


def read_hours(store: Store) -> DataFrame:
    """Return the current count and average score for each hour and position."""
    return _hourly_metrics_table(store).read()


def _minute_log_table(store: Store) -> AppendTable:
    """Return the log of each step's newly closed and still open minute windows.

    Each step also writes a sentinel row with a null ``minute_start`` to persist its ``watermark``.
    """
    return store.growing_table(
        "minute_counts",
        build_schema(_MINUTE_COUNT_SCHEMA, closed=BOOLEAN, step=LONG, watermark=LONG),
    )


def _read_last_step(store: Store) -> tuple[int, int | None]:
    step, watermark = (
        _minute_log_table(store)
        .read_newest()
        .agg(F.max("step"), F.max("watermark"))
        .first()
    )
    return step or 0, watermark


def _read_open_windows(store: Store, step: int) -> DataFrame:
    is_open = (col("step") == step) & ~col("closed")
    return (
        _minute_log_table(store)
        .read_newest()
        .where(is_open)
        .select(_MINUTE_COUNT_SCHEMA.names)
    )


def dropped_events_table(store: Store) -> AppendTable:
    """Return the quarantine table of messages excluded from the minute counts, each with its ``reason``."""
    return store.quarantine(
        "minute_counts",
        build_schema(
            select_fields(MESSAGE, *MESSAGE_ORDER_COLUMNS), event_time=TIMESTAMP
        ),
    )


def _apply_watermark(
    messages: DataFrame, watermark: int | None
) -> tuple[DataFrame, Column]:
    """Return the batch's events with a rejection ``reason`` (null if accepted), and the updated watermark."""
    invalid_reason = first_reason(
        missing_id=col("id").isNull(),
        too_far_ahead=elapsed("msg_time", "event_time") > ALLOWED_LEAD,
    )
    capped_time = least("event_time", "msg_time")
    event_micros = when(
        invalid_reason.isNull() & (capped_time <= current_timestamp()),
        unix_micros(capped_time),
    )
    annotated = _decode_with_event_time(messages).withColumns(
        {"reason": invalid_reason, "mark": event_micros - ALLOWED_LAG_SECONDS * SECOND}
    )
    events, row_count, max_watermark = materialize_with_metrics(
        annotated.drop("id"), count("*"), F.max("mark")
    )

    previous_watermark, batch_watermark = (
        lit(value).cast("long") for value in (watermark, max_watermark)
    )
    ordered = with_window_measures(
        events,
        ["msg_partition"],
        ["msg_offset"],
        row_count,
        passed=max_before(col("mark")),
    )
    late_reason = first_reason(
        late=unix_micros("event_time") < greatest("passed", previous_watermark)
    )
    validated = ordered.select(
        *MESSAGE_ORDER_COLUMNS,
        "event_time",
        coalesce("reason", late_reason).alias("reason")
    )
    return materialize(validated), greatest(previous_watermark, batch_watermark)


def run_minute_count_stream(
    messages: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Append each minute window's final count once the watermark passes it, then evict it from state.

    The watermark is the maximum event time minus the allowed lag. It advances per message within
    each partition, not just between micro-batches, and the maximum carries over to the next batch.
    For the watermark, event times are capped at ``msg_time`` and ignored if still in the future.
    Events older than the watermark are quarantined.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if _minute_log_table(store).holds(batch_id):
            return
        step, previous_watermark = _read_last_step(store)
        validated, watermark = _apply_watermark(batch_df, previous_watermark)
        dropped_events_table(store).append(filter_rejected(validated), batch_id)

        minute_start = timestamp_micros(period_number("event_time", MINUTE) * MINUTE)
        sentinel = batch_df.sparkSession.range(1, numPartitions=1).select(
            lit(None), lit(0)
        )
        counts = (
            _read_open_windows(store, step)
            .union(accepted(validated).select(minute_start, lit(1)))
            .union(sentinel)
        )
        is_closed = unix_micros("minute_start") + MINUTE <= coalesce(
            watermark, lit(-(2**63))
        )
        state_columns = {
            "closed": is_closed,
            "step": lit(step + 1),
            "watermark": watermark,
        }
        _minute_log_table(store).append(
            sum_by_keys(counts, ["minute_start"]).withColumns(state_columns), batch_id
        )

    return run_stream("minute_counts", messages, process_batch, store, options)


def read_closed_minutes(store: Store) -> DataFrame:
    """Return the final application count for each closed minute window."""
    return (
        _minute_log_table(store)
        .read()
        .where("closed")
        .select(_MINUTE_COUNT_SCHEMA.names)
    )


def read_open_minutes(store: Store) -> DataFrame:
    """Return the current application count for each open minute window. Only these are kept in state."""
    return _read_open_windows(store, _read_last_step(store)[0])


def stream_hourly_position_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic and return the final count and average score per hour and position."""
    store = Store.scratch(spark)
    track_hours(stream_table(spark, data_dir, "application_messages"), store)
    return read_hours(store)


def stream_closed_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic and return the counts for minute windows closed by the watermark."""
    store = Store.scratch(spark)
    run_minute_count_stream(
        stream_table(spark, data_dir, "application_messages", whole=True), store
    )
    return read_closed_minutes(store)
