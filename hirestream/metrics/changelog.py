"""Process the metric topics as change streams.

Each message carries a group's new cumulative value, not an increment. Summing messages overcounts
applications; a group's current value is the one in its latest message.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lead, lit

from hirestream.functions.times import utc_date, utc_hour
from hirestream.metrics.definitions import (
    GROUP,
    MEANS,
    METRICS,
    PER_POSITION,
    Metric,
    by_topic,
    metric_events,
    position_only,
)
from hirestream.metrics.totals import sum_by_keys, as_totals, mean_of
from hirestream.operators.decoding import decode_json
from hirestream.operators.groups import latest_per_key, union_by_name
from hirestream.operators.running import previous_row, with_window_measures
from hirestream.plans.scratch import materialize
from hirestream.schemas import (
    MESSAGE_OFFSET_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    METRIC_PAYLOAD,
)
from hirestream.sources.dataset import read_table
from hirestream.sources.store import Store


def metric_updates(
    messages: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Decode the messages for the given metrics, dropping those without a valid count."""
    metric_messages = messages.where(
        col("topic").isin([metric.topic for metric in metrics])
    )
    decoded = decode_json(metric_messages, "msg_value", METRIC_PAYLOAD)
    return decoded.where(col("application_count").isNotNull()).select(
        "topic",
        by_topic(lambda metric: col(metric.keys[0])).alias("group_value"),
        position_only("position_name"),
        "application_count",
        *map(position_only, MEANS),
        *MESSAGE_ORDER_COLUMNS,
    )


def current_values(updates: DataFrame) -> DataFrame:
    """Return the latest update for each group, even if an earlier one had a higher count."""
    return latest_per_key(updates, GROUP, MESSAGE_ORDER_COLUMNS)


def published_messages(store: Store, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Read all messages from the store's topics for the given metrics."""
    return union_by_name(store.topic(metric.topic).read() for metric in metrics)


def count_changes(updates: DataFrame) -> DataFrame:
    """Convert cumulative counts into increments that sum to each group's latest count."""
    counts = materialize(updates.drop(*MEANS))
    lagged = with_window_measures(
        counts, GROUP, MESSAGE_ORDER_COLUMNS, before=previous_row("application_count")
    )
    count = col("application_count")
    previous_count = col("before.application_count")
    return lagged.select(
        "topic",
        *MESSAGE_OFFSET_COLUMNS,
        "group_value",
        "position_name",
        count,
        (count - coalesce(previous_count, lit(0))).alias("count_change"),
        coalesce(count < previous_count, lit(False)).alias("fell"),
    )


def end_of_day_values(updates: DataFrame) -> DataFrame:
    """Return each group's end-of-day counts, forward-filled from its first date over all dates with any update."""
    dated_updates = updates.drop(*MEANS).withColumn("day", utc_date("msg_time"))
    daily_latest = materialize(
        latest_per_key(dated_updates, [*GROUP, "day"], MESSAGE_ORDER_COLUMNS)
    )
    validity_intervals = daily_latest.withColumns(
        {
            "until": lead("day").over(Window.partitionBy(*GROUP).orderBy("day")),
            "calendar": daily_latest.agg(collect_set("day")).scalar(),
        }
    )

    def is_valid_on(date: Column) -> Column:
        return (date >= col("day")) & coalesce(date < col("until"), lit(True))

    return validity_intervals.select(
        explode(F.filter("calendar", is_valid_on)).alias("snapshot_date"),
        *GROUP,
        "application_count",
        col("msg_time").alias("updated_at"),
    )


def hourly_position_changelog(messages: DataFrame) -> DataFrame:
    """Compute the per-position updates that a stream with one micro-batch per clock hour would publish."""
    keys = ["batch_start", *PER_POSITION.keys]
    increments = metric_events(messages, [PER_POSITION]).select(
        utc_hour("msg_time").alias("batch_start"),
        *PER_POSITION.keys,
        col("id").isNotNull().cast("long").alias("application_count"),
        *as_totals(MEANS.values()),
    )
    hourly_totals = sum_by_keys(increments, keys)
    running_window = Window.partitionBy(*PER_POSITION.keys).orderBy("batch_start")
    running_totals = {
        name: F.sum(name).over(running_window)
        for name in hourly_totals.columns
        if name not in keys
    }
    means = (mean_of(field).alias(name) for name, field in MEANS.items())
    return hourly_totals.withColumns(running_totals).select(
        *keys, "application_count", *means
    )


def metric_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric message as an additive increment, flagged where the count decreased."""
    return count_changes(metric_updates(read_table(spark, data_dir, "metric_messages")))


def daily_metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of every metric, forward-filling groups that had no update."""
    return end_of_day_values(
        metric_updates(read_table(spark, data_dir, "metric_messages"))
    )


def running_position_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-position change stream from the application topic in hourly batches."""
    return hourly_position_changelog(
        read_table(spark, data_dir, "application_messages")
    )
