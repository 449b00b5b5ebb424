"""Metrics service that aggregates one application stream and publishes to the three metric topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirestream.metrics.changelog import (
    current_values,
    metric_updates,
    published_messages,
)
from hirestream.metrics.definitions import (
    METRICS,
    PER_EXPERIENCE_RANGE,
    PER_POSITION,
    PER_SCORE_RANGE,
    Metric,
    aggregate_metrics,
    metric_events,
    publish_metrics,
)
from hirestream.schemas import MESSAGE_ORDER_COLUMNS
from hirestream.sources.dataset import open_archived_topic, stream_table
from hirestream.sources.store import Store
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StateSize,
    StreamOptions,
    run_stream,
)


def serve_metrics(
    messages: DataFrame,
    store: Store,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    metrics: Sequence[Metric] = METRICS,
) -> StreamingQuery:
    """Aggregate metrics over a stream of application messages and publish each micro-batch's updates.

    The metrics share one query, so each message is read and decoded once, and they succeed or
    fail together. There is no watermark because running totals must include arbitrarily late data.
    """
    job_name = (
        "metrics"
        if set(metrics) == set(METRICS)
        else "-".join(m.topic for m in metrics)
    )
    updates = aggregate_metrics(metric_events(messages, metrics), metrics)

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        publish_metrics(batch_df, store, batch_id, metrics)

    return run_stream(job_name, updates, publish_batch, store, options, StateSize.SMALL)


def last_published(store: Store, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Return the last published value for each metric group."""
    return current_values(metric_updates(published_messages(store, metrics))).drop(
        *MESSAGE_ORDER_COLUMNS
    )


def _run_single_metric(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    store = Store.scratch(spark)
    serve_metrics(
        stream_table(spark, data_dir, "application_messages"), store, metrics=[metric]
    )
    return last_published(store, [metric]).select(*metric.columns())


def stream_position_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic and return each position's last published count and averages."""
    return _run_single_metric(spark, data_dir, PER_POSITION)


def stream_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic and return each score range's last published count."""
    return _run_single_metric(spark, data_dir, PER_SCORE_RANGE)


def stream_experience_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic and return each experience range's last published count."""
    return _run_single_metric(spark, data_dir, PER_EXPERIENCE_RANGE)


def stream_all_metrics_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the service halfway through the topic, resume from the checkpoint and return all final metrics."""
    topic = open_archived_topic(spark, data_dir, "application_messages").in_batches(2)
    store = Store.scratch(spark)
    serve_metrics(topic.stream(), store, StreamOptions(single_batch=True))
    serve_metrics(topic.stream(), store)
    return last_published(store)
