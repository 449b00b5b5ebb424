"""Backfill topics from the stored tables, for a new consumer or after data loss in a topic."""

from pyspark.sql import DataFrame, SparkSession

from hirestream.metrics.definitions import (
    aggregate_metrics,
    publish_metrics,
    with_metric_payload,
)
from hirestream.plans.scratch import materialize
from hirestream.reports.applications import with_details
from hirestream.sources.dataset import STORED_TABLES, read_tables
from hirestream.sources.events import (
    encode_application_message,
    candidate_events,
    encode_candidate_message,
)
from hirestream.sources.store import APPLICATION_TOPIC, CANDIDATE_TOPIC, Store
from hirestream.sources.topics import Topic


def publish_stored_applications(
    applications: DataFrame, candidates: DataFrame, positions: DataFrame, topic: Topic
) -> DataFrame:
    """Publish every application that matches a stored candidate, with all 18 fields, and return the messages.

    The topic must be empty, or its consumers would double-count applications.
    """
    if not topic.read().isEmpty():
        raise ValueError("A backfill needs a new topic, but this one holds messages.")
    enriched_df = with_details(
        applications, candidates, positions, candidate_join="inner"
    )
    messages = materialize(
        enriched_df.select("application_id", *encode_application_message())
    )
    topic.publish(messages)
    return messages


def publish_stored_metrics(
    applications: DataFrame, candidates: DataFrame, positions: DataFrame, store: Store
) -> DataFrame:
    """Recompute the metrics from the tables, publish them, and return the aggregates with their payloads."""
    enriched_df = with_details(
        applications, candidates, positions, candidate_details=["age"]
    )
    metrics_df = materialize(
        aggregate_metrics(enriched_df.withColumnRenamed("candidate_id", "id"))
    )
    publish_metrics(metrics_df, store)
    return with_metric_payload(metrics_df)


def publish_missing_candidates(
    candidates: DataFrame, existing_messages: DataFrame, topic: Topic
) -> DataFrame:
    """Publish candidates with no decodable message in ``existing_messages`` and return the new messages."""
    published_ids = candidate_events(existing_messages, "id").select("id").distinct()
    messages = materialize(
        candidates.join(published_ids, "id", "left_anti").select(
            encode_candidate_message()
        )
    )
    topic.publish(messages)
    return messages


def backfill_application_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the application topic in a scratch store and return its messages."""
    topic = Store.scratch(spark).topic(APPLICATION_TOPIC)
    return publish_stored_applications(
        *read_tables(spark, data_dir, *STORED_TABLES), topic
    )


def backfill_metric_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three metric topics in a scratch store and return their aggregates."""
    return publish_stored_metrics(
        *read_tables(spark, data_dir, *STORED_TABLES), Store.scratch(spark)
    )


def republish_missing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish candidates with missing or malformed messages to a scratch store."""
    candidates, existing_messages = read_tables(
        spark, data_dir, "candidates", "candidate_messages"
    )
    return publish_missing_candidates(
        candidates, existing_messages, Store.scratch(spark).topic(CANDIDATE_TOPIC)
    )
