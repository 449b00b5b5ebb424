"""Rebuild lost tables from the two event topics alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, sha2, struct, unhex, when

from hirestream.operators.groups import latest_per_key, union_by_name
from hirestream.operators.joins import lookup_join
from hirestream.operators.running import with_serial_ids
from hirestream.plans.scratch import materialize, materialize_with_count
from hirestream.schemas import (
    APPLICATION_DETAILS,
    APPLICATION_EVENT,
    CANDIDATE,
    INT,
    LONG,
    MESSAGE_OFFSET_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
)
from hirestream.sources.dataset import read_tables
from hirestream.sources.dimensions import candidate_keys, position_names
from hirestream.sources.events import application_events, candidate_events, event_time
from hirestream.sources.store import Store

_CONTACT_DETAILS = ("full_name", "age", "email", "phone", "city")


def _rebuild_candidates(candidate_events: DataFrame, events: DataFrame) -> DataFrame:
    """Take each candidate's full record from their latest candidate event, or else their latest application event."""
    versions = union_by_name(
        df.select(
            *CANDIDATE.names,
            *MESSAGE_ORDER_COLUMNS,
            lit(is_candidate_event).alias("is_own"),
        )
        for df, is_candidate_event in ((candidate_events, True), (events, False))
    )
    return latest_per_key(versions, ["id"], ["is_own", *MESSAGE_ORDER_COLUMNS])


def _rebuild_positions(events: DataFrame) -> DataFrame:
    """Return each position in the application events with its latest non-null name."""
    sort_key = when(col("position_name").isNotNull(), struct(*MESSAGE_ORDER_COLUMNS))
    by_position = events.dropna(subset="position_id").groupBy("position_id")
    return by_position.agg(max_by("position_name", sort_key)).toDF("id", "name")


def _rebuild_applications(events: DataFrame) -> DataFrame:
    """Deduplicate application events by payload and assign ids in order of first occurrence."""
    details = events.withColumns(
        {"candidate_id": col("id"), "submitted_at": event_time()}
    )
    first_event = F.min(
        struct(*MESSAGE_ORDER_COLUMNS, *APPLICATION_DETAILS.names)
    ).alias("first")
    deduplicated, count = materialize_with_count(
        details.groupBy("digest").agg(first_event).select("first.*")
    )
    return with_serial_ids(deduplicated, "id", MESSAGE_ORDER_COLUMNS, 0, count)


def restore_tables(
    candidate_messages: DataFrame, application_messages: DataFrame, store: Store
) -> DataFrame:
    """Overwrite the store's three tables from the topics, and return the applications with their message offsets.

    Application ids are regenerated because messages do not carry them. Later decisions and deletes are
    not in the messages either: restore from topics with erasure applied, or reapply the delete requests.
    """
    events = application_events(application_messages).dropna(subset="id")
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    events = materialize(
        events.select(*APPLICATION_EVENT.names, *MESSAGE_ORDER_COLUMNS, digest)
    )
    store.rewrite(
        "candidate",
        _rebuild_candidates(
            candidate_events(candidate_messages).dropna(subset="id"), events
        ),
    )
    store.rewrite("position", _rebuild_positions(events))
    return store.rewrite(
        "application", _rebuild_applications(events), msg_partition=INT, msg_offset=LONG
    )


def restore_tables_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tables in a scratch store and return each application with its position and candidate."""
    store = Store.scratch(spark)
    restored = restore_tables(
        *read_tables(spark, data_dir, "candidate_messages", "application_messages"),
        store,
    )
    restored = lookup_join(
        restored,
        candidate_keys(store.candidates.read(), *_CONTACT_DETAILS),
        "candidate_id",
    )
    return lookup_join(
        restored, position_names(store.positions.read()), "position_id"
    ).select(
        *MESSAGE_OFFSET_COLUMNS,
        col("id").alias("application_id"),
        *APPLICATION_DETAILS.names,
        "position_name",
        *_CONTACT_DETAILS,
    )
