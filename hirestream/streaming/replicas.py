"""Replica tables that hold the latest message per key, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirestream.metrics.changelog import current_values, metric_updates
from hirestream.metrics.definitions import MEANS
from hirestream.operators.groups import latest_per_key
from hirestream.schemas import (
    CANDIDATE,
    INT,
    MESSAGE,
    MESSAGE_OFFSET_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    METRIC_PAYLOAD,
    STRING,
    select_fields,
    build_schema,
)
from hirestream.sources.dataset import stream_table
from hirestream.sources.events import candidate_events
from hirestream.sources.store import Store
from hirestream.sources.tables import UpsertTable
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

_VERSION_SCHEMA = select_fields(MESSAGE, *MESSAGE_ORDER_COLUMNS)
_METRIC_VALUE_SCHEMA = build_schema(
    build_schema(topic=STRING, group_value=INT),
    select_fields(METRIC_PAYLOAD, "position_name", "application_count", *MEANS),
)


def _candidate_replica_table(store: Store) -> UpsertTable:
    table = store.table("candidate_replica", build_schema(CANDIDATE, _VERSION_SCHEMA))
    return UpsertTable(
        table, lambda df: latest_per_key(df, ["id"], MESSAGE_ORDER_COLUMNS)
    )


def _current_metrics_table(store: Store) -> UpsertTable:
    return UpsertTable(
        store.table(
            "current_metrics", build_schema(_METRIC_VALUE_SCHEMA, _VERSION_SCHEMA)
        ),
        current_values,
    )


def _read_with_updated_at(table: UpsertTable) -> DataFrame:
    return (
        table.read()
        .withColumnRenamed("msg_time", "updated_at")
        .drop(*MESSAGE_OFFSET_COLUMNS)
    )


def replicate_candidates(
    messages: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Upsert a stream of candidate messages into the store's replica of the candidate table."""
    updates = (
        candidate_events(messages)
        .dropna(subset="id")
        .select(*CANDIDATE.names, *MESSAGE_ORDER_COLUMNS)
    )
    return run_stream(
        "candidate_replica",
        updates,
        _candidate_replica_table(store).upsert,
        store,
        options,
    )


def read_candidate_replica(store: Store) -> DataFrame:
    """Return the latest record for each candidate, with its message timestamp as ``updated_at``."""
    return _read_with_updated_at(_candidate_replica_table(store))


def track_current_metrics(
    messages: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Upsert a stream of metric messages into the store's table of current values."""
    updates = metric_updates(messages)
    return run_stream(
        "current_metrics", updates, _current_metrics_table(store).upsert, store, options
    )


def read_current_metrics(store: Store) -> DataFrame:
    """Return the latest value for each metric group, with its message timestamp as ``updated_at``."""
    return _read_with_updated_at(_current_metrics_table(store))


def stream_candidate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candidate topic into an empty replica and return it."""
    store = Store.scratch(spark)
    replicate_candidates(stream_table(spark, data_dir, "candidate_messages"), store)
    return read_candidate_replica(store)


def stream_current_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three metric topics into an empty table of current values and return it."""
    store = Store.scratch(spark)
    track_current_metrics(stream_table(spark, data_dir, "metric_messages"), store)
    return read_current_metrics(store)
