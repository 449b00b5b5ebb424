"""Topic health checks: malformed payloads, schema drift, offset gaps and late events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from hirestream.functions.constraints import first_reason
from hirestream.functions.times import MILLISECOND, SECOND, elapsed
from hirestream.operators.decoding import decode_json, with_json_keys
from hirestream.operators.groups import union_by_name
from hirestream.operators.running import max_before, with_window_measures
from hirestream.operators.verdicts import accepted, filter_rejected
from hirestream.plans.scratch import materialize, materialize_with_count
from hirestream.schemas import (
    APPLICATION_EVENT,
    MESSAGE,
    MESSAGE_OFFSET_COLUMNS,
    STRING,
    select_fields,
    build_schema,
)
from hirestream.sources.dataset import MESSAGE_TABLES, open_archived_topic, read_table
from hirestream.sources.events import (
    ALLOWED_LAG_SECONDS,
    application_events,
    event_time,
)
from hirestream.sources.store import Store

_VALID_EVENT_SCHEMA = build_schema(
    select_fields(MESSAGE, *MESSAGE_OFFSET_COLUMNS, "msg_time", "msg_key"),
    APPLICATION_EVENT,
)
# Only numeric and timestamp fields can cause a type mismatch.
_VALIDATED_FIELDS = StructType(
    [field for field in APPLICATION_EVENT if field.dataType != STRING]
)


def validate_events(
    messages: DataFrame, schema: StructType = APPLICATION_EVENT
) -> DataFrame:
    """Decode application messages and set ``reason`` for empty payloads, malformed JSON and type mismatches."""
    reason = first_reason(
        empty=coalesce(octet_length("msg_value"), lit(0)) == 0,
        unreadable=~col("is_object"),
        mistyped=col("is_mistyped"),
    )
    return decode_json(messages, "msg_value", schema, flag_mistyped=True).withColumn(
        "reason", reason
    )


def split_events(messages: DataFrame, store: Store) -> DataFrame:
    """Write the decoded valid events, quarantine invalid messages unchanged, and return the quarantined rows.

    Parsing six fields a second time is cheaper than materializing every decoded event.
    """
    quarantine = store.quarantine("screened_events", MESSAGE)
    store.table("screened_events", _VALID_EVENT_SCHEMA).replace(
        accepted(validate_events(messages))
    )
    quarantine.replace(filter_rejected(validate_events(messages, _VALIDATED_FIELDS)))
    return quarantine.read()


def compare_payload_keys(messages: DataFrame, declared_fields: list[str]) -> DataFrame:
    """Report how often and when each declared or observed top-level key occurs in parseable payloads."""
    payloads = with_json_keys(messages, "msg_value", "keys").dropna(subset="keys")
    # Producers send few distinct key lists, so aggregate by list before exploding.
    key_list_stats = materialize(
        payloads.groupBy("keys").agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
    )
    observed_df = key_list_stats.withColumn(
        "field_name", explode(array_distinct("keys"))
    )
    expected_df = messages.sparkSession.range(1).select(
        explode(lit(declared_fields)).alias("field_name")
    )
    message_count = coalesce(F.sum("messages"), lit(0))
    field_stats = (
        union_by_name([observed_df, expected_df])
        .groupBy("field_name")
        .agg(
            message_count.alias("present_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    return field_stats.select(
        "field_name",
        col("field_name").isin(declared_fields).alias("declared"),
        "present_count",
        (key_list_stats.agg(message_count).scalar() - col("present_count")).alias(
            "absent_count"
        ),
        "first_seen",
        "last_seen",
    )


def summarise_offsets(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Return the offset range, size and missing offset count for each partition of the given archives."""
    messages = union_by_name(
        df.withColumn("source_table", lit(name)) for name, df in archives.items()
    )
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = F.count("*")
    return messages.groupBy("source_table", "topic", "msg_partition").agg(
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        message_count.alias("message_count"),
        (last_offset - first_offset - message_count + 1).alias("missing_offsets"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("payload_bytes"),
        min_by("msg_time", "msg_offset").alias("first_time"),
        max_by("msg_time", "msg_offset").alias("last_time"),
    )


def find_late_events(messages: DataFrame) -> DataFrame:
    """Return events more than the allowed lag behind the latest event time at earlier offsets in their partition."""
    time_source = when(col("submitted_at").isNull(), "message").otherwise("payload")
    events = application_events(messages, "submitted_at").select(
        *MESSAGE_OFFSET_COLUMNS,
        event_time().alias("event_time"),
        time_source.alias("time_source")
    )
    max_prior_time = max_before(col("event_time"))
    events, count = materialize_with_count(events)
    windowed_df = with_window_measures(
        events, ["msg_partition"], ["msg_offset"], count, newest_before=max_prior_time
    )
    late_events = windowed_df.where(
        elapsed("event_time", "newest_before") > ALLOWED_LAG_SECONDS * SECOND
    )
    return late_events.withColumn(
        "late_ms", elapsed("event_time", "newest_before", MILLISECOND)
    )


def decode_application_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every application message into its 18 declared, typed fields, without applying defaults."""
    events = application_events(read_table(spark, data_dir, "application_messages"))
    return events.select(*MESSAGE_OFFSET_COLUMNS, *APPLICATION_EVENT.names)


def quarantine_application_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the application topic using a scratch store and return the quarantined messages."""
    quarantined_df = split_events(
        read_table(spark, data_dir, "application_messages"), Store.scratch(spark)
    )
    payload_bytes = octet_length("msg_value").alias("payload_bytes")
    return quarantined_df.select(
        *MESSAGE_OFFSET_COLUMNS, "msg_key", "reason", payload_bytes
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payload keys that producers send with the consumer's declared schema."""
    return compare_payload_keys(
        read_table(spark, data_dir, "application_messages"), APPLICATION_EVENT.names
    )


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replayable offset range and the number of missing offsets for each topic partition."""
    return summarise_offsets(
        {
            name: open_archived_topic(spark, data_dir, name).read()
            for name in MESSAGE_TABLES
        }
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application events that arrive more than a minute behind their partition's latest event time."""
    return find_late_events(read_table(spark, data_dir, "application_messages"))
