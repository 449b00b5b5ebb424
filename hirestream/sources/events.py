"""Serialization and deserialization of candidate and application events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from hirestream.functions.payloads import json_payload
from hirestream.operators.decoding import decode_json
from hirestream.schemas import APPLICATION_EVENT, CANDIDATE, select_fields

# How far an event may lag behind the latest event before it counts as late.
ALLOWED_LAG_SECONDS = 60


def application_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode application messages, adding the given payload fields (all 18 by default) as columns."""
    return decode_json(messages, "msg_value", select_fields(APPLICATION_EVENT, *fields))


def candidate_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode candidate messages, adding the given payload fields (all 11 by default) as columns."""
    return decode_json(messages, "msg_value", select_fields(CANDIDATE, *fields))


def event_time() -> Column:
    """Return ``submitted_at``, falling back to the message timestamp because most producers omit it."""
    return coalesce("submitted_at", "msg_time")


def encode_candidate_message() -> list[Column]:
    """Build ``msg_key`` and ``msg_value`` from candidate columns."""
    return [
        col("id").alias("msg_key"),
        json_payload(*CANDIDATE.names).alias("msg_value"),
    ]


def encode_application_message() -> list[Column]:
    """Build ``msg_key`` and ``msg_value`` from an application enriched with candidate and position columns."""
    fields = [
        col("candidate_id" if name == "id" else name).alias(name)
        for name in APPLICATION_EVENT.names
    ]
    return [
        col("candidate_id").alias("msg_key"),
        json_payload(*fields).alias("msg_value"),
    ]
