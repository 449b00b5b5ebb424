"""Sessionize each candidate's application messages into bursts to distinguish single from bulk applications.

Spark's session windows either drop late messages or rewrite all sessions in every micro-batch.
Upserting time spans into a table that merges those within the session gap avoids both problems.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from hirestream.functions.times import MINUTE, elapsed, period_number
from hirestream.schemas import LONG, STRING, TIMESTAMP, build_schema
from hirestream.sources.dataset import open_archived_topic
from hirestream.sources.store import Store
from hirestream.sources.tables import UpsertTable
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

SESSION_GAP = 30 * MINUTE

_SPAN_SCHEMA = build_schema(
    candidate_id=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, message_count=LONG
)


def _aggregate_spans(grouped_spans: GroupedData) -> DataFrame:
    return grouped_spans.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("message_count").alias("message_count"),
    ).select(_SPAN_SCHEMA.names)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each candidate's spans that overlap or are at most ``SESSION_GAP`` apart.

    Spans that start in the same 30-minute bucket always share a session, so they are pre-aggregated before
    the shuffle. This limits skew: the window processes at most 48 rows per candidate per day.
    """
    bucketed_df = _aggregate_spans(
        spans.groupBy("candidate_id", period_number("first_at", SESSION_GAP))
    )
    candidate_window = Window.partitionBy("candidate_id").orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        candidate_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "after_gap", elapsed(previous_max_end, "first_at") > SESSION_GAP
    )
    sessionized_df = flagged_df.withColumn(
        "burst", count_if("after_gap").over(candidate_window)
    )
    return _aggregate_spans(sessionized_df.groupBy("candidate_id", "burst"))


def _bursts_table(store: Store) -> UpsertTable:
    return UpsertTable(store.table("bursts", _SPAN_SCHEMA), merge_spans)


def track_bursts(
    messages: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Upsert a stream of application messages into the bursts table. A late message may merge two bursts."""
    spans = messages.dropna(subset="msg_key").select(
        col("msg_key").alias("candidate_id"),
        col("msg_time").alias("first_at"),
        col("msg_time").alias("last_at"),
        lit(1).alias("message_count"),
    )
    return run_stream("bursts", spans, _bursts_table(store).upsert, store, options)


def read_bursts(store: Store) -> DataFrame:
    """Read all bursts, including those that are still open."""
    return _bursts_table(store).read()


def stream_application_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic and return every candidate's bursts."""
    store = Store.scratch(spark)
    track_bursts(
        open_archived_topic(spark, data_dir, "application_messages").stream(), store
    )
    return read_bursts(store)
