"""Streaming metrics that count each event once, regardless of duplicate or late redeliveries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, sha2, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirestream.functions.scoring import score
from hirestream.metrics.definitions import MEANS, PER_POSITION, metric_events
from hirestream.metrics.totals import sum_by_keys, as_totals, mean_of, totals_schema
from hirestream.operators.joins import lookup_join
from hirestream.schemas import (
    APPLICATION_EVENT,
    CANDIDATE,
    LONG,
    select_fields,
    build_schema,
)
from hirestream.sources.dataset import read_tables, stream_table
from hirestream.sources.dimensions import candidate_keys, position_keys
from hirestream.sources.store import Store
from hirestream.sources.tables import UpsertTable
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StateSize,
    StreamOptions,
    run_stream,
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(stream.columns)
        .agg(is_new.alias("_new"))
        .where("_new")
        .drop("_new")
    )


def _totals_table(
    store: Store, name: str, key_schema: StructType, avg_columns: Iterable[str]
) -> UpsertTable:
    schema = build_schema(key_schema, totals_schema(avg_columns), events=LONG)
    return UpsertTable(
        store.table(name, schema), lambda df: sum_by_keys(df, key_schema.names)
    )


def _position_totals_table(store: Store) -> UpsertTable:
    return _totals_table(
        store,
        "replay_safe_metrics",
        select_fields(APPLICATION_EVENT, *PER_POSITION.keys),
        MEANS.values(),
    )


def _country_totals_table(store: Store) -> UpsertTable:
    return _totals_table(
        store, "country_metrics", select_fields(CANDIDATE, "country"), ["score"]
    )


def track_distinct_events(
    messages: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Maintain per-position totals, deduplicating messages with byte-identical payloads."""
    events = metric_events(messages, [PER_POSITION]).dropna(subset="id")
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    increments = deduplicate_stream(events.select(digest, *PER_POSITION.reads)).select(
        *PER_POSITION.keys, lit(1).alias("events"), *as_totals(MEANS.values())
    )
    upsert_totals = _position_totals_table(store).upsert
    return run_stream(
        "replay_safe_metrics",
        increments,
        upsert_totals,
        store,
        options,
        StateSize.LARGE,
    )


def read_replay_safe_metrics(store: Store) -> DataFrame:
    """Return the distinct event count and averages for each position."""
    totals = _position_totals_table(store).read()
    means = (mean_of(field).alias(f"avg_{field}") for field in MEANS.values())
    return totals.select(
        *PER_POSITION.keys, col("events").alias("application_count"), *means
    )


def track_countries(
    requests: DataFrame,
    candidates: DataFrame,
    positions: DataFrame,
    store: Store,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Join deduplicated requests to the stored candidates, score them and maintain per-country totals."""

    def upsert_totals(batch_df: DataFrame, batch_id: str) -> None:
        matched = lookup_join(
            batch_df, position_keys(positions), "position_id", "left_semi"
        )
        enriched = lookup_join(
            matched,
            candidate_keys(candidates, "age", "country"),
            "candidate_id",
            "inner",
        )
        score_expr = score(col("experience_years"), col("age"), col("score_noise"))
        scored = enriched.withColumns({"score": score_expr, "events": lit(1)})
        _country_totals_table(store).upsert(
            scored.select("country", "events", *as_totals(["score"])), batch_id
        )

    new_requests = deduplicate_stream(requests.drop("submitted_at", "received_at"))
    return run_stream(
        "country_metrics", new_requests, upsert_totals, store, options, StateSize.LARGE
    )


def read_country_metrics(store: Store) -> DataFrame:
    """Return the request count, scored request count and average score for each country."""
    totals = _country_totals_table(store).read()
    return totals.select(
        "country",
        col("events").alias("request_count"),
        col("score_count").alias("scored_count"),
        mean_of("score").alias("avg_score"),
    )


def stream_replay_safe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic and return per-position metrics over deduplicated events."""
    store = Store.scratch(spark)
    track_distinct_events(stream_table(spark, data_dir, "application_messages"), store)
    return read_replay_safe_metrics(store)


def stream_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application requests and return the final metrics per candidate country."""
    store = Store.scratch(spark)
    requests = stream_table(spark, data_dir, "application_requests")
    track_countries(
        requests, *read_tables(spark, data_dir, "candidates", "positions"), store
    )
    return read_country_metrics(store)
