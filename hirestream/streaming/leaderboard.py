"""Top-scoring candidates per position, updated incrementally as applications arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from hirestream.operators.groups import top_per_key
from hirestream.schemas import INT, STRING, build_schema
from hirestream.sources.dataset import stream_table
from hirestream.sources.events import application_events
from hirestream.sources.store import Store
from hirestream.sources.tables import UpsertTable
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

LEADERBOARD_SIZE = 10

_ENTRY_SCHEMA = build_schema(
    position_id=INT, place=INT, candidate_id=STRING, best_score=INT
)


def _get_top_entries(entries: DataFrame) -> DataFrame:
    best_scores = entries.groupBy("position_id", "candidate_id").agg(
        F.max("best_score").alias("best_score")
    )
    return top_per_key(
        best_scores,
        ["position_id"],
        [desc("best_score"), "candidate_id"],
        LEADERBOARD_SIZE,
    )


def _leaderboards_table(store: Store) -> UpsertTable:
    """Return the leaderboard table. Best scores never decrease, so only the top entries need storing."""
    return UpsertTable(store.table("leaderboards", _ENTRY_SCHEMA), _get_top_entries)


def track_leaders(
    messages: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Upsert the top candidates from each micro-batch of application messages into the leaderboards."""
    fields = ["position_id", "id", "score"]
    scores = application_events(messages, *fields).select(fields).dropna()
    entries = scores.toDF("position_id", "candidate_id", "best_score").withColumn(
        "place", lit(0)
    )
    return run_stream(
        "leaderboards", entries, _leaderboards_table(store).upsert, store, options
    )


def read_leaders(store: Store) -> DataFrame:
    """Return the current top candidates and their ranks for each position."""
    return _leaderboards_table(store).read()


def stream_position_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic and return the top ten candidates for each position."""
    store = Store.scratch(spark)
    track_leaders(stream_table(spark, data_dir, "application_messages"), store)
    return read_leaders(store)
