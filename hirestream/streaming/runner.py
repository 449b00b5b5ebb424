"""Run checkpointed ``foreachBatch`` queries with a stable ID for each micro-batch."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirestream.plans.scratch import scratch_scope
from hirestream.plans.sizing import get_shuffle_partitions
from hirestream.sources.store import Store

_log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], None]

# Each state store adds a checkpoint write per batch, but also spreads the work of merging partial aggregates.
_MIN_SMALL_STATE_STORES = 4
_PARTITIONS_PER_SMALL_STORE = 32
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.02
_SINGLE_BATCH_INTERVAL = "100000 days"
# Jobs starting concurrently in one session must not mistake each other's overrides for the session config.
_QUERY_START_LOCK = threading.Lock()


class StateSize(Enum):
    """Expected size of a query's state, which determines the state store provider and partition count."""

    NONE = "nothing"
    SMALL = "a row per reported group, in a few in-memory stores"
    LARGE = "ever more rows, in RocksDB across all shuffle partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job. By default it processes all available input and then stops.

    ``checkpoint`` overrides the job's checkpoint location in the store. ``interval``, such as
    "10 seconds", keeps the job running on a processing-time trigger. ``single_batch`` stops it
    after one micro-batch and leaves the remaining input for the next run. ``state_partitions``
    applies only to a new checkpoint. With ``background`` the job returns as soon as its query
    has started, and the caller must stop it.
    """

    checkpoint: str | None = None
    interval: str | None = None
    single_batch: bool = False
    state_partitions: int | None = None
    background: bool = False


DEFAULT_STREAM_OPTIONS = StreamOptions()


def _state_settings(
    spark: SparkSession, state_size: StateSize, options: StreamOptions
) -> dict[str, str]:
    num_partitions = get_shuffle_partitions(spark)
    if state_size is StateSize.SMALL:
        num_partitions = max(
            min(num_partitions, _MIN_SMALL_STATE_STORES),
            num_partitions // _PARTITIONS_PER_SMALL_STORE,
        )
    conf = {
        "spark.sql.shuffle.partitions": str(options.state_partitions or num_partitions)
    }
    return conf | _ROCKSDB_CONF if state_size is StateSize.LARGE else conf


@contextmanager
def _temporary_conf(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A query copies it on start, so it can be restored right after."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Compute each micro-batch exactly once, whether ``handler`` reads it several times or not at all."""

    def handle_cached(batch_df: DataFrame, batch_id: str) -> None:
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return handle_cached


def _trigger_options(options: StreamOptions) -> dict[str, str | bool]:
    # A processing-time trigger fires as soon as the query starts, and only then waits for its interval.
    interval = _SINGLE_BATCH_INTERVAL if options.single_batch else options.interval
    return {"processingTime": interval} if interval else {"availableNow": True}


def _await_termination(query: StreamingQuery, options: StreamOptions) -> None:
    """Block until the query terminates or, with ``single_batch``, commits one micro-batch; then stop it."""
    try:
        if options.single_batch:
            while not query.lastProgress and not query.awaitTermination(_POLL_SECONDS):
                pass
        else:
            query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    job_name: str,
    stream: DataFrame,
    handler: BatchHandler,
    store: Store,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    state_size: StateSize = StateSize.NONE,
    output_mode: str = "update",
) -> StreamingQuery:
    """Pass each micro-batch of ``stream`` to ``handler`` and return the query.

    Unless ``options.background`` is set, this blocks until the query ends and raises if it fails.
    ``handler`` also receives a batch ID that is stable when a restart replays the batch and unique
    across checkpoints. Tables and file-backed topics use it to make writes idempotent.
    """
    spark = stream.sparkSession
    if state_size is not StateSize.NONE:
        # State is only updated when the batch is computed, so compute it even if the handler skips a replay.
        handler = _with_materialized_batch(handler)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope():
            handler(
                batch_df,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}",
            )
        _log.info(
            "%s: batch %d took %.1f s",
            job_name,
            epoch_id,
            time.monotonic() - start_time,
        )

    with _QUERY_START_LOCK, _temporary_conf(
        spark, _state_settings(spark, state_size, options)
    ):
        query = (
            stream.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation", options.checkpoint or store.checkpoint(job_name)
            )
            .trigger(**_trigger_options(options))
            .foreachBatch(process_batch)
            .start()
        )
    if not options.background:
        _await_termination(query, options)
    return query
