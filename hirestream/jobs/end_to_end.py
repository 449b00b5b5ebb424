"""Run the full pipeline, from raw profiles to dashboard metrics, and reconcile record counts."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hirestream.jobs.ingest import ingest_profile_stream, admit_profiles, profile_outbox
from hirestream.jobs.setup import create_tables, prepare_installation
from hirestream.metrics.dashboard import table_totals
from hirestream.metrics.definitions import (
    PER_EXPERIENCE_RANGE,
    PER_POSITION,
    PER_SCORE_RANGE,
    Metric,
)
from hirestream.operators.groups import cross_join_all
from hirestream.operators.joins import lookup_join
from hirestream.plans.scratch import create_scratch_folder
from hirestream.schemas import PROFILE_RESPONSE
from hirestream.sources.dataset import read_table, read_tables
from hirestream.sources.dimensions import candidate_keys, position_names
from hirestream.sources.store import APPLICATION_TOPIC, CANDIDATE_TOPIC, Store
from hirestream.sources.topics import stream_parquet
from hirestream.streaming.applications import run_application_stream
from hirestream.streaming.metrics import last_published, serve_metrics
from hirestream.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions


def _apply(
    store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery | None:
    candidate_messages = store.topic(CANDIDATE_TOPIC).stream()
    return run_application_stream(
        candidate_messages,
        store.candidates.read,
        store.positions.read(),
        store,
        options,
    )


def run_all_stages(
    responses: DataFrame, positions: DataFrame | None, store: Store
) -> None:
    """Run each stage on the output of the previous one. Reruns are idempotent.

    A new store is seeded with ``positions``, or with the default positions if it is None.
    """
    if positions is None:
        prepare_installation(store)
    else:
        create_tables(store, positions)
    admit_profiles(responses, store)
    _apply(store)
    serve_metrics(store.topic(APPLICATION_TOPIC).stream(), store)


@contextmanager
def running_stages(
    responses: DataFrame, store: Store, interval: str
) -> Iterator[list[StreamingQuery]]:
    """Run all stages concurrently on a stream of responses, and stop them when the context exits.

    A new store is first initialized with its tables and the default positions.
    """
    prepare_installation(store)
    options = StreamOptions(interval=interval, background=True)
    queries = []
    try:
        queries.append(ingest_profile_stream(responses, store, options))
        if application_query := _apply(store, options):
            queries.append(application_query)
        queries.append(
            serve_metrics(store.topic(APPLICATION_TOPIC).stream(), store, options)
        )
        yield queries
    finally:
        for query in queries:
            query.stop()


def drain(queries: list[StreamingQuery]) -> None:
    """Block until the queries from ``running_stages`` have processed all available input."""
    for query in queries:
        # The first call may return after a source poll that started before the data arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def stage_totals(store: Store) -> DataFrame:
    """Return a single row with the record count of each stage, read from its output."""

    def metric_count(metric: Metric) -> Column:
        return when(metric.is_topic(), col("application_count"))

    def metric_total(metric: Metric) -> Column:
        return coalesce(F.sum(metric_count(metric)), lit(0))

    journal = profile_outbox(store).journal.read()
    ingest_totals = journal.agg(
        count("*").alias("responses"), count("reason").alias("rejected_responses")
    )
    stored_totals = table_totals(
        store.applications.read(), store.candidates.read(), store.positions.read()
    )
    age_sum = F.sum(metric_count(PER_POSITION) * col("average_age"))
    published_totals = last_published(store).agg(
        metric_total(PER_POSITION).alias("position_total"),
        metric_total(PER_SCORE_RANGE).alias("score_range_total"),
        metric_total(PER_EXPERIENCE_RANGE).alias("experience_total"),
        try_divide(age_sum, metric_total(PER_POSITION)).alias("average_age"),
    )
    ordered_totals = stored_totals.select(
        "total_candidates", "total_applications", "total_positions"
    )
    return cross_join_all([ingest_totals, ordered_totals, published_totals])


def profiles_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage in a scratch store and return counts that reveal any lost or duplicated records."""
    store = Store.scratch(spark)
    run_all_stages(
        *read_tables(spark, data_dir, "profile_responses", "positions"), store
    )
    return stage_totals(store)


def serve_new_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into an empty store, restarting halfway, and return the created applications."""
    responses = read_table(spark, data_dir, "profile_responses")
    is_first_half = (
        col("response_id")
        <= responses.agg(percentile_approx("response_id", 0.5)).first()[0]
    )
    store = Store.scratch(spark)
    input_dir = create_scratch_folder(spark).location
    for batch_df in (responses.where(is_first_half), responses.where(~is_first_half)):
        batch_df.write.mode("append").parquet(input_dir)
        with running_stages(
            stream_parquet(spark, input_dir, PROFILE_RESPONSE),
            store,
            "200 milliseconds",
        ) as queries:
            drain(queries)

    counts = last_published(store, [PER_POSITION]).select(
        col("group_value").cast("long").alias("position_id"),
        col("application_count").alias("published_count"),
    )
    enriched = lookup_join(
        store.applications.read(),
        candidate_keys(store.candidates.read(), "age"),
        "candidate_id",
    )
    enriched = lookup_join(
        enriched,
        position_names(store.positions.read()).join(counts, "position_id", "left"),
        "position_id",
    )
    return enriched.select(
        "candidate_id",
        "age",
        "position_id",
        "position_name",
        "status",
        "experience_years",
        "score",
        "published_count",
    )
