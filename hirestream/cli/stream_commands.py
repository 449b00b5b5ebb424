"""CLI commands for checkpointed streaming jobs, which can run continuously."""

from pyspark.sql import DataFrame

from hirestream import schemas
from hirestream.cli.options import (
    BATCH_SIZE,
    BOTH_TOPICS,
    METRIC_SOURCE,
    RESPONSES,
    SOURCE,
    STORE,
    STREAM,
    CommandContext,
    CommandRegistry,
    option,
    parquet_input,
)
from hirestream.jobs import end_to_end, ingest
from hirestream.metrics.definitions import METRICS
from hirestream.operators.groups import union_by_name
from hirestream.sources.store import APPLICATION_TOPIC, CANDIDATE_TOPIC
from hirestream.streaming import (
    archive,
    bursts,
    deduplicated,
    latency,
    leaderboard,
    replicas,
    windows,
)
from hirestream.streaming.applications import run_application_stream
from hirestream.streaming.metrics import serve_metrics

COMMANDS = CommandRegistry()


@COMMANDS.add("ingest-stream", STREAM | RESPONSES)
def _ingest_stream(ctx: CommandContext) -> None:
    """Ingest profile response files as they arrive."""
    responses = ctx.arriving_rows(ctx.args.responses, schemas.PROFILE_RESPONSE)
    ingest.ingest_profile_stream(responses, ctx.store, ctx.options)


@COMMANDS.add("apply", STREAM | SOURCE)
def _apply(ctx: CommandContext) -> None:
    """Create applications from the candidate topic, then score, store and publish them."""
    store = ctx.store
    messages = ctx.source(CANDIDATE_TOPIC).stream()
    run_application_stream(
        messages, store.candidates.read, store.positions.read(), store, ctx.options
    )


@COMMANDS.add(
    "metrics",
    STREAM
    | SOURCE
    | option("--only", "keep just this metric", choices=[m.topic for m in METRICS]),
)
def _metrics(ctx: CommandContext) -> None:
    """Aggregate the application stream and publish to the three metric topics."""
    metrics = [metric for metric in METRICS if ctx.args.only in (None, metric.topic)]
    serve_metrics(
        ctx.source(APPLICATION_TOPIC).stream(), ctx.store, ctx.options, metrics
    )


@COMMANDS.add(
    "serve",
    STORE
    | RESPONSES
    | BATCH_SIZE
    | option("--interval", "time between batches", default="10 seconds"),
)
def _serve(ctx: CommandContext) -> None:
    """Run all stages continuously, from profile ingestion to metrics, until one fails."""
    responses = ctx.arriving_rows(ctx.args.responses, schemas.PROFILE_RESPONSE)
    ctx.spark.streams.resetTerminated()
    with end_to_end.running_stages(responses, ctx.store, ctx.args.interval):
        ctx.spark.streams.awaitAnyTermination()


@COMMANDS.add("archive", STREAM | SOURCE)
def _archive(ctx: CommandContext) -> None:
    """Stream the application topic into a typed table partitioned by date."""
    archive.archive_events(
        ctx.source(APPLICATION_TOPIC).stream(), ctx.store, ctx.options
    )


@COMMANDS.add("replica", STREAM | SOURCE)
def _replicate(ctx: CommandContext) -> DataFrame:
    """Stream the candidate topic into a replica of the candidate table."""
    replicas.replicate_candidates(
        ctx.source(CANDIDATE_TOPIC).stream(), ctx.store, ctx.options
    )
    return replicas.read_candidate_replica(ctx.store)


@COMMANDS.add("current-metrics", STREAM | METRIC_SOURCE)
def _current_metrics(ctx: CommandContext) -> DataFrame:
    """Stream the metric topics into a table of current values."""
    sources = dict.fromkeys(ctx.source(metric.topic) for metric in METRICS)
    replicas.track_current_metrics(
        union_by_name(source.stream() for source in sources), ctx.store, ctx.options
    )
    return replicas.read_current_metrics(ctx.store)


@COMMANDS.add("replay-safe-metrics", STREAM | SOURCE)
def _replay_safe_metrics(ctx: CommandContext) -> DataFrame:
    """Maintain per-position metrics, deduplicating events by payload."""
    deduplicated.track_distinct_events(
        ctx.source(APPLICATION_TOPIC).stream(), ctx.store, ctx.options
    )
    return deduplicated.read_replay_safe_metrics(ctx.store)


@COMMANDS.add("countries", STREAM | parquet_input("--requests", "application requests"))
def _country_metrics(ctx: CommandContext) -> DataFrame:
    """Score a stream of requests and maintain per-country metrics."""
    store = ctx.store
    requests = ctx.arriving_rows(ctx.args.requests, schemas.APPLICATION_REQUEST)
    candidates = store.candidates.read()
    positions = store.positions.read()
    deduplicated.track_countries(requests, candidates, positions, store, ctx.options)
    return deduplicated.read_country_metrics(store)


@COMMANDS.add("hours", STREAM | SOURCE)
def _hourly_metrics(ctx: CommandContext) -> DataFrame:
    """Maintain hourly counts and mean scores per position."""
    windows.track_hours(ctx.source(APPLICATION_TOPIC).stream(), ctx.store, ctx.options)
    return windows.read_hours(ctx.store)


@COMMANDS.add("minutes", STREAM | SOURCE)
def _minute_counts(ctx: CommandContext) -> DataFrame:
    """Append the final count of each one-minute window closed by the watermark, and quarantine late events."""
    windows.run_minute_count_stream(
        ctx.source(APPLICATION_TOPIC).stream(), ctx.store, ctx.options
    )
    return windows.read_closed_minutes(ctx.store)


@COMMANDS.add("latency", STREAM | BOTH_TOPICS)
def _latency(ctx: CommandContext) -> DataFrame:
    """Measure the latency between a candidate's message and their applications."""
    candidate_messages = ctx.source(CANDIDATE_TOPIC, "candidates").stream()
    application_messages = ctx.source(APPLICATION_TOPIC, "applications").stream()
    latency.track_latency(
        candidate_messages, application_messages, ctx.store, ctx.options
    )
    return latency.read_latencies(ctx.store)


@COMMANDS.add("bursts", STREAM | SOURCE)
def _bursts(ctx: CommandContext) -> DataFrame:
    """Group each candidate's application messages into bursts."""
    bursts.track_bursts(ctx.source(APPLICATION_TOPIC).stream(), ctx.store, ctx.options)
    return bursts.read_bursts(ctx.store)


@COMMANDS.add("leaderboard", STREAM | SOURCE)
def _leaderboard(ctx: CommandContext) -> DataFrame:
    """Maintain the top ten candidates by score for each position."""
    leaderboard.track_leaders(
        ctx.source(APPLICATION_TOPIC).stream(), ctx.store, ctx.options
    )
    return leaderboard.read_leaders(ctx.store)
