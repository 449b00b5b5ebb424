"""CLI commands for batch jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hirestream import schemas
from hirestream.catalog import QUERIES
from hirestream.cli.options import (
    BOTH_TOPICS,
    METRIC_SOURCE,
    RESPONSES,
    SOURCE,
    STORE,
    CommandContext,
    CommandRegistry,
    option,
    parquet_input,
)
from hirestream.functions.constraints import CONSTRAINTS
from hirestream.jobs import (
    backfill,
    deletes,
    end_to_end,
    export,
    ingest,
    restore,
    setup,
    submit,
    upsert,
)
from hirestream.jobs.importing import import_rows
from hirestream.metrics import daily, dashboard
from hirestream.metrics.changelog import published_messages
from hirestream.models.acceptance import estimate_acceptance
from hirestream.models.recommendations import suggest_positions
from hirestream.models.scores import estimate_scores
from hirestream.operators.groups import union_by_name
from hirestream.quality.audit import audit_tables
from hirestream.quality.messages import split_events
from hirestream.sources.batches import list_superseded_batches
from hirestream.sources.dataset import table_location
from hirestream.sources.folders import Folder
from hirestream.sources.store import APPLICATION_TOPIC, CANDIDATE_TOPIC
from hirestream.sources.topics import open_source, open_topic

COMMANDS = CommandRegistry()

_POSITIONS = option(
    "--positions", "Parquet rows to check and load into an empty position table"
)


def _load_given_positions(ctx: CommandContext) -> None:
    setup.create_tables(ctx.store)
    if ctx.args.positions and ctx.store.positions.read().isEmpty():
        import_rows(
            ctx.rows(ctx.args.positions, schemas.POSITION),
            "positions",
            ctx.store,
            ["id"],
        )


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


@COMMANDS.add("setup", STORE | _POSITIONS)
def _setup(ctx: CommandContext) -> DataFrame:
    """Create the three tables and add the default positions."""
    _load_given_positions(ctx)
    setup.add_default_positions(ctx.store)
    return ctx.store.positions.read()


@COMMANDS.add(
    "import", STORE | option("--data", "data folder or snapshot", required=True)
)
def _import(ctx: CommandContext) -> DataFrame:
    """Import the tables from a data folder and quarantine rows that violate a constraint."""

    def import_table(name: str) -> DataFrame:
        df = ctx.spark.read.parquet(table_location(ctx.args.data, name))
        return import_rows(df, name, ctx.store).select(
            lit(name).alias("table_name"), "reason"
        )

    return (
        union_by_name(map(import_table, CONSTRAINTS))
        .groupBy("table_name", "reason")
        .count()
    )


@COMMANDS.add("audit", STORE)
def _audit(ctx: CommandContext) -> DataFrame:
    """Validate the stored tables against all constraints and write the violations to a report."""
    return audit_tables(ctx.store.read_stored(), ctx.store)


@COMMANDS.add("restore", STORE | BOTH_TOPICS)
def _restore(ctx: CommandContext) -> DataFrame:
    """Overwrite the three stored tables by replaying the two event topics."""
    topics = ctx.source(CANDIDATE_TOPIC, "candidates"), ctx.source(
        APPLICATION_TOPIC, "applications"
    )
    restore.restore_tables(*(topic.read() for topic in topics), ctx.store.pinned())
    return dashboard.table_totals(**ctx.store.read_stored())


@COMMANDS.add("ingest", STORE | RESPONSES)
def _ingest(ctx: CommandContext) -> DataFrame:
    """Validate, store and publish candidates from new profile responses."""
    responses = ctx.rows(ctx.args.responses, schemas.PROFILE_RESPONSE)
    return ingest.admit_profiles(responses, ctx.store).groupBy("reason").count()


@COMMANDS.add("submit", STORE | parquet_input("--requests", "application requests"))
def _submit(ctx: CommandContext) -> DataFrame:
    """Validate, score, store and publish a backlog of application requests."""
    store = ctx.store
    requests = ctx.rows(ctx.args.requests, schemas.APPLICATION_REQUEST)
    decisions = submit.submit_requests(
        requests, store.candidates.read(), store.positions.read(), store
    )
    return decisions.groupBy("reason").count()


@COMMANDS.add("refresh", STORE | METRIC_SOURCE)
def _refresh(ctx: CommandContext) -> DataFrame:
    """Compute the dashboard metrics and the change in totals since the last refresh."""
    store, source = ctx.store, ctx.args.source
    messages = (
        open_source(ctx.spark, source).read() if source else published_messages(store)
    )
    refresh = dashboard.refresh_dashboard(
        dashboard.table_totals(**store.read_stored()), messages, store
    )
    print(f"Refreshed at {refresh.refreshed_at:%Y-%m-%d %H:%M:%S} UTC")
    for name, total in sorted(refresh.totals.items()):
        print(f"{name}: {total} ({refresh.changes[name]:+d})")
    return refresh.figures.orderBy("panel", "group_value", "label")


@COMMANDS.add("run-all", STORE | RESPONSES | _POSITIONS)
def _run_all(ctx: CommandContext) -> DataFrame:
    """Run the full pipeline from profiles to metrics and report record counts per stage."""
    responses = ctx.rows(ctx.args.responses, schemas.PROFILE_RESPONSE)
    _load_given_positions(ctx)
    end_to_end.run_all_stages(responses, None, ctx.store)
    return end_to_end.stage_totals(ctx.store)


@COMMANDS.add("upsert", STORE | parquet_input("--loads", "offered candidate rows"))
def _upsert(ctx: CommandContext) -> DataFrame:
    """Upsert incoming rows into the candidate table."""
    store = ctx.store.pinned()
    incoming_df = ctx.rows(ctx.args.loads, schemas.CANDIDATE_LOAD)
    return (
        upsert.load_candidates(incoming_df, store.candidates.read(), store)
        .groupBy("outcome")
        .count()
    )


@COMMANDS.add("delete", STORE | parquet_input("--requests", "delete requests"))
def _delete(ctx: CommandContext) -> None:
    """Delete the requested candidates, cascading to their applications, and the requested positions."""
    store = ctx.store.pinned()
    requests = ctx.rows(ctx.args.requests, schemas.DELETE_REQUEST)
    deletes.delete_candidates(
        requests, store.candidates.read(), store.applications.read(), store
    )
    store = store.pinned()
    deletes.delete_positions(
        requests, store.positions.read(), store.applications.read(), store
    )


@COMMANDS.add(
    "erase", STORE | parquet_input("--requests", "delete requests") | BOTH_TOPICS
)
def _erase_candidates(ctx: CommandContext) -> DataFrame:
    """Write archives of both event topics, excluding messages for deleted candidates."""
    archives = {
        "candidate_messages": ctx.source(CANDIDATE_TOPIC, "candidates").read(),
        "application_messages": ctx.source(APPLICATION_TOPIC, "applications").read(),
    }
    requests = ctx.rows(ctx.args.requests, schemas.DELETE_REQUEST)
    return deletes.erase_from_archives(requests, archives, ctx.store)


@COMMANDS.add("screen", STORE | SOURCE)
def _validate_events(ctx: CommandContext) -> DataFrame:
    """Split the application topic into a table of valid events and a quarantine table."""
    return (
        split_events(ctx.source(APPLICATION_TOPIC).read(), ctx.store)
        .groupBy("reason")
        .count()
    )


@COMMANDS.add(
    "backfill-applications",
    STORE | option("--to", "location of the new topic", required=True),
)
def _backfill_applications(ctx: CommandContext) -> None:
    """Publish all stored applications to a new topic."""
    topic = open_topic(ctx.spark, ctx.args.to)
    backfill.publish_stored_applications(**ctx.store.read_stored(), topic=topic)


@COMMANDS.add("backfill-metrics", STORE)
def _backfill_metrics(ctx: CommandContext) -> None:
    """Recompute the metrics from the stored tables and publish them."""
    backfill.publish_stored_metrics(**ctx.store.read_stored(), store=ctx.store)


@COMMANDS.add("republish", STORE)
def _republish(ctx: CommandContext) -> None:
    """Publish stored candidates that are missing from the candidate topic."""
    topic = ctx.store.topic(CANDIDATE_TOPIC)
    backfill.publish_missing_candidates(
        ctx.store.candidates.read(), topic.read(), topic
    )


@COMMANDS.add(
    "snapshot", STORE | option("--to", "folder of the snapshots", required=True)
)
def _snapshot(ctx: CommandContext) -> DataFrame:
    """Export the three stored tables to a verified snapshot."""
    return export.export_snapshot(
        ctx.store.read_stored(), Folder(ctx.spark, ctx.args.to)
    )


@COMMANDS.add(
    "superseded",
    STORE | option("--snapshots", "also list the replaced snapshots in this folder"),
)
def _list_superseded(ctx: CommandContext) -> None:
    """List superseded table folders for a retention job to remove."""
    snapshots = (
        list_superseded_batches(Folder(ctx.spark, ctx.args.snapshots))
        if ctx.args.snapshots
        else []
    )
    for location in [
        *ctx.store.superseded(),
        *(snapshot.folder.location for snapshot in snapshots),
    ]:
        print(location)


@COMMANDS.add("daily", STORE)
def _update_daily_metrics(ctx: CommandContext) -> DataFrame:
    """Merge newly stored applications into the daily summary."""
    daily.merge_new_applications(ctx.store.applications.read(), ctx.store)
    return daily.read_daily_metrics(ctx.store)


@COMMANDS.add(
    "predict",
    option("what", "what to estimate", choices=["scores", "acceptance", "positions"])
    | STORE
    | option(
        "--cutoff",
        "learn from applications before this UTC time",
        type=_parse_utc_time,
        required=True,
    ),
)
def _predict(ctx: CommandContext) -> DataFrame:
    """Train on the stored applications to predict scores, predict acceptance or recommend positions."""
    applications = ctx.store.applications.read()
    cutoff = ctx.args.cutoff
    if ctx.args.what == "scores":
        return estimate_scores(applications, ctx.store.candidates.read(), cutoff)
    predict_fn = (
        estimate_acceptance if ctx.args.what == "acceptance" else suggest_positions
    )
    return predict_fn(applications, cutoff)


@COMMANDS.add(
    "query",
    option(
        "name",
        "one of the names that the list command prints",
        choices=QUERIES,
        metavar="NAME",
    )
    | option("--data", "folder that holds each table as <name>.parquet", required=True)
    | option(
        "--expect-empty",
        "fail if the query finds any row, as a check should",
        action="store_true",
    ),
)
def _query(ctx: CommandContext) -> DataFrame:
    """Run a query against a data folder without modifying the folder."""
    return QUERIES[ctx.args.name](ctx.spark, ctx.args.data)
