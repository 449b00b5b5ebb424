"""Outboxes that deliver accepted applications to their table and topic, and quarantine rejected ones."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from hirestream.operators.groups import union_by_name
from hirestream.operators.running import get_max_id, with_serial_ids
from hirestream.operators.verdicts import accepted, filter_rejected
from hirestream.schemas import (
    APPLICATION_DETAILS,
    APPLICATION_REQUEST,
    CANDIDATE_DETAILS,
    LONG,
    MESSAGE,
    MESSAGE_ORDER_COLUMNS,
    STRING,
    build_schema,
)
from hirestream.sources.events import encode_application_message
from hirestream.sources.outbox import Outbox
from hirestream.sources.store import APPLICATION_TOPIC, Store

NEW_STATUS = "submitted"

_DECISION = build_schema(
    APPLICATION_DETAILS, CANDIDATE_DETAILS, position_name=STRING, reason=STRING
)


def _outbox(
    store: Store,
    name: str,
    source_schema: StructType,
    id_column: str,
    with_id: Callable[[DataFrame], DataFrame],
) -> Outbox:
    topic = store.topic(APPLICATION_TOPIC)
    quarantine = store.quarantine(name, source_schema)
    source_only_schema = StructType(
        [field for field in source_schema if field.name not in _DECISION.names]
    )
    journal = store.table(
        f"{name}_journal",
        build_schema(source_only_schema, _DECISION, **{id_column: LONG}),
    )
    return Outbox(
        # Both journals allocate application ids, so a commit to either must fail a concurrent write to the other.
        replace(
            journal, shares_head_with=journal.folder.parent / "announcements_journal"
        ),
        table=lambda df, batch: store.applications.append(with_id(accepted(df)), batch),
        topic=lambda df, batch: topic.publish(
            accepted(df).select(encode_application_message()), batch
        ),
        quarantine=lambda df, batch: quarantine.append(filter_rejected(df), batch),
    )


def request_outbox(store: Store) -> Outbox:
    """Build the outbox for decisions on pending requests, where each row already has its ``application_id``."""

    def with_id(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("application_id", "id")

    return _outbox(store, "requests", APPLICATION_REQUEST, "application_id", with_id)


def announcement_outbox(store: Store) -> Outbox:
    """Build the outbox for decisions on candidate messages. Each batch's serial ids start after its ``ids_after``.

    Only the application table needs the ids, so the sort that assigns them carries just that table's few columns.
    """

    def with_id(df: DataFrame) -> DataFrame:
        return with_serial_ids(df, "id", MESSAGE_ORDER_COLUMNS, after=col("ids_after"))

    return _outbox(store, "announcements", MESSAGE, "ids_after", with_id)


def last_application_id(store: Store) -> int:
    """Deliver any batches left pending by an interrupted job, then return the highest allocated application id.

    The journals are checked as well as the table, so they never reuse the id of a deleted application.
    """
    max_id_exprs = {
        request_outbox(store): F.max("application_id"),
        announcement_outbox(store): F.max("ids_after")
        + count_if(col("reason").isNull()),
    }
    max_id_dfs = []
    for outbox, max_id_expr in max_id_exprs.items():
        if outbox.journal.newest_batch():
            outbox.deliver_pending()
            max_id_dfs.append(outbox.journal.read_newest().agg(max_id_expr.alias("id")))
    if not max_id_dfs:
        return get_max_id(store.applications.read())
    max_journal_id = get_max_id(union_by_name(max_id_dfs))
    # Predicate pushdown uses file statistics, so the table is only scanned where an import added higher ids.
    return (
        get_max_id(store.applications.read().where(col("id") > max_journal_id))
        or max_journal_id
    )
