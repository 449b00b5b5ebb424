"""Archive the application stream in a typed table partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from hirestream.functions.constraints import first_reason
from hirestream.functions.times import utc_date
from hirestream.operators.verdicts import accepted, filter_rejected
from hirestream.schemas import (
    APPLICATION_EVENT,
    DATE,
    MESSAGE,
    MESSAGE_OFFSET_COLUMNS,
    select_fields,
    build_schema,
)
from hirestream.sources.dataset import stream_table
from hirestream.sources.events import application_events, event_time
from hirestream.sources.store import Store
from hirestream.sources.tables import AppendTable
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

_ARCHIVE_SCHEMA = build_schema(
    select_fields(MESSAGE, *MESSAGE_OFFSET_COLUMNS), APPLICATION_EVENT, event_date=DATE
)


def _decode_with_candidate_id(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages and resolve ``candidate_id``, setting a rejection ``reason`` if either step fails."""
    candidate_id = coalesce("candidate_id", "id")
    reason = first_reason(
        unreadable=~col("is_object"), no_candidate=candidate_id.isNull()
    )
    return application_events(messages, *fields).withColumns(
        {"candidate_id": candidate_id, "reason": reason}
    )


def fill_event_defaults(messages: DataFrame) -> DataFrame:
    """Return valid events, filling in ``candidate_id`` and ``submitted_at``, which most producers omit."""
    time_columns = {"submitted_at": event_time(), "event_date": utc_date(event_time())}
    return accepted(_decode_with_candidate_id(messages)).withColumns(time_columns)


def _event_archive_table(store: Store) -> AppendTable:
    return store.growing_table(
        "application_events", _ARCHIVE_SCHEMA, divided_by=("event_date",)
    )


def archive_events(
    messages: DataFrame, store: Store, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Archive each message in its event date partition, or quarantine it if it has no candidate id."""
    archive = _event_archive_table(store)
    quarantine = store.quarantine("application_events", MESSAGE)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        archive.append(fill_event_defaults(batch_df), batch_name)
        # Decoding two fields again is cheaper than caching the decoded batch.
        quarantine.append(
            filter_rejected(_decode_with_candidate_id(batch_df, "id", "candidate_id")),
            batch_name,
        )

    return run_stream("archive", messages, process_batch, store, options)


def read_archive(store: Store) -> DataFrame:
    """Read archived events with all 18 fields. Filter on ``event_date`` for partition pruning."""
    return _event_archive_table(store).read()


def stream_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application topic into a scratch store and return the archive."""
    store = Store.scratch(spark)
    archive_events(stream_table(spark, data_dir, "application_messages"), store)
    return read_archive(store).select(
        *MESSAGE_OFFSET_COLUMNS,
        "event_date",
        "candidate_id",
        "submitted_at",
        "position_id",
        "position_name",
        "status",
        "score",
        "experience_years",
        "age",
    )
