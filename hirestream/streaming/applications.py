"""Create, score, store and publish an application for each candidate event."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hirestream.functions.constraints import first_reason
from hirestream.functions.scoring import NOISE_LIMITS, deterministic_randint, score
from hirestream.jobs.application_outbox import (
    NEW_STATUS,
    announcement_outbox,
    last_application_id,
)
from hirestream.operators.joins import with_exists_flag, lookup_join, sample_for_skew
from hirestream.operators.running import with_serial_ids
from hirestream.operators.verdicts import accepted, keep_raw_if_rejected
from hirestream.plans.scratch import materialize
from hirestream.plans.sizing import with_known_size
from hirestream.schemas import MESSAGE_OFFSET_COLUMNS
from hirestream.sources.dataset import read_tables, stream_table
from hirestream.sources.dimensions import candidate_keys, position_names
from hirestream.sources.events import candidate_events
from hirestream.sources.store import Store
from hirestream.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

_log = logging.getLogger(__name__)

# Minimum and maximum years of experience generated for a candidate.
EXPERIENCE_LIMITS = (0, 10)


def draft_applications(
    messages: DataFrame, candidates: DataFrame, openings: DataFrame, opening_count: int
) -> DataFrame:
    """Build one application per candidate message, with a rejection ``reason`` if it is invalid.

    ``openings`` holds the positions, numbered from 1 in the ``opening`` column. Position, experience
    and score noise are seeded by the candidate id, so they are deterministic across runs.
    """
    events = candidate_events(messages).withColumnRenamed("id", "candidate_id")
    skew_sample = sample_for_skew(messages.select(col("msg_key").alias("candidate_id")))
    experience_years = deterministic_randint(
        "candidate_id", "experience", *EXPERIENCE_LIMITS
    )
    applications = with_exists_flag(
        events, candidate_keys(candidates), "is_stored", skew_sample
    ).withColumns(
        {
            "opening": deterministic_randint(
                "candidate_id", "position", 1, opening_count
            ).cast("long"),
            "status": lit(NEW_STATUS),
            "experience_years": experience_years,
            "score": score(
                experience_years,
                col("age"),
                deterministic_randint("candidate_id", "noise", *NOISE_LIMITS),
            ),
            "submitted_at": col("msg_time"),
            "reason": first_reason(
                unreadable=~col("is_object"),
                unknown_candidate=~col("is_stored"),
                missing_age=col("age").isNull(),
            ),
        }
    )
    return lookup_join(
        keep_raw_if_rejected(applications, "msg_value"), openings, "opening"
    )


def run_application_stream(
    messages: DataFrame,
    read_candidates: Callable[[], DataFrame],
    positions: DataFrame,
    store: Store,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery | None:
    """Store and publish an application for each valid message, and quarantine the rest.

    Candidates are reloaded for each micro-batch because their table grows while the job runs.
    If there are no positions, log a warning and leave the messages unconsumed for a later run.
    """
    opening_count = positions.count()
    if not opening_count:
        _log.warning("There are no positions, so no candidate can apply.")
        return None
    openings = materialize(
        with_serial_ids(
            position_names(positions), "opening", ["position_id"], 0, opening_count
        )
    )

    def build_applications(batch_df: DataFrame) -> DataFrame:
        applications = draft_applications(
            with_known_size(batch_df), read_candidates(), openings, opening_count
        )
        return applications.withColumn("ids_after", lit(last_application_id(store)))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        announcement_outbox(store).send(
            lambda: build_applications(batch_df), batch_name
        )

    return run_stream("applications", messages, process_batch, store, options)


def stream_candidates_to_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candidate topic into a scratch store and return the resulting applications."""
    candidates, positions = read_tables(spark, data_dir, "candidates", "positions")
    messages = stream_table(spark, data_dir, "candidate_messages")
    store = Store.scratch(spark)
    run_application_stream(messages, lambda: candidates, positions, store)
    return accepted(announcement_outbox(store).journal.read()).select(
        *MESSAGE_OFFSET_COLUMNS,
        "candidate_id",
        "age",
        "position_id",
        "position_name",
        "status",
        "experience_years",
        "score",
        "submitted_at",
    )
