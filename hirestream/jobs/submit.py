"""Validate, score, store and publish a backlog of application requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from hirestream.functions.constraints import first_reason
from hirestream.functions.scoring import score
from hirestream.jobs.application_outbox import (
    NEW_STATUS,
    last_application_id,
    request_outbox,
)
from hirestream.operators.joins import lookup_join, sample_for_skew
from hirestream.operators.running import get_max_id, with_serial_ids
from hirestream.operators.verdicts import accepted
from hirestream.plans.scratch import materialize_with_count
from hirestream.schemas import CANDIDATE_DETAILS
from hirestream.sources.dataset import read_tables
from hirestream.sources.dimensions import candidate_keys, position_names
from hirestream.sources.store import Store

_ORDER_OF_RECEIPT = ("received_at", "request_id")


def with_table_defaults(requests: DataFrame, last_id: int) -> DataFrame:
    """Deduplicate requests, assign serial ids in arrival order and fill in missing submission times.

    As with a database sequence, a request that is later rejected leaves a gap in the ids.
    """
    deduplicated, count = materialize_with_count(requests.distinct())
    numbered = with_serial_ids(
        deduplicated, "application_id", _ORDER_OF_RECEIPT, last_id, count
    )
    flagged = numbered.withColumn("time_defaulted", col("submitted_at").isNull())
    return flagged.withColumn("submitted_at", coalesce("submitted_at", "received_at"))


def review_requests(
    requests: DataFrame, candidates: DataFrame, positions: DataFrame, last_id: int
) -> DataFrame:
    """Return one enriched row per request with its application id, score and any rejection ``reason``."""
    match_flag = lit(True)
    skew_sample = sample_for_skew(requests)
    candidate_lookup = candidate_keys(candidates, *CANDIDATE_DETAILS.names).withColumn(
        "has_candidate", match_flag
    )
    position_lookup = position_names(positions).withColumn("has_position", match_flag)
    with_positions = lookup_join(
        with_table_defaults(requests, last_id),
        position_lookup,
        "position_id",
        probed=skew_sample,
    )
    return lookup_join(
        with_positions, candidate_lookup, "candidate_id", probed=skew_sample
    ).withColumns(
        {
            "status": lit(NEW_STATUS),
            "score": score(col("experience_years"), col("age"), col("score_noise")),
            "reason": first_reason(
                unknown_candidate=col("has_candidate").isNull(),
                unknown_position=col("has_position").isNull(),
                missing_age=col("age").isNull(),
                missing_experience=col("experience_years").isNull(),
                missing_noise=col("score_noise").isNull(),
            ),
        }
    )


def submit_requests(
    requests: DataFrame, candidates: DataFrame, positions: DataFrame, store: Store
) -> DataFrame:
    """Store and publish the valid new requests, and quarantine the rest.

    Returns the validation results for all requests processed so far.
    """

    def validate_batch(pending: DataFrame) -> DataFrame:
        return review_requests(
            pending, candidates, positions, last_application_id(store)
        )

    outbox = request_outbox(store)
    outbox.send_undecided(requests, "request_id", validate_batch)
    return outbox.journal.read()


def submit_application_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the backlog to a copy of the application table and return the accepted requests."""
    requests, candidates, positions, applications = read_tables(
        spark,
        data_dir,
        "application_requests",
        "candidates",
        "positions",
        "applications",
    )
    store = Store.scratch(spark)
    store.applications.append(applications)
    return accepted(submit_requests(requests, candidates, positions, store)).select(
        "request_id",
        "application_id",
        "candidate_id",
        "position_id",
        "position_name",
        "status",
        "score",
        "experience_years",
        "submitted_at",
    )


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serial id and submission time that each pending request would be stored with."""
    requests, applications = read_tables(
        spark, data_dir, "application_requests", "applications"
    )
    request_times = requests.select("request_id", "submitted_at", "received_at")
    numbered = with_table_defaults(request_times, get_max_id(applications))
    return numbered.select(
        "request_id", "application_id", "submitted_at", "time_defaulted"
    )
