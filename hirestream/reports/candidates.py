"""Candidate reports: application summaries, registration cohorts and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, struct

from hirestream.functions.numbers import percent
from hirestream.functions.times import DAY, HOUR, WEEK, elapsed, utc_week
from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import has_hot_key, lookup_join
from hirestream.operators.running import (
    next_row,
    previous_row,
    row_number,
    with_window_measures,
)
from hirestream.plans.scratch import materialize
from hirestream.schemas import CANDIDATE, CANDIDATE_DETAILS, MESSAGE_ORDER_COLUMNS
from hirestream.sources.dataset import read_table, read_tables
from hirestream.sources.dimensions import candidate_keys
from hirestream.sources.events import candidate_events

_WAIT_LIMITS = {"within_hour": HOUR, "within_day": DAY, "within_week": WEEK}


def _with_application_history(
    candidate_ids: DataFrame, applications: DataFrame
) -> DataFrame:
    # Structs compare field by field with nulls first, so a null submitted_at sorts as the earliest.
    latest = F.max(struct("submitted_at", "id", "position_id", "status"))
    histories = applications.groupBy("candidate_id").agg(
        count("*").alias("application_count"),
        count_distinct("position_id").alias("position_count"),
        F.max("score").alias("best_score"),
        avg("score").alias("avg_score"),
        F.min("submitted_at").alias("first_submitted_at"),
        latest["id"].alias("latest_application_id"),
        latest["position_id"].alias("latest_position_id"),
        latest["status"].alias("latest_status"),
    )
    return candidate_ids.join(histories, "candidate_id", "left").fillna(
        0, ["application_count", "position_count"]
    )


def summarise_candidates(candidates: DataFrame, applications: DataFrame) -> DataFrame:
    """Return one row per candidate with their application statistics and latest application."""
    candidate_ids = candidate_keys(candidates)
    is_hot_key = has_hot_key(applications, ["candidate_id"])
    # A distinct count takes two shuffles unless the rows are first partitioned by candidate. A hot key
    # would overload one task, so those rows skip the repartition and rely on partial aggregation.
    repartitioned = applications.where(~is_hot_key).repartition("candidate_id")
    non_skewed = _with_application_history(
        candidate_ids.where(~is_hot_key), repartitioned
    )
    return non_skewed.unionByName(
        _with_application_history(
            candidate_ids.where(is_hot_key), applications.where(is_hot_key)
        )
    )


def filter_after_registration(
    applications: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add the candidate's ``registered_at`` and keep the applications submitted at or after it."""
    matched = lookup_join(
        applications,
        candidate_keys(candidates, "registered_at"),
        "candidate_id",
        "inner",
    )
    return matched.where(col("submitted_at") >= col("registered_at"))


def summarise_cohorts(candidates: DataFrame, applications: DataFrame) -> DataFrame:
    """Count the candidates per registration week, and how many applied within an hour, day or week."""
    cohort_week = utc_week("registered_at").alias("cohort_week")
    first_wait_times = (
        filter_after_registration(applications, candidates)
        .groupBy("candidate_id", cohort_week)
        .agg(F.min(elapsed("registered_at", "submitted_at")).alias("wait"))
    )
    cohort_members = candidates.dropna(subset="registered_at").select(
        cohort_week, lit(1).alias("member")
    )
    return (
        union_by_name([cohort_members, first_wait_times.drop("candidate_id")])
        .groupBy("cohort_week")
        .agg(
            count("member").alias("candidate_count"),
            count("wait").alias("applied_count"),
            *(
                count_if(col("wait") <= limit).alias(name)
                for name, limit in _WAIT_LIMITS.items()
            ),
            percent(count("wait"), count("member")).alias("applied_percent"),
        )
    )


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a candidate's published details."""
    tracked_columns = CANDIDATE_DETAILS.names
    events = (
        candidate_events(messages)
        .dropna(subset="id")
        .select(*CANDIDATE.names, *MESSAGE_ORDER_COLUMNS)
    )
    with_previous = with_window_measures(
        materialize(events),
        ["id"],
        MESSAGE_ORDER_COLUMNS,
        before=previous_row(*tracked_columns),
    )
    changes = materialize(
        with_previous.where(~struct(*tracked_columns).eqNullSafe(col("before"))).drop(
            "before"
        )
    )
    versions = with_window_measures(
        changes,
        ["id"],
        MESSAGE_ORDER_COLUMNS,
        version_no=row_number(),
        after=next_row("msg_time"),
    )
    return versions.select(
        "id",
        col("version_no").cast("int"),
        col("msg_time").alias("valid_from"),
        col("after.msg_time").alias("valid_to"),
        *tracked_columns,
    )


def candidate_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an application summary for every candidate, including those who never applied."""
    return summarise_candidates(
        *read_tables(spark, data_dir, "candidates", "applications")
    )


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion rate and time to first application by weekly registration cohort."""
    return summarise_cohorts(
        *read_tables(spark, data_dir, "candidates", "applications")
    )


def candidate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate's version history from the candidate topic, with validity periods."""
    return build_version_history(read_table(spark, data_dir, "candidate_messages"))
