"""Reports with one row per application."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hirestream.functions.numbers import percent
from hirestream.functions.times import SECOND, elapsed
from hirestream.operators.joins import lookup_join
from hirestream.operators.running import previous_row, row_number, with_window_measures
from hirestream.plans.scratch import materialize
from hirestream.schemas import CANDIDATE_DETAILS
from hirestream.sources.dataset import STORED_TABLES, read_table, read_tables
from hirestream.sources.dimensions import candidate_keys, position_names


def with_details(
    applications: DataFrame,
    candidates: DataFrame,
    positions: DataFrame,
    candidate_details: Sequence[str] = tuple(CANDIDATE_DETAILS.names),
    candidate_join: str = "left",
) -> DataFrame:
    """Enrich applications with the position name and candidate details, which are null if unmatched."""
    candidate_dim = candidate_keys(candidates, *candidate_details)
    enriched = lookup_join(applications, candidate_dim, "candidate_id", candidate_join)
    return lookup_join(enriched, position_names(positions), "position_id").select(
        col("id").alias("application_id"),
        "candidate_id",
        "position_id",
        "position_name",
        "status",
        "score",
        "experience_years",
        "submitted_at",
        *candidate_details,
    )


def find_repeat_applications(applications: DataFrame) -> DataFrame:
    """Return every application after the first for the same candidate and position."""
    partition_keys = ["candidate_id", "position_id"]
    attempts = with_window_measures(
        applications.dropna(subset=[*partition_keys, "submitted_at"]),
        partition_keys,
        ["submitted_at", "id"],
        attempt=row_number(),
        before=previous_row("id", "submitted_at", "score"),
    )
    return attempts.where(col("attempt") > 1).select(
        col("id").alias("application_id"),
        *partition_keys,
        "attempt",
        col("before.id").alias("previous_id"),
        elapsed("before.submitted_at", "submitted_at", SECOND).alias("gap_seconds"),
        (col("score").cast("long") - col("before.score")).alias("score_change"),
    )


def score_distribution(applications: DataFrame) -> DataFrame:
    """Count each position's applications ``tied`` at each score, ``below`` it, and ``scored`` in total.

    Ranks and quantiles are derived from this histogram, so no task has to sort a position's applications.
    """
    scored = applications.dropna(subset=["position_id", "score"])
    position_window = Window.partitionBy("position_id")
    tied_count = col("tied")
    return (
        scored.groupBy("position_id", "score")
        .agg(count("*").alias("tied"))
        .withColumns(
            {
                "below": F.sum(tied_count).over(position_window.orderBy("score"))
                - tied_count,
                "scored": F.sum(tied_count).over(position_window),
                "points": F.sum(tied_count * col("score").cast("double")).over(
                    position_window
                ),
            }
        )
    )


def rank_scores(applications: DataFrame) -> DataFrame:
    """Rank the scored applications within each position; ties share a rank."""
    below_count = col("below")
    scored_count = col("scored")
    distribution = materialize(score_distribution(applications))
    return lookup_join(
        applications, distribution, ["position_id", "score"], "inner"
    ).select(
        col("id").alias("application_id"),
        "position_id",
        "score",
        (scored_count - below_count - col("tied") + 1).alias("score_rank"),
        percent(below_count, scored_count).alias("percent_below"),
        (col("points") / scored_count).alias("position_avg_score"),
    )


def star_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide application table by joining each application to its candidate and position."""
    return with_details(*read_tables(spark, data_dir, *STORED_TABLES))


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repeat applications caused by replays and duplicate submissions."""
    return find_repeat_applications(read_table(spark, data_dir, "applications"))


def score_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application's score rank within its position."""
    return rank_scores(read_table(spark, data_dir, "applications"))
