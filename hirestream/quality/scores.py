"""Scoring rule checks: out-of-range scores and the impact of the age bonus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from hirestream.functions.numbers import score_range
from hirestream.functions.scoring import NOISE_LIMITS, earns_bonus, score
from hirestream.operators.joins import sample_for_skew
from hirestream.sources.dataset import read_tables
from hirestream.sources.dimensions import with_known_age


def find_impossible_scores(applications: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the applications scored outside the range the noise limits allow, with that range's bounds."""
    years = col("experience_years")
    age = col("age")
    lower_bound, upper_bound = (score(years, age, lit(noise)) for noise in NOISE_LIMITS)
    with_bounds = with_known_age(
        applications.dropna(subset=["score", "experience_years"]), candidates
    ).select(
        col("id").alias("application_id"),
        "score",
        years,
        age,
        lower_bound.alias("lowest_allowed"),
        upper_bound.alias("highest_allowed"),
    )
    return with_bounds.where(
        ~col("score").between(col("lowest_allowed"), col("highest_allowed"))
    )


def rescore_without_bonus(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the scorable requests by their score range with and without the age bonus."""
    scorable = requests.select(
        "request_id", "candidate_id", "experience_years", "score_noise"
    ).dropna()
    inputs = col("experience_years"), col("age"), col("score_noise")
    with_bonus = score(*inputs)
    without_bonus = score(*inputs, bonus=0)
    return (
        with_known_age(scorable.distinct(), candidates, sample_for_skew(scorable))
        .groupBy(
            earns_bonus(col("age")).alias("bonus_eligible"),
            score_range(with_bonus).alias("range_with_bonus"),
            score_range(without_bonus).alias("range_without_bonus"),
        )
        .agg(
            count("*").alias("request_count"),
            avg(with_bonus - without_bonus).alias("avg_gain"),
        )
    )


def audit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored scores that the scoring rule could not have produced."""
    return find_impossible_scores(
        *read_tables(spark, data_dir, "applications", "candidates")
    )


def age_bonus_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how requests would move between score ranges if the age bonus were removed."""
    return rescore_without_bonus(
        *read_tables(spark, data_dir, "application_requests", "candidates")
    )
