"""Interview reports: top applicants per position and non-overlapping shortlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, ceil, col, count, desc, struct

from hirestream.operators.groups import top_per_key
from hirestream.operators.joins import lookup_join
from hirestream.operators.matching import stable_matching
from hirestream.plans.scratch import materialize
from hirestream.sources.dataset import STORED_TABLES, read_table, read_tables
from hirestream.sources.dimensions import candidate_keys, position_names

TOP_APPLICANTS = 10
APPLICANTS_PER_SEAT = 10


def get_top_applicants(
    applications: DataFrame,
    candidates: DataFrame,
    positions: DataFrame,
    top_n: int = TOP_APPLICANTS,
) -> DataFrame:
    """Return each position's top stored candidates by score, then experience, then lowest application id."""
    sort_key = struct(
        "score", "experience_years", bitwise_not("id").alias("earliness"), "id"
    )
    best_applications = (
        applications.dropna(subset=["position_id", "score"])
        .groupBy("position_id", "candidate_id")
        .agg(F.max(sort_key).alias("merit"))
        .join(candidate_keys(candidates), "candidate_id")
    )
    # Materialize the small top-N result so Spark knows its size and joins the details without a shuffle.
    top_applicants = materialize(
        top_per_key(best_applications, ["position_id"], [desc("merit")], top_n)
    )
    with_contacts = top_applicants.join(
        candidate_keys(candidates, "full_name", "email"), "candidate_id"
    )
    return with_contacts.join(position_names(positions), "position_id").select(
        "position_id",
        "place",
        "position_name",
        col("merit.id").alias("application_id"),
        "candidate_id",
        "full_name",
        "email",
        "merit.score",
        "merit.experience_years",
    )


def fill_shortlists(applications: DataFrame) -> DataFrame:
    """Assign each candidate to at most one shortlist using stable matching.

    A position has capacity for a tenth of its applicants and prefers higher scores. A candidate
    prefers the position that they applied for first.
    """
    preferences = materialize(
        applications.dropna(subset=["candidate_id", "position_id", "score"])
        .groupBy(col("candidate_id").alias("guest"), col("position_id").alias("host"))
        .agg(
            F.min("id").alias("wish"), (-F.max("score").cast("long")).alias("standing")
        )
    )
    capacities = preferences.groupBy("host").agg(
        ceil(count("*") / APPLICANTS_PER_SEAT).alias("seats")
    )
    return stable_matching(
        lookup_join(preferences, materialize(capacities), "host")
    ).select(
        col("guest").alias("candidate_id"),
        col("host").alias("position_id"),
        (-col("standing")).cast("int").alias("best_score"),
        col("wish").alias("first_application_id"),
    )


def top_applicants_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each position's top ten candidates with their contact details."""
    return get_top_applicants(*read_tables(spark, data_dir, *STORED_TABLES))


def stable_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each position's interview shortlist, with no candidate on more than one."""
    return fill_shortlists(read_table(spark, data_dir, "applications"))
