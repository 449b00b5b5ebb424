"""Candidate and position dimensions, with columns aliased for joining to applications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirestream.operators.joins import lookup_join


def candidate_keys(candidates: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``candidate_id`` and the given extra columns for every candidate."""
    return candidates.select(col("id").alias("candidate_id"), *extra_columns)


def position_keys(positions: DataFrame) -> DataFrame:
    """Select ``position_id`` for every position."""
    return positions.select(col("id").alias("position_id"))


def position_names(positions: DataFrame) -> DataFrame:
    """Select ``position_id`` and ``position_name`` for every position."""
    return positions.select(
        col("id").alias("position_id"), col("name").alias("position_name")
    )


def with_known_age(
    df: DataFrame, candidates: DataFrame, skew_sample: DataFrame | None = None
) -> DataFrame:
    """Add the candidate's ``age``, dropping rows whose candidate is unknown or has a null age."""
    return lookup_join(
        df,
        candidate_keys(candidates, "age").dropna(),
        "candidate_id",
        "inner",
        skew_sample,
    )
