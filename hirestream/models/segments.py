"""Applicant segmentation by age, experience and score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from hirestream.operators.kmeans import fit_centres, nearest_centre
from hirestream.plans.scratch import materialize
from hirestream.sources.dataset import read_tables
from hirestream.sources.dimensions import candidate_keys

NUM_SEGMENTS = 5
PLAUSIBLE_AGE_RANGE = (16, 80)

_FEATURES = ["age", "avg_score", "avg_experience_years"]


def segment_applicants(
    applications: DataFrame, candidates: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a ``segment`` to each applicant of plausible age, using k-means on standardised features."""
    means = applications.groupBy("candidate_id").agg(
        avg("score").alias("avg_score"),
        avg("experience_years").alias("avg_experience_years"),
    )
    valid_candidates = candidate_keys(candidates, "age").where(
        col("age").between(*PLAUSIBLE_AGE_RANGE)
    )
    applicants = materialize(valid_candidates.join(means.dropna(), "candidate_id"))

    feature_stats = applicants.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    standardised = {
        f"standard_{name}": (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    }
    points = applicants.withColumns(standardised)
    feature_cols = list(standardised)
    segment = nearest_centre(
        feature_cols, fit_centres(points, feature_cols, num_segments)
    )
    return points.select("candidate_id", *_FEATURES, segment.alias("segment"))


def applicant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applicants into five segments by age, experience and score."""
    return segment_applicants(
        *read_tables(spark, data_dir, "applications", "candidates")
    )
