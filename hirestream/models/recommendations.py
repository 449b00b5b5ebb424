"""Position recommendations based on co-occurrence in candidates' application histories.

Two positions are related if they share significantly more applicants than expected by chance.
Positions most related to a candidate's history rank first, with the most popular as a fallback.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    desc,
    desc_nulls_last,
    lit,
    posexplode,
    sequence,
    sqrt,
)

from hirestream.models.training import DEFAULT_CUTOFF, submitted_before
from hirestream.operators.groups import union_by_name, top_per_key
from hirestream.operators.joins import lookup_join
from hirestream.operators.running import with_serial_ids
from hirestream.plans.scratch import materialize
from hirestream.reports.positions import positions_by_candidate, count_shared_applicants
from hirestream.sources.dataset import read_table

NUM_RECOMMENDATIONS = 5

# Related positions must exceed the expected shared applicant count by this many standard deviations.
_SIGNIFICANCE_STDDEVS = 2
# Added to a position's applicant count to down-weight random co-occurrences of rare positions.
_SMOOTHING = 20


def _score_related_positions(pairs: DataFrame, candidate_count: int) -> DataFrame:
    """Score related positions by excess co-occurrence, as a smoothed fraction of the ``cue`` position's applicants."""
    expected = col("applicants_a") / candidate_count * col("applicants_b")
    excess = col("shared_count") - expected
    return union_by_name(
        pairs.where(excess > _SIGNIFICANCE_STDDEVS * sqrt(expected)).select(
            col(f"position_{source}").alias("cue"),
            col(f"position_{target}").alias("position_id"),
            col(f"applicants_{target}").alias("applicants"),
            (excess / (col(f"applicants_{source}") + _SMOOTHING)).alias("appeal"),
        )
        for source, target in ("ab", "ba")
    )


def _build_recommendation_model(baskets: DataFrame) -> DataFrame:
    """Build a lookup table keyed by ``cue``: a source position id, or a popularity rank if ``is_rank``."""
    applicant_counts, pairs = count_shared_applicants(baskets)
    already_applied = applicant_counts.withColumns(
        {"cue": col("position_id"), "taken": lit(True)}
    )
    from_history = union_by_name(
        [_score_related_positions(pairs, baskets.count()), already_applied]
    ).withColumn("is_rank", lit(False))
    popularity = applicant_counts.withColumn("smallness", -col("applicants"))
    ranked = with_serial_ids(
        popularity, "cue", ["smallness", "position_id"], after=0
    ).drop("smallness")
    return materialize(
        union_by_name([from_history, ranked.withColumn("is_rank", lit(True))])
    )


def suggest_positions(
    applications: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend the top ``count`` new positions for each candidate who applied before ``cutoff``."""
    baskets = materialize(
        positions_by_candidate(applications.where(submitted_before(cutoff)))
    )
    # Fetch enough popular positions to leave ``count`` after excluding those already applied for.
    ranks = sequence(lit(1).cast("long"), array_size("positions") + count)
    lookup_keys = baskets.select(
        "candidate_id",
        array_size("positions").alias("own"),
        posexplode(concat("positions", ranks)).alias("at", "cue"),
    ).withColumn("is_rank", col("at") >= col("own"))
    eligible_positions = (
        lookup_join(
            lookup_keys,
            _build_recommendation_model(baskets),
            ["is_rank", "cue"],
            "inner",
        )
        .groupBy("candidate_id", "position_id", "applicants")
        .agg(F.sum("appeal").alias("appeal"), F.count("taken").alias("taken"))
        .where(col("taken") == 0)
    )
    order_by = [desc_nulls_last("appeal"), desc("applicants"), "position_id"]
    recommendations = top_per_key(eligible_positions, ["candidate_id"], order_by, count)
    return recommendations.select("candidate_id", "place", "position_id")


def recommend_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five ranked position recommendations for each applicant."""
    return suggest_positions(read_table(spark, data_dir, "applications"))
