"""Reports on application outcomes and selection rates across demographic groups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lower, trim, try_divide, when

from hirestream.functions.numbers import percent
from hirestream.functions.scoring import BONUS_AGES
from hirestream.operators.joins import lookup_join
from hirestream.sources.dataset import read_table, read_tables
from hirestream.sources.dimensions import candidate_keys

STATUSES = ("submitted", "accepted", "rejected", "withdrawn")


def _normalise_text(column_name: str) -> Column:
    """Trim and lowercase a manually entered text column."""
    return lower(trim(column_name))


def _age_band(age: Column) -> Column:
    min_age, max_age = BONUS_AGES
    return (
        when(age < min_age, f"under {min_age}")
        .when(age <= max_age, f"{min_age} to {max_age}")
        .when(age > max_age, f"over {max_age}")
    )


def count_statuses(applications: DataFrame) -> DataFrame:
    """Count each position's applications by status, with the acceptance rate among decided ones."""
    counts = {
        status: count_if(_normalise_text("status") == status) for status in STATUSES
    }
    return applications.groupBy("position_id").agg(
        *(count.alias(f"{status}_count") for status, count in counts.items()),
        (F.count("*") - sum(counts.values())).alias("other_count"),
        percent(counts["accepted"], counts["accepted"] + counts["rejected"]).alias(
            "accepted_percent"
        ),
    )


def compare_acceptance_rates(
    applications: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the acceptance rate of each position's decided applications by gender and by age band.

    ``impact_ratio`` is a group's rate divided by the highest rate for that position and attribute.
    The age bands match the scoring rule, so the ratio shows the effect of its age bonus.
    """
    decided = applications.where(_normalise_text("status").isin("accepted", "rejected"))
    matched = lookup_join(
        decided, candidate_keys(candidates, "gender", "age"), "candidate_id", "inner"
    ).select(
        "position_id",
        (_normalise_text("status") == "accepted").alias("accepted"),
        _normalise_text("gender").alias("gender"),
        _age_band(col("age")).alias("age_band"),
    )
    group_rates = (
        matched.unpivot(
            ["position_id", "accepted"], None, "attribute_name", "attribute_value"
        )
        .where(col("attribute_value") != "")
        .groupBy("position_id", "attribute_name", "attribute_value")
        .agg(
            F.count("*").alias("decided_count"),
            percent(count_if("accepted"), F.count("*")).alias("accepted_percent"),
        )
    )
    max_rate = F.max("accepted_percent").over(
        Window.partitionBy("position_id", "attribute_name")
    )
    return group_rates.withColumn(
        "impact_ratio", try_divide("accepted_percent", max_rate)
    )


def decision_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each position's applications are open, accepted, rejected or withdrawn."""
    return count_statuses(read_table(spark, data_dir, "applications"))


def selection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each position's acceptance rates by gender and age band, relative to the highest group rate."""
    return compare_acceptance_rates(
        *read_tables(spark, data_dir, "applications", "candidates")
    )
