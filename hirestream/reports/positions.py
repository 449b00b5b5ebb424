"""Reports on positions: their volume, scores, applicants, trends and overlaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from hirestream.functions.numbers import experience_range, percent, score_range
from hirestream.functions.times import utc_date
from hirestream.metrics.totals import sum_by_keys, as_totals, mean_of
from hirestream.operators.cooccurrence import count_cooccurrences
from hirestream.operators.joins import lookup_join
from hirestream.plans.scratch import materialize
from hirestream.reports.applications import score_distribution
from hirestream.sources.dataset import read_table, read_tables
from hirestream.sources.dimensions import candidate_keys, position_keys, position_names

_QUARTILES = {"score_q1": 0.25, "score_median": 0.5, "score_q3": 0.75}
# Cube dimensions and the bit that each sets in the rolled_up mask when it is rolled up.
_DIMENSION_BITS = {"position_id": 4, "score_range": 2, "experience_years_range": 1}
_DEMOGRAPHICS = ["gender", "country", "nationality"]


def _quantile(probability: float) -> Column:
    """Aggregate a position's score distribution to an exact, linearly interpolated quantile."""
    fractional_index = (col("scored") - 1) * probability

    def score_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, col("score").cast("double")))

    lower = score_at(floor(fractional_index))
    upper = score_at(ceil(fractional_index))
    return lower + (upper - lower) * F.max(fractional_index % 1)


def summarise_positions(positions: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute each position's application count and share, distinct applicants and score quartiles."""
    volumes = applications.groupBy("position_id").agg(
        F.count("*").alias("application_count"),
        count_distinct("candidate_id").alias("applicant_count"),
    )
    quartiles = (
        score_distribution(applications)
        .groupBy("position_id")
        .agg(
            *(
                _quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            )
        )
    )
    count_columns = ["application_count", "applicant_count"]
    # The global window has one row per position, including unknown ones, which count towards the total.
    percent_of_all = percent(
        col("application_count"), F.sum("application_count").over(Window.partitionBy())
    )
    return (
        position_names(positions)
        .withColumn("is_stored", lit(True))
        .join(volumes, "position_id", "full")
        .join(quartiles, "position_id", "left")
        .fillna(0, count_columns)
        .withColumn("percent_of_all", percent_of_all)
        .where("is_stored")
        .select(
            "position_id",
            "position_name",
            *count_columns,
            "percent_of_all",
            *_QUARTILES,
        )
    )


def _subtotal_key(rolled_up: int) -> Column:
    dimensions = (
        when(lit(not rolled_up & bit), col(name)).alias(name)
        for name, bit in _DIMENSION_BITS.items()
    )
    return struct(lit(rolled_up).alias("rolled_up"), *dimensions)


def cube_applications(applications: DataFrame) -> DataFrame:
    """Aggregate applications by position, score range and experience range, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). ``cube`` with a
    distinct count would shuffle eight copies of every row, so rows are pre-aggregated and partitioned
    by candidate before expansion. Even a hot key then has no more rows than the result.
    """
    facts = applications.select(
        "candidate_id",
        "position_id",
        score_range(col("score")).alias("score_range"),
        experience_range(col("experience_years")).alias("experience_years_range"),
        lit(1).alias("application_count"),
        *as_totals(["score"]),
    )
    group_keys = ["rolled_up", *_DIMENSION_BITS]
    measures = ["application_count", "score_sum", "score_count"]
    pre_aggregated = sum_by_keys(facts, ["candidate_id", *_DIMENSION_BITS]).repartition(
        "candidate_id"
    )
    grouping_sets = inline(array(*map(_subtotal_key, range(2 ** len(_DIMENSION_BITS)))))
    per_candidate = sum_by_keys(
        pre_aggregated.select("candidate_id", grouping_sets, *measures),
        ["candidate_id", *group_keys],
    )
    is_applicant = col("candidate_id").isNotNull().cast("long").alias("applicant_count")
    cube = sum_by_keys(
        per_candidate.select(*group_keys, *measures, is_applicant), group_keys
    )
    return cube.select(
        *group_keys,
        "application_count",
        "applicant_count",
        mean_of("score").alias("avg_score"),
    )


def break_down_applicants(applications: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each position's applications by gender, country and nationality, with shares and average scores."""
    matched = lookup_join(
        applications,
        candidate_keys(candidates, *_DEMOGRAPHICS),
        "candidate_id",
        "inner",
    )
    group_keys = ["position_id", "attribute_name", "attribute_value"]
    group_stats = (
        matched.unpivot(
            ["position_id", "score"], _DEMOGRAPHICS, "attribute_name", "attribute_value"
        )
        .groupBy(group_keys)
        .agg(F.count("*").alias("application_count"), avg("score").alias("avg_score"))
    )
    count = col("application_count")
    total = F.sum(count).over(Window.partitionBy("position_id", "attribute_name"))
    return group_stats.select(
        *group_keys, count, percent(count, total).alias("percent"), "avg_score"
    )


def compute_daily_trends(applications: DataFrame, positions: DataFrame) -> DataFrame:
    """Count applications per position and active date, with the daily change, seven-day sum and running total."""
    position_ids = position_keys(positions)
    grouped = applications.groupBy(
        "position_id", utc_date("submitted_at").alias("report_date")
    )
    counts = grouped.agg(F.count("*").alias("application_count")).dropna()
    counts = materialize(counts.join(position_ids, "position_id"))

    with_calendar = position_ids.withColumn(
        "calendar", counts.agg(collect_set("report_date")).scalar()
    )
    date_spine = with_calendar.select(
        "position_id", explode("calendar").alias("report_date")
    )
    zero_filled = date_spine.join(counts, date_spine.columns, "left").fillna(
        0, "application_count"
    )

    def sum_over_days(start_offset: int, end_offset: int) -> Column:
        date_window = Window.partitionBy("position_id").orderBy(
            unix_date("report_date")
        )
        total = F.sum("application_count").over(
            date_window.rangeBetween(start_offset, end_offset)
        )
        return coalesce(total, lit(0))

    return zero_filled.withColumns(
        {
            "day_change": col("application_count") - sum_over_days(-1, -1),
            "week_count": sum_over_days(-6, 0),
            "running_count": sum_over_days(Window.unboundedPreceding, 0),
        }
    )


def positions_by_candidate(applications: DataFrame) -> DataFrame:
    """Collect each candidate's distinct ``positions``; repeat applications do not grow the array."""
    pairs = applications.select("candidate_id", "position_id").dropna()
    return pairs.groupBy("candidate_id").agg(
        collect_set("position_id").alias("positions")
    )


def count_shared_applicants(
    candidate_positions: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Count applicants per position and per position pair, given the output of ``positions_by_candidate``."""
    counts = materialize(
        count_cooccurrences(candidate_positions, "positions").toDF(
            "position_a", "position_b", "shared_count"
        )
    )
    is_self_pair = col("position_a") == col("position_b")
    applicant_counts = (
        counts.where(is_self_pair).drop("position_b").toDF("position_id", "applicants")
    )
    pairs = counts.where(~is_self_pair)
    for side in "ab":
        side_counts = applicant_counts.toDF(f"position_{side}", f"applicants_{side}")
        pairs = lookup_join(pairs, side_counts, f"position_{side}", "inner")
    return applicant_counts, pairs.select(
        *counts.columns, "applicants_a", "applicants_b"
    )


def compute_position_overlap(applications: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of positions with applicants in common."""
    _, pairs = count_shared_applicants(positions_by_candidate(applications))
    union_size = col("applicants_a") + col("applicants_b") - col("shared_count")
    return pairs.withColumn("jaccard", col("shared_count") / union_size)


def position_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a summary of every position, including those with no applications."""
    return summarise_positions(
        *read_tables(spark, data_dir, "positions", "applications")
    )


def position_score_experience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over the three dashboard dimensions for drill-down."""
    return cube_applications(read_table(spark, data_dir, "applications"))


def applicant_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each position's applicant demographics, with average scores."""
    return break_down_applicants(
        *read_tables(spark, data_dir, "applications", "candidates")
    )


def daily_position_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each position's daily application count, rolling seven-day sum and running total."""
    return compute_daily_trends(
        *read_tables(spark, data_dir, "applications", "positions")
    )


def position_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pairs of positions that share applicants."""
    return compute_position_overlap(read_table(spark, data_dir, "applications"))
