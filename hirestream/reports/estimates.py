"""Single-pass approximate aggregations using bounded-size sketches.

Each task builds sketches for its own partition. They are merged in two stages, so that no single
task has to merge the sketches of every partition.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from hirestream.functions.times import SECOND, elapsed, utc_week
from hirestream.reports.candidates import filter_after_registration
from hirestream.sources.dataset import read_table, read_tables
from hirestream.sources.events import application_events

# 2^14 hashes per sketch: exact up to that many applicants, 0.8% standard error beyond.
_THETA_LG_NOM_ENTRIES = 14
# A KLL sketch of this size is exact up to that many values, with about 0.1% rank error beyond.
_KLL_SKETCH_SIZE = 2_048
_QUANTILES = {"wait_p50": 0.5, "wait_p90": 0.9, "wait_p99": 0.99}

_HEAVY_HITTER_FIELDS = ["id", "phone", "city"]
# Tracking 2,000 items keeps the count error under 0.1% of the total. A 0.75% threshold therefore
# reports every value at 1% or more, and none below 0.5%. At most 133 values can reach the threshold.
_MAX_ITEMS_TRACKED = 2_000
_MIN_REPORTED_SHARE = 0.0075
_TOP_K = 200

_NUM_MERGE_GROUPS = 512


def _group_for_partial_merge(df: DataFrame, *keys: Column | str) -> GroupedData:
    with_merge_group = df.withColumn(
        "merge_group", spark_partition_id() % _NUM_MERGE_GROUPS
    )
    return with_merge_group.groupBy(*keys, "merge_group")


def estimate_applicants(messages: DataFrame) -> DataFrame:
    """Estimate distinct applicants per position and week, per position, per week and overall.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    events = application_events(messages, "id", "position_id").dropna(
        subset=["id", "position_id"]
    )
    partial_sketches = _group_for_partial_merge(
        events, "position_id", utc_week("msg_time").alias("week_start")
    ).agg(
        count("*").alias("messages"),
        # Hash the id first, because the sketch ignores empty strings.
        theta_sketch_agg(xxhash64("id"), _THETA_LG_NOM_ENTRIES).alias("sketch"),
    )
    merged_sketch = theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES)
    return partial_sketches.cube("position_id", "week_start").agg(
        F.sum("messages").alias("message_count"),
        theta_sketch_estimate(merged_sketch).alias("applicant_estimate"),
    )


def estimate_waits(applications: DataFrame, candidates: DataFrame) -> DataFrame:
    """Estimate each position's p50, p90 and p99 time from registration to application, in seconds."""
    wait_seconds = elapsed("registered_at", "submitted_at", SECOND)
    partial_sketches = _group_for_partial_merge(
        filter_after_registration(applications, candidates), "position_id"
    ).agg(
        count("*").alias("waits"),
        kll_sketch_agg_bigint(wait_seconds, _KLL_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial_sketches.groupBy("position_id").agg(
        F.sum("waits").alias("wait_count"),
        kll_merge_agg_bigint("sketch", _KLL_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(p))
        for name, p in _QUANTILES.items()
    }
    return merged.withColumns(quantiles).drop("sketch")


def estimate_heavy_hitters(messages: DataFrame) -> DataFrame:
    """Find the ids, phone numbers and cities that appear in roughly 1% or more of the messages."""
    events = application_events(messages, *_HEAVY_HITTER_FIELDS)
    values = events.unpivot([], _HEAVY_HITTER_FIELDS, "field_name", "value").dropna()
    partial_sketches = _group_for_partial_merge(values, "field_name").agg(
        count("*").alias("seen"),
        expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED})").alias("sketch"),
    )
    merged = partial_sketches.groupBy("field_name").agg(
        F.sum("seen").alias("field_total"),
        expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {_TOP_K})"))
    estimates = merged.select(
        "field_name", top_k.alias("field_value", "count_estimate"), "field_total"
    )
    return estimates.where(
        col("count_estimate") >= _MIN_REPORTED_SHARE * col("field_total")
    )


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct applicant counts per position and week, with subtotals."""
    return estimate_applicants(read_table(spark, data_dir, "application_messages"))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of the time from registration to application, per position."""
    return estimate_waits(*read_tables(spark, data_dir, "applications", "candidates"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent candidates, phone numbers and cities in the application topic."""
    return estimate_heavy_hitters(read_table(spark, data_dir, "application_messages"))
