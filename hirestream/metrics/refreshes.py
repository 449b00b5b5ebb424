"""Metrics from the dashboard refresh log: point-in-time totals, data freshness and refresh regularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, unix_micros, when

from hirestream.functions.times import MILLISECOND, SECOND, elapsed
from hirestream.metrics.dashboard import PANELS, visible_updates
from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import lookup_join
from hirestream.operators.running import (
    max_before,
    previous_row,
    with_window_measures,
    running_sum,
)
from hirestream.plans.scratch import materialize
from hirestream.sources.dataset import STORED_TABLES, read_table, read_tables

_GROWING_TABLES = ("applications", "candidates")
_MIN_TIMESTAMP = -(2**63)


def _timeline_events(
    df: DataFrame, timestamp_col: str, indicator_col: str
) -> DataFrame:
    event_time = coalesce(unix_micros(timestamp_col), lit(_MIN_TIMESTAMP))
    return df.select(event_time.alias("moment"), lit(1).alias(indicator_col))


def totals_at_refreshes(
    refreshes: DataFrame,
    applications: DataFrame,
    candidates: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Compute the totals as of each logged refresh, with deltas from the session's previous refresh.

    Records and refreshes are unioned into one timeline and counted with running sums, which avoids
    a range join. Rows with a null timestamp are counted from the start of the timeline.
    """
    events = union_by_name(
        [
            _timeline_events(applications, "submitted_at", "applications"),
            _timeline_events(candidates, "registered_at", "candidates"),
            _timeline_events(refreshes, "refreshed_at", "refreshes"),
        ]
    )
    counts = (count(name).alias(name) for name in (*_GROWING_TABLES, "refreshes"))
    timeline = materialize(events.groupBy("moment").agg(*counts))
    totals = {f"total_{name}": running_sum(col(name)) for name in _GROWING_TABLES}
    snapshots = with_window_measures(timeline, [], ["moment"], **totals).where(
        col("refreshes") > 0
    )
    keyed_refreshes = refreshes.withColumn("moment", unix_micros("refreshed_at"))
    joined = materialize(
        lookup_join(
            keyed_refreshes, snapshots.select("moment", *totals), "moment", "inner"
        )
    )

    lagged = with_window_measures(
        joined, ["session_id"], ["moment", "refresh_id"], before=previous_row(*totals)
    )
    deltas = [
        coalesce(col(total_col) - col("before")[total_col], lit(0)).alias(
            f"{name}_delta"
        )
        for name, total_col in zip(_GROWING_TABLES, totals, strict=True)
    ]
    return lagged.select(
        "refresh_id",
        "session_id",
        "refreshed_at",
        *totals,
        positions.agg(count("*")).scalar().alias("total_positions"),
        *deltas,
        lit(0).cast("long").alias("positions_delta"),
    )


def panel_ages(refreshes: DataFrame, metric_messages: DataFrame) -> DataFrame:
    """Compute the time since each panel's last update at every refresh; null before its first update."""
    updates = visible_updates(metric_messages, *PANELS).selectExpr(
        "topic", "msg_time AS moment", "0 AS is_refresh"
    )
    refresh_events = refreshes.selectExpr(
        "refresh_id", "session_id", "refreshed_at AS moment", "1 AS is_refresh"
    )
    timeline = materialize(
        union_by_name([updates.distinct(), refresh_events]).fillna(0, "refresh_id")
    )
    last_updated = {
        panel: max_before(when(m.is_topic(), col("moment")))
        for m, panel in PANELS.items()
    }
    windowed = with_window_measures(
        timeline, [], ["moment", "is_refresh", "refresh_id"], **last_updated
    )
    return windowed.where(col("is_refresh") == 1).select(
        "refresh_id",
        "session_id",
        col("moment").alias("refreshed_at"),
        *(
            elapsed(panel, "moment", MILLISECOND).alias(f"{panel}_age_ms")
            for panel in last_updated
        ),
    )


def summarise_sessions(refreshes: DataFrame) -> DataFrame:
    """Compute each session's refresh count, time span, longest gap and number of missed refreshes."""
    previous = previous_row("refreshed_at", "interval_seconds")
    lagged = with_window_measures(
        refreshes, ["session_id"], ["refreshed_at", "refresh_id"], before=previous
    )
    gap = elapsed("before.refreshed_at", "refreshed_at", SECOND)
    interval = col("before.interval_seconds")
    missed = when(
        (interval > 0) & (gap > interval), floor(gap / interval) - 1
    ).otherwise(0)
    return lagged.groupBy("session_id").agg(
        count("*").alias("refresh_count"),
        F.min("refreshed_at").alias("first_at"),
        F.max("refreshed_at").alias("last_at"),
        F.max(gap).alias("longest_gap_seconds"),
        F.sum(missed).alias("missed_refreshes"),
    )


def refresh_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and deltas displayed at each logged dashboard refresh."""
    return totals_at_refreshes(
        *read_tables(spark, data_dir, "dashboard_refreshes", *STORED_TABLES)
    )


def dashboard_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each panel's data at every logged dashboard refresh."""
    return panel_ages(
        *read_tables(spark, data_dir, "dashboard_refreshes", "metric_messages")
    )


def dashboard_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dashboard session's time span and adherence to its configured refresh interval."""
    return summarise_sessions(read_table(spark, data_dir, "dashboard_refreshes"))
