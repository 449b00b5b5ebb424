"""Dashboard metrics: overview totals, position table, score histogram and experience distribution."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, struct, when

from hirestream.functions.numbers import percent
from hirestream.metrics.changelog import current_values, metric_updates
from hirestream.metrics.definitions import (
    MEANS,
    PER_EXPERIENCE_RANGE,
    PER_POSITION,
    PER_SCORE_RANGE,
    Metric,
    by_topic,
)
from hirestream.operators.groups import cross_join_all, union_by_name
from hirestream.operators.running import with_serial_ids
from hirestream.plans.scratch import materialize
from hirestream.schemas import (
    LONG,
    MESSAGE_ORDER_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from hirestream.sources.dataset import STORED_TABLES, read_table, read_tables
from hirestream.sources.store import Store

_log = logging.getLogger(__name__)

PANELS = {
    PER_POSITION: "position",
    PER_SCORE_RANGE: "score",
    PER_EXPERIENCE_RANGE: "experience",
}
_SAVED_TOTAL = build_schema(refreshed_at=TIMESTAMP, label=STRING, amount=LONG)


@dataclass(frozen=True)
class RefreshResult:
    """Result of a dashboard refresh: all displayed values, the totals and their deltas, and the empty panels."""

    refreshed_at: datetime
    figures: DataFrame
    totals: dict[str, int]
    changes: dict[str, int]
    empty_panels: list[str]


def table_totals(
    applications: DataFrame, candidates: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return a single row with the row counts of the three tables, without reading any columns."""
    tables = zip(STORED_TABLES, (applications, candidates, positions), strict=True)
    return cross_join_all(
        df.agg(F.count("*").alias(f"total_{name}")) for name, df in tables
    )


def visible_updates(messages: DataFrame, *metrics: Metric) -> DataFrame:
    """Return the updates to display, dropping null score and experience ranges but keeping null positions."""
    return metric_updates(messages, metrics).where(
        PER_POSITION.is_topic() | col("group_value").isNotNull()
    )


def charted_values(messages: DataFrame, *metrics: Metric) -> DataFrame:
    """Return the current values shown in the panels, with a ``percent`` for each experience range."""
    latest = current_values(visible_updates(messages, *metrics))
    count = col("application_count").cast("double")
    percent_of_total = percent(count, F.sum(count).over(Window.partitionBy("topic")))
    return latest.withColumn(
        "percent", when(PER_EXPERIENCE_RANGE.is_topic(), percent_of_total)
    )


def position_table(messages: DataFrame) -> DataFrame:
    """Return the latest row for each position, without its id, indexed from 0 in arrival order."""
    latest = materialize(current_values(metric_updates(messages, [PER_POSITION])))
    indexed = with_serial_ids(latest, "row_index", MESSAGE_ORDER_COLUMNS, after=-1)
    return indexed.select(
        col("row_index").cast("int"), "position_name", *PER_POSITION.values
    )


def dashboard_figures(totals: DataFrame, metric_messages: DataFrame) -> DataFrame:
    """Return one row per data point in the four panels, given ``table_totals`` and the metric messages."""
    overview = totals.toDF(*STORED_TABLES).unpivot([], None, "label", "amount")
    panels = charted_values(metric_messages, *PANELS).select(
        by_topic(lambda metric: lit(PANELS[metric])).alias("panel"),
        "group_value",
        col("position_name").alias("label"),
        col("application_count").alias("amount"),
        *MEANS,
        "percent",
    )
    return union_by_name([panels, overview.withColumn("panel", lit("overview"))])


def refresh_dashboard(
    totals: DataFrame, metric_messages: DataFrame, store: Store
) -> RefreshResult:
    """Compute the dashboard values, compare the totals with the previous refresh, and save the new totals."""
    refreshed_at = datetime.now(UTC)
    figures = materialize(dashboard_figures(totals, metric_messages))
    is_total = col("panel") == "overview"
    summary = figures.agg(
        collect_set("panel").alias("panels"),
        collect_list(when(is_total, struct("label", "amount"))).alias("totals"),
    ).first()
    empty_panels = [panel for panel in PANELS.values() if panel not in summary.panels]
    for panel in empty_panels:
        _log.warning("The %s panel has no data yet.", panel)

    history = store.growing_table("dashboard_totals", _SAVED_TOTAL)
    last_snapshot = history.read_newest().select("label", "amount")
    previous_totals = dict(last_snapshot.take(len(STORED_TABLES)))
    current_totals = dict(summary.totals)
    history.append(
        figures.where(is_total).withColumn("refreshed_at", lit(refreshed_at))
    )
    changes = {
        name: total - previous_totals.get(name, total)
        for name, total in current_totals.items()
    }
    return RefreshResult(refreshed_at, figures, current_totals, changes, empty_panels)


def overview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application, candidate and position counts for the overview panel."""
    return table_totals(*read_tables(spark, data_dir, *STORED_TABLES))


def current_position_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's position table with each position's current count and means."""
    return position_table(read_table(spark, data_dir, "metric_messages"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current application count for each score range."""
    range_counts = charted_values(
        read_table(spark, data_dir, "metric_messages"), PER_SCORE_RANGE
    )
    return range_counts.select(
        *PER_SCORE_RANGE.columns(), col("msg_time").alias("updated_at")
    )


def experience_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current percentage of applications in each experience range."""
    range_counts = charted_values(
        read_table(spark, data_dir, "metric_messages"), PER_EXPERIENCE_RANGE
    )
    return range_counts.select(*PER_EXPERIENCE_RANGE.columns(), "percent")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refresh against a scratch store and return all dashboard values."""
    messages = read_table(spark, data_dir, "metric_messages")
    return refresh_dashboard(
        overview_totals(spark, data_dir), messages, Store.scratch(spark)
    ).figures
