"""Reconciliation of tables and topics, which can diverge when a writer fails between the two writes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
)

from hirestream.functions.constraints import first_reason
from hirestream.metrics.changelog import current_values, metric_updates
from hirestream.metrics.definitions import GROUP, aggregate_metrics, metric_events
from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import lookup_join, sample_for_skew
from hirestream.schemas import MESSAGE_OFFSET_COLUMNS
from hirestream.sources.dataset import read_tables
from hirestream.sources.dimensions import position_names
from hirestream.sources.events import application_events, candidate_events

_DENORMALISED_COLUMNS = (
    "full_name",
    "gender",
    "age",
    "email",
    "phone",
    "city",
    "country",
    "nationality",
)
_METRIC_COLUMNS = {
    "count": "application_count",
    "score": "total_score",
    "experience": "total_experience_years",
    "age": "average_age",
}
_TOLERANCE = 1e-6


def reconcile_applications(applications: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the applications whose record counts differ between the table and the topic.

    Messages carry no application id, so both sides are grouped by content.
    """
    content_columns = ["position_id", "score", "experience_years"]
    events = application_events(messages, "id", *content_columns).withColumnRenamed(
        "id", "candidate_id"
    )
    combined = union_by_name(
        df.select("candidate_id", *content_columns, lit(is_stored).alias("is_stored"))
        for df, is_stored in ((applications, True), (events, False))
    )
    counts = (
        combined.dropna(subset="candidate_id")
        .groupBy("candidate_id", *content_columns)
        .agg(
            count_if("is_stored").alias("stored_count"),
            count_if(~col("is_stored")).alias("published_count"),
        )
    )
    stored = col("stored_count")
    published = col("published_count")
    finding = first_reason(
        unpublished=stored > published,
        not_stored=stored == 0,
        overpublished=stored < published,
    )
    return counts.where(stored != published).withColumn("finding", finding)


def find_backlog(
    candidate_messages: DataFrame, application_messages: DataFrame
) -> DataFrame:
    """Return the candidates with no application message at or after their first candidate message."""
    announced = candidate_events(candidate_messages, "id").selectExpr(
        "id", "msg_time AS announced_at"
    )
    applied = application_events(application_messages, "id").selectExpr(
        "id", "msg_time AS applied_at"
    )
    histories = (
        union_by_name([announced, applied])
        .dropna(subset="id")
        .groupBy(col("id").alias("candidate_id"))
        .agg(
            F.min("announced_at").alias("first_announced_at"),
            count("announced_at").alias("message_count"),
            F.max("applied_at").alias("last_applied_at"),
        )
    )
    is_processed = coalesce(
        col("last_applied_at") >= col("first_announced_at"), lit(False)
    )
    return histories.where((col("message_count") > 0) & ~is_processed).drop(
        "last_applied_at"
    )


def find_stale_details(
    messages: DataFrame, candidates: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return one row per message and denormalised field that differs from the stored candidate or position."""

    def decode_events(df: DataFrame, *fields: str) -> DataFrame:
        events = application_events(df, "id", "position_id", *fields)
        return events.withColumn("position_id", col("position_id").cast("long"))

    def compare_field(name: str, dimension: str) -> Column:
        sent, stored = col(name), col(dimension)[name]
        return struct(
            (col(dimension).isNotNull() & ~sent.eqNullSafe(stored)).alias("differs"),
            lit(name).alias("field_name"),
            sent.cast("string").alias("sent_value"),
            stored.cast("string").alias("stored_value"),
        )

    candidate_dim = candidates.select(
        "id", struct(*_DENORMALISED_COLUMNS).alias("candidate")
    )
    position_dim = position_names(positions).select(
        "position_id", struct("position_name").alias("position")
    )
    key_sample = sample_for_skew(messages.select(col("msg_key").alias("id")))
    events = lookup_join(
        decode_events(messages, "position_name", *_DENORMALISED_COLUMNS),
        candidate_dim,
        "id",
        probed=key_sample,
    )
    events = lookup_join(
        events,
        position_dim,
        "position_id",
        probed=decode_events(sample_for_skew(messages)),
    )
    comparisons = array(
        *(compare_field(name, "candidate") for name in _DENORMALISED_COLUMNS),
        compare_field("position_name", "position"),
    )
    return (
        events.select(*MESSAGE_OFFSET_COLUMNS, inline(comparisons))
        .where("differs")
        .drop("differs")
    )


def reconcile_metrics(
    application_messages: DataFrame, metric_messages: DataFrame
) -> DataFrame:
    """Compare each metric group's recomputed and latest published values, with the result in ``finding``."""
    sources = {
        "recomputed": aggregate_metrics(metric_events(application_messages)),
        "published": current_values(metric_updates(metric_messages)),
    }
    combined = union_by_name(
        df.select(
            *GROUP,
            *(
                col(column).alias(f"{source}_{name}")
                for name, column in _METRIC_COLUMNS.items()
            ),
        )
        for source, df in sources.items()
    )
    paired = combined.groupBy(*GROUP).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in GROUP)
    )

    def is_within_tolerance(name: str) -> Column:
        recomputed, published = (
            col(f"{source}_{name}").cast("double") for source in sources
        )
        return coalesce(
            F.abs(recomputed - published) <= _TOLERANCE,
            recomputed.eqNullSafe(published),
        )

    finding = first_reason(
        unpublished=col("published_count").isNull(),
        no_events=col("recomputed_count").isNull(),
        equal=least(*map(is_within_tolerance, _METRIC_COLUMNS)),
        differs=lit(True),
    )
    return paired.withColumn("finding", finding)


def reconcile_published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard's metrics with those recomputed from the application topic."""
    return reconcile_metrics(
        *read_tables(spark, data_dir, "application_messages", "metric_messages")
    )


def reconcile_table_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the applications that were never published, published too often, or never stored."""
    return reconcile_applications(
        *read_tables(spark, data_dir, "applications", "application_messages")
    )


def unprocessed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of published candidates with no subsequent application."""
    return find_backlog(
        *read_tables(spark, data_dir, "candidate_messages", "application_messages")
    )


def stale_event_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the denormalised attributes in application events that no longer match the tables."""
    tables = read_tables(
        spark, data_dir, "application_messages", "candidates", "positions"
    )
    return find_stale_details(*tables)
