"""The three application metrics, defined once for batch and streaming use.

All three share one schema: ``topic`` identifies the metric, ``group_value`` holds the position
id, score range or experience range, and columns that do not apply to a metric are null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, grouping, lit, when

from hirestream.functions.numbers import experience_range, score_range
from hirestream.functions.payloads import json_payload
from hirestream.sources.dataset import read_table
from hirestream.sources.events import application_events
from hirestream.sources.store import Store

# Maps each published mean to its source field. Despite their names, the two "total"
# columns are means; downstream consumers depend on these names.
MEANS = {
    "total_score": "score",
    "total_experience_years": "experience_years",
    "average_age": "age",
}
GROUP = ("topic", "group_value", "position_name")


@dataclass(frozen=True)
class Metric:
    """A running aggregate, defined by its topic, grouping keys, output values and input fields."""

    topic: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    reads: tuple[str, ...]

    def is_topic(self) -> Column:
        """Return a predicate that matches this metric's rows in the shared schema."""
        return col("topic") == self.topic

    def columns(self) -> list[Column | str]:
        """Return this metric's columns from the shared schema, aliased to their published names."""
        return [col("group_value").alias(self.keys[0]), *self.keys[1:], *self.values]


PER_POSITION = Metric(
    topic="applications_per_position",
    keys=("position_id", "position_name"),
    values=(
        "total_score",
        "total_experience_years",
        "application_count",
        "average_age",
    ),
    reads=("position_id", "position_name", "score", "experience_years", "age"),
)
PER_SCORE_RANGE = Metric(
    topic="applications_per_score_range",
    keys=("score_range",),
    values=("application_count",),
    reads=("score",),
)
PER_EXPERIENCE_RANGE = Metric(
    topic="applications_per_experience_years",
    keys=("experience_years_range",),
    values=("application_count",),
    reads=("experience_years",),
)
METRICS = (PER_POSITION, PER_SCORE_RANGE, PER_EXPERIENCE_RANGE)


def by_topic(build_expr: Callable[[Metric], Column]) -> Column:
    """Return the ``build_expr`` result for the metric matching each row's topic, or null if none matches."""
    return coalesce(
        *(when(metric.is_topic(), build_expr(metric)) for metric in METRICS)
    )


def position_only(name: str) -> Column:
    """Return the named column for per-position rows, and null for other topics."""
    return when(PER_POSITION.is_topic(), col(name)).alias(name)


def metric_events(
    messages: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Decode only the fields that the metrics need, out of the 18 declared."""
    fields = dict.fromkeys(name for metric in metrics for name in metric.reads)
    return application_events(messages, "id", *fields)


def aggregate_metrics(
    events: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Compute the metrics in one pass, using a single state store when streaming.

    Null keys form their own group. Only events with an ``id`` are counted, but all events
    contribute to the means.
    """
    if PER_SCORE_RANGE in metrics:
        events = events.withColumn("score_range", score_range(col("score")))
    if PER_EXPERIENCE_RANGE in metrics:
        events = events.withColumn(
            "experience_years_range", experience_range(col("experience_years"))
        )
    if PER_POSITION not in metrics:
        events = events.withColumns(
            dict.fromkeys(MEANS.values(), lit(None).cast("int"))
        )

    keys = [key for metric in metrics for key in metric.keys]
    topic = coalesce(*(when(grouping(m.keys[0]) == 0, m.topic) for m in metrics))
    aggregates = events.groupingSets([metric.keys for metric in metrics], *keys).agg(
        topic.alias("topic"),
        count("id").alias("application_count"),
        *(avg(field).alias(name) for name, field in MEANS.items()),
    )
    position_name = col("position_name") if PER_POSITION in metrics else lit(None)
    return aggregates.select(
        "topic",
        coalesce(*(metric.keys[0] for metric in metrics)).alias("group_value"),
        position_name.cast("string").alias("position_name"),
        "application_count",
        *map(position_only, MEANS),
    )


def with_metric_payload(aggregates: DataFrame) -> DataFrame:
    """Add ``msg_value`` with each group's keys and values as JSON, omitting null fields."""
    payload = by_topic(lambda metric: json_payload(*metric.columns(), keep_nulls=False))
    return aggregates.withColumn("msg_value", payload)


def publish_metrics(
    aggregates: DataFrame,
    store: Store,
    batch_id: str | None = None,
    metrics: Sequence[Metric] = METRICS,
) -> None:
    """Publish each aggregate to its metric's topic, keyed by group for Kafka log compaction."""
    key = json_payload("group_value", "position_name", keep_nulls=False)
    messages = with_metric_payload(aggregates).withColumn("msg_key", key)
    for metric in metrics:
        store.topic(metric.topic).publish(messages.where(metric.is_topic()), batch_id)


def application_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three metrics over the full application topic; the stream should converge to this result."""
    return aggregate_metrics(
        metric_events(read_table(spark, data_dir, "application_messages"))
    )
