"""Daily per-position summary, maintained incrementally by upserting only new applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hirestream.functions.times import utc_date
from hirestream.metrics.totals import as_totals, mean_of, totals_schema
from hirestream.schemas import DATE, LONG, build_schema
from hirestream.sources.dataset import read_table
from hirestream.sources.store import Store
from hirestream.sources.tables import UpsertTable

_AVERAGED = ("score", "experience_years")
_KEY = build_schema(submitted_on=DATE, position_id=LONG)
_TOTALS = build_schema(build_schema(application_count=LONG), totals_schema(_AVERAGED))
_INSTALMENTS = 3


def _merge(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _TOTALS.names)
    return rows.groupBy(_KEY.names).agg(*sums, F.max("last_id").alias("last_id"))


def _summary_table(store: Store) -> UpsertTable:
    return UpsertTable(
        store.table("daily_metrics", build_schema(_KEY, _TOTALS, last_id=LONG)), _merge
    )


def merge_new_applications(applications: DataFrame, store: Store) -> None:
    """Merge applications whose id is above the high-water mark into the summary.

    The high-water mark is saved in the same write as the totals, so redelivery is idempotent, and the
    id filter is pushed down to the scan. Late-arriving rows update their original submission date.
    """
    summary = _summary_table(store)
    high_water_mark = summary.table.read().agg(F.max("last_id")).first()[0]
    new_applications = (
        applications
        if high_water_mark is None
        else applications.where(col("id") > high_water_mark)
    )
    increments = new_applications.select(
        utc_date("submitted_at").alias("submitted_on"),
        "position_id",
        lit(1).alias("application_count"),
        *as_totals(_AVERAGED),
        col("id").alias("last_id"),
    )
    summary.upsert(increments)


def read_daily_metrics(store: Store) -> DataFrame:
    """Read the current summary and compute means from its stored totals."""
    totals = _summary_table(store).read()
    return totals.select(
        *_KEY.names,
        "application_count",
        col("score_count").alias("scored_count"),
        *(mean_of(field).alias(f"avg_{field}") for field in _AVERAGED),
        "last_id",
    )


def incremental_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary from the applications table in three incremental batches, in ascending id order."""
    applications = read_table(spark, data_dir, "applications")
    store = Store.scratch(spark)
    min_id, max_id = (
        bound or 0 for bound in applications.agg(F.min("id"), F.max("id")).first()
    )
    for batch_number in range(1, _INSTALMENTS + 1):
        is_within_cutoff = (
            col("id") <= min_id + (max_id - min_id) * batch_number // _INSTALMENTS
        )
        merge_new_applications(applications.where(is_within_cutoff), store)
    return read_daily_metrics(store)
