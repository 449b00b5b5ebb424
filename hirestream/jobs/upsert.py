"""Upsert incoming candidate rows into the candidate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from hirestream.functions.constraints import ascii_lower, candidate_rejection_reason
from hirestream.operators.groups import latest_per_key
from hirestream.operators.verdicts import accepted, filter_rejected
from hirestream.schemas import CANDIDATE_DETAILS, CANDIDATE_LOAD, STRING
from hirestream.sources.dataset import read_tables
from hirestream.sources.store import Store


def merge_offers(updates: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge valid updates into the candidates and return every row with its ``outcome``.

    The latest update for an id overwrites all of its fields, even with nulls.
    """
    details = struct(*CANDIDATE_DETAILS.names)
    latest_updates = latest_per_key(
        updates.withColumn("id", ascii_lower("id")), ["id"], ["loaded_at", "load_id"]
    )
    joined = candidates.select("id", details.alias("stored")).join(
        latest_updates.select("id", details.alias("offered")), "id", "full"
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("offered") != col("stored"), "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        "id", coalesce("offered", "stored").alias("row"), outcome.alias("outcome")
    )
    return merged.select("id", "row.*", "outcome")


def load_candidates(
    updates: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Upsert ``updates`` into ``candidates``, overwrite the store's table and return the merged rows.

    Each invalid row is quarantined only once. The table is replaced atomically.
    """
    validated = updates.withColumn("reason", candidate_rejection_reason())
    quarantine = store.quarantine("candidate_loads", CANDIDATE_LOAD)
    quarantined_ids = quarantine.read().select("load_id")
    quarantine.append(
        filter_rejected(validated)
        .distinct()
        .join(quarantined_ids, "load_id", "left_anti")
    )
    return store.rewrite(
        "candidate", merge_offers(accepted(validated), candidates), outcome=STRING
    )


def upsert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candidates in a scratch store and return the merged table."""
    updates, candidates = read_tables(spark, data_dir, "candidate_loads", "candidates")
    return load_candidates(updates, candidates, Store.scratch(spark))
