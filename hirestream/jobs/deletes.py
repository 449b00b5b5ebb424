"""Apply delete requests to the stored tables and topic archives, or preview their effect."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from hirestream.metrics.totals import sum_by_keys, as_totals
from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import with_exists_flag, lookup_join, sample_for_skew
from hirestream.plans.scratch import materialize
from hirestream.plans.sizing import fits_broadcast
from hirestream.schemas import BOOLEAN, MESSAGE, MESSAGE_OFFSET_COLUMNS
from hirestream.sources.dataset import STORED_TABLES, read_table, read_tables
from hirestream.sources.dimensions import candidate_keys, position_keys
from hirestream.sources.events import application_events
from hirestream.sources.store import Store

EVENT_ARCHIVES = ("candidate_messages", "application_messages")

# A candidate id can appear in the message key or in either of two payload fields.
_CANDIDATE_ID_FIELDS = ("id", "candidate_id")
_CANDIDATE_ID_COLUMNS = ("msg_key", *_CANDIDATE_ID_FIELDS)


def _requested_keys(requests: DataFrame, key: str) -> DataFrame:
    return requests.select(key).dropna().distinct()


def _keys_to_delete(requests: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the stored keys that match a delete request. Unknown keys are ignored."""
    (key,) = stored_keys.columns
    return materialize(
        stored_keys.join(_requested_keys(requests, key), key, "left_semi")
    )


def _exclude_keys(table: DataFrame, delete_keys: DataFrame) -> DataFrame:
    return table.join(delete_keys.toDF("id"), "id", "left_anti")


def _null_deleted_position(flag_column: str) -> Column:
    return when(~col(flag_column), col("position_id")).alias("position_id")


def delete_candidates(
    requests: DataFrame, candidates: DataFrame, applications: DataFrame, store: Store
) -> None:
    """Rewrite both tables without the requested candidates and their applications.

    Applications are deleted first, so a failure between the writes leaves no orphans and a rerun completes the delete.
    """
    delete_keys = _keys_to_delete(requests, candidate_keys(candidates))
    store.rewrite(
        "application",
        lookup_join(applications, delete_keys, "candidate_id", "left_anti"),
    )
    store.rewrite("candidate", _exclude_keys(candidates, delete_keys))


def delete_positions(
    requests: DataFrame, positions: DataFrame, applications: DataFrame, store: Store
) -> DataFrame:
    """Delete the requested positions and set ``position_id`` to null on their applications.

    Rewrites both tables and returns the applications, with the affected rows flagged as ``detached``.
    """
    delete_keys = _keys_to_delete(requests, position_keys(positions))
    flagged = with_exists_flag(applications, delete_keys, "detached")
    updated = flagged.withColumn("position_id", _null_deleted_position("detached"))
    written = store.rewrite("application", updated, detached=BOOLEAN)
    store.rewrite("position", _exclude_keys(positions, delete_keys))
    return written


def _extract_candidate_ids(messages: DataFrame) -> DataFrame:
    """Return one row per message and distinct candidate id in its key or payload."""
    candidate_id = explode(array_distinct(array(*_CANDIDATE_ID_COLUMNS))).alias(
        "candidate_id"
    )
    return (
        application_events(messages, *_CANDIDATE_ID_FIELDS)
        .select(*MESSAGE_OFFSET_COLUMNS, candidate_id)
        .dropna()
    )


def without_candidates(messages: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Filter out messages that reference any of the distinct ids in ``erased_ids.candidate_id``.

    A small id set is broadcast to filter the messages without a shuffle. A larger one is
    resolved to message offsets first, so that the payloads are shuffled at most once.
    """
    if fits_broadcast(erased_ids):
        retained = application_events(messages, *_CANDIDATE_ID_FIELDS)
        for column in _CANDIDATE_ID_COLUMNS:
            retained = retained.join(
                broadcast(erased_ids.toDF(column)), column, "left_anti"
            )
        return retained.select(messages.columns)
    references = _extract_candidate_ids(messages)
    skew_sample = sample_for_skew(messages.select(col("msg_key").alias("candidate_id")))
    matched_offsets = lookup_join(
        references, erased_ids, "candidate_id", "left_semi", skew_sample
    ).select(*MESSAGE_OFFSET_COLUMNS)
    return messages.join(
        materialize(matched_offsets), list(MESSAGE_OFFSET_COLUMNS), "left_anti"
    )


def erase_from_archives(
    requests: DataFrame, archives: Mapping[str, DataFrame], store: Store
) -> DataFrame:
    """Write each archive to a table of the same name, dropping messages that reference a deleted candidate.

    Returns the erased and kept message counts per archive and partition.
    """
    erased_ids = materialize(_requested_keys(requests, "candidate_id"))
    tagged_dfs = []
    for name, messages in archives.items():
        target = store.table(name, MESSAGE)
        target.replace(without_candidates(messages, erased_ids))
        for df, is_copy in ((messages, False), (target.read(), True)):
            tags = (lit(name).alias("source_table"), lit(is_copy).alias("is_copy"))
            tagged_dfs.append(df.select("msg_partition", *tags))
    source_count = count_if(~col("is_copy"))
    kept_count = count_if("is_copy")
    by_partition = union_by_name(tagged_dfs).groupBy("source_table", "msg_partition")
    return by_partition.agg(
        (source_count - kept_count).alias("erased_count"),
        kept_count.alias("kept_count"),
    )


def preview_deletes(
    requests: DataFrame,
    applications: DataFrame,
    candidates: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Return each position's application count and mean score before and after the requested deletes."""
    flagged = with_exists_flag(
        applications, _keys_to_delete(requests, candidate_keys(candidates)), "vanishes"
    )
    measures = flagged.select(
        "position_id", "vanishes", lit(1).alias("rows"), *as_totals(["score"])
    )
    positions_to_delete = _keys_to_delete(requests, position_keys(positions))
    subtotals = with_exists_flag(
        sum_by_keys(measures, ["position_id", "vanishes"]),
        positions_to_delete,
        "deleted",
    )

    # The "before" phase uses each group's original position; the "after" phase uses null if it is deleted.
    before = struct("position_id", "deleted", lit("before").alias("phase"))
    after = struct(
        _null_deleted_position("deleted"),
        lit(False).alias("deleted"),
        lit("after").alias("phase"),
    )
    phases = when(col("vanishes"), array(before)).otherwise(array(before, after))

    def sum_for_phase(column: str, phase: str) -> Column:
        return F.sum(when(col("phase") == phase, col(column)).otherwise(0))

    def mean_score(phase: str) -> Column:
        return try_divide(
            sum_for_phase("score_sum", phase), sum_for_phase("score_count", phase)
        )

    return (
        subtotals.select(inline(phases), "rows", "score_sum", "score_count")
        .groupBy("position_id")
        .agg(
            F.max("deleted").alias("position_deleted"),
            sum_for_phase("rows", "before").alias("count_before"),
            sum_for_phase("rows", "after").alias("count_after"),
            mean_score("before").alias("avg_score_before"),
            mean_score("after").alias("avg_score_after"),
        )
    )


def cascade_delete_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested candidates in a scratch store and return the remaining applications."""
    store = Store.scratch(spark)
    delete_candidates(
        *read_tables(spark, data_dir, "delete_requests", "candidates", "applications"),
        store
    )
    return store.applications.read()


def delete_positions_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested positions in a scratch store and return the resulting applications."""
    tables = read_tables(
        spark, data_dir, "delete_requests", "positions", "applications"
    )
    return delete_positions(*tables, Store.scratch(spark))


def erase_candidates_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite both event archives without the deleted candidates, and count the erased messages."""
    archives = {name: read_table(spark, data_dir, name) for name in EVENT_ARCHIVES}
    requests = read_table(spark, data_dir, "delete_requests")
    return erase_from_archives(requests, archives, Store.scratch(spark))


def metrics_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of pending deletes on per-position metrics, which the streams never retract."""
    return preview_deletes(
        *read_tables(spark, data_dir, "delete_requests", *STORED_TABLES)
    )
