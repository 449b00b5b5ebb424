"""Skew-tolerant many-to-one joins against a table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hirestream.plans.sizing import fits_broadcast, get_shuffle_partitions

_PROBE_FRACTION = 0.01
_HOT_KEY_ROWS = 10_000
_MIN_HOT_KEY_COUNT = 10
_MAX_HOT_KEYS = 1_000
_MAX_SALT_BUCKETS = 1_000


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a small random sample of ``df`` for hot key detection. It never affects query results."""
    return df.sample(_PROBE_FRACTION, seed=0)


def has_hot_key(df: DataFrame, keys: list[str]) -> Column:
    """Return a non-null flag for rows whose ``keys`` are among the most frequent in a sample of ``df``.

    Unlike salting, isolating a key replicates no rows, so the threshold only needs to rule out sampling noise.
    """
    key_hash = xxhash64(*keys)
    key_counts = (
        sample_for_skew(df.select(keys)).groupBy(key_hash.alias("key_hash")).count()
    )
    hot_keys = key_counts.where(col("count") >= _MIN_HOT_KEY_COUNT).orderBy(
        desc("count")
    )
    return key_hash.isin([row.key_hash for row in hot_keys.take(_MAX_HOT_KEYS)])


def _find_hot_key_hashes(probed: DataFrame, keys: list[str]) -> list[int]:
    key_counts = probed.groupBy(xxhash64(*keys).alias("key_hash")).count()
    hot_keys = key_counts.where(col("count") >= _HOT_KEY_ROWS * _PROBE_FRACTION)
    return [row.key_hash for row in hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def _salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, hot_hashes: list[int]
) -> DataFrame:
    max_buckets = min(get_shuffle_partitions(df.sparkSession), _MAX_SALT_BUCKETS)
    num_buckets = when(xxhash64(*keys).isin(hot_hashes), max_buckets).otherwise(1)
    # Salt by partition id: unlike a random salt, it stays the same when a failed task is retried.
    salted_df = df.withColumn("_salt", spark_partition_id() % num_buckets)
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def shuffle_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    probed: DataFrame | None = None,
) -> DataFrame:
    """Run the shuffle strategy of ``lookup_join`` directly, for tables that are known to grow with ``df``."""
    hot_hashes = _find_hot_key_hashes(
        sample_for_skew(df.select(keys)) if probed is None else probed, keys
    )
    return (
        _salted_join(df, table, keys, how, hot_hashes)
        if hot_hashes
        else df.join(table, keys, how)
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probed: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with unique keys. Supports inner, left, left_semi and left_anti.

    The table is broadcast if it fits the broadcast threshold. If only ``df`` fits, its keys are
    broadcast to filter the table before the join. Otherwise both sides are shuffled, and hot keys
    (including null) are salted, with their lookup rows replicated to every salt bucket.

    If ``df`` is expensive to compute, apply the same transformations to a ``sample_for_skew``
    sample of its input and pass the result as ``probed``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return df.join(broadcast(table), keys, how)
    if fits_broadcast(df):
        distinct_keys = broadcast(df.select(keys).distinct())
        return df.join(table.join(distinct_keys, keys, "left_semi"), keys, how)
    return shuffle_lookup_join(df, table, keys, how, probed)


def with_exists_flag(
    df: DataFrame, keys_df: DataFrame, flag_col: str, probed: DataFrame | None = None
) -> DataFrame:
    """Add a non-null ``flag_col`` marking rows whose key exists in ``keys_df``, which must be deduplicated."""
    joined_df = lookup_join(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left", probed
    )
    return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))
