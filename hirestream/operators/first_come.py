"""Parallel first-come, first-served conflict resolution under two unique key constraints."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from hirestream.operators.components import connected_components
from hirestream.operators.groups import union_by_name, top_per_key
from hirestream.operators.joins import lookup_join
from hirestream.operators.running import row_number, with_window_measures
from hirestream.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_INITIAL_DEPTH = 16
# Maximum claims per component that a task scans at a time, which bounds the keys held in memory.
_CLAIMS_PER_RANGE = 100_000
# A round that leaves more than this fraction of claims pending indicates long dependency chains.
_STALL_RATIO = 0.75


def _find_earliest_claims(claims: DataFrame) -> DataFrame:
    """Return the claims that are the earliest for both of their keys."""
    first_for_a = claims.groupBy("a").agg(F.min("turn").alias("turn"))
    first_for_b = claims.groupBy("b").agg(F.min("turn").alias("turn"))
    return first_for_a.join(first_for_b, "turn")


def _select_frontier(claims: DataFrame, depth: int) -> DataFrame:
    """Return the claims among the first ``depth`` for both keys, with their rank for each key."""
    ranked_a = top_per_key(claims.drop("b"), ["a"], ["turn"], depth).withColumnRenamed(
        "place", "place_a"
    )
    ranked_b = top_per_key(claims.drop("a"), ["b"], ["turn"], depth).withColumnRenamed(
        "place", "place_b"
    )
    return ranked_a.join(ranked_b, "turn")


def _split_frontier(claims: DataFrame, depth: int) -> list[DataFrame]:
    """Split the frontier into ``(turn, component)`` chunks, each with the next range of turns per component."""
    nodes = {key_col: xxhash64(lit(key_col), key_col) for key_col in "ab"}
    edges = materialize(
        _select_frontier(claims, depth).withColumns(nodes).select("turn", "a", "b")
    )
    components = connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    chains, row_count = materialize_with_count(
        lookup_join(edges, components, "a").select("turn", "component")
    )
    numbered = with_window_measures(
        chains, ["component"], ["turn"], row_count, number=row_number()
    )
    numbered, max_component_size = materialize_with_metrics(numbered, F.max("number"))
    return [
        numbered.where(
            col("number").between(offset + 1, offset + _CLAIMS_PER_RANGE)
        ).drop("number")
        for offset in range(0, max_component_size, _CLAIMS_PER_RANGE)
    ]


def _grant_along_chains(chains: DataFrame) -> DataFrame:
    """Scan each component in ``turn`` order, granting a claim if all earlier claims on its keys were rejected."""

    def grant_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, granted_keys, rejections = None, set(), Counter()
        for batch in batches:
            granted_mask = []
            for claim in batch.to_pylist():
                if claim["component"] != component:
                    component, granted_keys, rejections = (
                        claim["component"],
                        set(),
                        Counter(),
                    )
                ranks = {
                    (key_col, claim[key_col]): claim[f"place_{key_col}"]
                    for key_col in "ab"
                }
                is_blocked = not granted_keys.isdisjoint(ranks)
                granted_mask.append(
                    not is_blocked
                    and all(rejections[key] == rank - 1 for key, rank in ranks.items())
                )
                if is_blocked:
                    rejections.update(ranks.keys())
                elif granted_mask[-1]:
                    granted_keys.update(ranks)
            yield batch.filter(granted_mask)

    chains = chains.repartition("component").sortWithinPartitions("component", "turn")
    return chains.mapInArrow(grant_claims, chains.schema).select("turn", "a", "b")


def grant_first_come(claims: DataFrame) -> DataFrame:
    """Return the claims ``(turn, a, b)`` that would succeed if processed sequentially in ``turn`` order.

    A claim succeeds if no earlier successful claim shares its key ``a`` or its key ``b``. A rejected
    claim blocks nothing, so outcomes form dependency chains. Each round grants the claims that are
    guaranteed to succeed and drops those that conflict with them, until none remain.

    Rounds grant the earliest claims for both keys until progress stalls. Connected components are then
    scanned in parallel, with large ones split into consecutive ranges of turns. A scan includes only
    the first few claims per key, so hot keys do not cause task skew; the rest are deferred to a
    later, deeper scan.
    """
    claims, pending_count = materialize_with_count(claims)
    granted, ranges, depth = [], [], _INITIAL_DEPTH
    while True:
        is_scan = bool(ranges)
        previous_count = pending_count
        if is_scan:
            granted.append(
                materialize(
                    _grant_along_chains(
                        _select_frontier(claims, depth).join(ranges.pop(0), "turn")
                    )
                )
            )
        else:
            granted.append(materialize(_find_earliest_claims(claims)))
        for key_col in "ab":
            claims = lookup_join(
                claims, granted[-1].select(key_col), key_col, "left_anti"
            )
        claims, pending_count = materialize_with_count(claims)
        if not pending_count:
            return union_by_name(granted)
        if is_scan and not ranges:
            depth *= 2
        elif not is_scan and pending_count > _STALL_RATIO * previous_count:
            ranges = _split_frontier(claims, depth)
