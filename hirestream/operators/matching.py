"""Stable matching with capacities, using deferred acceptance (Gale and Shapley, 1962)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import lookup_join
from hirestream.operators.running import row_number, with_window_measures, running_sum
from hirestream.plans.scratch import materialize, materialize_with_metrics

_PAIR_COLUMNS = ["guest", "host", "wish", "standing"]


def _mark_proposals(pairs: DataFrame) -> DataFrame:
    """Flag each guest's top-ranked remaining pair as proposed. Assumes at most one row per guest and host."""
    best_rank = F.min("wish").over(Window.partitionBy("guest"))
    return pairs.select(
        *_PAIR_COLUMNS, "seats", (col("wish") == best_rank).alias("proposed")
    )


def _drop_rejected_pairs(pairs: DataFrame, num_pairs: int) -> DataFrame:
    """Drop pairs ranked below the proposals that fill a host's capacity, and flag guaranteed matches as safe."""
    proposal = col("proposed").cast("int")
    ranked = with_window_measures(
        pairs,
        ["host"],
        ["standing", "wish"],
        num_pairs,
        place=row_number(),
        proposals=running_sum(proposal),
    )
    eligible_pairs = ranked.where(col("proposals") - proposal < col("seats"))
    is_guaranteed = col("proposed") & (col("place") <= col("seats"))
    return eligible_pairs.select(*pairs.columns, is_guaranteed.alias("safe"))


def _drop_matched(pairs: DataFrame) -> DataFrame:
    match_counts = pairs.groupBy("host").agg(count_if("safe").alias("taken"))
    is_matched = F.max("safe").over(Window.partitionBy("guest"))
    updated_pairs = lookup_join(pairs, materialize(match_counts), "host").withColumns(
        {"seats": col("seats") - col("taken"), "seated": is_matched}
    )
    return updated_pairs.where(~col("seated"))


def stable_matching(pairs: DataFrame) -> DataFrame:
    """Return the pairs in the proposer-optimal stable matching.

    Each pair has a proposer (``guest``), a receiver (``host``) and the receiver's capacity (``seats``).
    Guests prefer a lower ``wish``, which must be unique across all pairs; hosts prefer a lower ``standing``,
    with ties broken by ``wish``. All guests propose in parallel each round until no proposal is rejected.
    Rejected pairs and guests with a guaranteed match are dropped, so the working set shrinks quickly.
    """
    proposal_count = count_if("proposed")
    matches = []
    while True:
        pairs, num_pairs, num_proposed = materialize_with_metrics(
            _mark_proposals(pairs), count("*"), proposal_count
        )
        eligible_pairs, num_accepted = materialize_with_metrics(
            _drop_rejected_pairs(pairs, num_pairs), proposal_count
        )
        if num_accepted == num_proposed:
            return union_by_name([*matches, eligible_pairs.where("proposed")]).select(
                _PAIR_COLUMNS
            )
        matches.append(eligible_pairs.where("safe"))
        pairs = _drop_matched(eligible_pairs)
