"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hirestream.operators.joins import lookup_join
from hirestream.plans.scratch import materialize, materialize_with_count


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Even iterations rank by node id, which collapses a star centred on its smallest node in one pass.
    Odd iterations use a new random order, which shortens any chain by a constant fraction.
    """
    ranks = {
        endpoint: xxhash64(lit(iteration), endpoint) if iteration % 2 else lit(0)
        for endpoint in "ab"
    }
    endpoints = array(
        *(
            struct(rank.alias("rank"), col(endpoint).alias("end"))
            for endpoint, rank in ranks.items()
        )
    )
    edge_minima = edges.select(
        explode(array("a", "b")).alias("node"), array_min(endpoints).alias("best")
    )
    return edge_minima.groupBy("node").agg(F.min("best")["end"].alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = lookup_join(
            edges,
            representatives.withColumnRenamed("node", endpoint),
            endpoint,
            "inner",
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the edge list ``(a, b)`` with its connected ``component``.

    Each iteration merges nodes into their representatives and drops fully contracted components, until
    no edges remain. The iteration count is logarithmic in the length of the longest chain. Each label
    is an arbitrary node of its component.
    """
    edges = materialize(edges)
    mappings, edges_remaining = [], True
    while edges_remaining:
        mappings.append(materialize(_select_representatives(edges, len(mappings))))
        edges, edges_remaining = materialize_with_count(
            _contract_edges(edges, mappings[-1])
        )

    labels = mappings.pop()
    for representatives in reversed(mappings):
        joined = lookup_join(
            representatives, labels.toDF("component", "final"), "component"
        )
        labels = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return labels
