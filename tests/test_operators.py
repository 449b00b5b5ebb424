"""Tests comparing skew-safe operators with native Spark windows and joins and brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from hirestream.operators import first_come, kmeans
from hirestream.operators import running as measures
from hirestream.operators.components import connected_components
from hirestream.operators.cooccurrence import count_cooccurrences
from hirestream.operators.first_come import grant_first_come
from hirestream.operators.groups import top_per_key
from hirestream.operators.joins import lookup_join
from hirestream.operators.kmeans import fit_centres
from hirestream.operators.matching import stable_matching
from hirestream.operators.running import with_window_measures, with_serial_ids
from tests import brute_force
from tests.compare import physical_plan, collect_sorted

ROWS = 3000


def skewed_df(spark):
    """Build a DataFrame with a third of its rows on one hot key, some null keys and many tied times."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 != 1, col("id") % 200)
    value = when(col("id") % 7 != 0, F.hash("id") % 1000)
    return spark.range(0, ROWS, 1, 16).select(
        "id",
        key.alias("key"),
        (F.hash("id", lit(1)) % 3).alias("time"),
        value.alias("value"),
    )


def max_rows_per_task(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


@pytest.fixture
def wide(spark):
    """Return a session that mimics cluster-scale plans: many shuffle partitions, no AQE and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "keys", [["key"], [], ["id"]], ids=["hot key", "one group", "no hot key"]
)
def test_window_measures_match_native_windows(spark, keys):
    df = skewed_df(spark)
    actual = with_window_measures(
        df,
        keys,
        ["time", "id"],
        number=measures.row_number(),
        total=measures.running_sum(col("id")),
        greatest=measures.max_before(col("value")),
        before=measures.previous_row("value"),
        after=measures.next_row("value"),
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected = df.select(
        "*",
        row_number().over(window),
        F.sum("id").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag(struct("value")).over(window),
        lead(struct("value")).over(window),
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_window_measures_spread_hot_key_across_partitions(wide):
    numbered = with_window_measures(
        skewed_df(wide), ["key"], ["time", "id"], number=measures.row_number()
    )
    assert max_rows_per_task(numbered) < ROWS / 6


def test_serial_ids_are_consecutive_and_avoid_single_partition(wide):
    numbered = with_serial_ids(skewed_df(wide), "serial", ["id"], after=100)
    assert collect_sorted(numbered, "id", "serial") == [
        (i, i + 101) for i in range(ROWS)
    ]
    assert max_rows_per_task(numbered) < ROWS / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join_and_spreads_hot_key(wide, how):
    df = skewed_df(wide)
    lookup_df = wide.range(0, 200, 2).selectExpr("id AS key", "-id AS detail")
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert max_rows_per_task(joined_df) < ROWS / 6


def test_lookup_join_broadcasts_only_small_side(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9).withColumn("detail", lit(1))
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup_join(large_df, small_df, "id")
    )
    assert "LeftSemi, BuildRight" in physical_plan(
        lookup_join(small_df, large_df, "id")
    )


def test_top_per_key_applies_partial_limit_before_shuffle(wide):
    plan = physical_plan(top_per_key(skewed_df(wide), ["key"], ["id"], 3))
    assert "3, Partial" in plan.partition("Exchange")[2]


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(80)] + [(100, i) for i in range(100, 160)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    nodes_by_component = defaultdict(set)
    labels = collect_sorted(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force.find_components(edges)
    assert len(labels) == len(dict(labels))


def test_first_come_resolves_long_conflict_chains(spark):
    rng = random.Random(3)
    claims = [(seq, f"a{seq // 2}", f"b{(seq + 1) // 2}") for seq in range(150)]
    claims += [
        (seq, f"x{rng.randrange(9)}", f"x{rng.randrange(9)}") for seq in range(200, 230)
    ]
    # A hot key whose first 20 claims are all rejected, but only after their own short conflict chains are resolved.
    for i in range(20):
        edges = [("p", "q"), ("r", "q"), ("r", "s")]
        claims += [
            (300 + 3 * i + step, f"{a}{i}", f"{b}{i}")
            for step, (a, b) in enumerate(edges)
        ]
    claims += [(400 + i, f"r{i}", "wanted") for i in range(200)]
    granted = grant_first_come(
        spark.createDataFrame(claims, "turn long, a string, b string")
    )
    assert collect_sorted(granted, "turn", "a", "b") == brute_force.first_come(claims)


@pytest.fixture
def walked(spark, monkeypatch):
    """Record the number of claims in the largest component of each mapInArrow call."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, *args):
        sizes.append(
            max(Counter(row.component for row in df.collect()).values(), default=0)
        )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return sizes


def test_first_come_processes_large_component_in_bounded_ranges(
    spark, monkeypatch, walked
):
    monkeypatch.setattr(first_come, "_CLAIMS_PER_RANGE", 50, raising=False)
    rng = random.Random(5)
    claims = [(seq << 33, f"a{seq // 2}", f"b{(seq + 1) // 2}") for seq in range(120)]
    claims += [
        ((seq << 33) + 1, f"a{seq // 2}", f"b{rng.randrange(seq // 2)}")
        for seq in range(10, 120, 4)
    ]
    granted = grant_first_come(
        spark.createDataFrame(claims, "turn long, a string, b string")
    )
    assert collect_sorted(granted, "turn", "a", "b") == brute_force.first_come(claims)
    assert max(walked) <= 50 < sum(walked)


def test_first_come_resolves_wide_shallow_component_without_python_fallback(
    spark, walked
):
    edges = [
        edge
        for i in range(50)
        for edge in [(f"p{i}", f"q{i}"), (f"r{i}", f"q{i}"), (f"r{i}", "hub")]
    ]
    claims = [(seq, *edge) for seq, edge in enumerate(edges)]
    granted = grant_first_come(
        spark.createDataFrame(claims, "turn long, a string, b string")
    )
    assert collect_sorted(granted, "turn", "a", "b") == brute_force.first_come(claims)
    assert not walked


def test_stable_matching_is_proposer_optimal(spark):
    rng = random.Random(4)
    edges = sorted(
        {(rng.randrange(30), rng.choice([0, 0, 1, 2, 3])) for _ in range(70)}
    )
    preferences = rng.sample(range(len(edges)), len(edges))
    pairs = [
        (*edge, preference, rng.randrange(4))
        for edge, preference in zip(edges, preferences, strict=True)
    ]
    # Two proposers (guests) whose first-choice hosts each prefer the other one: proposer preferences must win.
    pairs += [(90, 8, 100, 1), (90, 9, 101, 0), (91, 9, 102, 1), (91, 8, 103, 0)]
    capacities = {0: 4, 1: 2, 2: 1, 3: 30, 8: 1, 9: 1}
    schema = "guest long, host long, wish long, standing long, seats long"
    df = spark.createDataFrame([(*pair, capacities[pair[1]]) for pair in pairs], schema)
    assert collect_sorted(stable_matching(df)) == brute_force.stable_matching(
        pairs, capacities
    )


@pytest.mark.parametrize("matrix_cells", [50, 10**6])
def test_cooccurrences_match_brute_force_pair_counts(spark, matrix_cells):
    rng = random.Random(5)
    items = [-(2**62), *range(30), 2**62 + 1]
    baskets = [rng.sample(items, rng.randrange(5)) for _ in range(200)] + [items]
    expected = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<long>")
    assert collect_sorted(count_cooccurrences(df, "items", matrix_cells)) == sorted(
        (*p, n) for p, n in expected.items()
    )


def test_kmeans_finds_well_separated_clusters(spark):
    true_centroids = np.array([[-1.2, 0.0], [0.0, 1.4], [1.2, -1.0]])
    points = np.repeat(true_centroids, 100, axis=0) + np.random.default_rng(0).normal(
        0, 0.1, (300, 2)
    )
    centroids = fit_centres(
        spark.createDataFrame(points.tolist(), "x double, y double"), ["x", "y"], 3
    )
    assert np.allclose(sorted(centroids.tolist()), true_centroids, atol=0.05)


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MOST_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_centres(spark.range(50).selectExpr("id / 25 - 1 AS x"), ["x"], 3)
