"""Test source mixing targets, reweighted sampling rates and rounding to copy counts."""

import random
from collections import Counter

import pytest

from hirestream.llm.mixing import mix_sources, repeat_copies, assign_cyclic_weights
from tests.llm.samples import (
    assert_no_python_udfs,
    make_documents,
    sort_rows,
    find_overwritten_columns,
    with_conflicting_columns,
)

WEIGHT_SCHEMA = "source string, weight double"


def group_sampled_rows(rows, column):
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row[column]] += row.size * row.copies
    return sampled_sizes


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents(
        spark, [(1, "", "en", source) for source in ("b", None, "😀", "B", "￮", "b")]
    )
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == {
        "B": 3,
        "b": 1,
        "￮": 2,
        "😀": 3,
        None: 1,
    }


def test_redistributes_excess_until_no_source_exceeds_cap(shuffling):
    doc_counts = {"small": 10, "middle": 40, "large": 100, None: 40, "unweighed": 10}
    rows = [
        (i, "word " * 10, None, source)
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    rows += [
        (None, None, "en", "large"),
        (None, "", "en", "wordless"),
        (None, "", "en", "wordless"),
    ]
    weights = [
        ("small", 4.0),
        ("middle", 2.0),
        ("large", 3.0),
        (None, 1.0),
        ("wordless", 5.0),
        ("absent", 9.0),
    ]
    docs_df = with_conflicting_columns(make_documents(shuffling, rows))
    mixed_df = mix_sources(
        docs_df, shuffling.createDataFrame(weights, WEIGHT_SCHEMA), scale=1.5
    )
    actual = mixed_df.collect()

    targets = {
        "small": 200,
        "middle": 800,
        "large": 1500,
        None: 500,
        "unweighed": 0,
        "wordless": 0,
    }
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert dict(group_sampled_rows(actual, "source")) == targets
    assert {row.copies for row in actual if row.source == "large" and row.size} == {
        1,
        2,
    }
    assert (len(actual), find_overwritten_columns(actual[0])) == (len(rows), {"SIZE"})
    assert repeat_copies(mixed_df).count() == 300
    assert_no_python_udfs(mixed_df)


def test_reweighting_preserves_language_shares_and_is_deterministic(spark):
    rng = random.Random(0)
    doc_counts = {
        ("a", "en"): 400,
        ("a", "de"): 100,
        ("b", "en"): 100,
        ("b", "de"): 400,
        ("c", "en"): 50,
        ("c", "de"): 50,
    }
    strata = [stratum for stratum, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, "w " * rng.randint(1, 40), lang, source)
        for i, (source, lang) in enumerate(strata)
    ]
    weights_df = spark.createDataFrame(
        [("a", 6.0), ("b", 3.0), ("c", 1.7)], WEIGHT_SCHEMA
    )
    actual, rerun = (
        mix_sources(
            make_documents(spark, [*ordered_rows, rows[0]]),
            weights_df,
            keep_shares_of="lang",
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert sort_rows(actual) == sort_rows(rerun)

    sampled_sizes = group_sampled_rows(actual, "source")
    assert all(
        abs(sampled_sizes[row.source] - row.target) <= 1
        and abs(row.copies - row.rate) < 1
        for row in actual
    )
    # With a single sampling rate per source, English would make up 58% of the mix.
    assert group_sampled_rows(actual, "lang")[
        "en"
    ] / sampled_sizes.total() == pytest.approx(0.5, abs=0.03)
    rates = {(row.source, row.lang): row.rate for row in actual}
    assert rates["a", "de"] / rates["a", "en"] == pytest.approx(
        rates["b", "de"] / rates["b", "en"]
    )
    assert max(rates.values()) == rates["c", "de"] == 2


def test_long_documents_are_sampled_whole_or_dropped(spark):
    docs_df = make_documents(
        spark, [(1, "w " * 300_000, "en", "a"), (2, "w " * 100_000, "de", "b")]
    )
    mixed_df = mix_sources(
        docs_df,
        spark.createDataFrame([("a", 7.0), ("b", 1.0)], WEIGHT_SCHEMA),
        0.9,
        keep_shares_of="lang",
    )
    assert sorted(mixed_df.select("size", "copies").collect()) == [
        (100_000, 0),
        (300_000, 1),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
