"""Test the banded LSH join against a brute-force all-pairs comparison."""

import random

import pytest

from hirestream.llm import jaccard_links
from hirestream.llm.jaccard_join import choose_bands, drop_near_duplicates, jaccard_join
from tests.compare import physical_plan
from tests.llm import direct
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    find_overwritten_columns,
    with_conflicting_columns,
)


def replace_words(text, *positions):
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def test_choose_bands_maximises_rows_per_band_at_target_recall():
    assert choose_bands(0.8, 0.9999, 128) == (24, 5)
    assert choose_bands(0.8, 0.9, 128) == (13, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_bands(0.1, 0.9999, 8)


def test_classes_and_links_match_brute_force_across_many_tiles(shuffling, monkeypatch):
    monkeypatch.setattr(jaccard_links, "_BLOCK_NODES", 16)
    monkeypatch.setattr(jaccard_links, "_MATRIX_CELLS", 2_000)
    rng = random.Random(0)
    variants = [
        replace_words(prose(1, 150), *rng.sample(range(150), rng.randint(1, 4)))
        for _ in range(70)
    ]
    # Most of these variants fall within one core, some just outside it, and some miss the similarity threshold.
    variants += [
        replace_words(prose(8, 600), *rng.sample(range(600), count))
        for count in [*range(3)] * 15 + [*range(5, 18)]
    ]
    # One template with varying suffixes: short enough to link, too long, shared by two texts, or a repeated n-gram.
    suffixes = [
        *(prose(20 + seed, seed) for seed in range(40)),
        f"{prose(55, 35)} end",
        "again " * 90,
    ]
    variants += [f"{prose(9, 100)} {suffix}" for suffix in suffixes]
    chain = [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    # The first pair has a Jaccard similarity of exactly 0.8, and the second pair falls just below it.
    boundary_texts = [prose(3, 104), prose(3, 84), prose(4, 104), prose(4, 83)]
    long_texts = [
        prose(5, 5_000),
        replace_words(prose(5, 5_000), 4_999),
        prose(5, 3_000),
    ]
    texts = [
        *variants,
        *[variants[0]] * 60,
        variants[1].upper(),
        *chain,
        *boundary_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    rows += [
        rows[0],
        (None, variants[2]),
        (None, prose(6, 20)),
        (None, prose(6, 20)),
        (rows[1][0], prose(7, 20)),
    ]

    result_df = jaccard_join(with_conflicting_columns(make_documents(shuffling, rows)))
    assert result_df.columns == ["doc_id", "class_id", "n_links"]
    assert sort_rows(result_df.collect()) == sort_rows(direct.jaccard_classes(rows))


def test_large_groups_of_near_duplicates_and_templated_texts_avoid_tiling(
    spark, monkeypatch
):
    verify = jaccard_links._verify

    def verify_if_small(tile, n, threshold):
        if tile["high"][0].as_py() > 0:
            raise AssertionError("A group was cut into tiles.")
        return verify(tile, n, threshold)

    monkeypatch.setattr(jaccard_links, "_BLOCK_NODES", 50)
    monkeypatch.setattr(jaccard_links, "_verify", verify_if_small)
    variants = [(doc_id, replace_words(prose(1, 400), doc_id)) for doc_id in range(200)]
    pages = [
        (doc_id, f"{prose(2, 100)} {prose(doc_id, 30)}") for doc_id in range(200, 500)
    ]
    expected = [(doc_id, 0, 199) for doc_id, _ in variants] + [
        (doc_id, doc_id, 0) for doc_id, _ in pages
    ]
    assert (
        sorted(jaccard_join(make_documents(spark, variants + pages)).collect())
        == expected
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    text, long_text = prose(1, 200), prose(2, 100_000)
    rows = [
        (5, text, "en"),
        (3, replace_words(text, 9), "fr"),
        (3, replace_words(text, 9), "de"),
        (None, text, "en"),
    ]
    rows += [
        (7, long_text, "en"),
        (7, long_text, "en"),
        (8, long_text + " more", "en"),
        (9, None, "en"),
        (10, "", "en"),
    ]
    result_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert physical_plan(result_df).count("Exchange hashpartitioning") == 2
    actual = result_df.collect()
    assert sorted((row.doc_id, row.lang) for row in actual) == [
        (3, "de"),
        (7, "en"),
        (9, "en"),
        (10, "en"),
    ]
    assert find_overwritten_columns(actual[0]) == set()


def test_empty_input_returns_no_classes(spark):
    assert jaccard_join(make_documents(spark, [])).collect() == []
