"""Test the deletion-neighbourhood join against brute-force edit distances between all pairs of lines."""

import random

import pytest
from pyspark.sql.functions import col

from hirestream.llm.line_dedup import _within_edit_distance, dedup_lines
from tests.llm.direct import deduplicate_lines, edit_distance
from tests.llm.samples import (
    assert_no_python_udfs,
    make_documents,
    sort_rows,
    prose,
    find_overwritten_columns,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_exact_removed", "n_near_removed")


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices("abc", k=rng.randint(0, 1))
    return words


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 3), (2, 5)])
def test_removes_lines_within_edit_distance_of_earlier_line(
    shuffling, max_edits, min_words
):
    rng = random.Random(max_edits)
    # A three-word vocabulary produces many runs of repeated words and accidental near-duplicates.
    base_lines = [rng.choices("abc", k=size) for size in range(20) for _ in range(2)]
    lines = [
        " ".join(apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4)))
        for _ in range(240)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    expected = deduplicate_lines(rows, max_edits, min_words)
    assert sum(row[-1] for row in expected) > 40

    result_df = dedup_lines(make_documents(shuffling, rows), max_edits, min_words)
    assert sorted(map(tuple, result_df.select(*RESULT_COLUMNS).collect())) == expected
    assert_no_python_udfs(result_df)


def test_bounded_edit_distance_matches_full_levenshtein(spark):
    rng = random.Random(3)
    base_lines = [rng.choices("abc", k=rng.randint(1, 9)) for _ in range(300)]
    pairs = [
        (words, apply_random_edits(rng, words, 4) or ["a"]) for words in base_lines
    ]
    predicates = (
        _within_edit_distance(col("a"), col("b"), bound).eqNullSafe(True)
        for bound in (1, 2)
    )
    actual = (
        spark.createDataFrame(pairs, "a array<string>, b array<string>")
        .select(*predicates)
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (edit_distance(*pair) <= 1, edit_distance(*pair) <= 2) for pair in pairs
    ]


def test_handles_edge_cases_template_skew_and_long_lines(spark):
    long_line = prose(1, 50_000)
    footers = [(doc_id, f"posted by user {doc_id} today") for doc_id in range(100, 400)]
    rows = [
        (1, None),
        (2, ""),
        (3, "a b\n\n a\tb\r\na c"),
        (4, "twice"),
        (4, "twice"),
        (None, "twice\nno id"),
    ]
    rows += [
        (5, f"{long_line} end"),
        (6, f"{long_line} other"),
        (7, f"two more {long_line} end"),
        (7, "same id"),
    ]
    actual = dedup_lines(
        with_conflicting_columns(make_documents(spark, rows + footers))
    ).collect()
    assert sort_rows(
        [row[name] for name in RESULT_COLUMNS] for row in actual
    ) == sort_rows(
        [
            (1, None, 0, 0, 0),
            (2, "", 0, 0, 0),
            (3, "a b\n\na c", 3, 1, 0),
            *[(4, "twice", 1, 0, 0)] * 2,
            (None, "no id", 2, 1, 0),
            (5, f"{long_line} end", 1, 0, 0),
            (6, "", 1, 0, 1),
            (7, f"two more {long_line} end", 1, 0, 0),
            (7, "same id", 1, 0, 0),
            (*footers[0], 1, 0, 0),
            *((doc_id, "", 1, 0, 1) for doc_id, _ in footers[1:]),
        ]
    )
    assert find_overwritten_columns(actual[0]) == set()


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
