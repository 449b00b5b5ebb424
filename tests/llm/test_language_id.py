"""Test language identification on synthetic languages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import unhex

from hirestream.llm import language_id
from hirestream.llm.corpus import save_step
from hirestream.llm.language_id import (
    LanguageFilters,
    identify_languages,
    keep_identified,
    train_language_filters,
)
from tests.compare import count_shuffled_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    find_overwritten_columns,
    with_conflicting_columns,
)

# Use more than eight languages so the bitmasks span two bytes. They share an alphabet but have different words.
VOCABULARIES = {f"l{number}": prose(number, 60).split() for number in range(10)}


def generate_text(language, count, seed):
    return " ".join(random.Random(seed).choices(VOCABULARIES[language], k=count))


def generate_zipf_texts(first_code_point, alphabet_size, count, seed):
    """Generate 600-letter texts without spaces. The k-th letter has a frequency proportional to 1/k."""
    weights = 1 / np.arange(1, alphabet_size + 1)
    codes = first_code_point + np.random.default_rng(seed).choice(
        alphabet_size, (count, 600), p=weights / weights.sum()
    )
    return ["".join(map(chr, text)) for text in codes.tolist()]


def create_labelled_documents(spark, **texts_by_lang):
    return make_documents(
        spark,
        [
            (None, text, language)
            for language, texts in texts_by_lang.items()
            for text in texts
        ],
    )


def count_retained_languages(spark, filters, texts):
    return Counter(
        row.lang
        for row in keep_identified(create_labelled_documents(spark, und=texts), filters)
        .select("lang")
        .collect()
    )


def predict_languages(spark, filters, texts):
    rows = identify_languages(
        make_documents(spark, [(None, text, "l9") for text in texts]), filters
    ).collect()
    return [(row.lang_pred, row.score) for row in rows]


def compute_task_counts(*batches):
    """Return the n-gram counts that one task emits for batches of ``(lang, text, held_out)`` rows."""
    arrow_batches = (
        pa.record_batch(
            [*map(list, zip(*rows, strict=True))], ["lang", "text", "held_out"]
        )
        for rows in batches
    )
    return [
        row
        for batch in language_id._count_ngrams(arrow_batches)
        for row in batch.to_pylist()
    ]


def sum_counts(counts):
    totals = Counter()
    for row in counts:
        totals.update(
            {
                (row["lang"], row["gram"], name): row[name]
                for name in ("count", "held_out")
            }
        )
    return totals


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (None, generate_text(language, 200, seed), language)
        for language in VOCABULARIES
        for seed in range(20)
    ]
    mislabelled = [(1, generate_text("l1", 200, 0), "l0")] * 2
    unusable = [
        (2, None, "l2"),
        (3, "123", "digits"),
        (4, generate_text("l3", 50, 0), None),
        (5, "text", "und"),
    ]
    return train_language_filters(
        with_conflicting_columns(make_documents(spark, rows + mislabelled + unusable))
    )


def test_identifies_unseen_texts_regardless_of_label(spark, filters):
    assert sorted(filters.languages) == list(VOCABULARIES)
    expected = [language for language in VOCABULARIES for _ in range(10)]
    actual = predict_languages(
        spark,
        filters,
        [
            generate_text(language, 6, 100 + i).upper()
            for i, language in enumerate(expected)
        ],
    )
    assert [language for language, _ in actual] == expected
    assert all(0.5 < score <= 1 for _, score in actual)


def test_prediction_uses_full_text(spark, filters):
    ((language, _),) = predict_languages(
        spark,
        filters,
        [f"{generate_text('l4', 60_000, 1)} {generate_text('l5', 120_000, 1)}"],
    )
    assert language == "l5"


def test_texts_without_letters_are_undetermined_and_ties_use_most_common_language(
    spark, filters
):
    actual = predict_languages(spark, filters, [None, "", "12 ² Ⅷ 😀 _", "ж"])
    assert actual == [*[("und", 0)] * 3, (filters.languages[0], 0)]


def test_score_corrects_for_false_positives_in_saturated_filter(spark):
    cells = (np.random.default_rng(0).random((1, 2**20)) < 0.8).astype(np.uint8)
    ((_, score),) = predict_languages(
        spark,
        LanguageFilters(["crowded"], cells, np.array([0.8**3])),
        [prose(1, 5_000)],
    )
    assert score < 0.05


def test_keeps_only_identified_rows_and_preserves_other_columns(spark, filters):
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [(1, generate_text("l7", 30, 0)), (2, "совсем другой язык"), (3, None)],
        )
    )
    (row,) = keep_identified(docs_df, filters).collect()
    assert (row.doc_id, row.lang, find_overwritten_columns(row)) == (1, "l7", set())
    assert find_overwritten_columns(identify_languages(docs_df, filters).first()) == {
        "score"
    }


@pytest.mark.parametrize("count", [50, 4_000])
def test_retains_large_alphabet_texts_regardless_of_corpus_size(spark, count):
    han = generate_zipf_texts(0x4E00, 3_000, count, 0)
    latin = [generate_text("l0", 200, seed) for seed in range(20)]
    model = train_language_filters(create_labelled_documents(spark, zh=han, l0=latin))
    assert count_retained_languages(spark, model, han + latin) == {
        "zh": count,
        "l0": 20,
    }
    assert count_retained_languages(
        spark, model, generate_zipf_texts(0x4E00, 3_000, 100, 1)
    ) == {"zh": 100}
    assert not count_retained_languages(
        spark, model, [*generate_zipf_texts(0xAC00, 3_000, 100, 2), prose(99, 200)]
    )


def test_filter_size_scales_with_vocabulary(spark):
    texts = [prose(seed, 1_000) for seed in range(300)]
    model = train_language_filters(create_labelled_documents(spark, rich=texts))
    assert min(score for _, score in predict_languages(spark, model, texts)) > 0.98
    assert len(model.cells[0]) > 2**20 and model.false_positive_rates[0] < 0.02


def test_threshold_uses_per_language_held_out_score(spark):
    varied = [prose(seed, 50, "абвгдежзиклмнопрстуфхцчшщыэюя") for seed in range(40)]
    model = train_language_filters(
        create_labelled_documents(
            spark,
            varied=varied[:20],
            l0=[generate_text("l0", 200, seed) for seed in range(20)],
        )
    )
    unseen = [*varied[20:], f"{generate_text('l0', 10, 0)} {prose(99, 90)}"]
    assert all(
        0.1 < score < 0.25 for _, score in predict_languages(spark, model, unseen)
    )
    assert count_retained_languages(spark, model, unseen) == {"varied": 20}


def test_duplicate_texts_do_not_dominate_training(spark):
    texts = [generate_text("l0", 20, seed) for seed in range(10)]
    model = train_language_filters(
        create_labelled_documents(
            spark, l0=texts + [generate_text("l1", 200, 0)] * 2_000
        )
    )
    assert count_retained_languages(spark, model, texts) == {"l0": 10}


def test_unique_texts_are_not_shuffled(shuffling, monkeypatch):
    steps = []

    def record_and_save_step(df):
        steps.append(df)
        return save_step(df)

    monkeypatch.setattr(language_id, "save_step", record_and_save_step)
    docs_df = create_labelled_documents(
        shuffling,
        l0=[generate_text("l0", 20, seed) for seed in range(300)]
        + [generate_text("l0", 20, 0)] * 300,
    )
    train_language_filters(docs_df)
    assert (
        0
        < sum(count_shuffled_rows(step, "text") for step in steps)
        <= docs_df.rdd.getNumPartitions()
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_training_on_edge_cases_and_duplicates_matches_distinct_input(
    shuffling, monkeypatch, crowded
):
    if crowded:
        # A single bucket makes the tags of many unique texts collide with those of duplicated texts.
        monkeypatch.setattr(language_id, "_REPEAT_BUCKETS", 1)
    rows = [
        (seed % 7, generate_text("l0", 10, seed), "l0")
        for seed in (*range(400), *range(200), *range(5))
    ]
    rows += [
        (None, text, language)
        for text in [*EDGE_CASE_TEXTS, rows[0][1]] * 2
        for language in ("l0", "l1", "und", None)
    ]
    # Synthetic malformed UTF-8: two texts that differ only in an invalid byte.
    malformed_df = make_documents(
        shuffling, [(1, "6162ff63", "l1"), (1, "6162fe63", "l1")]
    )
    docs_df = make_documents(shuffling, rows).union(
        malformed_df.withColumn("text", unhex("text").cast("string"))
    )
    model = train_language_filters(docs_df)
    monkeypatch.setattr(language_id, "_distinct_texts", lambda df: df.distinct())
    np.testing.assert_equal(model, train_language_filters(docs_df))


def test_task_aggregates_ngram_counts_across_batches():
    counts = compute_task_counts(
        [("l0", "a", False), ("l1", "a", True)], [("l0", "A!", True), ("l0", "", False)]
    )
    assert sorted((row["lang"], row["count"], row["held_out"]) for row in counts) == [
        ("l0", 2, 1),
        ("l1", 1, 1),
    ]
    assert (
        compute_task_counts() == compute_task_counts([("digits", "123", False)]) == []
    )


def test_full_buffer_flushes_partial_counts_without_loss(monkeypatch):
    batches = [
        [(language, prose(seed, 30), seed % 5 == 0) for language in ("l0", "l1")]
        for seed in range(20)
    ]
    full_counts = compute_task_counts(*batches)
    monkeypatch.setattr(language_id, "_PENDING_COUNTS", 1_000)
    partial_counts = compute_task_counts(*batches)
    assert len(partial_counts) > len(full_counts)
    assert (
        sum_counts(partial_counts)
        == sum_counts(full_counts)
        == sum_counts(row for batch in batches for row in compute_task_counts(batch))
    )


def test_empty_training_set_identifies_no_languages(spark):
    empty_model = train_language_filters(make_documents(spark, []))
    assert predict_languages(spark, empty_model, ["some text"]) == [("und", 0)]
    assert predict_languages(spark, empty_model, []) == []
    assert not count_retained_languages(spark, empty_model, ["some text"])
