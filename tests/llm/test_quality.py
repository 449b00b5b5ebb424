"""Test the two quality operators and their shared linear model. The junk texts are synthetic."""

from collections import Counter

import numpy as np
import pytest

from hirestream.llm import linear
from hirestream.llm.linear import sample_examples, sigmoid
from hirestream.llm.quality_rules import (
    apply_quality_rules,
    platt_scaling,
    train_quality_model,
)
from hirestream.llm.text_statistics import COUNTS
from hirestream.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    classify_quality,
    fit_label_model,
    train_weak_classifier,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    find_overwritten_columns,
    with_conflicting_columns,
    words_of,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, count=60):
    return (
        "$$$ ".join(prose(seed, count).split())
        if seed % 2
        else "!! ".join(prose(seed, count).upper().split())
    )


def direct_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, prose(i, 60) if i % 5 else junk(i)) for i in range(200)]
    return with_conflicting_columns(
        make_documents(
            spark, [*rows, *rows[:3], *((None, text) for text in EDGE_CASE_TEXTS)]
        )
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        *((i, int(i % 5 > 0)) for i in range(200)),
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (999, 1),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(linear, "_SHARD_EXAMPLES", 80)
        return train_quality_model(
            corpus,
            with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
        )


def evaluate_quality(spark, model, texts):
    return apply_quality_rules(
        with_conflicting_columns(make_documents(spark, [(None, t) for t in texts])),
        model,
    ).collect()


def test_counts_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "e a b c d e",
        "x " * 5,
        "x " * 6,
        "a\n \na\n \n a\n<#a|b>\na",
        "one",
        "one",
    ]
    texts += [
        *(prose(seed, 300, "a") for seed in range(20)),
        prose(1, 100_000) + " " + prose(1, 50),
    ]
    rows = evaluate_quality(spark, model, texts)
    assert [tuple(row[name] for name in COUNTS) for row in rows] == list(
        map(direct_counts, texts)
    )
    assert all(0 < row.probability < 1 for row in rows)
    assert find_overwritten_columns(rows[0]) == {"kept"}


def test_base_rules_fail_just_past_thresholds(spark, model):
    template = "a b c d e {} a b c d e"
    rows = evaluate_quality(
        spark,
        model,
        [
            None,
            prose(1, 9),
            prose(1, 10),
            *(template.format(prose(1, n)) for n in (39, 40)),
        ],
    )
    assert [row.base_failed for row in rows] == [True, True, False, True, False]
    assert [row.kept for row in rows] == [False, False, True, False, True]


def test_supervised_model_rejects_unseen_junk_that_passes_base_rules(spark, model):
    rows = evaluate_quality(
        spark,
        model,
        [
            generate(seed, 60)
            for generate in (prose, junk)
            for seed in range(1000, 1020)
        ],
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * 20 + [False] * 20


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(raw_scores)) < sigmoid(0.4 * raw_scores - 1)).astype(float)
    assert platt_scaling(raw_scores, labels) == pytest.approx((0.4, -1), abs=0.05)


def test_sample_respects_size_limit_with_duplicate_keys(spark):
    texts_df = spark.range(1000).selectExpr("id % 20 AS key", "string(id) AS text")
    assert (
        sample_examples(
            texts_df, spark.range(20).selectExpr("id AS key", "1D AS label"), 7
        ).count()
        == 7
    )


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.9, 0.6, 0.75, 0.5, 0.8], [0.95, 0.9, 0.7, 0.5, 0.99]])
    labels = (rng.random(40_000) < 0.8).astype(int)
    is_correct = rng.random((len(labels), 5)) < accuracies[labels]
    votes = np.where(
        rng.random(is_correct.shape) < 0.3,
        ABSTAIN,
        np.where(is_correct == labels[:, None], GOOD, BAD),
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.8, abs=0.02)
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.03)


def test_weak_classifier_separates_unseen_junk_from_prose_without_labels(spark, corpus):
    good_texts = [*(prose(seed, 60) for seed in range(1000, 1020)), prose(1, 30_000)]
    bad_texts = [
        *map(junk, range(1000, 1020)),
        f"{prose(1, 2_000)} {junk(1, 60_000)}",
        None,
        "",
        " ",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in good_texts + bad_texts])
    )
    rows = classify_quality(docs_df, train_weak_classifier(corpus)).collect()
    assert [row.kept for row in rows] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert [row.score for row in rows[-3:]] == [0, 0, 0]
    assert find_overwritten_columns(rows[0]) == {"score", "kept"}


def test_models_without_training_data_keep_documents_that_pass_rules(spark):
    empty_df = make_documents(spark, [])
    single_doc_df = make_documents(spark, [(1, prose(1, 20))])
    weak_model = train_weak_classifier(empty_df)
    supervised_model = train_quality_model(
        single_doc_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert classify_quality(single_doc_df, weak_model).select(
        "score", "kept"
    ).first() == (0.5, True)
    assert apply_quality_rules(single_doc_df, supervised_model).select(
        "probability", "kept"
    ).first() == (0.5, True)
    assert (
        classify_quality(empty_df, weak_model).collect()
        == apply_quality_rules(empty_df, supervised_model).collect()
        == []
    )
