"""Weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation (Dawid and Skene, 1979)
uses their agreement to estimate each function's accuracy and the probability that each document is good.
These soft labels train a linear model on hashed n-grams, which then scores every document.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, exp, lit, xxhash64

from hirestream.llm.corpus import pack_columns, save_step, unpack_columns
from hirestream.llm.hashing import to_code_points, map_texts, word_hashes, word_lengths
from hirestream.llm.linear import fit_weights, margins, sample_examples, sigmoid
from hirestream.llm.text_statistics import (
    count_marks,
    count_repeated_words,
    text_counts,
)

ABSTAIN, BAD, GOOD = 0, 1, 2

# Each labeller has three possible votes, so this caps the number of vote patterns at 531,441.
_MAX_LABELLERS = 12
# Prior pseudo-counts of correct and incorrect votes per labeller, on bad (row 0) and good (row 1) documents.
_PRIOR_RIGHT = np.array([[1.0], [9.0]])
_PRIOR_WRONG = np.array([[1.0], [0.1]])
_MAX_ITERATIONS = 100_000
_TOLERANCE = 1e-7


class Labeller(NamedTuple):
    """Labelling function that votes good if ``measure`` is within ``good`` and bad if outside ``tolerated``.

    It abstains otherwise, and on texts with fewer than ``min_words`` words, where the measure is unreliable.
    """

    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int = 0


LABELLERS = (
    Labeller("letter_share", good=(0.88, 1), tolerated=(0.75, 1), min_words=3),
    Labeller("capital_share", good=(0, 0.15), tolerated=(0, 0.4), min_words=3),
    Labeller("symbols_per_word", good=(0, 0.02), tolerated=(0, 0.1)),
    Labeller("exclamations_per_word", good=(0, 0.05), tolerated=(0, 0.3), min_words=3),
    Labeller("letterless_word_share", good=(0, 0.1), tolerated=(0, 0.25), min_words=10),
    Labeller("repeated_passage_share", good=(0, 0.2), tolerated=(0, 0.6), min_words=10),
    Labeller("stutter_share", good=(0, 0.05), tolerated=(0, 0.3), min_words=10),
    Labeller(
        "single_use_word_share", good=(0.15, 1), tolerated=(0.05, 1), min_words=20
    ),
    Labeller(
        "short_word_share", good=(0.15, 0.75), tolerated=(0.05, 0.9), min_words=20
    ),
    Labeller("mean_word_length", good=(3, 8), tolerated=(2.5, 12), min_words=10),
)


class LabelModel(NamedTuple):
    """Class prior for good documents, and each labeller's accuracy on bad (row 0) and good (row 1) documents."""

    good_share: float
    accuracies: np.ndarray

    def prior(self) -> float:
        """Return the prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio for each labeller (row) and vote (column)."""
        tnr, tpr = self.accuracies
        return np.log(
            np.column_stack([np.ones(len(tnr)), (1 - tpr) / tnr, tpr / (1 - tnr)])
        )


class WeakClassifier(NamedTuple):
    """A label model and the weights of the linear model trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray


def _compute_measures(texts: list[str]) -> dict[str, np.ndarray]:
    chars = to_code_points(texts)
    words = word_hashes(chars)
    lengths = word_lengths(chars).values
    counts = text_counts(texts, chars, words)
    n_words = np.maximum(counts["n_words"], 1)
    word_chars = np.maximum(counts["word_chars"], 1)
    is_letter = np.char.isalpha(chars.values.view("U1"))
    n_words_with_letters = word_lengths(
        chars.where(is_letter | (chars.values <= 32))
    ).sizes()
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.bounds[:-1][words.sizes() > 0]] = False
    return {
        "n_words": counts["n_words"],
        "letter_share": (chars.sizes() - chars.tally(~is_letter)) / word_chars,
        "capital_share": chars.tally(np.char.isupper(chars.values.view("U1")))
        / word_chars,
        "symbols_per_word": counts["n_symbols"] / n_words,
        "exclamations_per_word": count_marks(chars, "!?") / n_words,
        "letterless_word_share": 1 - n_words_with_letters / n_words,
        "repeated_passage_share": counts["n_repeat_words"] / n_words,
        "stutter_share": words.tally(repeats_previous) / n_words,
        "single_use_word_share": 1 - count_repeated_words(words, 1) / n_words,
        "short_word_share": words.tally((lengths >= 2) & (lengths <= 4)) / n_words,
        "mean_word_length": word_chars / n_words,
    }


def _vote(texts: list[str], labellers: Sequence[Labeller]) -> pa.Array:
    measures = _compute_measures(texts)
    votes = np.zeros((len(texts), len(labellers)), np.int32)
    for i, (name, good_range, tolerated_range, min_words) in enumerate(labellers):
        value = measures[name]
        has_min_words = measures["n_words"] >= max(min_words, 1)
        votes[
            has_min_words & (value >= good_range[0]) & (value <= good_range[1]), i
        ] = GOOD
        votes[
            has_min_words
            & ((value < tolerated_range[0]) | (value > tolerated_range[1])),
            i,
        ] = BAD
    return pa.array(votes.tolist(), pa.list_(pa.int32()))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate labeller accuracies from vote pattern frequencies using expectation-maximisation.

    The posterior is initialised so that each bad vote halves the probability that a document is good.
    """
    is_correct = np.stack([patterns == BAD, patterns == GOOD])
    posterior = 0.5 ** is_correct[0].sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        class_counts = np.stack([1 - posterior, posterior]) * counts
        n_correct = np.einsum("cp,cpl->cl", class_counts, is_correct)
        n_votes = class_counts @ (patterns != ABSTAIN)
        accuracies = (n_correct + _PRIOR_RIGHT) / (
            n_votes + _PRIOR_RIGHT + _PRIOR_WRONG
        )
        model = LabelModel((class_counts[1].sum() + 1) / (counts.sum() + 2), accuracies)

        evidence = model.evidence()[np.arange(patterns.shape[1]), patterns].sum(axis=1)
        previous_posterior = posterior
        posterior = sigmoid(model.prior() + evidence)
        if np.abs(posterior - previous_posterior).max(initial=0) < _TOLERANCE:
            return model
    raise RuntimeError(
        f"The labellers' accuracies did not settle in {_MAX_ITERATIONS} steps."
    )


def train_weak_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 16_000,
) -> WeakClassifier:
    """Fit the label model on all texts and the linear model on up to ``max_examples``, using only ``text``.

    Texts are deduplicated so that large groups of duplicates bias neither model. Texts on which all
    labellers abstain, such as null and empty texts, are excluded from training.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"Give between 1 and {_MAX_LABELLERS} labellers.")
    texts = docs.select(xxhash64("text").alias("key"), "text")
    voted = texts.select(
        "key",
        map_texts(lambda batch: _vote(batch, labellers), "text", "array<int>").alias(
            "votes"
        ),
    )
    voted = save_step(voted.where(array_max("votes") != ABSTAIN).distinct())

    pattern_counts = sorted(voted.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts], int).reshape(
        -1, len(labellers)
    )
    model = fit_label_model(
        patterns, np.array([count for _, count in pattern_counts], float)
    )

    evidence = (
        lit(row)[col("votes")[i]] for i, row in enumerate(model.evidence().tolist())
    )
    posterior = 1 / (1 + exp(-sum(evidence, lit(model.prior()))))
    examples = sample_examples(
        texts, voted.select("key", posterior.alias("label")), max_examples
    )
    return WeakClassifier(model, fit_weights(examples))


def classify_quality(
    docs: DataFrame, classifier: WeakClassifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and a ``kept`` flag.

    The ``min_score`` threshold is inclusive. Null texts and texts without words score 0; a classifier
    trained on no examples scores all others 0.5. Rows are scored independently without a shuffle, so
    nulls in other columns and duplicate rows are preserved. Existing columns with the same names are
    replaced, and empty input yields no rows.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        chars = to_code_points(texts)
        words = word_hashes(chars)
        return pa.array(
            sigmoid(margins(chars, words, classifier.weights)) * (words.sizes() > 0)
        )

    scored = pack_columns(docs, score=map_texts(score_batch, "text", "double"))
    return unpack_columns(scored, score=col("score"), kept=col("score") >= min_score)
