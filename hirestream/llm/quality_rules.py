"""Document quality filtering with fixed rules and a calibrated model trained on quality labels."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod

from hirestream.llm.corpus import pack_columns, unpack_columns
from hirestream.llm.hashing import to_code_points, map_texts, struct_array, word_hashes
from hirestream.llm.linear import fit_weights, margins, sample_examples, sigmoid
from hirestream.llm.text_statistics import COUNTS, text_counts

_FOLDS = 5
_TOLERANCE = 1e-7


class QualityModel(NamedTuple):
    """Calibrated linear model where P(good) is ``sigmoid(slope * margin + offset)``."""

    weights: np.ndarray
    slope: float
    offset: float


def platt_scaling(raw_margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map ``raw_margins`` to log odds (Platt, 1999).

    A unit L2 penalty regularises them towards 1 and 0, limiting the effect of small or separable samples.
    Each step uses an upper bound on the Hessian, so it cannot overshoot.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    inputs = np.column_stack([raw_margins, np.ones(len(raw_margins))])
    inverse_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = prior_params = np.array([1.0, 0.0])
    while True:
        step = inverse_hessian_bound @ (
            inputs.T @ (targets - sigmoid(inputs @ params)) + prior_params - params
        )
        params = params + step
        if np.abs(step).max() < _TOLERANCE:
            return float(params[0]), float(params[1])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train on up to ``max_examples`` documents that have a ``quality`` label (0 or 1) in ``labels``.

    One fifth of the texts are held out for calibration. Multiple labels for a document are averaged.
    Labels are ignored unless they have an id, a quality in [0, 1] and a matching text. If none
    remain, the model predicts 0.5 for every text.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("quality").between(0, 1)
    )
    doc_labels = valid_labels.groupBy(col("doc_id").alias("key")).agg(
        avg("quality").alias("label")
    )
    examples = sample_examples(
        docs.select(col("doc_id").alias("key"), "text"), doc_labels, max_examples
    )
    is_held_out = pmod("draw", lit(_FOLDS)) == 0
    weights = fit_weights(examples.where(~is_held_out))

    def compute_margins(texts: list[str]) -> pa.Array:
        chars = to_code_points(texts)
        return pa.array(margins(chars, word_hashes(chars), weights))

    scored = examples.where(is_held_out).select(
        map_texts(compute_margins, "text", "double"), "label"
    )
    return QualityModel(
        weights, *platt_scaling(*np.array(sorted(scored.collect())).reshape(-1, 2).T)
    )


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add counts over the full ``text``, ``base_failed``, ``kept`` and the model's ``probability``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a 5-gram that repeats within the text). A text fails the
    base rules if it has too few words or too many repeated words. It is kept if it passes the base
    rules and its probability is at least ``min_probability``.

    Null and empty texts have no words and fail. Rows are scored independently without a shuffle, so
    nulls in other columns and duplicate rows are preserved. Existing columns with the same names are
    replaced, and empty input yields no rows.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        chars = to_code_points(texts)
        words = word_hashes(chars)
        probability = sigmoid(
            model.slope * margins(chars, words, model.weights) + model.offset
        )
        return struct_array(**text_counts(texts, chars, words), probability=probability)

    schema = ", ".join([*(f"{name} long" for name in COUNTS), "probability double"])
    counts = {name: col("found")[name] for name in COUNTS}
    probability = col("found.probability")
    too_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < min_words) | too_repetitive
    return unpack_columns(
        pack_columns(docs, found=map_texts(score_batch, "text", schema)),
        **counts,
        base_failed=base_failed,
        kept=~base_failed & (probability >= min_probability),
        probability=probability,
    )
