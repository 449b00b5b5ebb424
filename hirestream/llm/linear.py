"""Logistic regression on hashed word and character n-grams, fitted in shards and scored in batches."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from hirestream.llm.corpus import save_step
from hirestream.llm.hashing import (
    Runs,
    sizes_to_offsets,
    to_code_points,
    chunk_texts,
    sanitize_text,
    word_hashes,
)

_WORD_ORDERS = (1, 2)
_CHARACTER_ORDERS = (3,)
_BUCKET_BITS = 16
# Each n-gram kind has its own hash buckets plus a repetition feature. The final feature is the intercept.
_KIND_WIDTH = 2**_BUCKET_BITS + 1
_WIDTH = (len(_WORD_ORDERS) + len(_CHARACTER_ORDERS)) * _KIND_WIDTH + 1

_SHARD_EXAMPLES = 2_000
_INVERSE_PENALTY = 10.0
_EPOCHS = 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(
    chars: Runs, words: Runs
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of the sparse feature matrix in COO format: (text index, feature index, value).

    A bucket's value is the square root of its relative frequency, so each n-gram kind has unit L2 norm
    regardless of text length. Each kind's extra feature is the fraction of its n-grams that already
    occurred earlier in the text.
    """
    text_indices = np.arange(len(chars.bounds) - 1)
    ngrams_by_kind = [
        *(words.ngrams(n) for n in _WORD_ORDERS),
        *(chars.ngrams(n) for n in _CHARACTER_ORDERS),
    ]
    for kind_index, ngrams in enumerate(ngrams_by_kind):
        buckets = (ngrams.values >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint32)
        packed_keys, counts = np.unique(
            ngrams.owners() << _BUCKET_BITS | buckets, return_counts=True
        )
        row_indices = packed_keys >> _BUCKET_BITS
        totals = np.maximum(ngrams.sizes(), 1)
        yield row_indices, kind_index * _KIND_WIDTH + packed_keys % 2**_BUCKET_BITS, np.sqrt(
            counts / totals[row_indices]
        )
        repeat_counts = ngrams.sizes() - np.bincount(
            row_indices, minlength=len(text_indices)
        )
        yield text_indices, np.full(
            len(text_indices), (kind_index + 1) * _KIND_WIDTH - 1
        ), repeat_counts / totals
    yield text_indices, np.full(len(text_indices), _WIDTH - 1), np.ones(
        len(text_indices)
    )


def margins(chars: Runs, words: Runs, weights: np.ndarray) -> np.ndarray:
    """Return the model's log odds for each text."""
    num_texts = len(chars.bounds) - 1
    blocks = _extract_features(chars, words)
    return sum(
        np.bincount(row_indices, weights[features] * values, num_texts)
        for row_indices, features, values in blocks
    )


def sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` rows of ``text``, ``label`` and a pseudorandom ``draw``.

    ``texts`` has ``key`` and ``text`` columns, and ``labels`` has one row per ``key`` with a ``label``
    from 0 to 1. Labels are sampled first so they can be broadcast to filter the texts without a shuffle.
    If several texts share a key, the lexicographically smallest is used. Null texts are excluded.
    """
    sampled_labels = labels.orderBy(xxhash64("key"), "key").limit(max_examples)
    labelled_texts = texts.where(col("text").isNotNull()).join(
        broadcast(sampled_labels), "key"
    )
    examples = labelled_texts.groupBy("key", "label").agg(
        sanitize_text(F.min("text")).alias("text")
    )
    return save_step(
        examples.select("text", "label", xxhash64(lit("draw"), "text").alias("draw"))
    )


def _sparse_rows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    chars = to_code_points(texts)
    row_indices, features, values = map(
        np.concatenate, zip(*_extract_features(chars, word_hashes(chars)), strict=True)
    )
    order = np.argsort(row_indices, kind="stable")
    split_points = sizes_to_offsets(np.bincount(row_indices))[1:-1]
    features = features[order].astype(np.int32)
    values = values[order].astype(np.float32)
    return zip(
        np.split(features, split_points), np.split(values, split_points), strict=True
    )


def _fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Minimize L2-regularized log loss by dual coordinate ascent (Shalev-Shwartz and Zhang, 2013)."""
    rows, labels, sort_keys = [], [], []
    for batch in batches:
        rows += [
            row for texts in chunk_texts(batch["text"]) for row in _sparse_rows(texts)
        ]
        labels += batch["label"].to_pylist()
        sort_keys += batch["draw"].to_pylist()

    weights = np.zeros(_WIDTH)
    duals = np.zeros(len(rows))
    order = np.lexsort((labels, sort_keys))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(order):
            features, values = rows[i]
            active_weights = weights.take(features)
            step = (labels[i] - sigmoid(active_weights @ values) - duals[i]) / (
                1 + _INVERSE_PENALTY * (values @ values) / 4
            )
            duals[i] += step
            weights.put(features, active_weights + _INVERSE_PENALTY * step * values)
    yield pa.record_batch({"weights": [weights.tobytes()], "examples": [len(rows)]})


def fit_weights(examples: DataFrame) -> np.ndarray:
    """Fit shards of about 2,000 rows from ``sample_examples`` in parallel, and average their weights.

    Labels may be probabilities. If there are no examples, all weights are 0 and every text scores 0.5.
    """
    num_shards = math.ceil(examples.count() / _SHARD_EXAMPLES)
    if not num_shards:
        return np.zeros(_WIDTH)
    deduplicated = examples.groupBy("draw", "text").agg(
        F.round(avg("label"), 9).alias("label")
    )
    sharded = deduplicated.withColumn(
        "shard", pmod(xxhash64("draw"), lit(num_shards))
    ).groupBy("shard")
    models = sorted(
        sharded.applyInArrow(_fit_shard, "weights binary, examples long").collect()
    )
    return np.average(
        [np.frombuffer(model.weights) for model in models],
        0,
        [model.examples for model in models],
    )
