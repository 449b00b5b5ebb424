"""Test the queries on the sample corpus against reference implementations and held-out labels."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import cycle
from statistics import mean

import pytest
import tiktoken
from pyspark.sql import DataFrameWriter

from hirestream.llm import queries
from hirestream.llm.byte_bpe import SPLIT_PATTERN, load_vocabulary
from hirestream.llm.corpus import read_corpus_table, read_documents
from hirestream.llm.quality_rules import apply_quality_rules, train_quality_model
from tests.failures import fail_first_task_attempt
from tests.llm import direct
from tests.llm.samples import sort_rows, words_of

# Secret kind -> (regex, capture group to check, minimum length of that group).
STRONG_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return {row.doc_id: row for row in read_documents(spark, sample_dir).collect()}


@pytest.fixture(scope="module")
def quality(spark, sample_dir):
    return dict(
        read_corpus_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )


def test_near_duplicate_classes_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = direct.jaccard_classes(
        read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    assert any(links for _, _, links in expected)
    assert sort_rows(
        queries.near_duplicate_classes(spark, data_dir).collect()
    ) == sort_rows(expected)


def test_line_deduplication_matches_reference_when_every_write_task_fails_once(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    expected = direct.deduplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text").collect(), 1, 5
    )
    monkeypatch.setattr(
        type(spark.range(1)),
        "write",
        property(lambda df: DataFrameWriter(fail_first_task_attempt(df))),
    )
    actual = queries.deduplicated_lines(spark, data_dir).collect()
    assert sorted((row.doc_id, row.text, *row[1:4]) for row in actual) == expected


def test_source_mix_approximates_target_size_per_source(spark, odd_dir):
    input_docs = read_documents(spark, odd_dir).collect()
    sizes = Counter()
    for doc in input_docs:
        sizes[doc.source] += len(words_of(doc.text))
    weights, capped_sources = (
        dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
        ),
        set(),
    )
    for _ in sizes:
        remaining_budget = 1.5 * sizes.total() - sum(
            2 * sizes[name] for name in capped_sources
        )
        scale = remaining_budget / sum(
            weights[name] for name in sizes.keys() - capped_sources
        )
        capped_sources = {
            name for name in sizes if scale * weights[name] > 2 * sizes[name]
        }

    rows = {row.doc_id: row for row in queries.source_mix(spark, odd_dir).collect()}
    sampled_sizes = Counter()
    for doc in input_docs:
        row, source_size = rows[doc.doc_id], sizes[doc.source]
        assert row[1:4] == (
            len(words_of(doc.text)),
            source_size,
            pytest.approx(min(scale * weights[doc.source], 2 * source_size)),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[doc.source] += row.taken
    assert all(
        sampled_sizes[row.source] == pytest.approx(row.target, rel=0.05)
        for row in rows.values()
    )


def test_token_digests(spark, sample_dir, docs):
    ranks = {token: rank for rank, token in enumerate(load_vocabulary())}
    encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = {
        doc_id: encoder.encode_ordinary(doc.text) for doc_id, doc in docs.items()
    }
    expected = {
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(docs[doc_id].text))
        for doc_id, ids in encoded.items()
    }
    assert (
        set(map(tuple, queries.token_round_trip(spark, sample_dir).collect()))
        == expected
    )


def test_secret_counts_and_digests(spark, sample_dir, docs):
    rows = queries.secret_findings(spark, sample_dir).collect()
    assert len(rows) == len(docs) and any(row.spans for row in rows)
    for row in rows:
        spans = [
            (match.start(), kind, f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, group, min_length) in STRONG_SECRET_PATTERNS.items()
            for match in re.finditer(pattern, docs[row.doc_id].text)
            if len(match[group]) >= min_length
        ]
        expected_spans = [
            span for _, _, span in sorted(spans, key=lambda span: span[0])
        ]
        assert row[1:4] == tuple(
            sum(span[1] == kind for span in spans) for kind in STRONG_SECRET_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(row.spans.split(","))


def test_predicts_language_of_held_out_documents(spark, sample_dir, docs):
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs
    }
    assert (
        mean(row.lang_pred == docs[row.doc_id].lang for row in rows if row.held_out)
        > 0.98
    )


def test_weak_supervision_agrees_with_manual_labels(spark, sample_dir, quality):
    predictions = dict(
        queries.weakly_labelled_quality(spark, sample_dir)
        .select("doc_id", "kept")
        .collect()
    )
    for label in (0, 1):
        assert (
            mean(
                predictions[doc_id] == label
                for doc_id in quality
                if quality[doc_id] == label
            )
            > 0.97
        )


def test_supervised_model_is_accurate_and_calibrated_on_held_out_labels(
    spark, sample_dir, quality
):
    docs_df = read_documents(spark, sample_dir)
    model = train_quality_model(
        docs_df, read_corpus_table(spark, sample_dir, "labels").where("doc_id % 3 > 0")
    )
    probabilities = dict(
        apply_quality_rules(docs_df, model).select("doc_id", "probability").collect()
    )
    errors = [
        probabilities[doc_id] - label
        for doc_id, label in quality.items()
        if doc_id % 3 == 0
    ]
    assert mean(abs(error) < 0.5 for error in errors) > 0.97
    assert abs(mean(errors)) < 0.03


def test_quality_verdicts_agree_with_base_rules_and_labels(
    spark, sample_dir, docs, quality
):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(docs) and not any(
        row.kept and row.base_failed for row in rows
    )
    assert (
        mean(
            row.kept == quality[row.doc_id]
            for row in rows
            if row.doc_id in quality and not row.base_failed
        )
        > 0.98
    )
