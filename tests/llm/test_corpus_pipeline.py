"""Test the pipeline on a synthetic corpus with one case per stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from hirestream.llm.byte_bpe import load_vocabulary
from hirestream.llm.corpus import save_step
from tests.llm.samples import make_documents, prose, with_conflicting_columns


def test_pipeline_applies_every_stage(spark):
    footer = "all rights reserved by the made up press"
    base_text = prose(100, 300)
    rows = [
        (i, f"{prose(i, 50)}\n{footer} {i}", "en", f"source {i % 2}") for i in range(20)
    ]
    rows += [
        (20, None, "en", "source 0"),
        (21, "12 34", None, None),
        (22, "совсем другой язык", None, None),
    ]
    rows += [
        (23, *rows[1][1:]),
        (24, base_text, None, None),
        (25, f"two more {base_text}", "en", None),
        rows[2],
    ]
    rows += [(None, prose(101, 20_000), "en", "source 0")]

    docs_df = with_conflicting_columns(make_documents(spark, rows))
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = save_step(stage(spark, docs_df, ""))
        outputs.append(docs_df.collect())
    identified, line_deduped, doc_deduped, mixed, tokenised = outputs

    def count_ids(records):
        return Counter(row[0] for row in records)

    assert all(
        list(output[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in outputs[:-1]
    )
    assert count_ids(rows) - count_ids(identified) == Counter([20, 21, 22]) and {
        row.lang for row in identified
    } == {"en"}
    assert count_ids(identified) - count_ids(line_deduped) == Counter([23])
    assert [row.doc_id for row in line_deduped if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert count_ids(line_deduped) - count_ids(doc_deduped) == Counter([2, 25])
    assert set(mixed) <= set(doc_deduped) and (
        count_ids(mixed)[1],
        count_ids(mixed)[24],
        count_ids(mixed)[None],
    ) == (2, 2, 1)
    vocabulary = load_vocabulary()
    decoded = Counter(
        (row.doc_id, b"".join(vocabulary[i] for i in row.token_ids).decode())
        for row in tokenised
    )
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [1, 1, 2, 3, None]),
        ("line_dedup", [1, 1, 3, None]),
        ("jaccard_join", [1, 3, 4, 5, None, None]),
        ("source_mixing", [1, 1, 1, 1, 2, 2, 3, None, None]),
        ("byte_bpe", [1, 1, 2, 3, 4, 5, None, None]),
    ],
)
def test_each_stage_handles_edge_cases_without_upstream_cleaning(spark, name, expected):
    rows = [(1, prose(1, 40), "en", "a")] * 2 + [
        (2, prose(1, 40), None, "a"),
        (3, prose(3, 30_000), "en", "b"),
    ]
    rows += [
        (4, None, "en", "a"),
        (5, "", "en", "a"),
        (None, prose(6, 40), "en", None),
        (None, None, None, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert name == "byte_bpe" or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(expected)


def test_unlabelled_corpus_retains_texts_with_letters(spark):
    result_df = corpus_pipeline.keep_known_languages(
        spark, make_documents(spark, [(1, "words"), (2, "12"), (3, None)]), ""
    )
    assert [row.doc_id for row in result_df.collect()] == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.isEmpty()
