"""Test the NumPy and Spark array helpers against plain Python equivalents."""

import operator
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, transform

from hirestream.llm.arrays import count_below, prefix_scan
from hirestream.llm.hashing import to_code_points, chunk_texts, word_hashes
from tests.llm.samples import EDGE_CASE_TEXTS, prose, words_of


@pytest.mark.parametrize("n", [1, 2, 5])
@pytest.mark.parametrize(
    "texts", [[], [""], ["a b", *EDGE_CASE_TEXTS[1:], prose(1, 300, "ab"), "", "a b"]]
)
def test_ngram_hashes_match_iff_words_match(texts, n):
    hashes = word_hashes(to_code_points(texts)).ngrams(n)
    expected = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in map(words_of, texts)
    ]
    assert hashes.sizes().tolist() == [len(ngrams) for ngrams in expected]
    pairs = set(
        zip(
            (ngram for ngrams in expected for ngram in ngrams),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_chunking_preserves_texts_and_order():
    texts = ["x" * 600_000, *[""] * 10_000, "last"]
    chunks = list(chunk_texts(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk] == texts
    assert max(map(len, chunks)) <= 4096


def test_prefix_scan_and_binary_search_across_array_lengths(spark):
    arrays = [[i // 2 for i in range(size)] for size in range(35)]
    values = col("values")
    result_df = spark.createDataFrame(
        [(array,) for array in arrays], "values array<int>"
    ).select(
        prefix_scan(values, operator.add),
        transform(lit(list(range(-1, 19))), lambda v: count_below(values, v)),
    )
    expected = [
        (list(accumulate(array)), [bisect_left(array, v) for v in range(-1, 19)])
        for array in arrays
    ]
    assert list(map(tuple, result_df.collect())) == expected
