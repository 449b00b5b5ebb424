"""Test Order MinHash fingerprints against a reference implementation, and how edits affect similarity."""

import struct
from collections import Counter
from statistics import mean

import xxhash

from hirestream.llm.order_minhash import (
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    prose,
    find_overwritten_columns,
    with_conflicting_columns,
    words_of,
)


def spark_hash(*parts):
    hashed = 42
    for part in parts:
        hashed = xxhash.xxh64_intdigest(part, hashed)
    return hashed


def direct_fingerprint(text):
    words = words_of(text)
    occurrences = Counter()
    hashes = []
    for i in range(max(len(words) - 1, 1)):
        kmer = spark_hash(*(word.encode() for word in words[i : i + 2])) >> 32 << 32
        hashes.append(
            spark_hash(struct.pack("<Q", kmer), struct.pack("<i", occurrences[kmer]))
            >> 32
        )
        occurrences[kmer] += 1

    def hash_slot(origin):
        ranked_indices = sorted(
            range(len(hashes)), key=lambda i: (hashes[i] - origin) % 2**32
        )
        return (
            spark_hash(
                *(
                    struct.pack("<Q", hashes[i])
                    for i in sorted((ranked_indices * 2)[:2])
                )
            )
            % 2**32
        )

    return "".join(f"{hash_slot(2**31 + slot * 2**27):08X}" for slot in range(32))


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(order_minhash("a"), order_minhash("b"))
        ).collect()
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "la " * 500,
        prose(1, 300, "a"),
        prose(2, 7),
        prose(3, 30_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    result_df = fingerprint_documents(docs_df.withColumnRenamed("lang", "fingerprint"))
    rows = result_df.collect()
    assert [row.fingerprint for row in rows] == list(map(direct_fingerprint, texts))
    assert find_overwritten_columns(rows[0]) == set()
    assert_no_python_udfs(result_df)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    pairs = [
        (
            prose(seed, 400),
            f"{prose(seed, 400 - num_replaced)} {prose(-seed - 100, num_replaced)}",
        )
        for num_replaced in (0, 20, 100, 400)
        for seed in range(10)
    ]
    similarities = compute_similarities(spark, pairs)
    identical, small_edit, large_edit, disjoint = (
        mean(similarities[start : start + 10]) for start in range(0, 40, 10)
    )
    assert identical == 1 > small_edit > 0.7 > large_edit > 0.2 > disjoint == 0


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(spark):
    first, second = prose(1, 500), prose(2, 500)
    reordered, repeated = compute_similarities(
        spark, [(f"{first} {second}", f"{second} {first}"), (first, f"{first} " * 4)]
    )
    assert 0.2 < reordered < 0.8
    assert repeated < 0.3


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
