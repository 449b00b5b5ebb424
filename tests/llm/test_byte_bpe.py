"""Test SentencePiece encoding against tiktoken, and round-trip decoding to bytes."""

import random

import pytest
import tiktoken

from hirestream.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    load_vocabulary,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    find_overwritten_columns,
    with_conflicting_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def assert_matches_tiktoken(spark, vocabulary, texts):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    actual = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary).collect()
    for text, row in zip(texts, actual, strict=True):
        matches = (
            row.token_ids == encoder.encode_ordinary(text or "")
            and row.decoded == (text or "").encode()
        )
        assert matches, ascii(text[:100])
    assert find_overwritten_columns(actual[0]) == set()


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rng = random.Random(0)
    parts = [
        *" \n\t\r\x0b\x1c\x1f\x85\xa0᠎ 　",
        "'s",
        "'LL",
        "the",
        "é",
        "١",
        "²",
        "😀",
        "▁",
        "!",
        "7",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|> <unk> <s>",
        "a" * 20_001,
        " " * 5_000,
        prose(1, 100_000),
    ]
    assert_matches_tiktoken(spark, load_vocabulary(), texts)


def test_word_boundaries_match_tiktoken_for_recent_unicode_characters(spark):
    # Letters and digits from Unicode 16 and later, plus an unassigned code point.
    chars = "\u1c89\U00010d4a\U00010d40\u088f\ua7ce\U000323b0\U00011de0\u0378"
    texts = [f"{char}'s a{char}'ll 1{char}'d {char}!  \n {char}" for char in chars]
    assert_matches_tiktoken(
        spark, load_vocabulary(), [*texts, prose(1, 2_000) + " ".join(texts)]
    )


def test_ties_merge_leftmost_first_and_whole_tokens_skip_merging(spark):
    vocabulary = [*SINGLE_BYTES, b"aa", b"bc", b"ab", b"xyz", b""]
    assert_matches_tiktoken(spark, vocabulary, ["aaa", "aaaaa", "abc", "xyz", "xyzxyz"])


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], [195], None, [1, None], [256], [-1]]
    df = spark.createDataFrame(
        [(ids, "old") for ids in id_lists], "token_ids array<int>, decoded string"
    ).coalesce(1)
    assert [row.decoded for row in decode_tokens(df, SINGLE_BYTES).collect()] == [
        b"hi",
        b"",
        b"\xc3",
        *[None] * 4,
    ]


def test_empty_input_returns_no_tokens(spark):
    assert (
        decode_tokens(
            encode_texts(make_documents(spark, []), SINGLE_BYTES), SINGLE_BYTES
        ).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        load_vocabulary(str(tmp_path / "ranks"))
