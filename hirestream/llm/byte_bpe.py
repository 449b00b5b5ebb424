"""Byte-level BPE tokenization using a SentencePiece model built directly from a rank table.

SentencePiece merges the adjacent pair whose merged piece scores highest, the leftmost on a tie.
With one character per byte, negated ranks as scores and no normalisation, this is byte-level BPE.
"""

import base64
import os
import struct
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from hirestream.llm.corpus import pack_columns, unpack_columns
from hirestream.llm.hashing import sizes_to_offsets, chunk_texts, sanitize_text
from hirestream.schemas import BINARY, INT, select_fields, build_schema

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Map byte b to U+0100 + b. These are all letters, so SentencePiece gives none of them special meaning.
_BYTE_LETTERS = {byte: 0x100 + byte for byte in range(256)}
_CACHED_PRETOKENS = 2**17
_ID_BYTES = 4
_UNASSIGNED = "Cn"

# Field numbers and enum values from the SentencePiece model protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TYPE_UNKNOWN, _TYPE_BPE = 2, 2


def load_vocabulary(path: str | None = None) -> list[bytes]:
    """Load a ``.tiktoken`` file's tokens in rank order. Defaults to the 50k file in ``$TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )
    entries = (
        line.rpartition(b" ") for line in vocab_path.read_bytes().splitlines() if line
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, _, rank in entries}
    if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
        raise ValueError(f"The ranks in {vocab_path} must run from 0 without gaps.")
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) < 256:
        raise ValueError(f"{vocab_path} must have a token for each of the 256 bytes.")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_LETTERS)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def sentencepiece_model(vocabulary: Sequence[bytes]) -> bytes:
    """Build a serialised BPE model whose piece ids are the token ranks.

    The format requires an unknown piece and forbids empty pieces. Both get placeholder names that
    cannot collide with any mapped byte sequence.
    """
    pieces = [
        _encode_field(_PIECE_TEXT, (_bytes_to_unicode(token) or f"<{rank}>").encode())
        + _encode_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(vocabulary)
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>") + _encode_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_options = (
        _ADD_DUMMY_PREFIX,
        _REMOVE_EXTRA_WHITESPACES,
        _ESCAPE_WHITESPACES,
    )
    normalizer = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(option, 0) for option in disabled_options
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _TYPE_BPE))
        + _encode_field(_MODEL_NORMALIZER, normalizer)
    )


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that splits a text into pre-tokens.

    ``regex`` is the faster engine, but it recognises newer Unicode letters and digits than the public
    tokenizers do. The rare texts with a code point that Python reports as unassigned fall back to ``tokenizers``.
    """
    fast_pattern = regex.compile(pattern)
    fallback_splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    )

    def pretokenize(text: str) -> list[str]:
        is_plain = text.isascii() or text.replace("\n", " ").isprintable()
        if is_plain or _UNASSIGNED not in map(unicodedata.category, set(text)):
            return fast_pattern.findall(text, concurrent=False)
        return [pretoken for pretoken, _ in fallback_splitter.pre_tokenize_str(text)]

    return pretokenize


def _decode_batch(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()).astype(
        np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, tokens.take(valid_ids), mask=id_lists.is_null()
        ),
        b"",
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Sequence[bytes],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the ranks of its tokens, without a shuffle.

    With ``round_trip``, also add ``decoded`` as ``decode_tokens`` would, but in the same worker.

    Each row is encoded independently and in full, so duplicate rows are preserved. A null or empty
    text has no tokens, and special token strings are treated as ordinary text. Other columns pass
    through, nulls included, unless an output column has the same name. Empty input gives empty output.
    """
    tokens = pa.array(vocabulary, pa.binary())
    model = sentencepiece_model(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pretokenize = _build_pretokenizer(pattern)
        unk_id = processor.unk_id()

        @lru_cache(_CACHED_PRETOKENS)
        def encode_pretoken(pretoken: str) -> bytes:
            # A pre-token that is in the vocabulary becomes one token, even if no merge sequence produces it.
            piece = _bytes_to_unicode(pretoken.encode())
            piece_id = processor.piece_to_id(piece)
            ids = processor.encode(piece) if piece_id == unk_id else [piece_id]
            return struct.pack(f"{len(ids)}i", *ids)

        for batch in batches:
            row_offset = 0
            for texts in chunk_texts(batch["text"]):
                packed_ids = [
                    b"".join(map(encode_pretoken, pretokenize(text))) for text in texts
                ]
                offsets = sizes_to_offsets(
                    [len(ids) // _ID_BYTES for ids in packed_ids]
                ).astype(np.int32)
                token_ids = pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(packed_ids), np.int32)
                )
                encoded = pa.record_batch(
                    {
                        "row": batch["row"].slice(row_offset, len(texts)),
                        "token_ids": token_ids,
                    }
                )
                yield (
                    encoded.append_column("decoded", _decode_batch(token_ids, tokens))
                    if round_trip
                    else encoded
                )
                row_offset += len(texts)

    output_types = {"token_ids": ArrayType(INT)} | (
        {"decoded": BINARY} if round_trip else {}
    )
    packed_df = pack_columns(docs, text=sanitize_text("text")).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    encoded_df = packed_df.mapInArrow(
        encode_batches,
        build_schema(select_fields(packed_df.schema, "row"), **output_types),
    )
    return unpack_columns(
        encoded_df, **{name: col(name) for name in output_types}
    ).drop("text")


def decode_tokens(df: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``. A partial text may not be valid UTF-8.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, decodes to
    null. Other columns pass through, but an existing ``decoded`` is overwritten.
    """
    tokens = pa.array(vocabulary, pa.binary())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "decoded", _decode_batch(batch["row"].field("token_ids"), tokens)
            )

    df = pack_columns(df)
    decoded_df = df.mapInArrow(decode_batches, build_schema(df.schema, decoded=BINARY))
    return unpack_columns(decoded_df, decoded=col("decoded"))
