"""Vectorised word and n-gram hashing for operators that process Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hirestream.llm.corpus import or_empty

# Chunks are sized so that their working arrays fit in the CPU cache. A fixed per-text overhead
# limits a chunk to 4,096 texts.
_CHUNK_BYTES = 2**18
_BYTES_PER_TEXT = 64

# SplitMix64 constants.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    for shift, multiplier in zip((30, 27), _MIXERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Runs(NamedTuple):
    """A ragged array of per-text values: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of values in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.uint32), self.sizes())

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each text where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def where(self, mask: np.ndarray) -> "Runs":
        """Keep only the values where ``mask`` is true."""
        return Runs(self.values[mask], sizes_to_offsets(self.tally(mask)))

    def ngrams(self, n: int) -> "Runs":
        """Compute a 64-bit hash of every ``n`` consecutive values within a text. The high bits are the best mixed."""
        count = len(self.values)
        padded = np.concatenate([self.values, np.zeros(n, self.values.dtype)])
        hashes = np.full(count, n, np.uint64)
        is_valid_start = np.ones(count + 1, bool)
        for offset in range(n):
            hashes += padded[offset : count + offset]
            hashes *= _GOLDEN
            if offset:
                is_valid_start[
                    np.maximum(self.bounds[1:] - offset, 0)[self.sizes() > 0]
                ] = False
        return Runs(
            hashes[is_valid_start[:count]],
            sizes_to_offsets(np.maximum(self.sizes() - n + 1, 0)),
        )


def to_code_points(texts: list[str]) -> Runs:
    """Convert each text to code points, padded with a space on each side."""
    encoded = "".join(f" {text} " for text in texts).encode("utf-32-le")
    return Runs(
        np.frombuffer(encoded, np.uint32),
        sizes_to_offsets([len(text) + 2 for text in texts]),
    )


def is_word_char(code_points: np.ndarray) -> np.ndarray:
    """Flag code points that are neither a space nor a control character from tab to carriage return."""
    return (code_points != 32) & ((code_points < 9) | (code_points > 13))


def word_lengths(chars: Runs) -> Runs:
    """Return the length, in code points, of each word in each text."""
    in_word = is_word_char(chars.values)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return Runs(
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(boundaries[::2], chars.bounds),
    )


def word_hashes(chars: Runs) -> Runs:
    """Compute a 64-bit hash of each word, weighting its code points by a pseudorandom multiplier per position."""
    lengths, bounds = word_lengths(chars)
    code_points = chars.values[is_word_char(chars.values)]
    starts = sizes_to_offsets(lengths)[:-1]
    positions = np.arange(len(code_points)) - np.repeat(starts, lengths)
    terms = mix64(np.arange(lengths.max(initial=0)))[positions] * (
        code_points + np.uint32(1)
    )
    return Runs(mix64(np.add.reduceat(terms, starts)), bounds)


def chunk_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield the texts in order, in chunks of about 256 KB. A text is never split, regardless of its length."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT)[:-1]
    split_indices = np.flatnonzero(np.diff(starts // _CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end].to_pylist()


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(or_empty(text))


def map_texts(
    func: Callable[[list[str]], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk of complete texts at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunk_texts(texts)])

    # Marked nondeterministic so that Catalyst does not duplicate the call in every filter and field that uses it.
    return arrow_udf(process_batch, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
