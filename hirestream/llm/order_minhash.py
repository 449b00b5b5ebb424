"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), in built-in functions.

Plain MinHash sees a set, so it misses moved and repeated passages. Here each k-mer (a run of k
words) is numbered by its occurrence. Each slot of the fingerprint selects the few that are least
in the slot's random order, and hashes them in the order in which the text has them. A slot thus
agrees only if content, repetitions and order agree, which makes likeness follow edit distance.

The slots' orders are rotations of one hash order, so one sort serves all slots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hirestream.llm.arrays import count_below, let
from hirestream.llm.corpus import split_words

_SLOT_DIGITS = 8
# An entry is one sortable number: a hash in its high half and a place in the text in its low half.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


def _hash_of(entry: Column) -> Column:
    return entry.bitwiseAND(~_POSITION_MASK)


def _pack_entry(hashed: Column, place: Column) -> Column:
    return _hash_of(hashed).bitwiseOR(place)


def _sorted_kmers(tokens: Column, k: int) -> Column:
    """An entry per k-mer, sorted, so that equal k-mers stand together in text order."""

    def kmer(start: Column) -> Column:
        return _pack_entry(
            xxhash64(
                *(get(tokens, start + step if step else start) for step in range(k))
            ),
            start,
        )

    return sort_array(
        transform(sequence(lit(0), greatest(size(tokens) - k, lit(0))), kmer)
    )


def _ranked_occurrences(kmers: Column) -> Column:
    """An entry per k-mer and occurrence number, in the order of their common hash."""

    def numbered(entry: Column, at: Column) -> Column:
        kmer = _hash_of(entry)
        occurrence = when(
            get(kmers, at - 1) >= kmer, at - count_below(kmers, kmer)
        ).otherwise(0)
        return _pack_entry(xxhash64(kmer, occurrence), entry.bitwiseAND(_POSITION_MASK))

    return sort_array(transform(kmers, numbered))


def _slot_hash(ranked: Column, origin: Column, picks: int) -> Column:
    """The hash of the ``picks`` entries that come first from ``origin`` on, taken in text order."""

    def by_place(entry: Column) -> Column:
        return shiftleft(entry, _POSITION_BITS).bitwiseOR(
            shiftrightunsigned(entry, _POSITION_BITS)
        )

    least = let(
        count_below(ranked, origin),
        lambda first: array(
            *(ranked[(first + step) % size(ranked)] for step in range(picks))
        ),
    )
    in_text_order = transform(
        sort_array(transform(least, by_place)),
        lambda both: both.bitwiseAND(_POSITION_MASK),
    )
    return lpad(
        F.hex(xxhash64(in_text_order).bitwiseAND(_POSITION_MASK)), _SLOT_DIGITS, "0"
    )


def order_minhash(
    text: Column | str, k: int = 2, picks: int = 2, slots: int = 32
) -> Column:
    """The fingerprint of a whole text: eight hex digits for each of ``slots`` tuples of ``picks`` k-mers.

    Only the words count, not the white space between them. A text of fewer than ``k`` words is one
    k-mer, so null, empty and blank texts share one fingerprint. The cost is n log n in the words.
    """
    if min(k, picks, slots) < 1:
        raise ValueError("k, picks and slots must be positive.")
    origins = array(
        *(lit(slot * 2**64 // slots - 2**63).cast("long") for slot in range(slots))
    )
    ranked = let(
        let(split_words(text), lambda tokens: _sorted_kmers(tokens, k)),
        _ranked_occurrences,
    )
    hashes = let(
        ranked,
        lambda entries: transform(
            origins, lambda origin: _slot_hash(entries, origin, picks)
        ),
    )
    return array_join(hashes, "")


def fingerprint_documents(
    docs: DataFrame, k: int = 2, picks: int = 2, slots: int = 32
) -> DataFrame:
    """Add ``fingerprint``, the ``order_minhash`` of ``text``, in place of any column of that name.

    Each row is handled on its own without a shuffle, so null ids and repeated rows pass through.
    Null and empty texts share one fingerprint, long ones count whole, and an empty table stays empty.
    """
    return docs.withColumn("fingerprint", order_minhash("text", k, picks, slots))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of slots, from 0 to 1, in which two fingerprints agree; null if either is null."""
    ours, theirs = (
        regexp_extract_all(side, lit(f".{{{_SLOT_DIGITS}}}"), 0)
        for side in (left, right)
    )
    agreements = zip_with(ours, theirs, lambda one, other: one.eqNullSafe(other))
    return let(
        agreements,
        lambda slots: try_divide(
            array_size(array_remove(slots, False)), array_size(slots)
        ),
    )
