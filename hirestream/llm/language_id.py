"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter sized to hold its typical n-grams. Filters are stored in groups of
eight that share a size and hash functions, with one bit per language in each cell, so the AND of an
n-gram's cells is a bitmask of the languages that contain it. To classify a text, hits are counted
per language and corrected for the false positive rate, and the language with the highest hit rate
is selected.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bitmap_construct_agg,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from hirestream.llm.corpus import pack_columns, save_step, unpack_columns
from hirestream.llm.hashing import (
    Runs,
    to_code_points,
    chunk_texts,
    map_texts,
    mix64,
    sanitize_text,
    struct_array,
)

UNDETERMINED = "und"

_ORDERS = (3, 5)
# Syllabic and logographic scripts. Their trigrams rarely repeat, so they use unigrams and
# bigrams instead.
_LARGE_ALPHABETS = (
    (0x1200, 0x139F),  # Ethiopic
    (0x1400, 0x167F),  # Canadian syllabics
    (0x3000, 0xA4CF),  # Kana, Han and Yi
    (0xA500, 0xA63F),  # Vai
    (0xAC00, 0xFAFF),  # Hangul and Han variants
    (0x12000, 0x1467F),  # Cuneiform and hieroglyphs
    (0x17000, 0x1B2FF),  # Tangut, Khitan, old Kana and Nushu
    (0x20000, 0x3FFFF),  # Rare Han
)
_BLANK = np.uint32(32)
_NUM_HASHES = 3
# Ten cells per n-gram keep the false positive rate under 2%.
_CELLS_PER_NGRAM = 10
_MIN_CELL_BITS = 20
# Keep a language's most frequent n-grams, including ties, until they cover this fraction of its occurrences.
_COVERAGE = 0.99
# Below this ratio of its frequency in another language, an n-gram is treated as noise from quotes or bad labels.
_MIN_RATIO = 0.2
_HELD_OUT_ONE_IN = 5
# The filters are sent to every task and take at least 128 KB per language.
_MAX_LANGUAGES = 512
# Bounds the broadcast table of duplicate hashes to this many rows, each with up to 256 one-byte tags.
_REPEAT_BUCKETS = 2**16
_PENDING_COUNTS = 2**20
# Number of bits in a Spark aggregate bitmap.
_BITMAP_CELLS = 2**15


class LanguageFilters(NamedTuple):
    """Per-language Bloom filters, ordered by descending amount of training text.

    Bit ``i % 8`` of ``cells[i // 8]`` is the filter for ``languages[i]``. ``held_out_scores`` holds
    each language's score on its own held-out texts.
    """

    languages: list[str]
    cells: list[np.ndarray]
    false_positive_rates: np.ndarray
    held_out_scores: np.ndarray | float = 1.0


class _NgramCounts(NamedTuple):
    """N-gram hashes with their total counts (``uses``) and their counts in ``held_out`` texts."""

    grams: np.ndarray
    uses: np.ndarray
    held_out: np.ndarray


def _extract_letters(chars: Runs, is_letter: np.ndarray) -> Runs:
    """Keep the characters flagged by ``is_letter``, with a single space before, between and after their runs."""
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[chars.bounds[:-1]] = True
    return Runs(np.where(is_letter, chars.values, _BLANK), chars.bounds).where(
        keep_mask
    )


def _letter_ngrams(texts: list[str]) -> list[Runs]:
    """Return 32-bit n-gram hashes for each order, over lowercase letters with single spaces between words."""
    chars = to_code_points([text.lower() for text in texts])
    codes = chars.values
    is_letter = np.char.isalpha(codes.view("U1"))
    in_large_alphabet = np.logical_or.reduce(
        [(codes >= first) & (codes <= last) for first, last in _LARGE_ALPHABETS]
    )
    small_alphabet_chars = _extract_letters(chars, is_letter & ~in_large_alphabet)
    ngrams = [small_alphabet_chars.ngrams(order) for order in _ORDERS]
    if in_large_alphabet.any():
        large_alphabet_chars = _extract_letters(chars, is_letter & in_large_alphabet)
        ngrams += [
            large_alphabet_chars.where(large_alphabet_chars.values != _BLANK).ngrams(1),
            large_alphabet_chars.ngrams(2),
        ]
    return [
        Runs((values >> np.uint64(32)).astype(np.uint32), bounds)
        for values, bounds in ngrams
    ]


def _bloom_indices(ngrams: np.ndarray, size: int) -> list[np.ndarray]:
    """Return each n-gram's cell indices using multiply-shift hashing. ``size`` must be a power of two."""
    multipliers = mix64(np.arange(_NUM_HASHES)).astype(np.uint32) | np.uint32(1)
    return [
        (ngrams * multiplier) >> np.uint32(32 - (size - 1).bit_length())
        for multiplier in multipliers
    ]


def _lookup_by_language(
    languages: list[str], values: list, language_col: str = "lang"
) -> Column:
    return map_from_arrays(lit(languages).cast("array<string>"), lit(values))[
        col(language_col)
    ]


def _distinct_texts(df: DataFrame) -> DataFrame:
    """Deduplicate on ``lang`` and ``text``, shuffling only the candidate duplicates.

    Duplicate hashes are stored as just a bucket and a tag, which bounds the broadcast size for any
    corpus. Candidates are compared in full, so a false positive never drops a text.
    """
    hashed = df.withColumn("hash", xxhash64("lang", "text"))
    bucket = pmod("hash", lit(_REPEAT_BUCKETS))
    tag = shiftright("hash", 56).cast("byte")
    duplicates = hashed.groupBy("hash").count().where(col("count") > 1)
    lookup = broadcast(
        save_step(
            duplicates.groupBy(bucket.alias("bucket")).agg(
                collect_set(tag).alias("tags")
            )
        )
    )
    is_candidate = (bucket == col("bucket")) & array_contains("tags", tag)
    unique, candidates = (
        hashed.join(lookup, is_candidate, how).drop("hash")
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(candidates.distinct())


def _chunk_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, _NgramCounts]]:
    """Yield the language and n-gram counts for each chunk of texts."""
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            lang_mask = pc.equal(batch["lang"], language)
            for held_out in (False, True):
                for texts in chunk_texts(
                    batch["text"].filter(
                        pc.and_(lang_mask, pc.equal(batch["held_out"], held_out))
                    )
                ):
                    for runs in _letter_ngrams(texts):
                        ngrams, counts = np.unique(runs.values, return_counts=True)
                        counts = counts.astype(np.int32)
                        yield language, _NgramCounts(ngrams, counts, counts * held_out)


def _merge_counts(partials: list[_NgramCounts]) -> _NgramCounts:
    table = pa.table(
        [np.concatenate(column) for column in zip(*partials, strict=True)],
        names=_NgramCounts._fields,
    )
    sums = table.group_by("grams", use_threads=False).aggregate(
        [("uses", "sum"), ("held_out", "sum")]
    )
    return _NgramCounts(
        *(sums[name].to_numpy() for name in ("grams", "uses_sum", "held_out_sum"))
    )


def _merged_count_batches(
    pending: dict[str, list[_NgramCounts]],
) -> Iterator[pa.RecordBatch]:
    for language, partials in pending.items():
        ngrams, counts, held_out = _merge_counts(partials)
        # Sort by count so most adjacent rows differ only in their n-gram, which improves shuffle compression.
        order = np.lexsort((held_out, counts))
        columns = {
            "gram": ngrams[order].astype(np.int64),
            "count": counts[order],
            "held_out": held_out[order],
        }
        yield pa.record_batch({"lang": pa.repeat(language, len(order)), **columns})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts per language in the Python worker, using bounded memory."""
    pending, pending_size = defaultdict(list), 0
    for language, counts in _chunk_counts(batches):
        pending[language].append(counts)
        pending_size += len(counts.grams)
        if pending_size > _PENDING_COUNTS:
            for partials in pending.values():
                partials[:] = [_merge_counts(partials)]
            pending_size = sum(len(merged.grams) for (merged,) in pending.values())
            if pending_size > _PENDING_COUNTS // 2:
                yield from _merged_count_batches(pending)
                pending, pending_size = defaultdict(list), 0
    yield from _merged_count_batches(pending)


def _select_typical_ngrams(counts: DataFrame, total: Column) -> DataFrame:
    """Select the n-grams for each language's filter.

    ``hits`` is an n-gram's held-out count if it meets the minimum count without the held-out texts, else 0.
    """
    by_count_desc = Window.partitionBy("lang").orderBy(desc("count"))
    histogram = counts.groupBy("lang", "count").agg(F.sum("count").alias("uses"))
    cutoffs = histogram.withColumn(
        "covered", F.sum("uses").over(by_count_desc) / total
    ).where(col("covered") >= _COVERAGE)
    min_counts = dict(cutoffs.groupBy("lang").agg(F.max("count")).collect())
    min_count = _lookup_by_language(list(min_counts), list(min_counts.values()))
    hits = when(col("count") - col("held_out") >= min_count, col("held_out")).otherwise(
        0
    )
    return (
        counts.where(col("count") >= min_count)
        .withColumn("share", col("count") / total)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .where(col("share") >= _MIN_RATIO * col("highest"))
        .select("lang", "gram", hits.alias("hits"))
    )


def _build_bitmaps(
    typical_ngrams: DataFrame, filter_sizes: dict[str, int]
) -> DataFrame:
    """Build each language's Bloom filter as bitmap segments, each with a ``start`` offset and its ``bits``."""

    def hash_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                ngrams = (
                    batch["gram"]
                    .filter(pc.equal(batch["lang"], language))
                    .to_numpy()
                    .astype(np.uint32)
                )
                cells = np.concatenate(
                    _bloom_indices(ngrams, filter_sizes[language])
                ).astype(np.int64)
                yield pa.record_batch(
                    {"lang": pa.repeat(language, len(cells)), "cell": cells}
                )

    bit_position = col("cell") % _BITMAP_CELLS
    cells = typical_ngrams.select("lang", "gram").mapInArrow(
        hash_to_cells, "lang string, cell long"
    )
    segments = cells.groupBy("lang", (col("cell") - bit_position).alias("start"))
    return segments.agg(bitmap_construct_agg(bit_position).alias("bits"))


def train_language_filters(labelled_docs: DataFrame) -> LanguageFilters:
    """Train the filters on the ``text`` and ``lang`` of all rows. Raise ``ValueError`` above 512 languages.

    Rows with a null or ``und`` ``lang``, or with no letters in their text, are ignored. Texts are
    deduplicated per language so that duplicates do not skew the counts. If there are no usable rows,
    the result has no languages.

    A language's held-out score is the pooled score of one fifth of its texts against the n-grams
    learned from the rest. It defaults to 1 if there are too few texts to produce a hit.

    ``labelled_docs`` is read three times, so materialize it first if it is expensive or nondeterministic.
    """
    texts = labelled_docs.where(col("lang") != UNDETERMINED).select(
        "lang", sanitize_text("text").alias("text")
    )
    texts = _distinct_texts(texts).withColumn(
        "held_out", xxhash64("text") % _HELD_OUT_ONE_IN == 0
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, gram long, count long, held_out long"
    )
    sums = (F.sum(name).alias(name) for name in ("count", "held_out"))
    # Counts are already pre-aggregated per task, so repartition first to skip map-side hash aggregation.
    counts = save_step(
        partial_counts.repartition("lang", "gram").groupBy("lang", "gram").agg(*sums)
    )
    totals = counts.groupBy("lang").agg(
        F.sum("count").alias("total"), F.sum("held_out").alias("held_out")
    )
    totals = totals.orderBy(desc("total"), "lang").take(_MAX_LANGUAGES + 1)
    if len(totals) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values.")
    languages = [row.lang for row in totals]
    filters = LanguageFilters(
        languages, [], np.zeros(len(languages)), np.ones(len(languages))
    )
    if not languages:
        return filters

    typical_ngrams = save_step(
        _select_typical_ngrams(
            counts, _lookup_by_language(languages, [row.total for row in totals])
        )
    )
    cell_bits = [_MIN_CELL_BITS] * ((len(languages) + 7) // 8)
    for language, num_ngrams, hits in (
        typical_ngrams.groupBy("lang").agg(count("*"), F.sum("hits")).collect()
    ):
        lang_index = languages.index(language)
        cell_bits[lang_index // 8] = max(
            cell_bits[lang_index // 8], (num_ngrams * _CELLS_PER_NGRAM).bit_length()
        )
        if hits:
            filters.held_out_scores[lang_index] = hits / totals[lang_index].held_out
    filters.cells.extend(np.zeros(2**bits, np.uint8) for bits in cell_bits)

    filter_sizes = {
        language: len(filters.cells[lang_index // 8])
        for lang_index, language in enumerate(languages)
    }
    fill_ratios = np.zeros(len(languages))
    for language, start, bitmap in _build_bitmaps(
        typical_ngrams, filter_sizes
    ).collect():
        lang_index, bits = languages.index(language), np.unpackbits(
            np.frombuffer(bitmap, np.uint8), bitorder="little"
        )
        filters.cells[lang_index // 8][start : start + _BITMAP_CELLS] |= (
            bits << lang_index % 8
        )
        fill_ratios[lang_index] += bits.sum() / filter_sizes[language]
    return filters._replace(false_positive_rates=fill_ratios**_NUM_HASHES)


def _predict(texts: list[str], filters: LanguageFilters) -> pa.Array:
    mask_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    hits = np.zeros((len(texts), len(filters.cells), 8))
    num_ngrams = np.zeros(len(texts))
    for ngrams in _letter_ngrams(texts):
        num_ngrams += ngrams.sizes()
        probes = {
            size: _bloom_indices(ngrams.values, size)
            for size in set(map(len, filters.cells))
        }
        offsets = ngrams.owners() * np.uint32(256)
        for group_index, cells in enumerate(filters.cells):
            masks = np.bitwise_and.reduce(
                [cells.take(probe) for probe in probes[len(cells)]]
            )
            mask_counts = np.bincount(
                offsets + masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits[:, group_index] += mask_counts @ mask_bits

    fp_rates = filters.false_positive_rates
    hit_rates = (
        hits.reshape(len(texts), 8 * len(filters.cells))[:, : len(fp_rates)]
        / np.maximum(num_ngrams, 1)[:, None]
    )
    # The extra column represents "undetermined". It never outranks a language, as argmax returns the first tie.
    scores = np.column_stack(
        [np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1), np.zeros(len(texts))]
    )
    best_indices = np.where(num_ngrams > 0, scores.argmax(axis=1), len(fp_rates))
    return struct_array(
        lang=pa.array([*filters.languages, UNDETERMINED]).take(best_indices),
        score=scores.max(axis=1),
    )


def _with_prediction(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    prediction = map_texts(
        lambda texts: _predict(texts, filters), "text", "lang string, score double"
    )
    return pack_columns(docs, guess=prediction)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction (0 to 1) of the text's n-grams that match that language.

    Each row is scored from its full ``text`` alone, without a shuffle. Ties go to the language with
    more training text. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the filters have no languages. Existing columns with these two names are overwritten. Other
    columns and duplicate rows are preserved, and empty input produces empty output.
    """
    return unpack_columns(
        _with_prediction(docs, filters),
        lang_pred=col("guess.lang"),
        score=col("guess.score"),
    )


def keep_identified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Keep the rows that match a trained language, and set ``lang`` to that language.

    A text matches if it scores at least ``min_score`` times the language's held-out score. This
    calibrates the threshold for languages whose n-grams rarely repeat.
    """
    thresholds = np.full(len(filters.languages), min_score) * filters.held_out_scores
    meets_threshold = col("guess.score") >= _lookup_by_language(
        filters.languages, thresholds.tolist(), "guess.lang"
    )
    is_identified = (col("guess.lang") != UNDETERMINED) & meets_threshold
    return unpack_columns(
        _with_prediction(docs, filters).where(is_identified), lang=col("guess.lang")
    )
