"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines within k word edits become equal after deleting at most k words from each. Each line emits
all such variants as hashed keys, lines are joined on those keys, and the edit distance is verified.
Three optimizations keep this linear in the corpus size without missing any matches:

* Exact duplicates are first reduced to their earliest occurrence.
* A line is expanded only if it shares a blocking key with another line; see ``_blocking_keys``.
* A deletion either shifts the following words left or leaves a placeholder, which represents a
  substitution. A key then bounds the distance between its lines, so each line is compared only with
  the earliest line that is close enough, rather than with all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from hirestream.llm.arrays import let, prefix_scan
from hirestream.llm.corpus import (
    WHITE_SPACE,
    replace_whitespace,
    document_key,
    join_by_document,
    pack_columns,
    save_step,
    unpack_columns,
    split_words,
)
from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import lookup_join, shuffle_lookup_join

_LENGTH_BITS = 4


def _blocking_keys(line: Column, word_count: Column, max_edits: int) -> Column:
    """Hash segments of a line so that any line within ``max_edits`` shares at least one hash.

    k edits leave one of k + 1 disjoint segments unchanged. That segment is either the line's suffix,
    or the s-th from the start and shifted by at most s words. Segments are sized for the shorter
    line, whose length is rounded down to limit the number of distinct widths.
    """

    def segment_width(shorter_length: Column) -> Column:
        dropped_bits = greatest(length(F.bin(shorter_length)) - _LENGTH_BITS, lit(0))
        rounded_length = shorter_length.bitwiseAND(
            call_function("shiftleft", lit(-1), dropped_bits)
        )
        return greatest((rounded_length / (max_edits + 1)).cast("int"), lit(1))

    def hash_segments(width: Column) -> Column:
        def take_words(text: Column, count: Column) -> Column:
            return call_function("substring_index", text, lit(" "), count)

        ends = [
            (index, (index + 1) * width + shift)
            for index in range(1, max_edits)
            for shift in range(-index, index + 1)
        ]
        inner_segments = [
            (index, take_words(take_words(line, end), -width)) for index, end in ends
        ]
        segments = [
            (0, take_words(line, width)),
            *inner_segments,
            (-1, take_words(line, -width)),
        ]
        return array(*(xxhash64(lit(index), segment) for index, segment in segments))

    widths = array_distinct(
        array(
            *(
                segment_width(word_count - deletions)
                for deletions in range(max_edits + 1)
            )
        )
    )
    return array_distinct(flatten(transform(widths, hash_segments)))


def _first_occurrences(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return each distinct line's first position (``doc``, ``line_no``) and blocking keys (``anchors``).

    This is the only step that processes the content of every line, so it works on
    whitespace-normalized text and avoids tokenizing it.
    """
    line = col("line")
    lines = (
        docs.select(
            "doc",
            posexplode(split(replace_whitespace(col("text"), keep="\n"), "\n")).alias(
                "line_no", "line"
            ),
        )
        .withColumn(
            "line",
            trim(
                when(line.contains("  "), regexp_replace(line, " +", " ")).otherwise(
                    line
                )
            ),
        )
        .withColumn(
            "count", octet_length(line) - octet_length(replace(line, lit(" "))) + 1
        )
    )
    blocking_keys = when(
        col("count") >= min_words, _blocking_keys(line, col("count"), max_edits)
    )
    hashed = lines.select(
        unhex(md5(line)).alias("digest"),
        struct(
            "doc",
            "line_no",
            blocking_keys.alias("anchors"),
            (line == "").alias("blank"),
        ).alias("first"),
    )
    first_occurrences = (
        hashed.groupBy("digest").agg(F.min("first").alias("first")).select("first.*")
    )
    return first_occurrences.where(~col("blank")).drop("blank")


def _find_candidate_lines(docs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the distinct lines that share a blocking key with another line, with a ``rank`` in corpus order."""
    line_keys = first_occurrences.select(
        "doc", "line_no", explode("anchors").alias("anchor")
    )
    shared_keys = save_step(
        line_keys.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    positions = shuffle_lookup_join(
        line_keys, shared_keys.hint("shuffle_hash"), ["anchor"], "left_semi"
    ).groupBy("doc")
    positions = save_step(positions.agg(collect_set("line_no").alias("line_nos")))

    def select_lines(lines: Column) -> Column:
        return transform(
            "line_nos", lambda i: struct(i.alias("line_no"), lines[i].alias("line"))
        )

    candidates = join_by_document(docs, positions).select(
        "doc", inline(let(split("text", "\n"), select_lines))
    )
    ordered = candidates.distinct().orderBy("doc", "line_no")
    return ordered.withColumn("rank", monotonically_increasing_id())


def _deletion_variants(tokens: Column, max_edits: int) -> Column:
    """Generate a ``key`` for every way to delete up to ``max_edits`` words.

    ``closed`` is how many of a variant's ``edits`` leave no placeholder. A key is the XOR of one hash
    per (word, position) pair. A deletion changes its own term and, if it leaves no placeholder, shifts
    all later words. Prefix XORs of those shifts are precomputed, so each key takes constant time.
    """

    def hash_token(token: Column, position: Column) -> Column:
        return xxhash64(token, position)

    def make_variant(
        key: Column, next_position: Column, shift: Column, edits: int
    ) -> Column:
        fields = {
            "key": key,
            "rest": next_position,
            "closed": shift,
            "edits": lit(edits),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def scan_shift_deltas(shift: int) -> Column:
        deltas = transform(
            tokens,
            lambda t, i: hash_token(t, i - shift).bitwiseXOR(
                hash_token(t, i - shift - 1)
            ),
        )
        return let(deltas, lambda values: prefix_scan(values, Column.bitwiseXOR))

    def expand_variant(parent: Column, shift_table: Column, edits: int) -> Column:
        def delete_at(i: Column) -> Column:
            shift = parent["closed"]
            prefix_xors = shift_table[parent["closed"]]
            base_key = parent["key"].bitwiseXOR(hash_token(tokens[i], i - shift))
            shifted_key = base_key.bitwiseXOR(element_at(prefix_xors, -1)).bitwiseXOR(
                prefix_xors[i]
            )
            placeholder_key = base_key.bitwiseXOR(hash_token(lit(" "), i - shift))
            return array(
                make_variant(shifted_key, i + 1, shift + 1, edits),
                make_variant(placeholder_key, i + 1, shift, edits),
            )

        positions = when(
            parent["rest"] < size(tokens), sequence(parent["rest"], size(tokens) - 1)
        )
        return flatten(transform(coalesce(positions, array()), delete_at))

    def expand_level(level: Column, shift_table: Column, edits: int) -> Column:
        return flatten(
            transform(level, lambda parent: expand_variant(parent, shift_table, edits))
        )

    def generate_variants(line_key: Column, shift_table: Column) -> Column:
        levels = [array(make_variant(line_key, lit(0), lit(0), 0))]
        for edits in range(1, max_edits + 1):
            levels.append(expand_level(levels[-1], shift_table, edits))
        return concat(*levels)

    line_hash = aggregate(
        transform(tokens, hash_token),
        lit(0).cast("long"),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    shift_scans = array(*(scan_shift_deltas(shift) for shift in range(max_edits)))
    return let(
        line_hash,
        lambda line_key: let(
            shift_scans, lambda shift_table: generate_variants(line_key, shift_table)
        ),
    )


def _within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two non-empty arrays are within ``max_edits``, using banded Levenshtein distance."""
    offsets = range(-max_edits, max_edits + 1)

    def next_row(previous_row: Column, i: Column) -> Column:
        row = []
        for j, offset in enumerate(offsets):
            costs = [
                previous_row[j]
                + when(left[i] == get(right, i + offset), 0).otherwise(1)
            ]
            costs += [previous_row[j + 1] + 1] if offset < max_edits else []
            costs += [row[-1] + 1] if row else []
            row.append(least(*costs))
        return array(*row)

    first_row = lit([offset if offset >= 0 else max_edits + 1 for offset in offsets])
    last_row = aggregate(sequence(lit(0), size(left) - 1), first_row, next_row)
    return get(last_row, size(right) - size(left) + max_edits) <= max_edits


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of candidate lines that are within ``max_edits`` of an earlier candidate."""
    neighbourhood = let(
        split_words("line"), lambda tokens: _deletion_variants(tokens, max_edits)
    )
    variants = save_step(candidates.select("rank", inline(neighbourhood)).drop("rest"))

    # A variant with a remaining edit budget of n can match one with at most n deletions that left no placeholder.
    min_rank_by_budget = [
        F.min(when(col("closed") <= budget, col("rank")))
        for budget in range(max_edits + 1)
    ]
    keys = variants.groupBy("key").agg(
        array(*min_rank_by_budget).alias("earliest"), F.max("rank").alias("latest")
    )
    shared_keys = save_step(
        keys.where(col("earliest")[max_edits] < col("latest")).drop("latest")
    )
    pairs = (
        shuffle_lookup_join(
            variants, shared_keys.hint("shuffle_hash"), ["key"], "inner"
        )
        .select("rank", col("earliest")[max_edits - col("edits")].alias("partner"))
        .where(col("partner") < col("rank"))
        .groupBy("rank")
        .agg(F.min("partner").alias("partner"))
    )

    partners = candidates.select(
        col("rank").alias("partner"), col("line").alias("partner_line")
    )
    line_pairs = lookup_join(save_step(pairs), partners, "partner", "inner").join(
        candidates, "rank"
    )
    is_match = let(
        split_words("line"),
        lambda a: let(
            split_words("partner_line"),
            lambda b: _within_edit_distance(a, b, max_edits),
        ),
    )
    return line_pairs.where(is_match).select("doc", "line_no")


def _filter_lines(lines: Column, kept_line_nos: Column) -> Column:
    """Rebuild ``text`` from ``kept_line_nos`` and all blank lines. ``n_lines`` counts the non-blank input lines."""

    def rebuild_text(blank_line_nos: Column) -> Column:
        selected = transform(
            sort_array(concat(kept_line_nos, blank_line_nos)), lambda i: lines[i]
        )
        return struct(
            concat_ws("\n", selected).alias("text"),
            (size(lines) - size(blank_line_nos)).alias("n_lines"),
        )

    blank_positions = transform(
        lines, lambda line, i: when(ltrim(line, lit(WHITE_SPACE)) == "", i)
    )
    return let(array_compact(blank_positions), rebuild_text)


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5, drop_emptied: bool = False
) -> DataFrame:
    """Remove each line of ``text`` that duplicates an earlier line in the same or another document.

    Lines are split on ``\\n`` and compared by their words. Two lines are duplicates if they are equal,
    or if both have at least ``min_words`` words and differ by at most ``max_edits`` word insertions,
    deletions or substitutions. The earlier line may itself be removed. A line of n words has about
    (2n)^k / k! variants for k edits, so ``max_edits`` above 1 is only practical for short lines.

    All rows are returned with ``n_lines`` (non-blank input lines), ``n_exact_removed`` and
    ``n_near_removed``, overwriting any columns with those names. Lines are ordered by ``doc_id`` (nulls
    last, ties broken by text hash) and then by line number. Rows with the same id and text are treated
    as one document and get the same result. Blank lines and null texts are preserved.
    If ``drop_emptied`` is set, rows with no remaining words are dropped. Lines are compared in full
    regardless of length, other columns are preserved, and empty input produces empty output.
    """
    if not 0 < max_edits < min_words:
        raise ValueError("max_edits must be positive and less than min_words.")
    texts = docs.select(document_key().alias("doc"), "text")
    first_occurrences = save_step(_first_occurrences(texts, max_edits, min_words))
    near_duplicates = _find_near_duplicates(
        save_step(_find_candidate_lines(texts, first_occurrences)), max_edits
    )

    positions = union_by_name(
        [
            first_occurrences.drop("anchors"),
            near_duplicates.withColumnRenamed("line_no", "near_no"),
        ]
    )
    doc_results = positions.groupBy("doc").agg(
        array_except(collect_list("line_no"), collect_list("near_no")).alias("kept"),
        F.count("line_no").alias("n_first"),
        F.count("near_no").alias("n_near"),
    )
    how = "inner" if drop_emptied else "left"
    joined = join_by_document(
        pack_columns(docs, doc=document_key()), save_step(doc_results), how
    )
    joined = joined.fillna(0, ["n_first", "n_near"]).withColumn(
        "left",
        let(
            split("row.text", "\n"),
            lambda lines: _filter_lines(lines, coalesce("kept", array())),
        ),
    )
    has_text = col("row.text").isNotNull()
    n_lines = when(has_text, col("left.n_lines")).otherwise(0).cast("long")
    return unpack_columns(
        joined,
        text=when(has_text, col("left.text")),
        n_lines=n_lines,
        n_exact_removed=n_lines - col("n_first"),
        n_near_removed=col("n_near"),
    )
