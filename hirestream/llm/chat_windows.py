"""Format conversations as training windows that fit a token budget, using built-in Spark functions.

A turn is rendered as ``<turn>role<text>content</turn>`` plus a newline. Prefix sums of token
counts split a conversation into spans of whole turns. A window consists of the system turn, recent
history and one span. The loss mask covers only the span's assistant texts, so each is a training
target exactly once, even if it is repeated as history.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from hirestream.llm.arrays import let
from hirestream.llm.corpus import or_empty, save_step
from hirestream.operators.groups import union_by_name
from hirestream.operators.joins import lookup_join

_OPEN = "<turn>"
_SAYS = "<text>"
_CLOSE = "</turn>\n"
_AFTER_BRACKET = r"(\\*+(?:turn|text|/turn)>)"
_MARKER_TOKENS = 4
_SECTION = ("conversation", "section")


def escape(text: Column) -> Column:
    """Insert a backslash after the ``<`` of each turn marker, including markers that are already escaped."""
    return regexp_replace(text, f"<{_AFTER_BRACKET}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, rf"<\\{_AFTER_BRACKET}", "<$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per four letters or digits of a word, rounded up, and one per other non-space character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _with_turn_index(turns: DataFrame) -> DataFrame:
    """Add ``place``, each turn's zero-based index in its conversation, using one sort distributed across tasks."""
    partition_id = spark_partition_id()
    # Identical turns can go in any order, so break ties by input partition to spread them across tasks.
    sorted_turns = turns.withColumn("task", partition_id).orderBy(
        "conversation", *_turn_order(), "task"
    )
    sorted_turns = save_step(
        sorted_turns.withColumns(
            {"task": partition_id, "at": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_turns.groupBy("conversation", "task").agg(
        count("*").alias("count"), F.max("at").alias("last")
    )
    last_index = (
        F.sum("count").over(Window.partitionBy("conversation").orderBy("task")) - 1
    )
    offsets = save_step(
        partition_stats.select(
            "conversation", "task", (last_index - col("last")).alias("shift")
        )
    )
    turn_index = (col("at") + col("shift")).alias("place")
    return lookup_join(sorted_turns, offsets, ["conversation", "task"], "inner").select(
        *turns.columns, turn_index
    )


def _split_into_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Split long conversations into sections of ``section_turns`` turns, copying the system turn into each."""
    last_section = floor((count("*") - 1) / section_turns).alias("last_section")
    long_conversations = save_step(
        turns.groupBy("conversation").agg(last_section).where("last_section > 0")
    )
    unsplit_turns = lookup_join(turns, long_conversations, "conversation", "left_anti")
    indexed_turns = _with_turn_index(
        lookup_join(turns, long_conversations, "conversation", "inner")
    )

    def with_section(df: DataFrame, section: Column, copy: bool = False) -> DataFrame:
        return df.select(
            *turns.columns, section.alias("section"), lit(copy).alias("copy")
        )

    later_sections = explode(sequence(lit(1), "last_section"))
    system_copies = with_section(
        indexed_turns.where("place = 0 AND role = 'system'"), later_sections, copy=True
    )
    return union_by_name(
        [
            with_section(unsplit_turns, lit(0)),
            with_section(indexed_turns, floor(col("place") / section_turns)),
            system_copies,
        ]
    )


def _with_cumulative_lengths(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Render the turns and add prefix sums of their characters and tokens. Token sums exclude the system turn."""
    header = concat(lit(_OPEN), escape(col("role")), lit(_SAYS))
    sort_order = [desc("copy"), *_turn_order()]
    running_window = (
        Window.partitionBy(*_SECTION)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_system = (row_number().over(running_window) == 1) & (col("role") == "system")

    def get_system_value(value: Column) -> Column:
        return first(when(col("role") == "system", value).otherwise(0)).over(
            running_window
        )

    return (
        turns.repartition(*_SECTION)
        .withColumn("rendered", concat(header, escape(col("text")), lit(_CLOSE)))
        .withColumns(
            {
                "tokens": count_tokens(col("text")) + _MARKER_TOKENS,
                "chars": length("rendered"),
            }
        )
        .select(
            *_SECTION,
            "rendered",
            "tokens",
            "chars",
            when(col("role") == "assistant", length(header)).alias("target_at"),
            is_system.alias("is_system"),
            get_system_value(col("tokens")).alias("system_tokens"),
            (
                F.sum("tokens").over(running_window) - get_system_value(col("tokens"))
            ).alias("end"),
            (F.sum("chars").over(running_window) - col("chars")).alias("char_start"),
        )
        .withColumn("start", col("end") - col("tokens"))
    )


def _group_into_spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Group turns into spans that fit ``room``, the token budget remaining after the system turn.

    Frames of that size start every ``stride`` tokens, and each turn is assigned to the first frame
    that contains its end. A turn that starts before that frame becomes its own span.
    """
    remaining_budget = greatest(budget - col("system_tokens"), lit(budget // 4))
    stride = col("room") - least(lit(history), floor(col("room") / 2))
    frame = greatest(ceil((col("end") - col("room")) / stride), lit(0))
    fits_in_frame = col("is_system") | (col("start") >= frame * stride)
    turn = struct("start", "end", "char_start", "chars", "target_at", "rendered")
    return (
        turns.withColumn("room", remaining_budget)
        .groupBy(
            *_SECTION,
            "room",
            "system_tokens",
            frame.alias("frame"),
            fits_in_frame.alias("fits"),
        )
        .agg(
            sort_array(collect_list(when(~col("is_system"), turn))).alias("turns"),
            F.max(when(col("is_system"), col("rendered"))).alias("system"),
        )
    )


def _with_context(spans: DataFrame, history: int) -> DataFrame:
    """Add each span's ``window`` index, the ``system`` turn, and the preceding turns that fit (``before``)."""
    section_window = Window.partitionBy(*_SECTION).orderBy("frame", "fits")
    history_start = greatest(
        array_min("turns.start") - history, array_max("turns.end") - col("room")
    )
    indexed_spans = spans.withColumns(
        {
            "window": row_number().over(section_window) - 1,
            "system": or_empty(first("system").over(section_window)),
            "before": coalesce(lag("turns").over(section_window), array()),
        }
    )
    history_turns = let(
        history_start,
        lambda start: F.filter("before", lambda turn: turn["start"] >= start),
    )
    return indexed_spans.withColumn("before", history_turns)


def _render_windows(spans: DataFrame, budget: int) -> DataFrame:
    """Render each span after its context, and build a loss mask over the span's own assistant texts."""
    window_turns = concat("before", "turns")
    first_turn = coalesce(get("before", 0), get("turns", 0))

    def get_target_range(turn: Column, offset: Column) -> Column:
        turn_start = offset + turn["char_start"]
        return struct(
            (turn_start + turn["target_at"]).alias("start"),
            (turn_start + turn["chars"] - len(_CLOSE)).alias("end"),
        )

    def build_loss_mask(offset: Column) -> Column:
        assistant_turns = F.filter("turns", lambda turn: turn["target_at"].isNotNull())
        return transform(assistant_turns, lambda turn: get_target_range(turn, offset))

    is_first_window = (col("section") == 0) & (col("window") == 0)
    repeats_system = (col("system") != "") & ~is_first_window
    n_tokens = col("system_tokens") + zeroifnull(
        array_max("turns.end") - first_turn["start"]
    )
    return spans.where(is_first_window | (size("turns") > 0)).select(
        "conversation.conv_id",
        "section",
        "window",
        concat_ws("", "system", window_turns["rendered"]).alias("text"),
        let(length("system") - first_turn["char_start"], build_loss_mask).alias(
            "loss_mask"
        ),
        (size("before") + repeats_system.cast("int")).alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
    )


def format_chats(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_turns: int = 4096,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of at most ``budget`` tokens.

    Each window has ``conv_id``, its position (``section``, ``window``), ``text``, ``loss_mask``
    (zero-based, end-exclusive code point ranges), ``n_tokens`` and ``n_repeated``, the number of
    leading turns repeated from earlier windows. These are the initial system turn, if any, and up to
    ``history`` tokens of whole turns. Nothing is truncated. A window is ``over_budget`` only if a single
    turn does not fit alongside the system turn, or the system turn exceeds three quarters of the budget.

    Conversations are split into sections of ``section_turns`` turns, regardless of turn numbering,
    and the sections are distributed across tasks. The system turn repeats across sections; history does not.

    Turns are ordered by number (nulls last), then by role and text. A null role or text is treated as
    empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no windows.
    """
    if budget < _MARKER_TOKENS or history < 0:
        raise ValueError(
            f"budget must be at least {_MARKER_TOKENS}, and history must not be negative."
        )
    if section_turns < 2:
        raise ValueError(
            "section_turns must leave room for a turn beside the system turn."
        )
    cleaned_turns = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    turns_with_lengths = _with_cumulative_lengths(
        _split_into_sections(cleaned_turns, section_turns), count_tokens
    )
    return _render_windows(
        _with_context(_group_into_spans(turns_with_lengths, budget, history), history),
        budget,
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of turns with unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            unescape(substring_index(turn, _SAYS, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), content.alias("text"))

    return transform(
        regexp_extract_all(text, lit(f"(?s){_OPEN}(.*?){_CLOSE}"), 1), parse_turn
    )


def masked_texts(text: Column, loss_mask: Column) -> Column:
    """Extract the unescaped text covered by each range of a window's loss mask."""
    return transform(
        loss_mask,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
