"""Test that chat windows respect the token budget and parse back to the conversation. All turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length

from hirestream.llm.chat_windows import format_chats, masked_texts, parse_turns
from tests.compare import physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_PARTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "\\",
    "/turn>",
    "\n",
    "### Assistant:",
    "$1",
    "😀",
]


def collect_by_conversation(windows_df):
    text = col("text")
    parsed_df = windows_df.withColumns(
        {"turns": parse_turns(text), "targets": masked_texts(text, col("loss_mask"))}
    )
    rows = parsed_df.orderBy("conv_id", "section", "window").collect()
    return {
        conv_id: list(group)
        for conv_id, group in groupby(rows, lambda row: row.conv_id)
    }


def test_splits_at_turn_boundaries_and_repeats_system_turn_and_history(spark):
    messages = [
        ("system", "sy"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
        ("user", "q3"),
    ]
    turns_df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(messages)], TURN_SCHEMA
    )
    windows_df = format_chats(turns_df, budget=24, history=6, count_tokens=length)
    assert physical_plan(windows_df).count("Exchange hashpartitioning") == 1
    assert_no_python_udfs(windows_df)

    first, second = collect_by_conversation(windows_df)[1]
    assert first.text.startswith(
        "<turn>system<text>sy</turn>\n<turn>user<text>q1</turn>\n"
    )
    assert [turn.text for turn in first.turns] == ["sy", "q1", "a1", "q2"]
    assert [turn.text for turn in second.turns] == ["sy", "q2", "a2", "q3"]
    assert [(w.n_repeated, w.n_tokens, w.targets) for w in (first, second)] == [
        (0, 24, ["a1"]),
        (2, 24, ["a2"]),
    ]


def test_turns_and_targets_round_trip_once_within_window_limits(shuffling):
    rng, budget, history = random.Random(0), 120, 40
    roles = ["user", "assistant", "assistant", "system", None, "<text>\n"]

    def generate_text():
        return "".join(
            rng.choices(CONTROL_PARTS, k=rng.choice([0, 1, 2, 3, 5, 12, 40]))
        )

    rows = [
        (key, 3 * i, rng.choice(roles), generate_text())
        for key in range(40)
        for i in range(key)
    ]
    rows += [(key, -1, "system", generate_text()) for key in range(0, 40, 2)]
    rows += [
        (99, 0, "system", "hot"),
        *((99, i * i, rng.choice(roles), generate_text()) for i in range(1, 400)),
    ]
    rows += [
        (key, turn, "assistant", text)
        for key in (None, 99)
        for turn in (None, 1, 1)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [(100, 0, "assistant", "long " * 50_000)]
    turns_df = with_conflicting_columns(shuffling.createDataFrame(rows, TURN_SCHEMA))
    actual = collect_by_conversation(
        format_chats(turns_df, budget, history, length, section_turns=50)
    )
    assert actual.keys() == {row[0] for row in rows}
    assert len({window.section for window in actual[99]}) > 5

    def count_tokens(turns):
        return sum(len(text) + 4 for _, text in turns)

    for conv_id, windows in actual.items():
        input_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        expected = [turn[2:] for turn in sorted(input_turns)]
        system = expected[:1] if expected[0][0] == "system" else []
        seen = []
        for window in windows:
            turns = list(map(tuple, window.turns))
            repeated, new = (
                turns[len(system) : window.n_repeated],
                turns[window.n_repeated :],
            )
            assert new and turns[: len(system)] == system
            assert (
                repeated == seen[len(seen) - len(repeated) :]
                and count_tokens(repeated) <= history
            )
            assert window.targets == [text for role, text in new if role == "assistant"]
            assert (window.n_tokens, window.over_budget) == (
                count_tokens(turns),
                count_tokens(turns) > budget,
            )
            assert (
                not window.over_budget
                or len(turns) <= len(system) + 1
                or count_tokens(system) > 0.75 * budget
            )
            seen += new
        assert seen == expected


@pytest.mark.parametrize(
    "numbers",
    [[*range(1, 229), 2**62], [7] * 229, [None] * 229],
    ids=["one far off", "all equal", "all null"],
)
def test_section_sizes_are_independent_of_turn_numbering(spark, numbers):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (key, number, "assistant", "again") for key in (1, None) for number in numbers
    ]
    rows += [(key, 0, "system", "rules") for key in (1, None)]
    actual = collect_by_conversation(
        format_chats(session.createDataFrame(rows, TURN_SCHEMA), section_turns=50)
    )
    for key in (1, None):
        sizes = [
            (window.section, len(window.turns) - window.n_repeated)
            for window in actual[key]
        ]
        assert sizes == [(0, 50), (1, 50), (2, 50), (3, 50), (4, 30)]
        assert {window.turns[0].text for window in actual[key]} == {"rules"}
        assert sum(len(window.targets) for window in actual[key]) == 229


def test_empty_input_returns_no_windows(spark):
    assert format_chats(spark.createDataFrame([], TURN_SCHEMA)).collect() == []
