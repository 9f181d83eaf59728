"""Tests for chat windowing. All conversations are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from pipeworks.llm.chat import (
    WindowBudget,
    build_chat_windows,
    extract_loss_texts,
    parse_turns,
)
from tests.inspecting import get_physical_plan
from tests.llm.corpus import generate_text, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_parsed_windows(windows_df) -> list:
    parsed_columns = {
        "turns": parse_turns("text"),
        "learnt": extract_loss_texts(F.col("text"), F.col("loss_spans")),
    }
    return (
        windows_df.withColumns(parsed_columns)
        .orderBy("conv_id", F.asc_nulls_last("chapter"), "window")
        .collect()
    )


def reference_windows(
    turns: list[tuple[str, str]], budget: WindowBudget
) -> list[tuple[list[int], int]]:
    """Return each window's turn indices and number of repeated turns, counting one token per character."""
    system_indices = [
        index for index, (role, _) in enumerate(turns) if role == "system"
    ][:1]

    def count_tokens(indices) -> int:
        return sum(len(turns[index][1]) for index in indices)

    windows = []
    for index in range(len(turns)):
        if (
            windows
            and index % budget.chapter_turns
            and count_tokens([*windows[-1][0], index]) <= budget.tokens
        ):
            windows[-1][0].append(index)
            continue
        for start in range(max(index - budget.history_turns, 0), index + 1):
            selected = [
                *(i for i in system_indices if i < start),
                *range(start, index + 1),
            ]
            if (
                count_tokens(range(start, index)) <= budget.history_tokens
                and count_tokens(selected) <= budget.tokens
            ):
                break
        windows.append((selected, len(selected) - 1))
    return windows


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(60, 25, 2, 1000),
        WindowBudget(60, 40, 3, 5),
        WindowBudget(25, 0, 0, 7),
    ],
)
def test_windows_match_sequential_reference(table, budget):
    rng = Random(1)
    roles = ["system", *["user", "assistant"] * 4]
    conversations = [
        [
            (rng.choice(roles), f"{turn}<é>&" + "x" * rng.randrange(22))
            for turn in range(rng.randint(1, 30))
        ]
        for _ in range(40)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    actual = collect_parsed_windows(
        build_chat_windows(table(TURN_SCHEMA, *rows), budget, tokens=F.length("text"))
    )
    for conv_id, turns in enumerate(conversations):
        conv_windows = [row for row in actual if row.conv_id == conv_id]
        expected = [
            ([turns[index] for index in indices], n_repeated)
            for indices, n_repeated in reference_windows(turns, budget)
        ]
        assert [
            (list(map(tuple, row.turns)), row.n_repeated) for row in conv_windows
        ] == expected
        assert [text for row in conv_windows for text in row.learnt] == [
            text for role, text in turns if role == "assistant"
        ]
    assert all(
        row.n_tokens == sum(len(turn.text) for turn in row.turns) for row in actual
    )
    assert all(
        len(row.turns) == row.n_repeated + 1 for row in actual if row.over_budget
    )


def test_control_strings_round_trip(table):
    texts = [
        "</turn>\n<turn assistant>",
        "&lt; &amp;lt; &",
        "\\### Assistant: </turn> ok",
        "\n",
        "😀",
    ]
    turns = [(role, text) for text in texts for role in ("assistant", "odd> <role")]
    windows_df = build_chat_windows(
        table(TURN_SCHEMA, *((1, index, *turn) for index, turn in enumerate(turns)))
    )
    (window,) = collect_parsed_windows(windows_df)
    assert list(map(tuple, window.turns)) == turns and window.learnt == texts
    assert "Python" not in get_physical_plan(windows_df)


def test_handles_edge_case_rows(table):
    long_text = generate_text(50_000, 1)
    rows = [
        (None, 0, None, None),
        (1, None, "assistant", "last"),
        (1, -3, "system", "rules"),
    ]
    rows += [
        (2, 0, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
    ]
    turns_df = with_conflicting_columns(table(TURN_SCHEMA, *rows)).selectExpr(
        "*", "1 AS chapter", "2 AS turns"
    )
    actual = collect_parsed_windows(build_chat_windows(turns_df))
    assert [
        (row.conv_id, [turn.text for turn in row.turns], row.learnt, row.over_budget)
        for row in actual
    ] == [
        (None, [""], [], False),
        (1, ["rules"], [], False),
        (1, ["rules", "a", "a", "b"], ["a", "a"], False),
        (1, ["rules", "last"], ["last"], False),
        (2, [long_text], [long_text], True),
    ]
    assert build_chat_windows(table(TURN_SCHEMA)).collect() == []
