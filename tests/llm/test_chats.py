"""Tests for quote resolution, quote removal and reply ordering. All chat turns are synthetic."""

import random

import pytest

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, prose
from weathermart.llm.chats import format_chats, link_replies

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CODE_MESSAGE = "Try this:\n```\n>>> 1 + 1\n```\nIt prints 2."
LONG_TEXT = prose(1, 50_000)
MESSAGES = [
    (1, 0, "user", "Where shall we meet? I can do the station or the park."),
    (1, 1, "assistant", "Ann wrote:\n\n> WHERE shall\n> we meet?\n\nAt the station."),
    (1, 2, "user", "> > Where shall we meet?\n>At the station.\nWhich exit?"),
    (
        1,
        3,
        "user",
        "> I can do the station or the park.\nThe park.\n> Where shall we meet?\nYes.",
    ),
    (
        1,
        4,
        "assistant",
        "North exit.\n\nOn Monday, Bo wrote:\n> Which exit?\n>> At the station.",
    ),
    (1, 5, "user", "> Nobody said this.\n>> The park.\nIt is closed."),
    (2, 0, "user", "> At the station.\n> Said only later.\nAs Cy wrote:"),
    (2, 1, "assistant", f"Said only later. {CODE_MESSAGE}"),
    (3, None, None, None),
    (3, 0, "user", "same"),
    (3, 0, "user", "same"),
    (3, 0, "user", "tied"),
    (3, 5000, "user", ""),
    (None, 0, "user", LONG_TEXT),
    (None, 1, "user", "between"),
    (None, 2, "user", f"> {LONG_TEXT}"),
]


@pytest.fixture(scope="module")
def linked(spark):
    messages = spark.createDataFrame(MESSAGES, SCHEMA)
    extra_columns = {
        name: messages.role
        for name in [*CONFLICTING_COLUMN_NAMES, "thread", "place", "lines"]
    }
    return link_replies(messages.withColumns(extra_columns))


@pytest.fixture(scope="module")
def conversation(linked):
    rows = sorted(linked.collect(), key=lambda row: row.position)
    return lambda conv_id: [
        row[1:6] + (row.text,) for row in rows if row.conv_id == conv_id
    ]


def test_replies_are_ordered_after_quoted_turns(conversation):
    assert conversation(1) == [
        (0, 0, 0, None, [], MESSAGES[0][3]),
        (1, 1, 1, 0, [0], "At the station."),
        (2, 2, 2, 1, [1, 0], "Which exit?"),
        (3, 3, 4, 2, [2, 1], "North exit."),
        (4, 1, 3, 0, [0], "The park.\nYes."),
        (5, 2, 5, 3, [3], "It is closed."),
    ]


def test_quotes_do_not_match_other_conversations_or_later_turns(conversation):
    assert conversation(2) == [
        (0, 0, 0, None, [], "As Cy wrote:"),
        (1, 1, 1, 0, [], f"Said only later. {CODE_MESSAGE}"),
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(conversation):
    edge_case_rows = conversation(3)
    assert [row[2:4] for row in edge_case_rows] == [
        (0, None),
        (0, 0),
        (5000, 0),
        (None, 5000),
    ]
    assert sorted(row[5] for row in edge_case_rows) == ["", "", "same", "tied"]
    assert conversation(None)[::2] == [
        (0, 0, 0, None, [], LONG_TEXT),
        (2, 1, 2, 0, [0], ""),
    ]


def test_grouping_and_pointer_doubling_give_the_same_order(spark, linked):
    mixed_strategy_df = link_replies(
        spark.createDataFrame(MESSAGES, SCHEMA), max_grouped=2
    )
    assert sorted(map(repr, mixed_strategy_df.collect())) == sorted(
        map(repr, linked.collect())
    )


def test_sentences_split_on_punctuation_and_blank_lines_but_not_decimal_points(spark):
    original = (
        "It costs 3.50 today!\tPay now?\nNo stop here\r\n \r\nnor here\n\n你好。再见！"
    )
    quotes = [
        "Pay\n> now",
        "No stop\n> here",
        "再见",
        "it costs 3.50\n> today",
        "50 today",
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, quote in enumerate(quotes)
        for turn, text in enumerate([original, f"> {quote}\nQuite."])
    ]
    replies = link_replies(spark.createDataFrame(rows, SCHEMA)).filter("turn = 1")
    assert [row.quoted_turns for row in sorted(replies.collect())] == [
        [0],
        [0],
        [0],
        [0],
        [],
    ]


def test_conversations_are_rendered_in_bounded_parts(linked):
    parts = {
        (row.conv_id, row.part): row[2:] for row in format_chats(linked, 2).collect()
    }
    assert parts[1, 1] == (
        [2, 4],
        [1, 2],
        "<|user|>\nWhich exit?\n<|assistant|>\nNorth exit.",
    )
    assert parts[3, 1] == ([5000, None], [0, 5000], "<|user|>\n\n<|unknown|>\n")
    assert sum(len(turns) for turns, _, _ in parts.values()) == len(set(MESSAGES))


@pytest.mark.parametrize("max_grouped", [2999, 3000])
def test_large_conversation_is_ordered_depth_first(spark, as_if_large, max_grouped):
    rng = random.Random(0)
    parents = [None] + [
        rng.choice([0, n - 1, rng.randrange(n)]) for n in range(1, 3000)
    ]
    rows = [
        (1, n, "user", f"> Message {p}.\nMessage {n}.") for n, p in enumerate(parents)
    ]
    expected, stack = [], [(0, 0)]
    while stack:
        turn, depth = stack.pop()
        expected.append((len(expected), depth, turn, parents[turn]))
        stack += [(n, depth + 1) for n in range(2999, turn, -1) if parents[n] == turn]
    linked = link_replies(spark.createDataFrame(rows, SCHEMA), max_grouped)
    assert sorted(row[1:5] for row in linked.collect()) == expected
