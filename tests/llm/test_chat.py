"""Tests for chat template formatting. All conversations are synthetic."""

import random
from dataclasses import replace
from itertools import groupby

import pytest

from holdfast.llm.chat import (
    INSTRUCT,
    START,
    ChatTemplate,
    TurnFormat,
    format_conversations,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, make_df, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}

TAGGED_TEMPLATE = ChatTemplate(
    formats={
        role: TurnFormat(f"<|start|>{role}\n", "<|end|>\n", *[role == "assistant"] * 2)
        for role in ROLES.values()
    },
    follows={
        START: ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    },
    final=("assistant",),
    opening="",
    other=("<|role|>", "<|start|>", "<|end|>\n"),
    controls=("<|start|>", "<|end|>", "<|role|>"),
)


def parse_conversations(df, template=INSTRUCT) -> dict:
    parts = sorted(df.collect(), key=lambda row: (str(row.conv_id), row.part))
    return {
        conv_id: list(
            template.parse(
                "".join(
                    segment.text for part in conv_parts for segment in part.segments
                )
            )
        )
        for conv_id, conv_parts in groupby(parts, lambda row: row.conv_id)
    }


def test_segments_delimit_turns_and_apply_loss_only_to_replies(spark):
    turns_df = make_df(
        spark,
        [
            (1, 2, "assistant", "Hi </s>"),
            (1, 0, "system", "Be kind"),
            (1, 1, "user", "a\\b"),
        ],
        TURN_SCHEMA,
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        "".join(text for text, _ in row.segments)
        == r"<s>[SYS]Be kind[/SYS][INST]a\\b[/INST][REPLY]Hi <\/s></s>"
    )
    assert [text for text, loss in row.segments if loss] == [r"Hi <\/s>"]
    assert [
        text
        for text, loss in format_conversations(turns_df, TAGGED_TEMPLATE)
        .first()
        .segments
        if loss
    ] == ["Hi </s>", "<|end|>\n"]


def test_state_machine_counts_turn_order_violations(spark):
    expected = {
        "ua": (0, True),
        "suaua": (0, True),
        "uau": (0, False),
        "a": (1, True),
        "uuaa": (2, True),
    }
    expected |= {"uasua": (1, True), "uata": (2, True)}
    rows = [
        (n, turn, ROLES[role], "x")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    actual = by_id(format_conversations(make_df(spark, rows, TURN_SCHEMA)), "conv_id")
    assert {
        roles: (actual[n].n_violations, actual[n].ends_well)
        for n, roles in enumerate(expected)
    } == expected
    assert (
        by_id(
            format_conversations(make_df(spark, rows, TURN_SCHEMA), TAGGED_TEMPLATE),
            "conv_id",
        )[6].n_violations
        == 0
    )


@pytest.mark.parametrize(
    "template", [INSTRUCT, TAGGED_TEMPLATE], ids=["instruct", "tagged"]
)
def test_text_containing_control_tokens_round_trips(spark, template):
    rng = random.Random(5)
    fragments = [
        "\\",
        "\n",
        "$1",
        "é",
        *(part for c in template.controls for part in (c, c[:1], c[:-1], c[1:])),
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        n: [
            (
                rng.choice([*ROLES.values(), make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for n in range(300)
    }
    rows = [
        (n, turn, *message)
        for n, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    formatted_df = format_conversations(make_df(spark, rows, TURN_SCHEMA), template)
    assert parse_conversations(formatted_df, template) == conversations
    texts = [
        segment.text for row in formatted_df.collect() for segment in row.segments[1::3]
    ]
    assert not any(token in text for text in texts for token in template.controls)


def test_long_conversations_split_into_bounded_parts_preserving_turn_state(
    spark, many_slices
):
    rows = [
        (1, turn - 50, ("user", "assistant")[turn % 2], f"{turn}")
        for turn in range(200)
    ]
    rows += [(2, 7, "user", f"{i:03d}") for i in range(200)]
    formatted_df = format_conversations(
        make_df(spark, rows, TURN_SCHEMA), turns_per_part=9
    )
    parts = formatted_df.collect()
    assert max(part.n_turns for part in parts) <= 18
    assert [
        sum(part.n_violations for part in parts if part.conv_id == n) for n in (1, 2)
    ] == [0, 199]
    assert parse_conversations(formatted_df) == {
        n: [row[2:] for row in rows if row[0] == n] for n in (1, 2)
    }


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [(None, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    turns_df = with_conflicting_columns(
        make_df(spark, rows, TURN_SCHEMA), "part", "turns", "segments", "range"
    )
    assert parse_conversations(format_conversations(turns_df)) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", text or "") for text in EDGE_CASE_TEXTS],
    }
    assert format_conversations(turns_df.limit(0)).count() == 0


def test_rejects_template_with_spoofable_delimiters():
    with pytest.raises(ValueError, match="imitate"):
        replace(INSTRUCT, formats={"user": TurnFormat("User: ", "</s>")})


def test_conversations_split_across_tasks_produce_same_parts(
    spark, many_slices, monkeypatch
):
    # Two long synthetic conversations and a short one, with some turn order violations.
    roles = ("user", "assistant", "user", "tool", None, "assistant", "system")
    lengths = {1: 58, None: 45, 2: 6}
    rows = [
        (conv_id, n, roles[n % 7], f"turn {n}")
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    turns_df = make_df(spark, rows + rows[:1] * 12, TURN_SCHEMA)
    expected = (
        format_conversations(turns_df, turns_per_part=4)
        .orderBy("conv_id", "part")
        .collect()
    )
    monkeypatch.setattr("holdfast.llm.chat.TURNS_PER_TASK", 10)
    assert (
        format_conversations(turns_df, turns_per_part=4)
        .orderBy("conv_id", "part")
        .collect()
        == expected
    )
