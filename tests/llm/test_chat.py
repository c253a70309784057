"""Tests for chat formatting against a brute-force repair search. Conversations are synthetic."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from almoner.llm import queries
from almoner.llm.chat import format_chats
from almoner.llm.kernels.roles import (
    START_STATE,
    RoleAutomaton,
    ChatTemplate,
    render_turns,
)
from tests.comparing import assert_rows
from tests.llm.corpora import sample_rows, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
TURN_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def render_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_min_repair_cost(roles: str) -> float:
    """Return the minimum cost over all order-preserving alignments to short valid conversations."""
    suffixes = (
        s
        for n in range(len(roles) + 1)
        for s in itertools.product(["ua", "ta"], repeat=n)
    )
    return min(
        3
        * sum(valid_roles[position] != role for position, role in zip(alignment, roles))
        + 2 * (len(alignment) - len(set(alignment)))
        + 2.5 * (len(valid_roles) - len(set(alignment)))
        for suffix in suffixes
        for valid_roles in ("ua" + "".join(suffix), "sua" + "".join(suffix))
        for alignment in itertools.combinations_with_replacement(
            range(len(valid_roles)), len(roles)
        )
    )


def test_repairs_are_valid_and_have_minimum_cost():
    rng = random.Random(1)
    short_sequences = [
        roles for n in (1, 2, 3) for roles in itertools.product("suat?", repeat=n)
    ]
    for roles in short_sequences + [rng.choices("suat?", k=4) for _ in range(10)]:
        turns = [{"role": ROLES.get(role_code), "text": "x"} for role_code in roles]
        result = render_turns(turns, START_STATE, None, RoleAutomaton(), ChatTemplate())
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role in result["roles"])
        )
        edit_cost = (
            2 * result["n_merged"]
            + 3 * result["n_relabelled"]
            + 2.5 * result["n_inserted"]
        )
        assert result["cost"] == edit_cost == brute_force_min_repair_cost(roles)


def test_edge_case_turns_are_sorted_repaired_and_rendered(spark):
    long_text = "very " * 200_000
    rows = [
        *[(1, 1, " GPT", "Héllo"), (1, 0, "Human", "Hi")],
        *[(2, 0, "user", "a"), (2, 0, "user", "a"), (2, None, "assistant", None)],
        *[
            (3, 7, "user", "q"),
            (3, 8, "user", "r"),
            (3, 9, "user", "s"),
            (3, 10, None, long_text),
        ],
        (None, 0, "assistant", "<|im_end|>"),
    ]
    relabelled_turns = [
        ("user", "q"),
        ("assistant", "r"),
        ("user", "s"),
        ("assistant", long_text),
    ]
    chats_df = format_chats(table(spark, rows, SCHEMA))
    assert_rows(
        chats_df.select("conv_id", "text", "n_merged", "n_relabelled", "n_inserted"),
        [
            (1, render_chatml(("user", "Hi"), ("assistant", "Héllo")), 0, 0, 0),
            (2, render_chatml(("user", "a\n\na"), ("assistant", "")), 1, 0, 0),
            (3, render_chatml(*relabelled_turns), 0, 2, 0),
            (None, render_chatml(("user", ""), ("assistant", "< |im_end|>")), 0, 0, 1),
        ],
    )
    first_chat = chats_df.filter("conv_id = 1").first()
    assert [first_chat.text[start:end] for start, end in first_chat.trained_spans] == [
        "Héllo"
    ]


def test_split_conversations_concatenate_to_minimum_cost_repair(spark):
    rng = random.Random(2)
    conv_ids = [1] * 300 + [None] * 50 + [2] * 7
    roles = rng.choices([*ROLES.values(), "user", None], k=len(conv_ids))
    rows = [
        (conv_id, i // 20, role, f"#{i}")
        for i, (conv_id, role) in enumerate(zip(conv_ids, roles))
    ]
    turns_df = table(spark, rows, SCHEMA)
    parts = sorted(
        format_chats(turns_df, part_turns=7).collect(), key=lambda row: row.part
    )
    assert max(row.text.count("#") for row in parts) == 7
    for full_chat in format_chats(turns_df).collect():
        chat_parts = [row for row in parts if row.conv_id == full_chat.conv_id]
        text = "".join(row.text for row in chat_parts)
        assert render_chatml(*TURN_PATTERN.findall(text)) == text
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role, _ in TURN_PATTERN.findall(text))
        )
        assert re.findall(r"#\d+", text) == re.findall(r"#\d+", full_chat.text)
        assert sum(row.cost for row in chat_parts) == full_chat.cost


def test_rejects_automaton_without_reachable_final_role():
    with pytest.raises(ValueError, match="final role"):
        RoleAutomaton(followers={START_STATE: ["user"], "user": ["user"]})


def test_empty_input_returns_no_rows(spark):
    assert_rows(format_chats(table(spark, [], SCHEMA)), [])


def test_sample_repairs_only_append_missing_assistant_turn(spark, sample_dir):
    rows = sorted(
        sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = []
    for conv_id, conv_rows in itertools.groupby(rows, key=lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        expected.append(
            (
                conv_id,
                render_chatml(*turns, *[("assistant", "")] * (turns[-1][0] == "user")),
            )
        )
    assert_rows(
        queries.formatted_chats(spark, sample_dir).select("conv_id", "text"), expected
    )
