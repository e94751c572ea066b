"""Tests for chat formatting and role repair. All chat turns defined here are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from airstrata.llm import queries
from airstrata.llm.chat import ChatTemplate, format_conversations
from airstrata.llm.corpus import read_table
from airstrata.llm.role_repair import ALLOWED_TRANSITIONS, RepairPolicy, RoleAutomaton
from tests.llm.samples import LONG_TEXT, make_df, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(opening="<{role}:", closing=">", joint="+")
REPAIR_POLICY = RepairPolicy()


@cache
def least_cost(roles, last=None, insertions_left=3):
    """Compute the minimum repair cost by exhaustive search."""
    costs = [0] if not roles and last in REPAIR_POLICY.final_roles else [float("inf")]
    for role in REPAIR_POLICY.roles:
        is_valid_transition = role in ALLOWED_TRANSITIONS[last]
        if is_valid_transition and insertions_left:
            costs.append(
                REPAIR_POLICY.insert_cost + least_cost(roles, role, insertions_left - 1)
            )
        if roles and (is_valid_transition or role == last):
            label_cost = {None: REPAIR_POLICY.fill_cost, role: 0}.get(
                roles[0], REPAIR_POLICY.relabel_cost
            )
            merge_cost = REPAIR_POLICY.merge_cost * (role == last)
            costs.append(label_cost + merge_cost + least_cost(roles[1:], role))
    return min(costs)


def assert_valid_role_sequence(roles):
    assert roles[-1] == "assistant"
    assert all(
        role in ALLOWED_TRANSITIONS[prev_role]
        for prev_role, role in pairwise([None, *roles])
    )


def test_repair_is_valid_and_optimal_for_all_short_sequences():
    automaton = RoleAutomaton(REPAIR_POLICY)
    for length in range(1, 6):
        for roles in product(ALLOWED_TRANSITIONS, repeat=length):
            edits = automaton.repair(roles)
            assert sum(edit.cost for edit in edits) == least_cost(roles)
            emitted_roles = (
                [*edit.inserted, *[edit.role] * (edit.action in ("keep", "relabel"))]
                for edit in edits
            )
            assert_valid_role_sequence(sum(emitted_roles, []))


def test_renders_each_repair_type(spark):
    cases = {
        ("system", "Human ", "GPT"): "<system:0><user:1><assistant:2>",
        ("user", "user", "assistant"): "<user:0+1><assistant:2>",
        ("assistant",): "<user:><assistant:0>",
        ("user", "assistant", "user"): "<user:0><assistant:1><user:2><assistant:>",
        (
            "user",
            "assistant",
            "system",
            "assistant",
        ): "<user:0><assistant:1><user:2><assistant:3>",
        ("narrator", None): "<user:0><assistant:1>",
        ("user", "tool", "assistant"): "<user:0><assistant:><tool:1><assistant:2>",
    }
    rows = [
        (conv_id, turn, role, str(turn))
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    chats_df = format_conversations(
        make_df(spark, rows, TURN_SCHEMA), template=COMPACT_TEMPLATE
    ).orderBy("conv_id")
    assert [row.text for row in chats_df.collect()] == list(cases.values())


@pytest.mark.parametrize(
    "numbering", [lambda i: i - 50, lambda i: i // 150, lambda i: None]
)
def test_splits_long_conversation_into_contiguous_parts(spark, numbering):
    rng = random.Random(1)
    rows = [
        (1, numbering(i), rng.choice(list(ALLOWED_TRANSITIONS)), f"t{i}")
        for i in range(400)
    ]
    turns_df = make_df(spark, [*rows, (2, 0, "user", "hi")], TURN_SCHEMA)
    unsplit_chat, _ = (
        format_conversations(turns_df, template=COMPACT_TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    split_df = format_conversations(turns_df, template=COMPACT_TEMPLATE, part_turns=16)
    *parts, short_chat = split_df.orderBy("conv_id", "part").collect()

    text = "".join(part.text for part in parts)
    assert [(p.part, p.n_parts) for p in parts] == [
        (i, len(parts)) for i in range(len(parts))
    ]
    assert (
        max(len(re.findall(r"t\d+", part.text)) for part in parts) <= 32
        and short_chat.n_parts == 1
    )
    assert sum(part.cost for part in parts) == unsplit_chat.cost
    assert re.findall(r"t\d+", text) == re.findall(r"t\d+", unsplit_chat.text)
    assert re.fullmatch(r"(<\w+:[t\d+]*>)+", text)
    assert_valid_role_sequence(re.findall(r"<(\w+):", text))


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *[(1, 0, "assistant", "b"), (1, 0, "user", "a")] * 2,
        (1, None, "user", None),
        (None, 1, None, ""),
        (None, 0, None, "😀"),
        (2, 0, "user", LONG_TEXT),
    ]
    chats_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA)),
        template=COMPACT_TEMPLATE,
    )
    assert {row.conv_id: row.text for row in chats_df.collect()} == {
        1: "<user:a><assistant:b><user:><assistant:>",
        None: "<user:😀><assistant:>",
        2: f"<user:{LONG_TEXT}><assistant:>",
    }
    assert format_conversations(make_df(spark, [], TURN_SCHEMA)).collect() == []


def test_spans_reconstruct_all_corpus_turns(spark, corpus_folder):
    reconstructed_turns = [
        (chat.conv_id, span.turn, span.role, chat.text[span.start : span.end])
        for chat in queries.formatted_chats(spark, corpus_folder).collect()
        for span in chat.spans
        if span.action != "insert"
    ]
    assert sorted(reconstructed_turns) == sorted(
        read_table(spark, corpus_folder, "conversations").collect()
    )
