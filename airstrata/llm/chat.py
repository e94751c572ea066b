"""Format conversations for training: apply a minimum-cost role repair, then render a template.

A conversation too long for one task is split into parts. Their transfer matrices determine the
role automaton's state at each boundary (see ``max_plus``), so the parts can be repaired and
rendered independently while the overall repair remains optimal.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import zip_longest
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    create_map,
    floor,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    trim,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from airstrata.llm.columns import null_to_empty, record, uniform_hash
from airstrata.llm.max_plus import ARROW_MATRIX_TYPE, MATRIX_TYPE, boundary_states
from airstrata.llm.role_repair import (
    START_STATE,
    Transition,
    RepairPolicy,
    RoleAutomaton,
)
from airstrata.operators.joins import lookup_join
from airstrata.sources.scratch import materialize

TURNS_PER_PART = 2048

# Alternative role names used by chat datasets.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}

SPAN_TYPE = pa.struct(
    {
        "turn": pa.int64(),
        "role": pa.string(),
        "action": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
RENDERED_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(SPAN_TYPE), "cost": pa.float64()}
)


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, and the separator for merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"

    def render(
        self,
        turns: Sequence[Mapping[str, Any]],
        transitions: Sequence[Transition],
        is_open: bool,
    ) -> dict[str, Any]:
        """Render repaired turns; ``is_open`` means that an earlier part left a message unclosed."""
        fragments, spans, offset = [], [], 0
        for transition, turn in zip_longest(transitions, turns):
            entries = [(None, role, "insert", "") for role in transition.inserted]
            if turn is not None:
                entries.append(
                    (turn["turn"], transition.role, transition.action, turn["text"])
                )
            for turn_number, role, action, content in entries:
                prefix = self.closing * is_open + self.opening.replace("{role}", role)
                prefix = self.joint if action == "merge" else prefix
                fragments += (prefix, content)
                offset += len(prefix) + len(content)
                spans.append((turn_number, role, action, offset - len(content), offset))
                is_open = True
        if len(transitions) > len(turns):
            fragments.append(self.closing)
        return {
            "text": "".join(fragments),
            "spans": spans,
            "cost": sum(transition.cost for transition in transitions),
        }


def format_conversations(
    turns: DataFrame,
    policy: RepairPolicy = RepairPolicy(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, a zero-based ``part``, ``n_parts``, the rendered ``text``, its
    repair ``cost`` and ``spans``. A conversation of up to ``part_turns`` turns has one part; for a
    longer one, concatenate the parts' texts in order. Each span holds the code point offsets of a
    turn's content in the part's text, its ``role`` and its repair ``action``: keep, relabel, merge
    or insert. Build loss masks from the spans, since content is never altered or escaped.

    Turns are ordered by number, nulls last, with ties broken by role and then by a hash of the
    text. Roles are trimmed, lowercased and mapped through ``ROLE_ALIASES``; null or unknown roles
    are inferred. Null text is treated as empty, duplicate rows are removed, and rows with a null
    ID form one conversation. Other columns are ignored.
    """
    automaton = RoleAutomaton(policy)
    parts = (
        _assign_turns_to_parts(_normalize_turns(turns, policy.roles), part_turns)
        .groupBy("chain", "place")
        .agg(sort_array(collect_set("entry")).alias("turns"))
    )

    @arrow_udf(MATRIX_TYPE)
    def transfer_matrix(roles: pa.Array) -> pa.Array:
        matrices = (automaton.transfer_matrix(part.as_py()).tolist() for part in roles)
        return pa.array(matrices, ARROW_MATRIX_TYPE)

    @arrow_udf(from_arrow_type(RENDERED_TYPE))
    def repair_and_render(
        parts: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        cached_repair = lru_cache(automaton.repair)

        def render_parts() -> Iterator[dict[str, Any]]:
            for part, entry_state, exit_state in zip(
                parts, entry_states.to_pylist(), exit_states.to_pylist()
            ):
                input_turns = part.as_py()
                transitions = cached_repair(
                    tuple(turn["role"] for turn in input_turns), entry_state, exit_state
                )
                yield template.render(
                    input_turns, transitions, is_open=entry_state != START_STATE
                )

        return pa.array(render_parts(), RENDERED_TYPE, size=len(parts))

    split_parts = parts.where(size("place") > 0).withColumn(
        "matrix", transfer_matrix("turns.role")
    )
    part_index = zeroifnull("link_no")
    n_parts = coalesce("n_links", lit(1))
    entry_state = coalesce("entry", lit(START_STATE))
    exit_state = when(part_index < n_parts - 1, col("exit"))
    return (
        parts.join(
            boundary_states(split_parts, automaton.best_path),
            ["chain", "place"],
            "left",
        )
        .withColumns(
            {
                "part": part_index,
                "n_parts": n_parts,
                "done": repair_and_render("turns", entry_state, exit_state),
            }
        )
        .select(
            "chain.conv_id", "part", "n_parts", "done.text", "done.cost", "done.spans"
        )
    )


def _normalize_turns(turns: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Normalize each turn into a conversation key (``chain``) and a sortable struct (``entry``)."""
    role_mapping = {
        alias: role for alias, role in ROLE_ALIASES.items() if role in roles
    }
    role_mapping |= {role: role for role in roles}
    role_lookup = create_map(
        *(lit(name) for pair in role_mapping.items() for name in pair)
    )
    role = try_element_at(role_lookup, lower(trim("role")))
    entry = record(
        unnumbered=isnull("turn"),
        turn=col("turn").cast("long"),
        tie=zeroifnull(array_position(lit(roles), role))
        + uniform_hash(null_to_empty("text")),
        role=role,
        text=null_to_empty("text"),
    )
    return turns.select(struct("conv_id").alias("chain"), entry.alias("entry"))


def _assign_turns_to_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``place``, a hierarchical key that identifies each turn's part and preserves turn order.

    Only groups that are still oversized are split further: first by turn number range, then by
    turn number, and finally by the tiebreaker within a turn number.
    """
    group_size = col("count")
    max_long = lit(2**63 - 1)
    split_keys: list[Column] = [
        coalesce(floor(col("entry.turn") / part_turns), max_long),
        coalesce("entry.turn", max_long),
        floor(col("entry.tie") * ceil(group_size / part_turns)),
    ]
    turns = turns.withColumn("place", array().cast("array<long>"))
    for split_key in split_keys:
        oversized_groups = materialize(
            turns.groupBy("chain", "place").count().where(group_size > part_turns)
        )
        if oversized_groups.isEmpty():
            break
        part_key = when(group_size.isNull(), col("place")).otherwise(
            array_append("place", split_key)
        )
        turns = (
            lookup_join(turns, oversized_groups, ["chain", "place"])
            .withColumn("place", part_key)
            .drop("count")
        )
    return turns
