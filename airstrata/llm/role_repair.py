"""Minimum-cost repair of invalid chat role sequences.

The automaton's state is the role of the last emitted message. Each input turn is kept, relabelled
or merged into that message, and empty messages may be inserted before the turn or at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np

from airstrata.llm.max_plus import NEG_INF, best_states, product

START_STATE = 0

# The roles that may follow each role. None represents the start of a conversation.
ALLOWED_TRANSITIONS = {
    None: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}


@dataclass(frozen=True)
class RepairPolicy:
    """Allowed role transitions, valid final roles, and the cost of each repair operation.

    ``fill_cost`` applies when relabelling a turn whose role is missing or unknown. Merging into a
    message with a different role also incurs the relabelling cost.
    """

    legal_turns: Mapping[str | None, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    final_roles: Sequence[str] = ("assistant",)
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 3.5
    fill_cost: float = 0.5

    @property
    def roles(self) -> list[str]:
        return [role for role in self.legal_turns if role is not None]


class Transition(NamedTuple):
    """A repair step: insert empty messages, then ``keep``, ``relabel`` or ``merge`` the turn."""

    cost: float
    inserted: tuple[str, ...]
    action: str | None = None
    role: str | None = None


class RoleAutomaton:
    """A weighted automaton that finds best paths over each input role's lowest-cost transitions."""

    def __init__(self, policy: RepairPolicy) -> None:
        self.policy = policy
        self.states = [None, *policy.roles]
        self._moves = {
            input_role: [
                [self._cheapest(input_role, a, b) for b in self.states]
                for a in self.states
            ]
            for input_role in self.states
        }
        self._scores = {
            input_role: _to_score_matrix(transitions)
            for input_role, transitions in self._moves.items()
        }
        self._endings = [self._cheapest_ending(state) for state in self.states]
        self._ending_scores = _to_score_matrix([self._endings]).T

    def transfer_matrix(self, roles: Sequence[str | None]) -> np.ndarray:
        """Return the negated minimum cost of these turns between every pair of states."""
        return reduce(product, (self._scores[role] for role in roles))

    def best_path(
        self,
        matrices: Sequence[np.ndarray],
        entry_state: int = START_STATE,
        exit_state: int | None = None,
    ) -> list[int]:
        """Return the best path's state at each matrix boundary, starting from ``entry_state``.

        The path ends at ``exit_state`` if given, and otherwise leads to a valid ending.
        """
        identity = np.where(np.eye(len(self.states), dtype=bool), 0.0, NEG_INF)
        final_scores = (
            self._ending_scores if exit_state is None else identity[:, [exit_state]]
        )
        return best_states([identity[[entry_state]], *matrices, final_scores])[1:-1]

    def repair(
        self,
        roles: Sequence[str | None],
        entry_state: int = START_STATE,
        exit_state: int | None = None,
    ) -> list[Transition]:
        """Return one transition per turn, plus a final transition unless ``exit_state`` is given.

        Pass None for an unknown role.
        """
        states = self.best_path(
            [self._scores[role] for role in roles], entry_state, exit_state
        )
        transitions = [
            self._moves[role][a][b] for role, a, b in zip(roles, states, states[1:])
        ]
        return (
            transitions
            if exit_state is not None
            else [*transitions, self._endings[states[-1]]]
        )

    def _insertions(self, from_state: str | None) -> dict[str | None, tuple[str, ...]]:
        """Return the shortest sequence of empty messages leading to each reachable state."""
        paths, frontier = {from_state: ()}, [from_state]
        for state in frontier:
            for role in self.policy.legal_turns[state]:
                if role not in paths:
                    paths[role] = (*paths[state], role)
                    frontier.append(role)
        return paths

    def _cheapest(
        self, input_role: str | None, from_state: str | None, output_role: str | None
    ) -> Transition | None:
        policy = self.policy
        relabel_cost = policy.fill_cost if input_role is None else policy.relabel_cost
        role_cost, action = (
            (0.0, "keep") if output_role == input_role else (relabel_cost, "relabel")
        )
        candidates = [
            Transition(
                role_cost + policy.insert_cost * len(inserted),
                inserted,
                action,
                output_role,
            )
            for state, inserted in self._insertions(from_state).items()
            if output_role in policy.legal_turns[state]
        ]
        if output_role is not None and output_role == from_state:
            candidates.append(
                Transition(role_cost + policy.merge_cost, (), "merge", output_role)
            )
        return min(candidates, default=None)

    def _cheapest_ending(self, state: str | None) -> Transition | None:
        candidates = [
            Transition(self.policy.insert_cost * len(inserted), inserted)
            for final_role, inserted in self._insertions(state).items()
            if final_role in self.policy.final_roles
        ]
        return min(candidates, default=None)


def _to_score_matrix(transitions: Sequence[Sequence[Transition | None]]) -> np.ndarray:
    return np.array(
        [
            [-transition.cost if transition else NEG_INF for transition in row]
            for row in transitions
        ]
    )
