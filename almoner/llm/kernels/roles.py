"""Minimum-cost repair of invalid role sequences, and chat template rendering of the result."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START_STATE = "start"

_ALLOWED_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
# Maps role names from other chat formats to their canonical names.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "function": "tool",
}


class Transition(NamedTuple):
    """A turn's new role, whether it merges into the previous turn, and roles inserted before it."""

    role: str
    merged: bool
    inserted: tuple[str, ...]


@dataclass(frozen=True)
class RoleAutomaton:
    """State machine defining the allowed role transitions, final roles and edit costs.

    The state is the role of the last turn written. Edits never drop text.
    """

    followers: Mapping[str, Sequence[str]] = field(
        default_factory=_ALLOWED_TRANSITIONS.copy
    )
    final_roles: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(default_factory=_ROLE_ALIASES.copy)
    merge_cost: float = 2
    relabel_cost: float = 3
    insert_cost: float = 2.5

    def __post_init__(self):
        if any(
            self._routes[role].keys().isdisjoint(self.final_roles)
            for role in self._not_final
        ):
            raise ValueError("a final role must be within reach of every other role")

    def known_role(self, role: str | None) -> str:
        """Normalise a role by stripping whitespace, lowercasing and resolving aliases."""
        normalised = (role or "").strip().lower()
        return self.aliases.get(normalised, normalised)

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the roles of the fewest empty turns needed to get from ``state`` to a final role."""
        if state in self.final_roles:
            return ()
        paths = self._routes[state]
        return min(
            ((*paths[role], role) for role in self.final_roles if role in paths),
            key=len,
        )

    def repairs(
        self, roles: Sequence[str], entry_state: str
    ) -> dict[str, tuple[float, list[Transition]]]:
        """Map each end state reachable from ``entry_state`` to its minimum cost and transitions."""
        costs, backpointers = {entry_state: 0.0}, []
        for input_role in roles:
            next_costs, predecessors = {}, {}
            for state, path_cost in costs.items():
                for edit_cost, transition in self._moves[state]:
                    cost = (
                        path_cost
                        + edit_cost
                        + self.relabel_cost * (transition.role != input_role)
                    )
                    if cost < next_costs.get(transition.role, math.inf):
                        next_costs[transition.role], predecessors[transition.role] = (
                            cost,
                            (state, transition),
                        )
            costs = next_costs
            backpointers.append(predecessors)

        def backtrack(state: str) -> list[Transition]:
            transitions = []
            for predecessors in reversed(backpointers):
                state, transition = predecessors[state]
                transitions.append(transition)
            return transitions[::-1]

        return {state: (cost, backtrack(state)) for state, cost in costs.items()}

    def cheapest_end(self, costs: Mapping[str, float]) -> str:
        """Return the state with the lowest total cost, including any closing turns."""
        return min(
            costs, key=lambda s: costs[s] + self.insert_cost * len(self.closing(s))
        )

    @property
    def _not_final(self) -> list[str]:
        return [role for role in self.followers if role not in self.final_roles]

    @cached_property
    def _routes(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """Intermediate roles on the shortest path from each state to each reachable role (BFS)."""
        routes = {}
        for state, successors in self.followers.items():
            paths, queue = dict.fromkeys(successors, ()), list(successors)
            for role in queue:
                unvisited = [
                    next_role
                    for next_role in self.followers[role]
                    if next_role not in paths
                ]
                paths |= dict.fromkeys(unvisited, (*paths[role], role))
                queue += unvisited
            routes[state] = paths
        return routes

    @cached_property
    def _moves(self) -> dict[str, list[tuple[float, Transition]]]:
        transitions = {
            state: [(self.merge_cost, Transition(state, True, ()))]
            for state in self.followers
        }
        transitions[START_STATE] = []
        for state, paths in self._routes.items():
            for role, inserted in paths.items():
                transitions[state].append(
                    (
                        self.insert_cost * len(inserted),
                        Transition(role, False, inserted),
                    )
                )
        return transitions


@dataclass(frozen=True)
class ChatTemplate:
    """Format for rendering turns, ChatML by default. ``escapes`` prevent turn marker injection."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    escapes: Sequence[tuple[str, str]] = (("<|im_", "< |im_"),)
    trained_role: str = "assistant"


def render_turns(
    turns: Sequence[Mapping],
    entry_state: str,
    exit_state: str | None,
    automaton: RoleAutomaton,
    template: ChatTemplate,
) -> dict:
    """Repair and render turns from ``entry_state`` to ``exit_state``.

    An ``exit_state`` of ``None`` ends the conversation. Until then, a turn is only closed when the
    next one opens, so it can continue into the following part.
    """
    roles = [automaton.known_role(turn["role"]) for turn in turns]
    repairs = automaton.repairs(roles, entry_state)
    end_state = exit_state or automaton.cheapest_end(
        {state: cost for state, (cost, _) in repairs.items()}
    )
    cost, transitions = repairs[end_state]
    closing_roles = () if exit_state else automaton.closing(end_state)

    writer = _ChatWriter(template, is_open=entry_state != START_STATE)
    for turn, transition in zip(turns, transitions):
        if transition.merged:
            writer.write(template.joiner)
        else:
            writer.open(*transition.inserted, transition.role)
        writer.say(turn["text"] or "", transition.role)
    writer.open(*closing_roles)
    writer.write("" if exit_state else template.closing)
    return {
        "text": "".join(writer.parts),
        "roles": writer.roles,
        "trained_spans": writer.trained_spans,
        "cost": cost + automaton.insert_cost * len(closing_roles),
        "n_merged": sum(transition.merged for transition in transitions),
        "n_relabelled": sum(
            transition.role != role for transition, role in zip(transitions, roles)
        ),
        "n_inserted": sum(len(transition.inserted) for transition in transitions)
        + len(closing_roles),
    }


class _ChatWriter:
    def __init__(self, template: ChatTemplate, is_open: bool):
        self._template = template
        self._is_open = is_open
        self._length = 0
        self.parts = []
        self.roles = []
        self.trained_spans = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self._length += len(text)

    def open(self, *roles: str) -> None:
        for role in roles:
            self.write(self._template.closing * self._is_open)
            self.write(self._template.opening.format(role=role))
            self.roles.append(role)
            self._is_open = True

    def say(self, text: str, role: str) -> None:
        for marker, escaped in self._template.escapes:
            text = text.replace(marker, escaped)
        if text and role == self._template.trained_role:
            self.trained_spans.append(
                {"start": self._length, "end": self._length + len(text)}
            )
        self.write(text)
