"""Kernels that repair roles in batches of conversation parts."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from almoner.llm.kernels.arrays import Batches, Kernel
from almoner.llm.kernels.roles import (
    START_STATE,
    RoleAutomaton,
    ChatTemplate,
    render_turns,
)

_PARTS_PER_BATCH = 256


def make_cost_table_builder(automaton: RoleAutomaton) -> Kernel:
    """Build a kernel that replaces a part's ``roles`` with its minimum ``costs`` per state pair."""

    def compute_costs(raw_roles: list[str | None]) -> list[float]:
        roles = list(map(automaton.known_role, raw_roles))
        rows = (
            automaton.repairs(roles, entry_state) for entry_state in automaton.followers
        )
        return [
            row.get(state, [np.inf])[0] for row in rows for state in automaton.followers
        ]

    def build_cost_tables(batches: Batches) -> Batches:
        for batch in batches:
            cost_tables = pa.array(
                [compute_costs(roles.as_py()) for roles in batch["roles"]]
            )
            yield batch.drop_columns("roles").append_column("costs", cost_tables)

    return build_cost_tables


def make_boundary_state_resolver(automaton: RoleAutomaton) -> Kernel:
    """Build a kernel that finds each part's ``entry`` and ``exit`` state on the minimum-cost path.

    The input cost tables must be ordered by conversation and part.
    """
    states = list(automaton.followers)

    def resolve_boundary_states(batches: Batches) -> Batches:
        parts = (part for batch in batches for part in batch.to_pylist())
        for conversation, conversation_parts in groupby(
            parts, key=itemgetter("conversation")
        ):
            costs = np.where(np.array(states) == START_STATE, 0, np.inf)
            backpointers = bytearray()
            for part in conversation_parts:
                totals = costs[:, None] + np.reshape(part["costs"], (len(states), -1))
                costs = totals.min(axis=0)
                backpointers.extend(totals.argmin(axis=0).tolist())

            state = states.index(automaton.cheapest_end(dict(zip(states, costs))))
            entry_states = []
            for predecessors in np.frombuffer(backpointers, np.uint8).reshape(
                -1, len(states)
            )[::-1]:
                state = predecessors[state]
                entry_states.append(states[state])
            entry_states.reverse()
            key = pa.scalar(conversation, pa.struct({"conv_id": pa.int64()}))
            yield pa.record_batch(
                {
                    "conversation": pa.repeat(key, len(entry_states)),
                    "part": np.arange(len(entry_states)),
                    "entry": entry_states,
                    "exit": pa.array([*entry_states[1:], None], pa.string()),
                }
            )

    return resolve_boundary_states


def make_renderer(
    automaton: RoleAutomaton, template: ChatTemplate, schema: pa.Schema
) -> Kernel:
    """Build a kernel that renders each part to text from its ``turns``, ``entry`` and ``exit``."""

    def render_part(part: dict) -> dict:
        rendered = render_turns(
            part["turns"],
            part["entry"] or START_STATE,
            part["exit"],
            automaton,
            template,
        )
        return part["conversation"] | {"part": part["part"]} | rendered

    def render_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _PARTS_PER_BATCH):
                parts = batch.slice(start, _PARTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(list(map(render_part, parts)), schema)

    return render_batches
