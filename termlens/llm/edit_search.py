"""Find minimum-cost edits that make roles alternate, using depth-first branch and bound.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
A state tracks a repair's position in that pattern. A step lists the possible state transitions
for one row or a range of consecutive rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DONE = len(STATES)
DELETE, INSERT, KEEP, REROLE = "DIKR"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type, plus a penalty for retaining a truncated row. A keep edit is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no cost may be negative"
            )


DEFAULT_COSTS = EditCosts()


class Transition(NamedTuple):
    """A ``source`` to ``target`` transition whose ``audit`` edits emit ``turns`` output turns."""

    source: int
    cost: int
    audit: str
    target: int
    turns: int


Step = Sequence[Transition]


def expected_turn(state: int) -> tuple[str, int]:
    """Return the role required for the next turn in ``state``, and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _can_reach(state: int, goal: int) -> bool:
    """Check if ``goal`` is reachable. States before the first user turn cannot be re-entered."""
    return state <= goal or goal >= AFTER_USER


def _insertions(costs: EditCosts) -> Iterator[Transition]:
    """Yield transitions that insert 0-2 turns. Inserting 3 reaches the same state as 1."""
    for source in STATES:
        state = source
        for turns in range(3):
            yield Transition(source, turns * costs.insert, turns * INSERT, state, turns)
            state = expected_turn(state)[1]


def _best_transitions(transitions: Sequence[Transition]) -> Step:
    return sorted({(t.source, t.target): t for t in sorted(transitions)[::-1]}.values())


def build_row_step(role_initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build a row's transitions from its role initial and fault, including preceding insertions."""
    transitions = []
    penalty = costs.truncated if fault == TRUNCATED else 0
    for source, cost, audit, state, turns in _insertions(costs):
        transitions.append(
            Transition(source, cost + costs.delete, audit + DELETE, state, turns)
        )
        if fault in (BLANK, DUPLICATE):
            continue
        role, target = expected_turn(state)
        edit_cost, edit = (
            (0, KEEP) if role_initial == role[0] else (costs.rerole, REROLE)
        )
        transitions.append(
            Transition(
                source, cost + penalty + edit_cost, audit + edit, target, turns + 1
            )
        )
        if state == START and role_initial == "s":
            transitions.append(
                Transition(
                    source, cost + penalty, audit + KEEP, AFTER_SYSTEM, turns + 1
                )
            )
    return _best_transitions(transitions)


def build_closing_step(costs: EditCosts) -> Step:
    """Build the final step, which appends any turns needed to make the conversation valid."""
    closing = (t for t in _insertions(costs) if t.target in (START, AFTER_ASSISTANT))
    return _best_transitions([t._replace(target=DONE) for t in closing])


def _suffix_lower_bounds(steps: Sequence[Step]) -> list[list[float]]:
    """Return the minimum remaining cost by depth and state, allowing any end state."""
    bounds = [[0] * (DONE + 1)]
    for step in reversed(steps):
        min_costs = [math.inf] * (DONE + 1)
        for t in step:
            min_costs[t.source] = min(
                min_costs[t.source], t.cost + bounds[-1][t.target]
            )
        bounds.append(min_costs)
    return bounds[::-1]


def find_min_cost_path(
    steps: Sequence[Step], source: int, goal: int
) -> tuple[Transition, ...] | None:
    """Return the path to ``goal`` with the lowest (cost, audit), or None if it is unreachable.

    A path has one transition per step. A prefix is pruned if its lower bound, which ignores the
    last step and the goal, cannot beat the incumbent, or if a better prefix reached the same state
    at the same depth. A step's audits from a given state are prefix-free, so the better prefix
    stays better when extended.
    """
    bounds = [*_suffix_lower_bounds(steps[:-1]), [0] * (DONE + 1)]
    best_seen: list[dict[int, tuple[int, str]]] = [{} for _ in bounds]
    incumbent, best_path = (math.inf, ""), None
    stack = [(bounds[0][source], "", 0, source, ())]
    while stack:
        bound, audit, cost, state, path = stack.pop()
        depth = len(path)
        if (bound, audit) >= incumbent or (cost, audit) >= best_seen[depth].get(
            state, incumbent
        ):
            continue
        best_seen[depth][state] = cost, audit
        if depth == len(steps):
            if state == goal:
                incumbent, best_path = (cost, audit), path
            continue
        branches = []
        for t in steps[depth]:
            if t.source == state and _can_reach(t.target, goal):
                next_cost, next_state = cost + t.cost, t.target
                lower_bound = next_cost + bounds[depth + 1][next_state]
                branches.append(
                    (lower_bound, audit + t.audit, next_cost, next_state, (*path, t))
                )
        stack += sorted(branches, reverse=True)
    return best_path


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose steps into one, using the minimum-cost path between each pair of states.

    The search only needs the sort order of audits, so each is replaced by a letter for its rank.
    """
    goals = sorted({t.target for t in steps[-1]})
    endpoints = (pair for pair in product(STATES, goals) if _can_reach(*pair))
    paths = filter(None, (find_min_cost_path(steps, *pair) for pair in endpoints))
    transitions = []
    for rank, path in enumerate(
        sorted(paths, key=lambda path: [t.audit for t in path])
    ):
        cost = sum(t.cost for t in path)
        turns = sum(t.turns for t in path)
        transitions.append(
            Transition(
                path[0].source, cost, chr(ord("a") + rank), path[-1].target, turns
            )
        )
    return sorted(transitions)
