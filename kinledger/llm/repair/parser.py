"""Error-correcting GLR parser for the role grammar. Runs within a task and can delete, relabel and insert turns.

    conversation -> empty | exchanges
    exchanges    -> system exchange | exchange | exchanges exchange
    exchange     -> user assistant

Each candidate edit sequence has its own LR stack, and all are stored in one graph-structured stack (Tomita, "Efficient
parsing for natural language", 1986). Stacks with the same top state are merged, and among edges from one top to the
same state only the one with the lowest (cost, audit) is kept. The graph therefore has at most four tops, and parsing is
linear in the number of turns. Nodes below the tops are never mutated, so conversations with a common prefix share one
cached graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# States of the LR(0) automaton, each named after the symbol just consumed.
START, SYSTEM, USER, EXCHANGES, _ANSWER, _FIRST_EXCHANGE, _NEXT_EXCHANGE = range(7)
# Final state of a fully parsed conversation.
ACCEPTED = -1
# Parse tables: shifts keyed by role initial, gotos keyed by rule name, and the rule and length of each reduction.
_TRANSITIONS = {
    START: {
        "s": SYSTEM,
        "u": USER,
        "exchange": _FIRST_EXCHANGE,
        "exchanges": EXCHANGES,
    },
    SYSTEM: {"u": USER, "exchange": _NEXT_EXCHANGE},
    USER: {"a": _ANSWER},
    EXCHANGES: {"u": USER, "exchange": _NEXT_EXCHANGE},
}
_REDUCTIONS = {
    _ANSWER: ("exchange", 2),
    _FIRST_EXCHANGE: ("exchanges", 1),
    _NEXT_EXCHANGE: ("exchanges", 2),
}
_ACCEPTING_STATES = (START, EXCHANGES)
# Shortest role sequence that reaches each state that can be on top of the stack between turns.
ENTRIES = {START: "", SYSTEM: "s", USER: "u", EXCHANGES: "ua"}
# Roles that an edit can assign, keyed by initial.
NEW_ROLES = {"u": "user", "a": "assistant"}
# Single-letter code for each turn fault.
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
_FATAL_FAULTS = (FAULTS["blank"], FAULTS["duplicate"])
# Per-worker prefix cache size and maximum cached prefix length in turns. Neither affects the result.
_OPENINGS, _OPENING_TURNS = 2048, 12


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; a truncated turn adds the `truncated` penalty unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Repair(NamedTuple):
    """An edit sequence: its cost, its edit initials (Keep, Rerole, Delete, Insert) and the resulting role initials."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, other: "Repair") -> "Repair":
        return Repair(
            self.cost + other.cost, self.audit + other.audit, self.roles + other.roles
        )


class _Edge(NamedTuple):
    """A stack symbol. `covers` is the repair of its own turns; `total` is the best cumulative repair through them."""

    total: Repair
    covers: Repair
    below: "_Node | None"


class _Node(NamedTuple):
    state: int
    edges: dict[int | None, _Edge]

    def best(self) -> Repair:
        return min(edge.total for edge in self.edges.values())

    def popped(self, depth: int) -> Iterator[tuple["_Node", Repair]]:
        """Yield each node reached by popping `depth` symbols, with the combined repair of the popped turns."""
        if not depth:
            yield self, Repair()
            return
        for edge in self.edges.values():
            for ancestor, path_repair in edge.below.popped(depth - 1):
                yield ancestor, path_repair.then(edge.covers)


class _Tops(dict[int, _Node]):
    """Stack tops at one input position, keyed by state. They are fully built before anything is pushed onto them."""

    def merge(self, state: int, parent: _Node | None, repair: Repair) -> None:
        edges = self.setdefault(state, _Node(state, {})).edges
        key, total = (
            (parent.state, parent.best().then(repair)) if parent else (None, repair)
        )
        if key not in edges or total < edges[key].total:
            edges[key] = _Edge(total, repair, parent)

    def push(self, parent: _Node, symbol: str, repair: Repair) -> None:
        """Shift a symbol if the grammar allows it, and reduce along every path where it completes a rule."""
        state = _TRANSITIONS[parent.state].get(symbol)
        if state in _REDUCTIONS:
            rule, length = _REDUCTIONS[state]
            for ancestor, path_repair in parent.popped(length - 1):
                self.push(ancestor, rule, path_repair.then(repair))
        elif state is not None:
            self.merge(state, parent, repair)

    def advanced(self, skip_edit: Repair | None, shifts: list[Repair]) -> "_Tops":
        """Return the tops after one edit: `skip_edit` leaves the stacks unchanged; each of `shifts` shifts its role."""
        tops = _Tops()
        for node in self.values():
            for edge in node.edges.values() if skip_edit else ():
                tops.merge(node.state, edge.below, edge.covers.then(skip_edit))
            for shift in shifts:
                tops.push(node, shift.roles, shift)
        return tops

    def with_insertions(self, costs: EditCosts) -> "_Tops":
        """Return the tops after up to two insertions, which is enough to get to every reachable state."""
        insertions = [Repair(costs.insert, "I", role) for role in NEW_ROLES]
        return self.advanced(Repair(), insertions).advanced(Repair(), insertions)


class _Turn(NamedTuple):
    """Parser token for a turn that may be kept. Turns that must be deleted are all represented as None."""

    role: str
    is_truncated: bool


class _Place(NamedTuple):
    """Parser snapshot: `tops` right after the consumed turns, and `ready` after any insertions before the next turn."""

    tops: _Tops
    ready: _Tops

    def after(self, turn: _Turn | None, costs: EditCosts) -> "_Place":
        shifts = []
        if turn:
            penalty = costs.truncated if turn.is_truncated else 0
            role_changes = (
                Repair(penalty + costs.rerole, "R", new_role)
                for new_role in NEW_ROLES
                if new_role != turn.role
            )
            shifts = [Repair(penalty, "K", turn.role), *role_changes]
        tops = self.ready.advanced(Repair(costs.delete, "D"), shifts)
        return _Place(tops, tops.with_insertions(costs))


@lru_cache(maxsize=_OPENINGS)
def _after_opening(
    turns: tuple[_Turn | None, ...], entry: int, costs: EditCosts
) -> _Place:
    if turns:
        return _after_opening(turns[:-1], entry, costs).after(turns[-1], costs)
    tops = _Tops()
    tops.merge(START, None, Repair())
    for role in ENTRIES[entry]:
        (top,), tops = tops.values(), _Tops()
        tops.push(top, role, Repair())
    return _Place(tops, tops.with_insertions(costs))


def find_min_cost_repairs(
    initials: str, faults: str, entry: int, costs: EditCosts
) -> dict[int, Repair]:
    """Return the repair with the lowest (cost, audit) from state `entry` to each reachable state and to `ACCEPTED`.

    Each turn is encoded as a role initial and a fault code. Only the repair to `ACCEPTED` may insert after the last
    turn, so the repairs of consecutive segments concatenate unambiguously.
    """
    turns = tuple(
        None if fault in _FATAL_FAULTS else _Turn(role, fault == FAULTS["truncated"])
        for role, fault in zip(initials, faults, strict=True)
    )
    snapshot = _after_opening(turns[:_OPENING_TURNS], entry, costs)
    for turn in turns[_OPENING_TURNS:]:
        snapshot = snapshot.after(turn, costs)
    accepted = min(
        snapshot.ready[state].best()
        for state in _ACCEPTING_STATES
        if state in snapshot.ready
    )
    return {state: node.best() for state, node in snapshot.tops.items()} | {
        ACCEPTED: accepted
    }
