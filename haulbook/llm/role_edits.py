"""Compute the minimum-cost edits that make conversation roles alternate, using min-plus products of transitions.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. This is modelled as
a four-state automaton. A sequence of turns is summarized by its *transition*: the minimum-cost path through it for each
pair of states. The product of transitions is associative, so a run of identical turns needs only one product per bit
of its length, and chunks of a very long conversation can be processed independently.

Each turn is encoded as one symbol: the first letter of its role (s, u, a, or o for any other role), in upper case if
the turn is truncated, or x if it must be deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache, reduce
from itertools import groupby
from typing import Any, NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1
FORCE_DELETE = "x"

OPENING, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, CLOSED = range(5)
# A third consecutive insert would only return to the state reached by the first.
_MAX_INSERTS = 2


class Edit(NamedTuple):
    """A single edit operation. `role` is the new role for INSERT and REROLE edits."""

    letter: str
    role: str | None = None


class EditPath(NamedTuple):
    """A path between two states. `choices` is a list, or a tuple of the choices of two concatenated subpaths."""

    start: int
    end: int
    cost: int
    choices: list | tuple


# Paths with the same start state are sorted lexicographically by their edits.
Transition = tuple[EditPath, ...]


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after that turn."""
    return (
        ("assistant", _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else ("user", _AFTER_USER)
    )


def _extend_path(path: EditPath, edit: Edit, end: int, penalty: int = 0) -> EditPath:
    return EditPath(
        path.start,
        end,
        path.cost + EDIT_COSTS[edit.letter] + penalty,
        [*path.choices, edit],
    )


def _iter_insertion_paths() -> Iterator[EditPath]:
    for state in range(CLOSED):
        path = EditPath(state, state, 0, [])
        for _ in range(_MAX_INSERTS + 1):
            yield path
            role, next_state = _next_role_and_state(path.end)
            path = _extend_path(path, Edit(INSERT, role), next_state)


def _iter_symbol_paths(symbol: str) -> Iterator[EditPath]:
    penalty = TRUNCATION_COST * symbol.isupper()
    for path in _iter_insertion_paths():
        yield _extend_path(path, Edit(DELETE), path.end)
        if symbol == FORCE_DELETE:
            continue
        role, next_state = _next_role_and_state(path.end)
        yield _extend_path(
            path,
            Edit(KEEP) if symbol.lower() == role[0] else Edit(REROLE, role),
            next_state,
            penalty,
        )
        if symbol.lower() == "s" and path.end == OPENING:
            yield _extend_path(path, Edit(KEEP), _AFTER_SYSTEM, penalty)


def _select_min_cost_paths(routes: Iterable[EditPath]) -> Transition:
    """Keep the first minimum-cost path for each (start, end) state pair, preserving input order."""
    best_paths: dict[tuple[int, int], EditPath] = {}
    for path in routes:
        current_best = best_paths.get(endpoints := (path.start, path.end))
        if current_best is None or path.cost < current_best.cost:
            best_paths.pop(endpoints, None)
            best_paths[endpoints] = path
    return tuple(best_paths.values())


def _product(first: Transition, second: Transition) -> Transition:
    """Return the min-plus product of two transitions.

    No path's edit sequence is a prefix of another's, so the concatenated paths stay in lexicographic order.
    """
    return _select_min_cost_paths(
        EditPath(
            left.start, right.end, left.cost + right.cost, (left.choices, right.choices)
        )
        for left in first
        for right in second
        if right.start == left.end
    )


@cache
def _transition_power(symbol: str, log2_length: int) -> Transition:
    """Compute the transition for `2 ** log2_length` identical turns by repeated squaring."""
    if log2_length:
        return _product(
            _transition_power(symbol, log2_length - 1),
            _transition_power(symbol, log2_length - 1),
        )
    return _select_min_cost_paths(
        sorted(
            _iter_symbol_paths(symbol),
            key=lambda path: [edit.letter for edit in path.choices],
        )
    )


_CLOSING_TRANSITION = _select_min_cost_paths(
    path._replace(end=CLOSED)
    for path in _iter_insertion_paths()
    if path.end in (OPENING, _AFTER_ASSISTANT)
)


def _flatten_choices(path: EditPath) -> Iterator[Any]:
    stack = [path.choices]
    while stack:
        choices = stack.pop()
        if isinstance(choices, list):
            yield from choices
        else:
            stack += reversed(choices)


def transition(symbols: str, start_states: Iterable[int] = range(CLOSED)) -> Transition:
    """Compute the minimum-cost paths through `symbols`, processing one run of identical turns at a time."""
    paths = tuple(EditPath(state, state, 0, []) for state in start_states)
    for symbol, run in groupby(symbols):
        run_length = len(list(run))
        powers = (
            _transition_power(symbol, bit)
            for bit in range(run_length.bit_length())
            if run_length >> bit & 1
        )
        paths = reduce(_product, powers, paths)
    return paths


@lru_cache(maxsize=1024)
def cheapest_edits(
    symbols: str, start: int = OPENING, end: int = CLOSED
) -> tuple[int, tuple[Edit, ...]]:
    """Return the minimum cost and its edit sequence for `symbols`, breaking ties lexicographically."""
    paths = transition(symbols, [start])
    (best_path,) = (
        _product(paths, _CLOSING_TRANSITION)
        if end == CLOSED
        else (path for path in paths if path.end == end)
    )
    return best_path.cost, tuple(_flatten_choices(best_path))


def find_boundary_states(
    transitions: Iterable[Iterable[tuple[int, int, int]]],
) -> list[int]:
    """Return the optimal path's state before each chunk of a conversation and after the last chunk.

    Each chunk is given as the (start, end, cost) tuples of the paths in its `transition`.
    """
    chunk_transitions = (
        tuple(EditPath(start, end, cost, [start]) for start, end, cost in paths)
        for paths in transitions
    )
    (best_path,) = _product(
        reduce(_product, chunk_transitions, transition("", [OPENING])),
        _CLOSING_TRANSITION,
    )
    return [
        *(
            choice
            for choice in _flatten_choices(best_path)
            if not isinstance(choice, Edit)
        ),
        CLOSED,
    ]
