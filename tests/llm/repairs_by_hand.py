"""Turn-by-turn reference implementation of conversation repair, using full audit strings and no runs or matrix powers."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
_VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def detect_turn_errors(turns):
    seen = set()
    for _, role, text in turns:
        content = text.rstrip(" \t\n\v\f\r")
        if not content:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if content[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _prune_candidates(candidates):
    """Keep the cheapest valid candidate per last role initial, which alone determines what may follow.

    A candidate is a (cost, audit, initials, lines) tuple.
    """
    by_last_initial = {}
    for candidate in sorted(
        candidate
        for candidate in candidates
        if _VALID_PREFIX_PATTERN.fullmatch(candidate[2])
    ):
        by_last_initial.setdefault(candidate[2][-1:], candidate)
    return list(by_last_initial.values())


def _append_turn(candidate, cost, edit, role, text):
    return (
        candidate[0] + cost,
        candidate[1] + edit,
        candidate[2] + (role or "?")[0],
        (*candidate[3], f"{role}:{text}"),
    )


def _expand_with_inserts(candidates):
    for _ in range(2):
        candidates = [
            *candidates,
            *(
                _append_turn(candidate, 2, "I", role, "")
                for candidate in candidates
                for role in ("user", "assistant")
            ),
        ]
    return candidates


def compute_expected_audit(turns):
    """Return the expected error counts, cost, audit and digest for (turn, role, text) tuples in any order."""
    turns = [(turn, role, text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: [(value is not None, value) for value in row])
    errors, candidates = list(detect_turn_errors(turns)), [(0, "", "", ())]
    for (_, role, text), error in zip(turns, errors, strict=True):
        prefixes = _expand_with_inserts(candidates)
        candidates = [(cost + 3, audit + "D", *rest) for cost, audit, *rest in prefixes]
        if error not in ("blank", "duplicate"):
            for cost, edit, new_role in (
                (0, "K", role),
                (2, "R", "user"),
                (2, "R", "assistant"),
            ):
                candidates += [
                    _append_turn(candidate, cost + bool(error), edit, new_role, text)
                    for candidate in prefixes
                ]
        candidates = _prune_candidates(candidates)
    cost, audit, _, lines = min(
        candidate
        for candidate in _expand_with_inserts(candidates)
        if VALID_ROLE_PATTERN.fullmatch(candidate[2])
    )

    turn_numbers = {turn for turn, _, _ in turns} - {None}
    initials = [(role or "?")[0] for _, role, _ in turns]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(errors.count, ["blank", "duplicate", "truncated"]),
        sum(
            left + right not in ("su", "ua", "au") for left, right in pairwise(initials)
        ),
        *(cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()),
    )
