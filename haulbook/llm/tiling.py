"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003

# Marked tokens are replaced with None during tiling.
Tokens = list[int | None]


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def _rolling_hashes(tokens: Tokens, window: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every sequence of `window` consecutive unmarked tokens."""
    outgoing_weight = pow(_BASE, window, _MODULUS)
    rolling_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            rolling_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - window] * outgoing_weight if run_length > window else 0
        )
        rolling_hash = (rolling_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= window:
            yield position - window + 1, rolling_hash


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, search_length: int
) -> Iterator[Tile]:
    """Yield matches of at least `search_length` unmarked tokens that cannot be extended in either direction."""

    def tokens_match(pattern_index: int, text_index: int) -> bool:
        in_bounds = 0 <= pattern_index < len(pattern) and 0 <= text_index < len(text)
        return (
            in_bounds
            and pattern[pattern_index] is not None
            and pattern[pattern_index] == text[text_index]
        )

    pattern_starts = defaultdict(list)
    for start, rolling_hash in _rolling_hashes(pattern, search_length):
        pattern_starts[rolling_hash].append(start)
    if not pattern_starts:
        return
    for text_start, rolling_hash in _rolling_hashes(text, search_length):
        for pattern_start in pattern_starts.get(rolling_hash, ()):
            if tokens_match(pattern_start - 1, text_start - 1):
                continue
            length = 0
            while tokens_match(pattern_start + length, text_start + length):
                length += 1
            if length >= search_length:
                yield Tile(pattern_start, text_start, length)


def _iter_unmarked_tiles(match: Tile, pattern: Tokens, text: Tokens) -> Iterator[Tile]:
    def is_unmarked(offset: int) -> bool:
        return (
            pattern[match.pattern_start + offset] is not None
            and text[match.text_start + offset] is not None
        )

    for unmarked, run in groupby(range(match.length), is_unmarked):
        if unmarked:
            offsets = list(run)
            yield Tile(
                match.pattern_start + offsets[0],
                match.text_start + offsets[0],
                len(offsets),
            )


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to `min_match` tokens.

    Tiles never overlap and may appear in any order. Ties are broken by earliest position in `pattern`, then in `text`.
    The search length starts at the pattern length and halves each pass, so long matches are marked before the many
    short matches inside them are enumerated. A None in `text` never matches.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(len(pattern), min_match)
    while True:
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            fragments = list(_iter_unmarked_tiles(match, pattern, text))
            if fragments == [match]:
                tiles.append(match)
                pattern[match.pattern_start : match.pattern_start + match.length] = [
                    None
                ] * match.length
                text[match.text_start : match.text_start + match.length] = [
                    None
                ] * match.length
                continue
            for fragment in fragments:
                if fragment.length >= search_length:
                    heapq.heappush(queue, (-fragment.length, fragment))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)
