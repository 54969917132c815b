"""Byte-pair encoding by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

No merge crosses a token boundary of the final encoding. Dropping the last token therefore gives the encoding of the
shorter prefix, and a token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
it re-encodes to the same two tokens. Each prefix thus has exactly one valid last token: the suffix that is compatible
with the last token of the preceding bytes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

_NO_MERGE = math.inf
# Sentinel for the last token of the empty prefix.
_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 1 << 19


class TokenCompatibilityCache(dict):
    """Lazy cache of whether one token can follow another, keyed by `left << 32 | right`."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest_token = max(map(len, ranks))
        self._histories: dict[int, list[tuple[float, bytes, bytes]]] = {}

    def __missing__(self, pair: int) -> bool:
        left, right = divmod(pair, 1 << 32)
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        is_reachable = self._history(right)[-1][1] == self.tokens[right]
        self[pair] = is_compatible = is_reachable and (
            left == _NO_TOKEN or self._stay_apart(left, right)
        )
        return is_compatible

    def _history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge history as one (next merge rank, first part, last part) tuple per step."""
        if token not in self._histories:
            parts = [bytes([byte]) for byte in self.tokens[token]]
            steps = []
            while not steps or steps[-1][0] != _NO_MERGE:
                ranks = [
                    self.ranks.get(left + right, _NO_MERGE)
                    for left, right in pairwise(parts)
                ] or [_NO_MERGE]
                merge_index = ranks.index(min(ranks))
                steps.append((ranks[merge_index], parts[0], parts[-1]))
                parts[merge_index : merge_index + 2] = [
                    b"".join(parts[merge_index : merge_index + 2])
                ]
            self._histories[token] = steps
        return self._histories[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both merge histories by rank, leftmost first, and check that no merge crosses the token boundary."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self.ranks.get(tail + head, _NO_MERGE)
            if left_rank > boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_steps)
            elif left_rank != _NO_MERGE:
                left_rank, _, tail = next(left_steps)
            else:
                return True


class PrefixTable:
    """A byte string with the last token of each prefix. An edit recomputes only the nearby entries."""

    def __init__(self, compatibility_cache: TokenCompatibilityCache):
        self._neighbours = compatibility_cache
        self._last = [_NO_TOKEN]
        self.data = b""

    def tokens(self) -> list[int]:
        """Return the full encoding by backtracking from the last entry."""
        token_ids = []
        end = len(self.data)
        token_bytes = self._neighbours.tokens
        while end:
            token_ids.append(token := self._last[end])
            end -= len(token_bytes[token])
        return token_ids[::-1]

    def append(self, suffix: bytes, after: int | None = None) -> None:
        """Append `suffix`, first truncating the data to `after` bytes if given."""
        prefix_length = len(self.data) if after is None else after
        self.data = self.data[:prefix_length] + suffix
        del self._last[prefix_length + 1 :]
        self._fill_through(len(self.data))

    def replace(self, start: int, end: int, replacement: bytes) -> None:
        """Replace `data[start:end]` with `replacement`.

        An entry's lookback is bounded by the maximum token length. Once that many consecutive entries after the edit
        are unchanged, the remaining entries can be reused.
        """
        suffix = self.data[end:]
        old_entries = self._last[end + 1 :]
        self.append(replacement, after=start)
        self.data += suffix
        n_recomputed = n_unchanged = 0
        while (
            n_recomputed < len(old_entries)
            and n_unchanged < self._neighbours.longest_token
        ):
            self._fill_through(len(self._last))
            n_unchanged = (
                n_unchanged + 1 if self._last[-1] == old_entries[n_recomputed] else 0
            )
            n_recomputed += 1
        self._last += old_entries[n_recomputed:]

    def _fill_through(self, length: int) -> None:
        data = self.data
        last_tokens = self._last
        is_compatible = self._neighbours
        get_rank = self._neighbours.ranks.get
        for end in range(len(last_tokens), length + 1):
            start = end - 1
            while (token := get_rank(data[start:end])) is None or not is_compatible[
                last_tokens[start] << 32 | token
            ]:
                start -= 1
            last_tokens.append(token)
