"""Find word pairs at edit distance 1 in a sorted list without an all-pairs comparison.

Each query word scans the words after it, computing one row of the edit-distance DP matrix per character read. Only the
three cells around the diagonal can be 1 or less, so a row is encoded as one small integer. Adjacent words in a sorted
list share prefixes, so the rows for their longest common prefix are reused. Once every cell in a row exceeds 1, no word
with that prefix can match, and the scan skips all of them. The scan is vectorized across all words in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

_DISTANCE_CAP = 2
_BAND_WIDTH = 3
_PAD_CODE_POINT = np.uint32(0xFFFFFFFF)

# Row d holds the distances from the candidate's first d characters to the query prefixes of length d - 1, d and d + 1.
_DP_ROWS = list(product(range(_DISTANCE_CAP + 1), repeat=_BAND_WIDTH))
_DP_CELLS = np.array(_DP_ROWS)
_SAME_PREFIX = _DP_ROWS.index((1, 0, 1))
_HOPELESS = _DP_ROWS.index((_DISTANCE_CAP,) * _BAND_WIDTH)


def _compute_next_row(row: tuple[int, ...], mismatches: tuple[int, ...]) -> int:
    cells = [_DISTANCE_CAP]
    for diagonal, above, mismatch in zip(
        row, [*row[1:], _DISTANCE_CAP], mismatches, strict=True
    ):
        cells.append(min(diagonal + mismatch, above + 1, cells[-1] + 1, _DISTANCE_CAP))
    return _DP_ROWS.index(tuple(cells[1:]))


# Indexed by the encoded row plus one bit per cell, set if the cell's next query character differs from the one read.
_ROW_TRANSITIONS = np.array(
    [
        _compute_next_row(row, bits)
        for row in _DP_ROWS
        for bits in product((0, 1), repeat=_BAND_WIDTH)
    ],
    np.uint8,
)


class SortedLists:
    """Concatenated lists of distinct words, each sorted by code point. List `i` spans `[bounds[i], bounds[i + 1])`.

    `shared` is the longest common prefix (LCP) array: the prefix length that each word shares with its predecessor in
    the same list, followed by a trailing 0.
    """

    def __init__(self, words: pa.Array, bounds: np.ndarray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._list_ends = np.repeat(bounds[1:], np.diff(bounds))
        # Pad each word with one slot before and two after, so the DP band never reads an adjacent word.
        self._slots = lengths_to_bounds(self.lengths + _BAND_WIDTH)
        self._letters = np.full(self._slots[-1] + 1, _PAD_CODE_POINT)
        utf32_bytes = (
            Ragged.from_bytes(words).values.tobytes().decode().encode("utf-32-le")
        )
        self._letters[concat_ranges(self._slots[:-1] + 1, self.lengths)] = (
            np.frombuffer(utf32_bytes, "<u4")
        )
        self.shared = self._common_prefixes()
        self.shared[bounds] = 0

    def _common_prefixes(self) -> np.ndarray:
        compare_lengths = np.minimum(self.lengths, np.roll(self.lengths, 1)) + 1
        word_starts = self._slots[:-1] + 1
        current, previous = (
            self._letters[concat_ranges(starts, compare_lengths)]
            for starts in (word_starts, np.roll(word_starts, 1))
        )
        mismatches = np.flatnonzero(
            (current != previous) | (current == _PAD_CODE_POINT)
        )
        starts = lengths_to_bounds(compare_lengths)[:-1]
        return np.append(mismatches[np.searchsorted(mismatches, starts)] - starts, 0)

    def _range_ends(self) -> np.ndarray:
        """Build skip pointers to the end of each range of words that share a prefix.

        For a prefix of length d + 1, slot d of the first word in the range holds the index of the first word after it.
        Ranges at the same depth do not overlap, so the nth range start pairs with the nth range end.
        """
        start_counts = self.lengths - self.shared[:-1]
        end_counts = self.lengths - self.shared[1:]
        start_slots = concat_ranges(self._slots[:-1] + self.shared[:-1], start_counts)
        end_indices = np.repeat(np.arange(len(self.lengths)) + 1, end_counts)
        range_ends = np.empty(len(self._letters), np.int64)
        depth_order = np.argsort(
            concat_ranges(self.shared[:-1], start_counts), kind="stable"
        )
        range_ends[start_slots[depth_order]] = end_indices[
            np.argsort(concat_ranges(self.shared[1:], end_counts), kind="stable")
        ]
        return range_ends

    def near_pairs(
        self, parting_before: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (earlier, later) index arrays for words in the same list at edit distance 1, each pair once.

        Only pairs whose common prefix is shorter than `parting_before` are considered. It has one value per word and
        must be constant within each list.
        """
        chars = self._letters
        slots = self._slots
        lengths = self.lengths
        range_ends = self._range_ends()
        dp_rows = np.full(len(chars), _SAME_PREFIX, np.uint8)
        prefix_boundaries = np.flatnonzero(self.shared < np.append(parting_before, 1))
        queries = np.arange(len(lengths))
        cursors = prefix_boundaries[
            np.searchsorted(prefix_boundaries, queries, "right")
        ]
        depths = self.shared[cursors]
        while len(active := np.flatnonzero(cursors < self._list_ends[queries])):
            if len(active) < len(queries):
                queries = queries[active]
                cursors = cursors[active]
                depths = depths[active]
            query_slots = slots[queries] + depths
            candidate_slots = slots[cursors] + depths
            row = dp_rows[query_slots]
            char = chars[1:][candidate_slots]
            for cell in range(_BAND_WIDTH):
                row += row + (chars[cell:][query_slots] != char)
            dp_rows[1:][query_slots] = row = _ROW_TRANSITIONS.take(row)
            depths += 1

            is_pruned = row == _HOPELESS
            is_word_end = depths == lengths[cursors]
            if len(completed := np.flatnonzero(is_word_end & ~is_pruned)):
                cells = lengths[queries[completed]] - depths[completed] + 1
                matches = completed[
                    (cells < _BAND_WIDTH)
                    & (_DP_CELLS[row[completed], cells % _BAND_WIDTH] == 1)
                ]
                yield queries[matches], cursors[matches]
            cursors = np.where(
                is_pruned, range_ends[candidate_slots], cursors + is_word_end
            )
            depths = np.where(is_pruned | is_word_end, self.shared[cursors], depths)
