"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + length - 1`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any of `keys` changes value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> Ragged:
        """Reinterpret the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_rows(cls, values: np.ndarray, rows: np.ndarray, row_count: int) -> Ragged:
        """Group `values` by the row indices in `rows`, which must be sorted in ascending order."""
        return cls(values, lengths_to_bounds(np.bincount(rows, minlength=row_count)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, start: int, end: int) -> Ragged:
        """Return the rows in `[start, end)`."""
        bounds = self.bounds[start : end + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Return one row for each given slice of `values`."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def without(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Ragged:
        """Return a copy with the given disjoint slices of `values` removed. Slice `i` must lie in row `rows[i]`."""
        keep_mask = np.ones(len(self.values), bool)
        keep_mask[concat_ranges(starts, lengths)] = False
        removed_counts = np.bincount(rows, lengths, len(self)).astype(np.int64)
        return Ragged(
            self.values[keep_mask], lengths_to_bounds(self.lengths - removed_counts)
        )

    def to_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Spans:
    """Half-open intervals with row-relative offsets, sorted by row and start."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def union(cls, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Merge overlapping or adjacent spans within each row. The input may be unsorted."""
        row_base = rows.astype(np.int64) << 32
        starts = np.sort(row_base + starts)
        ends = np.sort(row_base + ends)
        is_start = np.ones(len(starts), bool)
        is_start[1:] = starts[1:] > ends[:-1]
        starts = starts[is_start]
        ends = ends[np.roll(is_start, -1)]
        return cls(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    @classmethod
    def from_lists(cls, column: pa.Array) -> Spans:
        """Read a `SPANS_TYPE` column and merge each row's spans. Nulls are treated as empty lists."""
        spans = column.flatten()
        rows = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0))
        return cls.union(
            rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def to_lists(self, row_count: int) -> pa.Array:
        spans = pa.StructArray.from_arrays(
            [self.starts.astype(np.int32), self.ends.astype(np.int32)], ["start", "end"]
        )
        return Ragged.from_rows(spans, self.rows, row_count).to_lists()
