"""Cosine similarity join for fixed-dimension vectors, using pigeonhole filtering over subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. This distance budget is
split proportionally across blocks of coordinates. A pair that exceeds the budget in every block also exceeds the
total, so range joins on the low-dimensional blocks find every matching pair, regardless of the data distribution.
Vectors are randomly rotated first to spread the variance evenly and make each block selective.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

# Pad the budgets so rounding errors never drop a pair. Block assignment uses float64; candidate search uses float32.
_ASSIGNMENT_TOLERANCE = 1e-12
_SEARCH_TOLERANCE = 1e-5

_LEFT_ROWS, _RIGHT_ROWS = 256, 2048
# Above this fraction of all pairs, one dense matrix product is faster than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 64


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )
    return q * np.sign(np.diag(r))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two to avoid overflow or underflow when squaring. Preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _compute_dot_products(
    vectors: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    pairs: np.ndarray,
) -> np.ndarray:
    """Return the dot product of each pair, given as an index into `left_rows` and an index into `right_rows`."""
    if pairs.shape[1] > _DENSITY_THRESHOLD * len(left_rows) * len(right_rows):
        return (vectors[left_rows] @ vectors[right_rows].T)[pairs[0], pairs[1]]
    return np.einsum(
        "ij,ij->i",
        vectors.take(left_rows[pairs[0]], axis=0),
        vectors.take(right_rows[pairs[1]], axis=0),
    )


def _sparse_nonzero(mask: np.ndarray) -> np.ndarray:
    """Return the row and column indices of true cells in a sparse mask. Bit packing speeds up the scan severalfold."""
    packed = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed != 0)
    set_bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return np.stack(
        np.divmod(8 * nonzero_bytes[set_bits >> 3] + (set_bits & 7), mask.shape[1])
    )


def _partition_into_boxes(
    axes: np.ndarray, left: np.ndarray, right: np.ndarray, budgets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split `left` at the median of successive axes, yielding each partition with the `right` points in range of its box.

    `budgets` holds each `right` point's remaining squared-distance budget after the splits so far.
    """
    if len(left) <= _LEFT_ROWS or not len(axes):
        yield from (
            (left[start : start + _LEFT_ROWS], right)
            for start in range(0, len(left), _LEFT_ROWS)
        )
        return
    lower, upper = np.array_split(left[np.argsort(axes[0][left])], 2)
    split_offsets = axes[0][right] - axes[0][upper[0]]
    for half, gaps in (
        (lower, np.maximum(split_offsets, 0)),
        (upper, np.minimum(split_offsets, 0)),
    ):
        remaining = budgets - np.square(gaps)
        in_range = np.flatnonzero(remaining >= 0)
        yield from _partition_into_boxes(
            axes[1:], half, right[in_range], remaining[in_range]
        )


def _range_join(
    points: np.ndarray, left: np.ndarray, right: np.ndarray | None, budget: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of `left` and `right`, with chunk-relative indices of all pairs within squared distance `budget`.

    If `right` is None, self-join `left`, pairing each point with those after it on the first axis. Points are augmented
    with two extra coordinates so that one matrix product gives the remaining budget: b - |x|^2 - |y|^2 + 2xy.
    """
    sq_norms = np.square(points).sum(axis=1)
    ones = np.ones(len(points))
    axes = np.ascontiguousarray(points.T)
    queries = np.column_stack([2 * points, budget - sq_norms, -ones]).astype(np.float32)
    targets = np.column_stack([points, ones, sq_norms]).astype(np.float32)
    ranks = np.argsort(np.argsort(axes[0]))
    target_rows = left if right is None else right
    for left_rows, candidates in _partition_into_boxes(
        axes, left, target_rows, np.full(len(target_rows), budget)
    ):
        if right is None:
            candidates = candidates[ranks[candidates] > ranks[left_rows].min()]
        for start in range(0, len(candidates), _RIGHT_ROWS):
            right_rows = candidates[start : start + _RIGHT_ROWS]
            pairs = _sparse_nonzero(
                queries[left_rows] @ targets.take(right_rows, axis=0).T >= 0
            )
            if right is None:
                pairs = pairs[
                    :, ranks[left_rows[pairs[0]]] < ranks[right_rows[pairs[1]]]
                ]
            yield left_rows, right_rows, pairs


@dataclass(frozen=True)
class Subspaces:
    dimensions: int
    block_dimensions: int
    threshold: float
    seed: int

    @property
    def blocks(self) -> list[slice]:
        num_blocks = -(-self.dimensions // self.block_dimensions)
        return [
            slice(*bounds)
            for bounds in pairwise(
                self.dimensions * i // num_blocks for i in range(num_blocks + 1)
            )
        ]

    def budget(self, block: slice) -> float:
        return (2 - 2 * self.threshold) * (block.stop - block.start) / self.dimensions

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ _random_rotation(self.dimensions, self.seed)
        )

    def links(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray | None
    ) -> Iterator[np.ndarray]:
        """Yield the `left`/`right` row pairs that meet the cosine threshold. If `right` is None, self-join `left`.

        Each pair is emitted only by the first block in which it is within budget, so results need no deduplication.
        Pairs are yielded in bounded chunks, each a 2 x n array of indices into `vectors`.
        """
        rotated = self.rotated(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        subspaces = [
            (np.ascontiguousarray(rotated[:, block]), self.budget(block))
            for block in self.blocks
        ]
        sq_norms = [np.square(points).sum(axis=1) for points, _ in subspaces]
        for block_index, (points, budget) in enumerate(subspaces):
            for left_rows, right_rows, pairs in _range_join(
                points, left, right, budget + _SEARCH_TOLERANCE
            ):
                cosines = _compute_dot_products(
                    vectors, left_rows, right_rows, pairs
                ) / (norms[left_rows[pairs[0]]] * norms[right_rows[pairs[1]]])
                pairs = pairs[:, cosines >= self.threshold]
                for i in range(block_index + 1):
                    if not pairs.size:
                        break
                    dot_products = _compute_dot_products(
                        subspaces[i][0], left_rows, right_rows, pairs
                    )
                    sq_distances = (
                        sq_norms[i][left_rows[pairs[0]]]
                        + sq_norms[i][right_rows[pairs[1]]]
                        - 2 * dot_products
                    )
                    pairs = pairs[
                        :,
                        (sq_distances <= subspaces[i][1] + _ASSIGNMENT_TOLERANCE)
                        == (i == block_index),
                    ]
                if pairs.size:
                    yield np.stack([left_rows[pairs[0]], right_rows[pairs[1]]])
