"""Vectorised, platform-independent 64-bit hashing of byte strings and sliding windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from haulbook.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Masks that keep the first 0 to 8 bytes of a little-endian word.
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


_ODD_FACTORS = mix64(np.arange(64)) | 1


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of `data`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span `data[start:start + length]`. Spans may be of any length."""
    chunks = _sliding_uint64_view(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_chunk_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_chunk_counts)
        offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tails = (
            chunks[starts[span_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tails ^ mix64(offsets)), lengths_to_bounds(tail_chunk_counts)[:-1]
        )
    hashes += lengths.astype(np.uint64) * _GOLDEN_GAMMA
    return hashes


def _doubling_steps(covered: int, width: int) -> Iterator[int]:
    """Yield the offsets at which to combine pairs of windows to grow them from `covered` to `width` items."""
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def hash_windows(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of `width` items, given the hashes of the windows of `covered` items."""
    for factor, step in zip(
        _ODD_FACTORS, _doubling_steps(covered, width), strict=False
    ):
        combined = hashes[:-step] * factor
        combined += hashes[step:]
        hashes = combined
    return hashes


def hash_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` bytes."""
    covered = min(width, 8)
    chunks = (
        _sliding_uint64_view(data)[: max(len(data) - covered + 1, 0)]
        & _LOW_BYTE_MASKS[covered]
    )
    chunks *= _GOLDEN_GAMMA
    chunks ^= chunks >> 32
    return hash_windows(chunks, width, covered)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def hash_ngrams(tokens: Ragged, size: int) -> Ragged:
    """Hash every n-gram of `size` token hashes within each row."""
    window_hashes = Ragged(hash_windows(tokens.values, size), tokens.bounds)
    return window_hashes.excerpts(
        tokens.bounds[:-1], np.maximum(tokens.lengths - size + 1, 0)
    )
