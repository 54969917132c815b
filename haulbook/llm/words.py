"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.hashing import hash_spans
from haulbook.llm.ragged import Ragged

# Non-ASCII punctuation in UTF-8, as (lead byte, maximum second byte, byte length). Covers the
# Latin-1 symbols U+0080-00BF, general punctuation U+2000-207F and CJK punctuation U+3000-303F.
_PUNCTUATION_BLOCKS = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))
# UTF-8 lead byte unique to the two-byte characters U+00C0-00FF.
_LATIN_1_LETTER_LEAD = 0xC3


@dataclass(frozen=True)
class Words:
    """Word `j` is `texts.values[starts[j]:ends[j]]`, and text `i` has the words `bounds[i]` up to `bounds[i + 1]`."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def where(
        cls, texts: Ragged, in_word: np.ndarray, split_after: np.ndarray | None = None
    ) -> Words:
        """Find the maximal runs of `in_word` bytes in each text, also splitting after bytes set in `split_after`."""
        is_boundary = ~(in_word[:-1] & in_word[1:])
        if split_after is not None:
            is_boundary |= split_after
        is_start, is_end = in_word.copy(), in_word.copy()
        is_start[1:] &= is_boundary
        is_end[:-1] &= is_boundary
        non_empty = texts.lengths > 0
        first_offsets = texts.bounds[:-1][non_empty]
        last_offsets = texts.bounds[1:][non_empty] - 1
        is_start[first_offsets], is_end[last_offsets] = (
            in_word[first_offsets],
            in_word[last_offsets],
        )
        starts = np.flatnonzero(is_start)
        return cls(
            texts,
            starts,
            np.flatnonzero(is_end) + 1,
            np.searchsorted(starts, texts.bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> Ragged:
        """Return one row of word hashes per text."""
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.ends - self.starts),
            self.bounds,
        )


def _in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive ASCII range. Lower bytes are excluded by uint8 wraparound."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return Ragged(
        texts.values + _in_byte_range(texts.values, "A", "Z") * np.uint8(32),
        texts.bounds,
    )


def split_words(texts: Ragged, before_marks: bool = False) -> Words:
    """Split texts on ASCII whitespace: space and the five characters from tab to carriage return.

    With `before_marks`, also split where a letter in a-z is followed by one of !"#$%&'()*+,-./
    """
    data = texts.values
    split_after = (
        _in_byte_range(data[:-1], "a", "z") & _in_byte_range(data[1:], "!", "/")
        if before_marks
        else None
    )
    return Words.where(
        texts, ~((data == ord(" ")) | _in_byte_range(data, "\t", "\r")), split_after
    )


def split_terms(column: pa.Array) -> Words:
    """Tokenize a column of valid UTF-8 into lowercase alphanumeric terms, discarding punctuation.

    Non-ASCII characters are treated as letters, except for the common punctuation blocks.
    """
    texts = Ragged.from_bytes(pc.utf8_lower(column))
    data = texts.values
    in_word = (
        _in_byte_range(data, "a", "z") | _in_byte_range(data, "0", "9") | (data >= 0x80)
    )
    for lead_byte, max_second_byte, length in _PUNCTUATION_BLOCKS:
        lead_offsets = np.flatnonzero(data == lead_byte)
        in_word[
            lead_offsets[data[lead_offsets + 1] <= max_second_byte, None]
            + np.arange(length)
        ] = False
    return Words.where(texts, in_word)


def split_latin_words(column: pa.Array) -> Words:
    """Tokenize a column of valid UTF-8 into runs of A-Z, a-z and U+00C0-00FF, lowercasing only A-Z."""
    texts = lower_ascii(Ragged.from_bytes(column))
    is_lead_byte = texts.values == _LATIN_1_LETTER_LEAD
    return Words.where(
        texts,
        _in_byte_range(texts.values, "a", "z")
        | is_lead_byte
        | np.roll(is_lead_byte, 1),
    )
