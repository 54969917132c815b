"""Pre-tokenization: split a batch of texts into pieces that a byte-level vocabulary encodes independently.

The splits match `SPLIT_PATTERN`. They follow from the classes of adjacent characters, so a few vectorised operations
find them all, about twenty times faster than matching the regex one piece at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.ragged import Ragged, is_run_start

# Matches English contractions; runs of letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_LETTER, _DIGIT, _SPACE, _OTHER = np.arange(4, dtype=np.uint8)
# The ASCII information separators, which Arrow treats as whitespace but Unicode does not.
_SEPARATORS = list(b"\x1c\x1d\x1e\x1f")


def _classify_characters(characters: pa.Array) -> np.ndarray:
    """Return each character's class. Arrow uses Unicode 16 tables, matching other tokenizers that read rank files."""
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    return np.select(
        [predicate(characters).to_numpy(False) for predicate in predicates],
        [_LETTER, _DIGIT, _SPACE],
        _OTHER,
    )


_ASCII_CHAR_CLASSES = _classify_characters(
    pa.array(chr(byte % 128) for byte in range(256))
)
_ASCII_CHAR_CLASSES[_SEPARATORS] = _OTHER


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of valid UTF-8 with the class of the character it belongs to."""
    char_classes = _ASCII_CHAR_CLASSES.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = Ragged(
        data[non_ascii],
        np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii)),
    )
    char_classes[non_ascii] = np.repeat(
        _classify_characters(characters.to_binary().view(pa.string())),
        characters.lengths,
    )
    return char_classes


def pretokenize(texts: Ragged) -> Ragged:
    """Split valid UTF-8 texts into pieces, returning one row of bytes per piece."""
    data = texts.values
    char_classes = _classify_bytes(texts.values)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.bounds] = True
    is_split = np.append(is_run_start(char_classes), True) | is_text_boundary

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next piece.
    last_whitespace = np.flatnonzero(
        (char_classes == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
    )
    is_split[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace = last_whitespace - is_continuation
    is_split[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset in range(1, len(contraction)):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[data[starts + offset] == contraction[offset]]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True
    return Ragged(data, np.flatnonzero(is_split))
