"""Byte-level BPE for text columns: encoding, decoding, and incremental editing of encoded text.

Text is pre-tokenized into pieces (see `pieces`), and each piece is encoded independently using a table of each prefix's
last token (see `prefix_table`). A task processes uncached pieces in sorted order, so each one reuses the prefix it
shares with the previous piece. No shuffle is needed. Token ids are stored as little-endian unsigned 32-bit integers
in a binary column, the same format that `packing` uses.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.pieces import pretokenize
from haulbook.llm.prefix_table import TokenCompatibilityCache, PrefixTable
from haulbook.llm.ragged import Ragged, lengths_to_bounds
from haulbook.llm.tasks import Columns, apply_text_udf

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHED_PIECES = 600_000
_LONGEST_CACHED_PIECE = 32
# Matches a byte that cannot end a UTF-8 whitespace character, followed by ASCII whitespace. There is always a piece
# boundary between the two bytes, regardless of the surrounding text.
_SAFE_SPLIT_PATTERN = rb"[^\t-\r \x80-\x8a\x9f\xa0\xa8\xa9\xaf][\t-\r ]"
_NEXT_SEAM = regex.compile(_SAFE_SPLIT_PATTERN)
_PREVIOUS_SEAM = regex.compile(_SAFE_SPLIT_PATTERN, regex.REVERSE)


@dataclass(frozen=True)
class BytePairVocabulary:
    """A mapping of tokens to ranks. A rank is both the token's id and its merge priority."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_file(cls, path: str) -> BytePairVocabulary:
        """Load a vocabulary file with one line per token: its base64-encoded bytes, a space and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, text: Column) -> Column:
        """Encode each text as token ids, without truncation or special tokens. Null or empty text yields no ids.

        A piece found in the vocabulary is encoded as that token. Otherwise the lowest rank merges first, with ties
        going to the leftmost pair. Invalid UTF-8 is replaced with U+FFFD. A row's ids depend only on its text, so
        duplicate rows, other columns and empty tables need no special handling.
        """
        return self._column(_Codec.encode, text=F.make_valid_utf8(text.cast("string")))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the input is null, is truncated, or contains an unknown id."""
        return self._column(_Codec.decode, text=ids)

    def edit(self, ids: Column, start: Column, end: Column, inserted: Column) -> Column:
        """Replace the byte range [`start`, `end`) of an encoded text with `inserted` and return the new token ids.

        Equivalent to encoding the new text, but only the words around the edit are re-encoded. Offsets are clamped to
        the text, and a null offset means its end, so null offsets append. Returns null whenever `decode` would.
        """
        offsets = {"start": start.cast("bigint"), "end": end.cast("bigint")}
        return self._column(
            _Codec.edit, text=ids, inserted=inserted.cast("binary"), **offsets
        )

    def _column(
        self, method: Callable[[_Codec, pa.RecordBatch], Sequence], **inputs: Column
    ) -> Column:
        """Apply `method` as a UDF. Each Python worker reuses its broadcast vocabulary and piece cache across tasks."""
        broadcast_vocab = SparkSession.active().sparkContext.broadcast(replace(self))

        def process_batch(batch: pa.RecordBatch) -> Columns:
            return {"result": method(broadcast_vocab.value._codec, batch)}

        return apply_text_udf(process_batch, "result binary", **inputs)["result"]

    @cached_property
    def _codec(self) -> _Codec:
        return _Codec(self.ranks)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = 0
    for left_byte, right_byte in zip(left, right, strict=False):
        if left_byte != right_byte:
            break
        length += 1
    return length


class _Codec:
    """Worker-side encoder and decoder for a vocabulary. The piece cache is cleared once it exceeds its size limit."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._neighbours = TokenCompatibilityCache(ranks)
        self._ids_of_piece: dict[bytes, bytes] = {}

    def encode(self, batch: pa.RecordBatch) -> pa.Array:
        return self._encode_texts(batch["text"])

    def decode(self, batch: pa.RecordBatch) -> pa.Array:
        is_invalid = (
            pc.binary_length(batch["text"]).fill_null(1).to_numpy()
            % _TOKEN_ID_DTYPE.itemsize
            != 0
        )
        valid_idx = pa.array(np.arange(len(batch)), mask=is_invalid)
        ids = Ragged.from_bytes(batch["text"].take(valid_idx), _TOKEN_ID_DTYPE)
        tokens = self._spellings.take(np.minimum(ids.values, len(self._spellings) - 1))
        return pc.binary_join(Ragged(tokens, ids.bounds).to_lists(), b"").take(
            valid_idx
        )

    def edit(self, batch: pa.RecordBatch) -> list[bytes | None]:
        rows = zip(self.decode(batch).to_pylist(), batch.to_pylist(), strict=True)
        return [
            None if data is None else self._edit_text(data, row.pop("text"), **row)
            for data, row in rows
        ]

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes. Unknown ids map to null, including a sentinel after the highest id."""
        tokens = self._neighbours.tokens
        return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

    def _encode_texts(self, column: pa.Array) -> pa.Array:
        texts = Ragged.from_bytes(column)
        pieces = pretokenize(texts)
        dict_array = pieces.to_binary().dictionary_encode()
        ids = Ragged.from_bytes(
            self._encode_pieces(dict_array.dictionary.to_numpy(False).tolist()).take(
                dict_array.indices
            )
        )
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(pieces.bounds, texts.bounds)]
        ).to_binary()

    def _encode_pieces(self, pieces: list[bytes]) -> pa.Array:
        cache = self._ids_of_piece
        ranks = self._neighbours.ranks
        table = PrefixTable(self._neighbours)
        if len(cache) > _CACHED_PIECES:
            cache.clear()
        for piece in sorted(filterfalse(cache.__contains__, pieces)):
            prefix_length = _common_prefix_length(table.data, piece)
            table.append(piece[prefix_length:], after=prefix_length)
            ids = [ranks[piece]] if piece in ranks else table.tokens()
            cache[piece] = struct.pack(f"<{len(ids)}I", *ids)
        encoded = pa.array(map(cache.__getitem__, pieces), pa.binary())
        for piece in (piece for piece in pieces if len(piece) > _LONGEST_CACHED_PIECE):
            del cache[piece]
        return encoded

    def _edit_text(
        self,
        data: bytes,
        ids: bytes,
        start: int | None,
        end: int | None,
        inserted: bytes | None,
    ) -> bytes:
        start = len(data) if start is None else min(max(start, 0), len(data))
        end = len(data) if end is None else min(max(end, start), len(data))
        prev_split = _PREVIOUS_SEAM.search(data, 0, start)
        next_split = _NEXT_SEAM.search(data, end)
        span_start = prev_split.start() + 1 if prev_split else 0
        span_end = next_split.start() + 1 if next_split else len(data)
        edited = (
            data[span_start:start] + (inserted or b"") + data[end:span_end]
        ).decode(errors="replace")
        (new_ids,) = self._encode_texts(pa.array([edited])).to_pylist()
        token_starts = lengths_to_bounds(
            pc.binary_length(
                self._spellings.take(np.frombuffer(ids, _TOKEN_ID_DTYPE))
            ).to_numpy()
        )
        ids_start, ids_end = (
            np.searchsorted(token_starts, [span_start, span_end])
            * _TOKEN_ID_DTYPE.itemsize
        )
        return ids[:ids_start] + new_ids + ids[ids_end:]
