"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition streams its documents into a fixed number of open context windows. Each piece goes to the best-fitting
window; if none has enough capacity, the fullest is emitted and a new one is opened. Only the windows still open at
the end are shuffled: they are grouped a few partitions at a time, and their pieces are repacked, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, count, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import checkpoint, sanitize_utf8
from haulbook.llm.tasks import Columns, map_groups, map_partitions, chunk_text_batches
from haulbook.llm.tokenization import Vocabulary

_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"
_WINDOWS_PER_BATCH = 256
_PACKER_ID_SHIFT = 32
_BY_REMAINING_CAPACITY = attrgetter("room")


class DocumentPiece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class ContextWindow:
    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)
    left_open: bool = False


def pack_best_fit(
    pieces: Iterable[DocumentPiece], capacity: int, open_limit: int
) -> Iterator[ContextWindow]:
    """Pack pieces in input order with at most `open_limit` open windows. Windows marked `left_open` come last."""
    open_windows: list[ContextWindow] = []
    for piece in pieces:
        best_index = bisect_left(open_windows, piece.length, key=_BY_REMAINING_CAPACITY)
        window = (
            open_windows.pop(best_index)
            if best_index < len(open_windows)
            else ContextWindow(capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if not window.room:
            yield window
            continue
        if len(open_windows) == open_limit:
            yield open_windows.pop(0)
        insort(open_windows, window, key=_BY_REMAINING_CAPACITY)
    for window in open_windows:
        window.left_open = True
        yield window


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[DocumentPiece]:
    for batch in chunk_text_batches(batches):
        encoded = vocabulary.encode(batch["text"])
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            token_ids = encoded[row]
            for start in range(0, len(token_ids), capacity):
                chunk = token_ids[start : start + capacity]
                yield DocumentPiece(
                    doc_id, start, len(chunk), len(token_ids), chunk.tobytes()
                )


def _windows_to_rows(
    windows: Iterable[ContextWindow], packer: int
) -> Iterator[Columns]:
    """Yield batches with one row per piece. Each packer assigns sequence ids from a separate range."""
    for group in batched(
        zip(windows, count(packer << _PACKER_ID_SHIFT)), _WINDOWS_PER_BATCH
    ):
        rows = []
        for window, sequence_id in group:
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, sequence_id, offset, window.left_open))
                offset += piece.length
        column_names = (*DocumentPiece._fields, "sequence_id", "offset", "left_open")
        yield dict(zip(column_names, zip(*rows, strict=True), strict=True))


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    capacity: int,
    open_limit: int,
) -> Iterator[Columns]:
    windows = pack_best_fit(
        _tokenize_and_split(batches, vocabulary.value, capacity), capacity, open_limit
    )
    return _windows_to_rows(windows, packer=2 * TaskContext.get().partitionId())


def _repack_open_windows(
    batch: pa.RecordBatch, bounds: np.ndarray, capacity: int, open_limit: int
) -> Iterator[Columns]:
    """Repack each group's pieces, longest first. The sort is a total order, so task retries are deterministic."""
    longest_first = [
        ("length", "descending"),
        ("sequence_id", "ascending"),
        ("offset", "ascending"),
    ]
    for start, end in pairwise(bounds):
        group = batch.slice(start, end - start).sort_by(longest_first)
        pieces = map(
            DocumentPiece, *(group[name].to_pylist() for name in DocumentPiece._fields)
        )
        yield from _windows_to_rows(
            pack_best_fit(pieces, capacity, open_limit),
            packer=2 * group["merger"][0].as_py() + 1,
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    open_windows: int = 64,
    partitions_per_merge: int = 8,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`) and pack them into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full sequences and one remainder. A task holds at most
    `open_windows` sequences, or `partitions_per_merge` times as many when repacking the remaining open windows.

    Returns one row per piece: `doc_id`; `start` and `length` within the document's `doc_tokens` tokens; `ids`, as
    little-endian uint32 values; and `offset` within sequence `sequence_id`. Sequence ids are not contiguous.

    A null or empty text is packed as a single end-of-text token. Rows are treated as separate documents even if their
    ids are null or duplicated. When windows tie on remaining capacity, the least recently updated one is chosen for
    placement or eviction. Other columns are ignored, and empty input returns no rows.
    """
    if min(capacity, open_windows, partitions_per_merge) < 1:
        raise ValueError(
            "capacity, open_windows and partitions_per_merge must be at least 1"
        )
    broadcast_vocabulary = vocabulary.broadcast(docs.sparkSession)
    pack = partial(
        _pack_partition,
        vocabulary=broadcast_vocabulary,
        capacity=capacity,
        open_limit=open_windows,
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_utf8())
    packed = checkpoint(map_partitions(texts, pack, f"{_SCHEMA}, left_open boolean"))

    merge_group = F.expr(
        f"shiftright(sequence_id, {_PACKER_ID_SHIFT}) DIV {2 * partitions_per_merge}"
    )
    repack = partial(
        _repack_open_windows,
        capacity=capacity,
        open_limit=open_windows * partitions_per_merge,
    )
    repacked = map_groups(
        packed.where("left_open").withColumn("merger", merge_group),
        ["merger"],
        repack,
        _SCHEMA,
    )
    return packed.where("NOT left_open").drop("left_open").unionByName(repacked)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble `pack_documents` output into one training row per sequence: `sequence_id`, `ids` and `piece_lengths`.

    The piece lengths define the attention mask boundaries. A sequence is padded to `capacity` unless its length is
    a power of two, which is already a usable shape.
    """
    padding = F.lit(np.full(capacity, pad_id, "<u4").tobytes())
    padding_bytes = F.expr(
        f"IF(bit_count(filled) = 1, 0, 4 * int({capacity} - filled))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list(struct(offset, length, ids))) AS parts"),
            F.expr("sum(length) AS filled"),
        )
        .withColumn("padding", F.substring(padding, 1, padding_bytes))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> so_far || ids) || padding AS ids",
            "parts.length AS piece_lengths",
        )
    )
