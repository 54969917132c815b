"""Remove long repeated byte strings using a depth-limited radix sort of suffixes.

A suffix array sorts entire suffixes, but finding repeated windows only requires sorting up to the window length:
the groups still tied at that depth are exactly the repeated windows.

Shuffling one row per suffix would take many times the size of the corpus. Instead, suffixes are bucketed by the
anchor of their first window (see `anchors`) and shuffled as text segments that each cover a run of suffixes. Buckets
with a single occurrence are filtered out without shuffling their text. The rest are sorted on their raw bytes with a
most-significant-digit radix sort. Buckets too large for one task are first repartitioned by anchors on longer n-grams.

The sort can also report the groups tied at a smaller depth, in which case anchors use that shorter window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.anchors import (
    AnchorRuns,
    anchored_runs,
    find_shared_anchors,
    filter_shared_runs,
)
from haulbook.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    nest_with_key,
    checkpoint,
    checkpoint_and_count,
    text_bytes,
    select_with_key,
)
from haulbook.llm.hashing import hash_byte_windows
from haulbook.llm.ragged import SPANS_TYPE, Ragged, Spans, is_run_start, concat_ranges
from haulbook.llm.tasks import (
    Columns,
    map_groups,
    map_texts,
    select_columns,
    chunk_by_size,
    apply_text_udf,
)
from haulbook.operators.joins import broadcast_within_limit

# The first digit sorts quickly as an integer and separates most suffixes. Those still tied usually stay tied.
_FIRST_DIGIT_BYTES, _LATER_DIGIT_BYTES = 8, 56
_DIGIT_BYTES_PER_PASS = 1 << 23
_SUFFIXES_PER_SORT = 1 << 16
_SEGMENT_SCHEMA = "start int, anchor bigint, copies bigint, suffixes int, text binary"
_DIGEST_EXPR = "unhex(sha2(text, 256)) || binary(string(suffixes)) AS digest"

# Window lengths in ascending order.
Depths = Sequence[int]


def refine_suffix_groups(
    data: np.ndarray,
    positions: np.ndarray,
    groups: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the sort of suffixes `data[position:]` from `sorted_depth` to `depth` bytes, within ascending `groups`.

    Returns the indices into `positions` of the suffixes that are still tied, and their new group ids. Each pass reads
    the next digit, sorts the groups in which that digit differs, and drops singleton groups.
    """
    suffixes = np.arange(len(positions))
    positions = positions.copy()
    is_group_start = is_run_start(groups)
    width = min(
        max(_DIGIT_BYTES_PER_PASS // (len(positions) + 1), _FIRST_DIGIT_BYTES),
        _LATER_DIGIT_BYTES,
    )
    for offset, end in pairwise(
        [
            sorted_depth,
            *range(
                sorted_depth + width if sorted_depth else _FIRST_DIGIT_BYTES,
                depth,
                width,
            ),
            depth,
        ]
    ):
        if not len(suffixes):
            break
        digit_dtype = np.dtype(">u8" if end - offset == 8 else f"S{end - offset}")
        digits = np.ndarray(
            len(data) - end + 1, digit_dtype, data, offset, strides=(1,)
        )[positions]
        is_split = is_run_start(digits) & ~is_group_start
        if is_split.any():
            groups = np.cumsum(is_group_start)
            to_sort = np.flatnonzero(np.isin(groups, groups[is_split], kind="table"))
            order = to_sort[np.argsort(digits[to_sort])]
            order = order[
                np.argsort(
                    groups[order].astype(np.min_scalar_type(groups[-1])), kind="stable"
                )
            ]
            for values in (suffixes, positions, digits):
                values[to_sort] = values[order]
            is_group_start |= is_run_start(digits)
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        if is_singleton.any():
            suffixes = suffixes[~is_singleton]
            positions = positions[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return suffixes, np.cumsum(is_group_start)


def find_repeated_suffixes(
    data: np.ndarray,
    positions: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    copies: np.ndarray,
    depths: Depths,
) -> Iterator[np.ndarray]:
    """For each depth, yield a mask of the suffixes `data[position:end]` whose prefix of that length repeats in their bucket.

    Suffixes shorter than the depth never match. `buckets` must be in ascending order, and each suffix counts as
    `copies` occurrences. Each depth refines the groups from the previous one.
    """
    suffixes = np.arange(len(positions))
    groups = buckets
    for sorted_depth, depth in pairwise([0, *depths]):
        is_long_enough = positions + depth <= ends
        is_active = is_long_enough[suffixes]
        tied, groups = refine_suffix_groups(
            data, positions[suffixes[is_active]], groups[is_active], sorted_depth, depth
        )
        suffixes = suffixes[is_active][tied]
        is_repeated = is_long_enough & (copies > 1)
        is_repeated[suffixes] = True
        yield is_repeated


def _sort_buckets(
    batch: pa.RecordBatch, bounds: np.ndarray, depths: Depths
) -> Iterator[Columns]:
    """Yield the byte ranges covered by repeated windows in each distinct segment."""
    segments = Ragged.from_bytes(batch["text"])
    suffix_counts, anchors, copies = (
        batch[name].to_numpy() for name in ("suffixes", "anchor", "copies")
    )
    for start_bucket, end_bucket in chunk_by_size(
        np.add.reduceat(suffix_counts, bounds[:-1]), _SUFFIXES_PER_SORT
    ):
        chunk_rows = np.arange(bounds[start_bucket], bounds[end_bucket])
        rows = np.repeat(chunk_rows, suffix_counts[chunk_rows])
        positions = concat_ranges(
            segments.bounds[chunk_rows], suffix_counts[chunk_rows]
        )
        suffixes = (positions, segments.bounds[1:][rows], anchors[rows], copies[rows])
        for depth, is_repeated in zip(
            depths,
            find_repeated_suffixes(segments.values, *suffixes, depths),
            strict=True,
        ):
            offsets = (positions - segments.bounds[rows])[is_repeated]
            spans = Spans.union(rows[is_repeated], offsets, offsets + depth)
            span_columns = {
                "depth": np.full_like(spans.rows, depth),
                "start": spans.starts,
                "end": spans.ends,
            }
            yield {**select_columns(batch, ["digest"], spans.rows), **span_columns}


def _build_segments(texts: Ragged, runs: AnchorRuns, depth: int) -> Columns:
    """Build one segment per run, covering the first `depth` bytes of each suffix or up to the end of the text."""
    suffix_counts = runs.ends - runs.starts
    lengths = np.minimum(
        suffix_counts + depth - 1, texts.lengths[runs.rows] - runs.starts
    )
    segment_bytes = texts.excerpts(texts.bounds[runs.rows] + runs.starts, lengths)
    return {
        "start": runs.starts,
        "anchor": runs.anchors,
        "suffixes": suffix_counts,
        "text": segment_bytes.to_binary(),
    }


def _extract_segments(batch: pa.RecordBatch, depths: Depths, gram: int) -> Columns:
    texts = Ragged.from_bytes(batch["text"])
    runs = filter_shared_runs(
        batch, anchored_runs(texts, depths[0], gram, hash_byte_windows)
    )
    return {
        **select_columns(batch, DOC_KEY, runs.rows),
        "copies": np.ones_like(runs.rows),
        **_build_segments(texts, runs, depths[-1]),
    }


def _resplit_segments(batch: pa.RecordBatch, depths: Depths, gram: int) -> Columns:
    texts = Ragged.from_bytes(batch["text"])
    prefixes = texts.excerpts(
        texts.bounds[:-1], batch["suffixes"].to_numpy() + depths[0] - 1
    )
    runs = anchored_runs(prefixes, depths[0], gram, hash_byte_windows)
    return {
        **select_columns(batch, ["parent", "copies"], runs.rows),
        **_build_segments(texts, runs, depths[-1]),
    }


def _find_shared_segments(texts: DataFrame, depths: Depths, gram: int) -> DataFrame:
    """Return a text segment for each run of windows whose bucket has more than one occurrence."""
    find_runs = partial(
        anchored_runs, window=depths[0], gram=gram, hash_grams=hash_byte_windows
    )
    candidates = texts.join(
        find_shared_anchors(texts, find_runs, within_texts=True), "text_hash"
    )
    extract = partial(_extract_segments, depths=depths, gram=gram)
    return checkpoint(
        map_texts(candidates, extract, f"{DOC_KEY_SCHEMA}, {_SEGMENT_SCHEMA}")
    )


def _find_repeated_spans(
    segments: DataFrame,
    source_keys: Sequence[str],
    depths: Depths,
    gram: int,
    max_bucket: int,
) -> DataFrame:
    """Return `source_keys`, `depth`, `start` and `end` for each repeated span, with offsets into its source text."""
    digest, window = F.expr(_DIGEST_EXPR), depths[0]
    distinct_segments = segments.groupBy("anchor", "suffixes", "text").agg(
        F.sum("copies").alias("copies")
    )
    distinct_segments = checkpoint(distinct_segments.select("*", digest))
    bucket_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("suffixes").alias("size")
    )
    oversized_buckets, oversized_count = checkpoint_and_count(
        bucket_sizes.where((F.col("size") > max_bucket) & F.lit(gram < window))
    )
    oversized_buckets = broadcast_within_limit(oversized_buckets, oversized_count)
    sortable_segments = distinct_segments.join(oversized_buckets, "anchor", "left_anti")
    schema = "digest binary, depth int, start int, end int"
    spans = map_groups(
        sortable_segments, ["anchor"], partial(_sort_buckets, depths=depths), schema
    )
    if oversized_count:
        longer_gram = window - (window - gram) // 4
        parent_segments = distinct_segments.join(
            oversized_buckets, "anchor", "left_semi"
        ).withColumnRenamed("digest", "parent")
        resplit = partial(_resplit_segments, depths=depths, gram=longer_gram)
        child_segments = checkpoint(
            map_texts(parent_segments, resplit, f"parent binary, {_SEGMENT_SCHEMA}")
        )
        spans = spans.union(
            _find_repeated_spans(
                child_segments, ["parent"], depths, longer_gram, max_bucket
            )
        )
    spans_with_offsets = segments.select(
        *source_keys, F.col("start").alias("shift"), digest
    ).join(spans, "digest")
    return spans_with_offsets.selectExpr(
        *source_keys, "depth", "shift + start AS start", "shift + end AS end"
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = Ragged.from_bytes(batch["text"])
    spans = Spans.from_lists(batch["removed"])
    reported_spans = Spans.from_lists(batch["reported"])
    return {
        "kept": texts.without(
            spans.rows, texts.bounds[spans.rows] + spans.starts, spans.lengths
        ).to_binary(),
        "n_bytes": texts.lengths,
        "n_repeated": np.bincount(
            reported_spans.rows, reported_spans.lengths, len(batch)
        ).astype(np.int64),
        "removed_spans": spans.to_lists(len(batch)),
    }


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    max_bucket: int = 1_000_000,
    report_window: int | None = None,
) -> DataFrame:
    """Remove every substring of `window` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document. Substrings are matched on
    the original input and never cross document boundaries. No task sorts a bucket with more than
    `max(max_bucket, window ** 2)` suffixes; this limit does not affect the result.

    Returns one row per row of `docs` (`doc_id`, `text`): `document`, the original row as a struct; `n_bytes`;
    `removed_spans`, the maximal removed byte ranges; and `kept`, the remaining bytes. `kept` is binary because a span
    may split a multibyte character. `n_repeated` counts the bytes in repeated substrings of `report_window` bytes. Set
    `report_window` below `window` to also measure duplicates that are too short to be removed.

    Null text is treated as empty, and long texts are processed in full. Ids do not affect the result and may be null
    or duplicated; a duplicate row counts as another occurrence. Empty input returns no rows.
    """
    depths = sorted({report_window or window, window})
    if depths[0] < 1 or depths[-1] != window:
        raise ValueError("window must be at least 1, and report_window no longer")
    gram = max(depths[0] // 3, 1)
    segments = _find_shared_segments(select_with_key(docs, text_bytes()), depths, gram)
    depth_by_column = {"removed": window, "reported": depths[0]}
    agg_exprs = (
        f"collect_set(struct(start, end)) FILTER (WHERE depth = {n}) AS {name}"
        for name, n in depth_by_column.items()
    )
    spans_by_doc = checkpoint(
        _find_repeated_spans(segments, DOC_KEY, depths, gram, max_bucket)
        .groupBy(DOC_KEY)
        .agg(*map(F.expr, agg_exprs))
    )

    schema = (
        f"n_bytes bigint, n_repeated bigint, removed_spans {SPANS_TYPE}, kept binary"
    )
    inputs = {
        "text": text_bytes("document.text"),
        **{name: F.col(name) for name in depth_by_column},
    }
    docs_with_spans = nest_with_key(docs).join(spans_by_doc, DOC_KEY, "left")
    return docs_with_spans.withColumn(
        "outcome", apply_text_udf(_remove_spans, schema, **inputs)
    ).select("document", "outcome.*")
