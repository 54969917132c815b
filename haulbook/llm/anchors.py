"""Find candidate duplicate windows in a corpus using minimizers, with no false negatives.

A window's anchor (minimizer) is the minimum hash of the shorter n-grams it contains. Identical windows have the same
anchor, and adjacent windows usually do too, so one row represents a whole run of windows. A run whose anchor
occurs nowhere else contains no duplicate windows and can be skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import checkpoint
from haulbook.llm.hashing import mix64, window_minima
from haulbook.llm.ragged import Ragged, is_run_start, concat_ranges
from haulbook.llm.tasks import (
    Columns,
    choose_bucket_count,
    map_groups,
    map_partitions,
    chunk_text_batches,
)

GramHasher = Callable[[np.ndarray, int], np.ndarray]

_WINDOWS_PER_BLOCK = 1 << 16
_CHUNKS_PER_FLUSH = 16
_TEXT_BYTES_PER_BUCKET = 1 << 24


class AnchorRuns(NamedTuple):
    """Runs of windows: in row `rows[i]`, every window starting in [`starts[i]`, `ends[i]`) has anchor `anchors[i]`.

    `echoes` flags runs that contain their anchor twice and so may repeat a window internally. It may have false positives.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray


def _find_anchor_changes(
    values: np.ndarray, window: int, gram: int, hash_grams: GramHasher
) -> list[np.ndarray]:
    """Return the offsets where the anchor changes, the new anchors and their repeat flags, ignoring row boundaries."""
    block_results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
    for block_start in range(0, len(values) - window + 1, _WINDOWS_PER_BLOCK):
        gram_hashes = hash_grams(
            values[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1], gram
        )
        minima = window_minima(gram_hashes, window - gram + 1)
        change_offsets = np.flatnonzero(is_run_start(minima))
        anchors = minima[change_offsets]
        candidates = np.sort(gram_hashes[gram_hashes <= anchors.max()])
        is_repeated = (
            np.searchsorted(candidates, anchors, "right")
            - np.searchsorted(candidates, anchors, "left")
            > 1
        )
        block_results.append((block_start + change_offsets, anchors, is_repeated))
    return [np.concatenate(parts) for parts in zip(*block_results, strict=True)]


def anchored_runs(
    tokens: Ragged, window: int, gram: int, hash_grams: GramHasher
) -> AnchorRuns:
    """Split each row's windows into runs of at most `window` consecutive windows with the same anchor."""
    change_offsets, anchors, is_repeated = _find_anchor_changes(
        tokens.values, window, gram, hash_grams
    )
    row_starts = tokens.bounds[:-1]
    row_ends = np.maximum(tokens.bounds[1:] - window + 1, row_starts)
    boundaries = np.sort(np.concatenate([change_offsets, row_starts, row_ends]))
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(row_starts, starts, "right") - 1

    run_counts = np.where(starts < row_ends[rows], -((starts - ends) // window), 0)
    span_idx = np.repeat(np.arange(len(starts)), run_counts)
    rows = rows[span_idx]
    starts = starts[span_idx] + window * concat_ranges(0, run_counts)
    ends = np.minimum(ends[span_idx], starts + window)
    anchor_idx = np.searchsorted(change_offsets, starts, "right") - 1
    return AnchorRuns(
        rows,
        starts - row_starts[rows],
        ends - row_starts[rows],
        anchors[anchor_idx],
        is_repeated[anchor_idx],
    )


RunFinder = Callable[[Ragged], AnchorRuns]


def _find_anchor_occurrences(
    batch: pa.RecordBatch, find_runs: RunFinder, within_texts: bool
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct anchors, its hash, and whether each anchor counts as shared within that text alone."""
    runs = find_runs(Ragged.from_bytes(batch["text"]))
    order = np.argsort(runs.anchors + mix64(runs.rows))
    group_starts = np.flatnonzero(is_run_start(runs.anchors[order], runs.rows[order]))
    is_repeated = (np.diff(group_starts, append=len(order)) > 1) | runs.echoes[
        order[group_starts]
    ]
    distinct_idx = order[group_starts]
    return (
        runs.anchors[distinct_idx],
        batch["text_hash"].to_numpy()[runs.rows[distinct_idx]],
        is_repeated & within_texts,
    )


def _sort_and_flag_shared(
    anchors: np.ndarray, text_hashes: np.ndarray, is_shared: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort occurrences by anchor and flag duplicated anchors as shared. Also return a first-occurrence mask."""
    order = np.argsort(anchors, kind="stable")
    is_first = is_run_start(anchors[order])
    return (
        anchors[order],
        text_hashes[order],
        is_shared[order] | ~(is_first & np.roll(is_first, -1)),
        is_first,
    )


def _partition_by_anchor(
    batches: Iterator[pa.RecordBatch],
    find_runs: RunFinder,
    within_texts: bool,
    buckets: int,
) -> Iterator[Columns]:
    """Hash-partition occurrences into buckets by anchor, packing many into each row.

    If an anchor repeats locally, only its first occurrence goes to the anchor's bucket. The rest are already known
    to be shared, so they are deduplicated per text and salted with the text hash to avoid skew from hot anchors.
    """
    occurrences = (
        _find_anchor_occurrences(batch, find_runs, within_texts)
        for batch in chunk_text_batches(batches)
    )
    for chunks in batched(occurrences, _CHUNKS_PER_FLUSH):
        anchors, text_hashes, is_shared, is_first = _sort_and_flag_shared(
            *map(np.concatenate, zip(*chunks, strict=True))
        )
        partition_keys, order = np.unique(
            mix64(np.where(is_first, anchors, anchors + mix64(text_hashes))),
            return_index=True,
        )
        bucket_ids = (partition_keys >> 32) * np.uint64(buckets) >> 32
        bucket_starts = np.flatnonzero(is_run_start(bucket_ids))
        columns, bounds = {
            "anchors": anchors,
            "texts": text_hashes,
            "shared": is_shared,
        }, np.append(bucket_starts, len(order))
        packed = {
            name: Ragged(values[order], bounds).to_binary()
            for name, values in columns.items()
        }
        yield {"bucket": bucket_ids[bucket_starts], **packed}


def _filter_shared_anchors(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    dtypes = {"anchors": np.int64, "texts": np.int64, "shared": np.bool_}
    columns = [Ragged.from_bytes(batch[name], dtype) for name, dtype in dtypes.items()]
    for start, end in pairwise(bounds):
        anchors, text_hashes, is_shared, _ = _sort_and_flag_shared(
            *(column.between(start, end).values for column in columns)
        )
        yield {"text_hash": text_hashes[is_shared], "anchor": anchors[is_shared]}


def find_shared_anchors(
    texts_df: DataFrame, find_runs: RunFinder, within_texts: bool
) -> DataFrame:
    """Return, per `text_hash`, the `anchors` that also occur in another row or, with `within_texts`, repeat in the same one.

    Most anchors are unique, and one Spark row per anchor would dominate the cost of the job, so they are packed
    into arrays for the shuffle. Each task holds one bucket, with the anchors of at most about 16 MB of text.
    """
    (total_bytes,) = texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    buckets = choose_bucket_count(
        texts_df.sparkSession, total_bytes, _TEXT_BYTES_PER_BUCKET
    )
    assign_buckets = partial(
        _partition_by_anchor,
        find_runs=find_runs,
        within_texts=within_texts,
        buckets=buckets,
    )
    schema = "bucket bigint, anchors binary, texts binary, shared binary"
    # Sort so the first occurrence is independent of input order. Otherwise a retried task could assign different buckets.
    bucketed_df = map_partitions(
        texts_df.select("text_hash", "text").sortWithinPartitions("text_hash"),
        assign_buckets,
        schema,
    )
    shared_df = map_groups(
        bucketed_df,
        ["bucket"],
        _filter_shared_anchors,
        "text_hash bigint, anchor bigint",
    )
    return checkpoint(
        shared_df.groupBy("text_hash").agg(F.collect_set("anchor").alias("anchors"))
    )


def filter_shared_runs(batch: pa.RecordBatch, runs: AnchorRuns) -> AnchorRuns:
    """Return the runs whose anchor appears in the batch's `anchors` column."""
    shared_anchors = np.sort(batch["anchors"].flatten().to_numpy().view(np.uint64))
    is_shared = (
        shared_anchors[np.searchsorted(shared_anchors[:-1], runs.anchors)]
        == runs.anchors
    )
    return AnchorRuns(*(values[is_shared] for values in runs))
