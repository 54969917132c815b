"""Deduplicate passages across documents using a compacted word-level De Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1, and each text
is a walk along these edges. A node is a junction if walks enter or leave it in more than one way, counting starting
or ending there. Paths between junctions do not branch, so a walk that uses one edge of a path uses all of them, and
the path can be deduplicated as a unit.

1. Use anchors (see `anchors`) to filter out windows that cannot occur in another document. The remaining windows
   form candidate passages, which are deduplicated before the graph is built.
2. Group by node to find the junctions, then join them back to split each passage into compacted paths.
3. Reconstruct each path's text from its offsets in the source. Paths match only if their words do, and a path is
   removed wherever it also occurs in a document with a smaller id.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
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
    filter_conflicting_keys,
    nest_with_key,
    checkpoint,
    text_bytes,
    select_with_key,
)
from haulbook.llm.hashing import hash_ngrams, hash_windows, mix64
from haulbook.llm.ragged import (
    SPANS_TYPE,
    Ragged,
    Spans,
    lengths_to_bounds,
    concat_ranges,
)
from haulbook.llm.tasks import Columns, map_texts, select_columns, apply_text_udf
from haulbook.llm.words import Words, split_words
from haulbook.operators.joins import allow_skew_join

_DIGEST_EXPR = "unhex(sha2(text, 256)) AS digest"
_FULL_PASSAGE_SPAN = "array(struct(0 AS start, n_words AS end))"


def _find_anchor_runs(words: Words, window: int) -> AnchorRuns:
    return anchored_runs(words.hashes(), window, (window + 2) // 3, hash_windows)


def _extract_passages(batch: pa.RecordBatch, window: int) -> Columns:
    """Extract the words of each maximal run of windows with shared anchors, with a single space after every word."""
    words = split_words(Ragged.from_bytes(batch["text"]))
    runs = filter_shared_runs(batch, _find_anchor_runs(words, window))
    spans = Spans.union(runs.rows, runs.starts, runs.ends)
    word_counts = spans.lengths + window - 1
    word_indices = concat_ranges(words.bounds[spans.rows] + spans.starts, word_counts)
    padded = Ragged(np.append(words.texts.values, np.uint8(0)), words.texts.bounds)
    word_bytes = padded.excerpts(
        words.starts[word_indices],
        words.ends[word_indices] - words.starts[word_indices] + 1,
    )
    word_bytes.values[word_bytes.bounds[1:] - 1] = ord(" ")
    passages = Ragged(
        word_bytes.values, word_bytes.bounds[lengths_to_bounds(word_counts)]
    )
    passage_columns = {
        "shift": spans.starts,
        "n_words": word_counts,
        "text": passages.to_binary(),
    }
    return {**select_columns(batch, DOC_KEY, spans.rows), **passage_columns}


def _extract_nodes(batch: pa.RecordBatch, window: int) -> Columns:
    """Return one row per node in each passage. `way` is a hash of the node's predecessor and successor."""
    word_hashes = split_words(Ragged.from_bytes(batch["text"])).hashes()
    nodes = hash_ngrams(word_hashes, window - 1)
    predecessors = np.roll(nodes.values, 1)
    successors = np.roll(nodes.values, -1)
    predecessors[nodes.bounds[:-1]] = successors[nodes.bounds[1:] - 1] = 0
    node_columns = {
        "node": nodes.values,
        "way": mix64(predecessors) + successors,
        "position": concat_ranges(0, nodes.lengths),
    }
    return {**select_columns(batch, ["passage_id"], nodes.rows), **node_columns}


def _extract_paths(batch: pa.RecordBatch, window: int) -> Columns:
    """Split each passage at its junctions and return each path's word range and content digest."""
    words = split_words(Ragged.from_bytes(batch["text"]))
    junctions = batch["cuts"]
    first_nodes = words.bounds[:-1]
    last_nodes = words.bounds[1:] - (window - 1)
    junction_rows = np.repeat(
        np.arange(len(batch)), junctions.value_lengths().fill_null(0)
    )
    splits = first_nodes[junction_rows] + junctions.flatten().to_numpy()
    splits = splits[
        (splits != first_nodes[junction_rows]) & (splits != last_nodes[junction_rows])
    ]
    starts = np.sort(np.append(first_nodes, splits))
    ends = np.sort(np.append(splits, last_nodes)) + window - 1
    rows = np.searchsorted(first_nodes, starts, "right") - 1
    text_buffer = memoryview(words.texts.values)
    byte_ranges = zip(
        words.starts[starts].tolist(), words.ends[ends - 1].tolist(), strict=True
    )
    digests = [
        xxhash.xxh3_128_digest(text_buffer[start:end]) for start, end in byte_ranges
    ]
    path_columns = {
        "start": starts - first_nodes[rows],
        "end": ends - first_nodes[rows],
        "wording": digests,
    }
    return {**select_columns(batch, ["passage_id", "first_rank"], rows), **path_columns}


def _find_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return `DOC_KEY`, word offset (`shift`) and `text` for passages covering every window shared between documents."""
    shared_anchors = find_shared_anchors(
        texts,
        lambda batch: _find_anchor_runs(split_words(batch), window),
        within_texts=False,
    )
    extract = partial(_extract_passages, window=window)
    return checkpoint(
        map_texts(
            texts.join(shared_anchors, "text_hash"),
            extract,
            f"{DOC_KEY_SCHEMA}, shift int, n_words int, text binary",
        )
    )


def _find_duplicate_paths(passages: DataFrame, window: int) -> DataFrame:
    """For each distinct passage, return its lowest document rank and the paths that occur in an earlier document."""
    distinct_passages = checkpoint(
        passages.groupBy("text")
        .agg(F.min("doc_rank").alias("first_rank"))
        .selectExpr("*", "monotonically_increasing_id() AS passage_id", _DIGEST_EXPR)
    )
    schema = "passage_id bigint, position int, node bigint, way bigint"
    nodes = map_texts(
        distinct_passages.select("passage_id", "text"),
        partial(_extract_nodes, window=window),
        schema,
    )
    junctions = (
        filter_conflicting_keys(nodes, "node", "way")
        .groupBy("passage_id")
        .agg(F.collect_list("position").alias("cuts"))
    )

    schema = "passage_id bigint, first_rank bigint, start int, end int, wording binary"
    passages_with_junctions = distinct_passages.drop("digest").join(
        junctions, "passage_id", "left"
    )
    paths = checkpoint(
        map_texts(
            passages_with_junctions, partial(_extract_paths, window=window), schema
        )
    )
    shared_paths = (
        paths.groupBy("wording")
        .agg(
            F.min("first_rank").alias("first_seen"),
            F.max("first_rank").alias("last_seen"),
        )
        .where("first_seen < last_seen")
    )
    duplicate_spans = (
        paths.join(allow_skew_join(shared_paths, "wording"), "wording")
        .where("first_seen < first_rank")
        .groupBy("passage_id")
        .agg(F.expr("collect_list(struct(start, end)) AS borrowed"))
    )
    return distinct_passages.drop("text").join(duplicate_spans, "passage_id", "left")


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Remove word spans and their trailing whitespace. Leading whitespace is kept to separate the remaining words."""
    words = split_words(Ragged.from_bytes(batch["text"]))
    spans = Spans.from_lists(batch["spans"])
    word_starts = np.append(words.starts, len(words.texts.values))
    first_words = words.bounds[spans.rows]
    starts = word_starts[first_words + spans.starts]
    ends = np.minimum(
        word_starts[first_words + spans.ends], words.texts.bounds[spans.rows + 1]
    )
    return {
        "kept": words.texts.without(spans.rows, starts, ends - starts).to_binary(),
        "n_words": words.counts,
        "n_removed": np.bincount(spans.rows, spans.lengths, len(batch)).astype(
            np.int64
        ),
        "removed_spans": spans.to_lists(len(batch)),
    }


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched on the original input.

    Returns one row per row of `docs` (`doc_id`, `text`): `document`, the original row as a struct; `n_words`;
    `n_removed`; `removed_spans`, the maximal removed word ranges; and `kept`, the remaining text with its original
    whitespace.

    Null text has no words and stays null. Rows with the same id, including duplicate rows, are not deduplicated
    against each other. Null ids sort last. Texts are processed in full regardless of length, and empty input
    returns no rows.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    passages = _find_shared_passages(select_with_key(docs, text_bytes()), window)
    spans_by_doc = checkpoint(
        passages.selectExpr(*DOC_KEY, "shift", "n_words", _DIGEST_EXPR)
        .join(_find_duplicate_paths(passages, window), "digest")
        .selectExpr(
            *DOC_KEY,
            "shift",
            f"inline(IF(first_rank < doc_rank, {_FULL_PASSAGE_SPAN}, borrowed))",
        )
        .groupBy(DOC_KEY)
        .agg(
            F.expr(
                "collect_set(struct(shift + start AS start, shift + end AS end)) AS spans"
            )
        )
    )
    schema = (
        f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept binary"
    )
    result_col = apply_text_udf(
        _remove_spans, schema, text=text_bytes("document.text"), spans=F.col("spans")
    )
    return (
        nest_with_key(docs)
        .join(spans_by_doc, DOC_KEY, "left")
        .select("document", result_col.alias("outcome"))
        .select("document", "outcome.*")
        .withColumn(
            "kept", F.expr("IF(document.text IS NULL, NULL, CAST(kept AS STRING))")
        )
    )
