"""Group the spelling variants in a corpus under their most frequent forms.

Neighbours (words at edit distance 1) are found by scanning the sorted vocabulary (see `sorted_scan`), which is too
large for a single task. Since neighbours are identical before and after the edit, the vocabulary is partitioned into
candidate lists. Each list covers the edits in one range of character positions and holds the words that match outside
that range. A word starts in four lists: one per half, at its own length and at its length minus one. An oversized list
is split further by bisecting its range. Each neighbour pair is found in exactly one list, and pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import checkpoint, checkpoint_and_count, sanitize_utf8
from haulbook.llm.ragged import Ragged
from haulbook.llm.sorted_scan import SortedLists
from haulbook.llm.tasks import Columns, map_groups, select_columns, apply_text_udf
from haulbook.llm.words import split_latin_words
from haulbook.operators.components import find_roots
from haulbook.operators.edits import union_all
from haulbook.operators.joins import broadcast_within_limit


def _tokenize_words(batch: pa.RecordBatch) -> Columns:
    words = split_latin_words(batch["text"])
    word_strings = (
        words.texts.excerpts(words.starts, words.ends - words.starts)
        .to_binary()
        .view(pa.string())
    )
    return {"words": Ragged(word_strings, words.bounds).to_lists()}


def extract_word_occurrences(docs: DataFrame) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each run of A-Z, a-z and U+00C0-00FF in the full `text`, lowercasing A-Z.

    Null or empty texts produce no rows, ids may be null, and input rows are not deduplicated. Other columns are
    ignored.
    """
    words = apply_text_udf(
        _tokenize_words, "words array<string>", text=sanitize_utf8()
    )["words"]
    return docs.select("doc_id", words.alias("words")).selectExpr(
        "doc_id", "explode(words) AS word"
    )


def _split_entries(entries: DataFrame) -> DataFrame:
    """Bisect each entry's range `[low, high)` in a word of length `shorter`, and assign each half a `list_id`."""
    midpoint_expr = "(low + high) DIV 2"
    halves_expr = f"inline(array(struct(low, int({midpoint_expr}) AS high), struct(int({midpoint_expr}) AS low, high)))"
    return entries.selectExpr("word", "n", "shorter", halves_expr).selectExpr(
        "*",
        "xxhash64(shorter, low, high, left(word, low), right(word, shorter - high)) AS list_id",
    )


def _build_candidate_lists(
    words: DataFrame, min_length: int, list_words: int
) -> Iterator[DataFrame]:
    """Yield the entries of all candidate lists, splitting any list with more than `list_words` words.

    A list that covers a single position cannot be split, but its size is bounded by the alphabet.
    """
    entries = (
        words.selectExpr(
            "*", "explode(array(length(word), length(word) - 1)) AS shorter"
        )
        .where(F.col("shorter") >= min_length)
        .selectExpr("*", "0 AS low", "shorter + 1 AS high")
    )
    while True:
        entries = _split_entries(entries)
        list_sizes = entries.where("high - low > 1").groupBy("list_id").count()
        oversized_lists, oversized_count = checkpoint_and_count(
            list_sizes.where(F.col("count") > list_words)
        )
        oversized_lists = broadcast_within_limit(oversized_lists, oversized_count)
        yield (
            entries.join(oversized_lists, "list_id", "left_anti")
            if oversized_count
            else entries
        )
        if not oversized_count:
            return
        entries = checkpoint(entries.join(oversized_lists, "list_id", "left_semi"))


def _scan_candidate_lists(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Yield the neighbour count and most frequent neighbour (`rival`) for each entry with neighbours in its list.

    Ties are broken by code-point order.
    """
    lists = SortedLists(batch["word"], bounds)
    is_shorter = lists.lengths == batch["shorter"].to_numpy()
    frequency_order = np.argsort(-batch["n"].to_numpy(), kind="stable")
    ranks = np.argsort(frequency_order)
    neighbour_counts = np.zeros(len(batch), np.int64)
    best_ranks = np.full(len(batch), len(batch))
    for earlier, later in lists.near_pairs(parting_before=batch["high"].to_numpy()):
        # Skip pairs of two longer words, which are counted in a list for their own length.
        keep_mask = is_shorter[earlier] | is_shorter[later]
        for word_rows, neighbour_rows in (
            (earlier[keep_mask], later[keep_mask]),
            (later[keep_mask], earlier[keep_mask]),
        ):
            np.add.at(neighbour_counts, word_rows, 1)
            np.minimum.at(best_ranks, word_rows, ranks[neighbour_rows])
    matched_rows = np.flatnonzero(neighbour_counts)
    best_neighbours = frequency_order[best_ranks[matched_rows]]
    neighbour_columns = {
        "rival": batch["word"].take(best_neighbours),
        "rival_n": batch["n"].take(best_neighbours),
    }
    yield {
        **select_columns(batch, ["word", "n"], matched_rows),
        "n_near": neighbour_counts[matched_rows],
        **neighbour_columns,
    }


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    list_words: int = 20_000,
) -> DataFrame:
    """Map each `word` in `occurrences` to its canonical spelling.

    Only words with at least `min_length` code points and `min_count` occurrences are included. Two words are
    neighbours if they differ by one code point insertion, deletion or substitution. Candidate lists with more than
    `list_words` words are split further, which does not affect the result.

    Returns one row per word: `word`; `form`, its most frequent neighbour if that occurs at least `dominance` times as
    often, otherwise null; `root`, the last word in the chain of forms; `n`, its occurrence count; `n_near`, its
    neighbour count; and `form_n`, the occurrence count of `form`.

    Ties between neighbours are broken by code-point order. Nulls and invalid UTF-8 are dropped, duplicate rows are
    counted, and words are never truncated for comparison. Other columns are ignored, and empty input produces no rows.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError(
            "min_length must be at least 1, and dominance above 1 so that no forms go round in a circle"
        )
    word_counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = checkpoint(
        word_counts.where((F.col("n") >= min_count) & F.is_valid_utf8("word"))
    )

    schema = "word string, n bigint, n_near bigint, rival string, rival_n bigint"
    entries = union_all(_build_candidate_lists(words, min_length, list_words)).drop(
        "low"
    )
    matches = map_groups(
        entries, ["list_id"], _scan_candidate_lists, schema, order=["word"]
    )
    best_form_expr = f"min(struct(-rival_n AS rarity, rival)) FILTER (WHERE rival_n >= {dominance} * n)"
    word_forms = checkpoint(
        matches.unionByName(
            words.withColumn("n_near", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.expr(f"{best_form_expr} AS best"))
        .selectExpr(
            "word", "n", "n_near", "best.rival AS form", "-best.rarity AS form_n"
        )
    )
    roots = find_roots(
        word_forms.where("form IS NOT NULL").selectExpr(
            "word AS component", "form AS parent"
        )
    )
    return word_forms.join(
        roots.withColumnRenamed("component", "word"), "word", "left"
    ).selectExpr(
        "word", "form", "coalesce(parent, word) AS root", "n", "n_near", "form_n"
    )
