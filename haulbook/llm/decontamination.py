"""Detection of documents that contain a benchmark item, even as reordered or non-contiguous fragments.

A seed is an n-gram of `min_match` terms. Every tile starts with one, so only the terms inside shared seeds matter.

1. Each task checks seeds against a fixed-size Bloom filter of the benchmark's seeds and reduces each document to an
   excerpt: the terms inside seeds that pass. Most excerpts are empty, and full text is never shuffled.
2. Excerpts and items are joined on seed, and pairs with too few shared seeds to reach the threshold are pruned.
3. The remaining pairs are tiled (see `tiling`) and flagged based on the fraction of the item that the tiles cover.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    nest_with_key,
    lookup,
    id_to_rank,
    checkpoint,
    checkpoint_and_count,
    sanitize_utf8,
    select_with_key,
)
from haulbook.llm.hashing import hash_ngrams
from haulbook.llm.ragged import Ragged, Spans, lengths_to_bounds, concat_ranges
from haulbook.llm.tasks import Columns, map_texts, select_columns
from haulbook.llm.tiling import find_greedy_tiles
from haulbook.llm.words import split_terms
from haulbook.operators.joins import broadcast_within_limit, allow_skew_join

# The Bloom filter has a power-of-two number of 64-bit words, capped at 32 MB regardless of benchmark size.
_MAX_FILTER_WORD_BITS = 22
# A seed's high bits select a word, and the six bits at each of these offsets select a bit within it.
_BLOOM_HASH_SHIFTS = (18, 24, 30, 36)
# Separates the spans of an excerpt. No term hashes to this value.
_GAP_SENTINEL = 0
_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter from the `seed` column."""
    word_bits = min(seed_count.bit_length() + 2, _MAX_FILTER_WORD_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    word_index = F.shiftrightunsigned("seed", 64 - word_bits).alias("word")
    word_masks = (
        seeds.groupBy(word_index).agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    )
    bloom_filter = np.zeros(1 << word_bits, np.uint64)
    bloom_filter[word_masks["word"].to_numpy()] = (
        word_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    words = bloom_filter[
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    hits = np.flatnonzero(words)
    for shift in _BLOOM_HASH_SHIFTS:
        hits = hits[(words[hits] >> (seeds[hits] >> shift & 63)) & 1 == 1]
    return hits


def _tokenize_benchmark_items(
    batch: pa.RecordBatch, min_match: int, min_coverage: float
) -> Columns:
    terms = split_terms(batch["text"]).hashes()
    required_counts = [
        math.ceil(round(length * min_coverage, 9)) for length in terms.lengths.tolist()
    ]
    seeds = hash_ngrams(terms, min_match)
    seeds = Ragged(seeds.values.view(np.int64), seeds.bounds).to_lists()
    return {
        "item_id": batch["item_id"],
        "item_terms": terms.to_binary(),
        "needed": required_counts,
        "seeds": seeds,
    }


def _extract_excerpts(
    batch: pa.RecordBatch, seed_filter: Broadcast, min_match: int
) -> Columns:
    """Extract the hashes and positions of each document's terms that fall within a seed passing the Bloom filter."""
    terms = split_terms(batch["text"]).hashes()
    seeds = hash_ngrams(terms, min_match)
    hits = _probe_bloom_filter(seed_filter.value, seeds.values)
    rows = np.searchsorted(seeds.bounds, hits, "right") - 1
    starts = hits - seeds.bounds[rows]
    spans = Spans.union(rows, starts, starts + min_match)

    term_rows = np.repeat(spans.rows, spans.lengths)
    positions = concat_ranges(spans.starts, spans.lengths)
    hashes = terms.values[terms.bounds[term_rows] + positions]
    span_ends = lengths_to_bounds(spans.lengths)[1:]
    term_rows = np.insert(term_rows, span_ends, spans.rows)
    return {
        **select_columns(batch, ["doc_id", *DOC_KEY]),
        "text": Ragged.from_rows(
            np.insert(hashes, span_ends, _GAP_SENTINEL), term_rows, len(batch)
        ).to_binary(),
        "positions": Ragged.from_rows(
            np.insert(positions, span_ends, -1), term_rows, len(batch)
        ).to_lists(),
        "seeds": Ragged.from_rows(
            seeds.values[hits].view(np.int64), rows, len(batch)
        ).to_lists(),
    }


def _tile_pairs(batch: pa.RecordBatch, min_match: int) -> Columns:
    items = Ragged.from_bytes(batch["item_terms"], np.uint64)
    excerpts = Ragged.from_bytes(batch["text"], np.uint64)
    tilings = []
    for row in range(len(batch)):
        # Terms missing from the item cannot match, so collapse each run of them to its first term.
        in_item = np.isin(excerpts[row], items[row])
        indices = np.flatnonzero(in_item | np.roll(in_item, 1))
        tiles = find_greedy_tiles(
            items[row].tolist(), excerpts[row][indices].tolist(), min_match
        )
        tilings.append(
            [
                (tile.pattern_start, indices[tile.text_start], tile.length)
                for tile in tiles
            ]
        )
    covered_counts = np.array(
        [sum(length for *_, length in tiles) for tiles in tilings]
    )
    results = {
        "covered": covered_counts,
        "coverage": covered_counts / items.lengths,
        "tiles": tilings,
    }
    return {**select_columns(batch, ["excerpt_id", "item_id", "needed"]), **results}


def _select_join_seeds(seeds: DataFrame, min_match: int) -> DataFrame:
    """Select the seeds to use as join keys for each item, with the number of terms they must cover (`to_cover`).

    Boilerplate shared across items, such as a prompt, would join every document containing it to all of those items.
    It is excluded from the join and assumed to match, unless it could reach the item's threshold by itself.
    """
    shared_flags = seeds.groupBy("seed").agg(
        F.expr("min(item_key) != max(item_key) AS shared")
    )
    seeds = seeds.join(allow_skew_join(shared_flags, "seed"), "seed")
    boilerplate = (
        seeds.where("shared")
        .selectExpr(
            "item_key",
            "needed",
            f"explode(sequence(position, position + {min_match - 1})) AS position",
        )
        .groupBy("item_key", "needed")
        .agg(F.expr("size(collect_set(position)) AS assumed"))
        .where("assumed < needed")
    )
    return (
        seeds.join(boilerplate.drop("needed"), "item_key", "left")
        .where("assumed IS NULL OR NOT shared")
        .selectExpr("seed", "item_key", "needed - coalesce(assumed, 0) AS to_cover")
    )


def _find_best_matches(
    excerpts: DataFrame, items: DataFrame, seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return the number of matched items and the best match for each `excerpt_id` meeting the coverage threshold."""
    candidates = (
        excerpts.selectExpr("excerpt_id", "explode(array_distinct(seeds)) AS seed")
        .join(seeds, "seed")
        .groupBy("excerpt_id", "item_key", "to_cover")
        .count()
        .where(f"count * {min_match} >= to_cover")
    )
    pairs = candidates.join(items.drop("seeds"), "item_key").join(
        excerpts.drop("seeds"), "excerpt_id"
    )
    schema = f"excerpt_id binary, item_id bigint, needed int, covered int, coverage double, tiles {_TILES_TYPE}"
    best = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), id_to_rank("item_id"), "tiles"),
    )
    return checkpoint(
        map_texts(pairs, partial(_tile_pairs, min_match=min_match), schema)
        .where("covered >= needed")
        .groupBy("excerpt_id")
        .agg(F.count("*").alias("n_items"), best.alias("best"))
        .select("excerpt_id", "n_items", "best.*")
    )


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    tokenize = partial(
        _tokenize_benchmark_items, min_match=min_match, min_coverage=min_coverage
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_utf8()
    ).distinct()
    items = map_texts(
        items,
        tokenize,
        "item_id bigint, item_terms binary, needed int, seeds array<bigint>",
    )
    items = checkpoint(items.withColumn("item_key", F.monotonically_increasing_id()))
    seeds, seed_count = checkpoint_and_count(
        items.selectExpr("item_key", "needed", "posexplode(seeds) AS (position, seed)")
    )

    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds, seed_count)
    )
    extract = partial(_extract_excerpts, seed_filter=seed_filter, min_match=min_match)
    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, text binary, positions array<int>, seeds array<bigint>"
    scanned = checkpoint(
        map_texts(
            select_with_key(docs, F.col("doc_id").cast("bigint"), sanitize_utf8()),
            extract,
            schema,
        )
    )
    candidates = scanned.where("length(text) > 0").withColumn(
        "excerpt_id", F.unhex(F.sha2("text", 256))
    )

    excerpts = checkpoint(
        candidates.select("excerpt_id", "text", "seeds").dropDuplicates(["excerpt_id"])
    )
    join_seeds = broadcast_within_limit(
        _select_join_seeds(seeds, min_match), seed_count
    )
    scored = candidates.join(
        _find_best_matches(excerpts, items, join_seeds, min_match), "excerpt_id", "left"
    )
    return scored.unionByName(
        scanned.where("length(text) = 0"), allowMissingColumns=True
    ).selectExpr(
        *(
            *DOC_KEY,
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
        ),
        *("item_id", "coalesce(coverage, 0) AS coverage"),
        "transform(tiles, tile -> struct(tile.item_start AS item_start, positions[tile.doc_start] AS doc_start,"
        " tile.length AS length)) AS tiles",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Flag documents in which tiles of `min_match` or more terms cover at least `min_coverage` of a benchmark item.

    Terms are case-insensitive runs of letters and digits. Every pair that reaches the threshold is found.

    Returns one row per row of `docs` (`doc_id`, `text`): `doc_id`, `contaminated`, `n_items` (the number of matched
    items in `benchmark`, which has `item_id` and `text`), and the `item_id`, `coverage` and `tiles` (measured in terms)
    of the item with the highest coverage, with ties broken by lowest ID. For a clean document the last three are null,
    0 and null.

    Null text and items with fewer than `min_match` terms never match. Rows are scored by their text even if IDs are
    null or duplicated; duplicate benchmark rows count once. Text is searched in full regardless of length. Other
    columns are ignored. Empty `docs` returns no rows, and an empty `benchmark` marks every document as clean.
    """
    return _score_contamination(docs, benchmark, min_match, min_coverage).drop(*DOC_KEY)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    scored = _score_contamination(docs, benchmark, min_match, min_coverage)
    contaminated_keys = lookup(scored.where("contaminated").select(DOC_KEY).distinct())
    return (
        nest_with_key(docs)
        .join(contaminated_keys, DOC_KEY, "left_anti")
        .select("document.*")
    )
