"""Exact candidate-pair filters for groups of highly similar sets, such as pages generated from one template.

Prefix filtering sorts a group's tokens by ascending frequency. For two sets to reach the similarity threshold, their
first common token must fall in the probing prefix of the larger set and in the shorter indexing prefix of the smaller
set, with enough tokens remaining after it (Xiao et al., 2008). Page-specific words sort first, so pages that differ by
such words are never compared. The remaining pairs go through a parity bitmap filter: the Hamming distance between two
bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et al., 2020).

The filters have no false negatives. Only ids and bitmaps are shuffled, and candidate pairs stay local to each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import checkpoint
from haulbook.llm.hashing import mix64
from haulbook.llm.linking import union_components
from haulbook.llm.ragged import Ragged, concat_ranges
from haulbook.llm.tasks import Columns, map_groups, chunk_by_size
from haulbook.operators.joins import allow_skew_join

SET_SUMMARY_SCHEMA = "tokens array<bigint>, parities binary"

_BITMAP_BITS = 1024
_TILE_SIDE = 1024
_PAIRS_PER_COMPARISON = 1 << 15


def summarize_sets(sets: Ragged, group_ids: np.ndarray) -> Columns:
    """Return each set's `tokens`, salted with its group id, and its `parities` bitmap."""
    bit_indices = sets.rows * _BITMAP_BITS + (mix64(sets.values) % _BITMAP_BITS).astype(
        np.int64
    )
    parities = np.packbits(
        np.bincount(bit_indices, minlength=len(sets) * _BITMAP_BITS) & 1
    )
    tokens = (sets.values ^ mix64(group_ids)[sets.rows]).view(np.int64)
    bitmaps = Ragged(parities, _BITMAP_BITS // 8 * np.arange(len(sets) + 1))
    return {
        "tokens": Ragged(tokens, sets.bounds).to_lists(),
        "parities": bitmaps.to_binary(),
    }


def _explode_prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per shared token in each set's probing prefix.

    `remaining` counts the tokens from that position onward. `leads` is true if the token is also in the shorter
    indexing prefix, which applies to the smaller set of a pair.
    """
    numerator, denominator = threshold.as_integer_ratio()
    set_tokens = sets.selectExpr(
        "member_id", "size(tokens) AS size", "explode(tokens) AS token"
    )
    token_counts = set_tokens.groupBy("token").count().where("count > 1")
    return (
        set_tokens.join(allow_skew_join(token_counts, "token"), "token")
        .selectExpr(
            "*",
            "bigint(row_number() OVER (PARTITION BY member_id ORDER BY count DESC, token)) AS remaining",
        )
        .where(f"remaining * {denominator} >= size * {numerator}L")
        .selectExpr(
            "*",
            f"remaining * {numerator + denominator} >= size * {2 * numerator}L AS leads",
        )
        .join(sets.select("member_id", "clan"), "member_id")
    )


def _assign_tiles(prefixes: DataFrame) -> DataFrame:
    """Assign the sets that share each token to comparison tiles.

    Two sets from different components (`clan`) share a tile if either has the token in its indexing prefix (`leads`).
    The token's largest component is never compared with itself. Every other set probes (`calls`) all sets with the
    token in table 0 if `leads` is true, and otherwise the largest component's `leads` rows in table 1. A table too
    large for one task is split into multiple tiles.
    """
    component_stats = prefixes.groupBy("token", "clan").agg(
        F.count("*").alias("holders"), F.bool_or("leads").alias("leads")
    )
    candidate_tokens = (
        component_stats.groupBy("token")
        .agg(
            F.expr("max(struct(holders, clan)).clan AS largest"),
            F.expr("count(*) > 1 AND bool_or(leads) AS is_open"),
        )
        .where("is_open")
    )
    assignment_expr = """inline(array_compact(array(
        struct(0 AS table_no, false AS calls),
        IF(clan != largest, struct(int(NOT leads) AS table_no, true AS calls), NULL),
        IF(clan = largest AND leads, struct(1 AS table_no, false AS calls), NULL))))"""
    assignments = checkpoint(
        prefixes.join(allow_skew_join(candidate_tokens, "token"), "token").selectExpr(
            *prefixes.columns, assignment_expr
        )
    )
    tile_grids = assignments.groupBy("token", "table_no").agg(
        F.expr(f"ceil(count_if(calls) / {_TILE_SIDE}) AS stripes"),
        F.expr(f"ceil(count_if(NOT calls) / {_TILE_SIDE}) AS bands"),
    )
    return (
        assignments.join(
            allow_skew_join(tile_grids.where("stripes > 0 AND bands > 0"), "token"),
            ["token", "table_no"],
        )
        .selectExpr("*", "pmod(xxhash64(member_id), IF(calls, stripes, bands)) AS own")
        .selectExpr("*", "explode(sequence(0, IF(calls, bands, stripes) - 1)) AS other")
        .withColumn(
            "tile",
            F.expr(
                "xxhash64(token, table_no, IF(calls, own, other), IF(calls, other, own))"
            ),
        )
        .select("tile", "calls", "member_id", "size", "remaining")
    )


def _link_candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction
) -> Iterator[Columns]:
    """Union the pairs that pass all filters and map each linked set to its component's minimum id (`leader`)."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes, remaining, known_components, set_ids = (
        np.int64(batch[name]) for name in ("size", "remaining", "clan", "set_id")
    )
    bitmaps = Ragged.from_bytes(batch["parities"], np.uint64).values.reshape(
        len(batch), -1
    )
    is_probe = batch["calls"].to_numpy(zero_copy_only=False)
    tile_sizes = np.diff(bounds)
    build_starts = np.repeat(bounds[:-1], tile_sizes)
    build_counts = (
        np.repeat(np.add.reduceat(~is_probe, bounds[:-1]), tile_sizes) * is_probe
    )
    components = np.arange(len(batch))
    edge_counts = np.zeros(len(batch), np.int64)
    for start, end in chunk_by_size(build_counts, _PAIRS_PER_COMPARISON):
        counts = build_counts[start:end]
        pairs = np.stack(
            [
                np.repeat(np.arange(start, end), counts),
                concat_ranges(build_starts[start:end], counts),
            ]
        )
        passes_position_filter = (
            remaining[pairs].min(axis=0) * (numerator + denominator)
            >= sizes[pairs].sum(axis=0) * numerator
        )
        pairs = pairs[
            :,
            passes_position_filter
            & (known_components[pairs[0]] != known_components[pairs[1]]),
        ]
        hamming_distances = np.bitwise_count(bitmaps[pairs[0]] ^ bitmaps[pairs[1]]).sum(
            axis=1, dtype=np.int64
        )
        pairs = pairs[
            :,
            hamming_distances * (numerator + denominator)
            <= sizes[pairs].sum(axis=0) * (denominator - numerator),
        ]
        np.add.at(edge_counts, pairs.ravel(), 1)
        components = union_components(components, *pairs)
    linked_rows = np.flatnonzero(edge_counts)
    min_set_ids = set_ids.copy()
    np.minimum.at(min_set_ids, components, set_ids)
    yield {
        "set_id": set_ids[linked_rows],
        "leader": min_set_ids[components[linked_rows]],
        "count": edge_counts[linked_rows],
    }


def find_candidate_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `set_id`, `leader` and `count` rows such that similar sets in a group share a `leader` or a `clan`.

    `sets` has `set_id`, `clan` and the columns from `summarize_sets`. `clan` identifies a component of sets that are
    already known to be connected.
    """
    sets = checkpoint(sets.withColumn("member_id", F.monotonically_increasing_id()))
    tiles = _assign_tiles(
        checkpoint(_explode_prefix_tokens(sets, threshold).drop("count"))
    ).join(sets.drop("tokens"), "member_id")
    link_candidates = partial(_link_candidates, threshold=threshold)
    return map_groups(
        tiles,
        ["tile"],
        link_candidates,
        "set_id bigint, leader bigint, count bigint",
        order=["calls"],
    )
