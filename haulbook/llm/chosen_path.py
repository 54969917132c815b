"""Candidate generation for set similarity joins using chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples one or two MinHash functions and assigns its sets to child nodes by their MinHash value under
each function. Two sets collide with probability equal to their Jaccard similarity, and a node samples 1 / threshold
functions on average, so similar sets tend to share at least one path while dissimilar sets separate quickly. Small
nodes are compared by brute force; large nodes are split further.

Only narrow (node, set) rows are shuffled between levels, and nodes are never expanded into pairs in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import lookup, checkpoint, checkpoint_and_count
from haulbook.llm.hashing import mix64
from haulbook.llm.linking import union_components
from haulbook.llm.ragged import Ragged, concat_ranges
from haulbook.llm.tasks import Columns, map_groups, map_partitions, chunk_by_size
from haulbook.operators.joins import allow_skew_join

SIGNATURE_SIZE = 128

# Node sizes are first computed at this depth, then each time the depth doubles.
_FIRST_LEVELS = 4
_PAIRS_PER_COMPARISON = 1 << 15
# Gives the signature comparison a false negative rate of about 1 in 100,000 for pairs at the threshold.
_SIGNATURE_SLACK_DEVIATIONS = 4.75
_PERMUTATIONS = (mix64(np.arange(SIGNATURE_SIZE)) | 1).astype(np.uint32)


def compute_minhash_signatures(sets: Ragged) -> np.ndarray:
    """Return a signature of `SIGNATURE_SIZE` 16-bit MinHash values for each set of token hashes."""
    minhashes = np.zeros((SIGNATURE_SIZE, len(sets)), np.uint32)
    tokens = (mix64(sets.values) >> 32).astype(np.uint32)
    nonempty = np.flatnonzero(sets.lengths)
    if len(nonempty):
        permuted = np.empty_like(tokens)
        for i, factor in enumerate(_PERMUTATIONS):
            minhashes[i, nonempty] = np.minimum.reduceat(
                np.multiply(tokens, factor, permuted), sets.bounds[nonempty]
            )
    return np.ascontiguousarray(mix64(minhashes.T), np.uint16)


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent trees, sized to find a pair with similarity `threshold` with probability `recall`.

    This bound holds even if the pair's nodes stay large down to `max_depth`. Most pairs reach a leaf (a node with at
    most `leaf_size` sets) within a few levels, and have a false negative rate of about one in a million.
    """

    threshold: float
    recall: float = 0.995
    leaf_size: int = 64
    max_depth: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.leaf_size, self.max_depth) >= 1
        ):
            raise ValueError(
                "threshold must be from 0.5 to 1, recall between 0 and 1, and sizes at least 1"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature positions for a pair to qualify for exact comparison."""
        stddev = math.sqrt(SIGNATURE_SIZE * self.threshold * (1 - self.threshold))
        return math.floor(
            SIGNATURE_SIZE * self.threshold - _SIGNATURE_SLACK_DEVIATIONS * stddev
        )

    @property
    def tree_count(self) -> int:
        """Number of trees needed to reach `recall`.

        Models a pair's shared paths as a branching process, given that all trees sample from the same two signatures.
        """
        matches = np.arange(self.least_agreement, SIGNATURE_SIZE + 1)
        combinations = np.array([float(math.comb(SIGNATURE_SIZE, k)) for k in matches])
        likelihood = (
            combinations
            * self.threshold**matches
            * (1 - self.threshold) ** (SIGNATURE_SIZE - matches)
        )
        p_second_hash = 1 / self.threshold - 1
        p_extinction = np.zeros(len(matches))
        for _ in range(self.max_depth):
            p_branch_failure = 1 - matches / SIGNATURE_SIZE * (1 - p_extinction)
            p_extinction = (
                1 - p_second_hash
            ) * p_branch_failure + p_second_hash * p_branch_failure**2
        num_trees = 1
        while likelihood @ p_extinction**num_trees > 1 - self.recall:
            num_trees += 1
        return num_trees


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return Ragged.from_bytes(batch["signature"], np.uint16).values.reshape(
        -1, SIGNATURE_SIZE
    )


def _descend(
    batches: Iterator[pa.RecordBatch], threshold: float, levels: int
) -> Iterator[Columns]:
    """Move each set down `levels` levels from its current nodes (`places`).

    A node's ID is the hash of its path and determines which hash functions it samples.
    """
    for batch in batches:
        signatures = _decode_signatures(batch)
        start_nodes = batch["places"].flatten()
        rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
        nodes = start_nodes.field("node").to_numpy().view(np.uint64)
        sizes = start_nodes.field("size").to_numpy()
        for _ in range(levels):
            hash_counts = (1 / threshold + (mix64(nodes) >> 11) / 2**53).astype(
                np.int64
            )
            rows = np.repeat(rows, hash_counts)
            sizes = np.repeat(sizes, hash_counts)
            hash_seeds = mix64(
                np.repeat(nodes, hash_counts) ^ mix64(concat_ranges(1, hash_counts))
            )
            nodes = mix64(
                hash_seeds
                + signatures[rows, (hash_seeds % SIGNATURE_SIZE).astype(np.int64)]
            )
        yield {
            "node": nodes,
            "set_id": batch["set_id"].take(rows),
            "parent_size": sizes,
        }


def _compare_leaves(
    batch: pa.RecordBatch, bounds: np.ndarray, least_agreement: int
) -> Iterator[Columns]:
    """Compare all signature pairs in each leaf and map each matched set to its component's lowest ID (`leader`)."""
    signatures = _decode_signatures(batch)
    set_ids = batch["set_id"].to_numpy()
    pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(batch)) - 1
    matches = []
    for start, end in chunk_by_size(pair_counts, _PAIRS_PER_COMPARISON):
        members = np.arange(start, end)
        counts = pair_counts[start:end]
        pairs = np.stack(
            [np.repeat(members, counts), concat_ranges(members + 1, counts)]
        )
        matches.append(
            pairs[
                :,
                (signatures[pairs[0]] == signatures[pairs[1]]).sum(axis=1)
                >= least_agreement,
            ]
        )
    pairs = np.concatenate(matches, axis=1)
    matched = np.unique(pairs)
    components = union_components(np.arange(len(batch)), *pairs)
    leaders = set_ids.copy()
    np.minimum.at(leaders, components, set_ids)
    yield {"set_id": set_ids[matched], "leader": leaders[components[matched]]}


def _find_leaf_edges(
    leaves: DataFrame, signatures: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Find candidate edges within leaves. Deduplicate leaves by membership first, as most recur in many trees."""
    members = (
        leaves.groupBy("node")
        .agg(F.expr("sort_array(collect_list(set_id)) AS members"))
        .select("members")
        .distinct()
        .selectExpr("xxhash64(members) AS leaf", "explode(members) AS set_id")
    )
    compare = partial(_compare_leaves, least_agreement=forest.least_agreement)
    return map_groups(
        members.join(signatures, "set_id"),
        ["leaf"],
        compare,
        "set_id bigint, leader bigint",
    )


def _find_candidate_edges(signatures: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return (`set_id`, `leader`) edges such that similar sets share a leader.

    A large node stops splitting at the maximum depth, or when it retains so many of its parent's members that they
    must be near-duplicates. All its members are then linked, and the later exact comparison removes false positives.
    """
    root_sql = f"struct(xxhash64({forest.seed}, tree) AS node, 0L AS size)"
    roots = F.expr(f"transform(sequence(1, {forest.tree_count}), tree -> {root_sql})")
    frontier = signatures.withColumn("places", roots)
    depth = 0
    terminal_dfs = []
    while True:
        levels = min(max(depth, _FIRST_LEVELS), forest.max_depth - depth)
        depth += levels
        descend = partial(_descend, threshold=forest.threshold, levels=levels)
        members = map_partitions(
            frontier, descend, "node bigint, set_id bigint, parent_size bigint"
        )
        sizes = members.groupBy("node").agg(
            F.expr("count(*) AS size"), F.expr("min(set_id) AS leader")
        )
        sizes = sizes.where("size > 1")
        has_shrunk = (
            f"parent_size = 0 OR size < parent_size * {forest.threshold**levels}"
        )
        can_split = F.expr(
            f"size > {forest.leaf_size} AND ({has_shrunk}) AND {depth < forest.max_depth}"
        )
        nodes = members.join(
            allow_skew_join(sizes, "node").hint("shuffle_hash"), "node"
        ).withColumn("branches", can_split)
        nodes, frontier_count = checkpoint_and_count(
            nodes.drop("parent_size"), where="branches"
        )
        terminal_dfs.append(nodes.where("NOT branches"))
        if not frontier_count:
            break
        set_nodes = (
            nodes.where("branches")
            .groupBy("set_id")
            .agg(F.expr("collect_list(struct(node, size)) AS places"))
        )
        frontier = checkpoint(signatures.join(set_nodes, "set_id"))

    terminal_nodes = reduce(DataFrame.unionByName, terminal_dfs)
    large_node_edges = terminal_nodes.where(F.col("size") > forest.leaf_size).select(
        "set_id", "leader"
    )
    leaves = terminal_nodes.where(F.col("size") <= forest.leaf_size)
    return _find_leaf_edges(leaves, signatures, forest).unionByName(large_node_edges)


def assign_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return (`set_id`, `neighbourhood`, `tie_count`) rows such that sets sharing a leader share a neighbourhood.

    `edges` (`set_id`, `leader`, `count`) repeats each near-duplicate group under several leaders. To merge these, all
    sets under a leader are reassigned to the lowest leader that any of them has. Only one pass is made, so a long
    chain of similar sets stays split into small neighbourhoods.
    """
    edges = checkpoint(
        edges.groupBy("set_id", "leader").agg(F.sum("count").alias("count"))
    )
    leader_mapping = (
        edges.selectExpr("leader", "min(leader) OVER (PARTITION BY set_id) AS lowest")
        .groupBy("leader")
        .agg(F.min("lowest").alias("neighbourhood"))
    )
    assigned = edges.join(lookup(leader_mapping), "leader")
    return assigned.groupBy("set_id", "neighbourhood").agg(
        F.sum("count").alias("tie_count")
    )


def find_neighbourhoods(signatures: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return (`set_id`, `neighbourhood`, `tie_count`) rows such that similar sets share a neighbourhood.

    `signatures` (`set_id`, `signature`) is read many times and should be checkpointed.
    """
    return assign_neighbourhoods(
        _find_candidate_edges(signatures, forest).withColumn("count", F.lit(1))
    )
