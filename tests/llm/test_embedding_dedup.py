import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from haulbook.llm.embedding_dedup import find_near_duplicate_vectors
from haulbook.llm.subspaces import Subspaces
from tests.llm.corpora import find_connected_components, table, canonicalize_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def _brute_force_dedup(rows, threshold):
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (vec_id, vector) in enumerate(rows)
        if vec_id is not None
        and vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    candidate_pairs = (
        (i, j)
        for i, j in combinations(unit_vectors, 2)
        if len(unit_vectors[i]) == len(unit_vectors[j])
    )
    pairs = [
        (i, j)
        for i, j in candidate_pairs
        if unit_vectors[i] @ unit_vectors[j] >= threshold
    ]
    neighbour_counts = Counter(index for pair in pairs for index in pair)
    component_ids = find_connected_components(
        (rows[i][0], rows[j][0]) for i, j in pairs
    )
    for index, (vec_id, _) in enumerate(rows):
        yield vec_id, neighbour_counts[index], component_ids.get(
            vec_id, vec_id
        ), component_ids.get(vec_id, vec_id) == vec_id


def _generate_embeddings():
    """Generate loose clusters with many near-threshold pairs, a dense cluster with a third of the rows, and edge cases."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 20)) + 0.5
    loose_clusters = centres[rng.integers(30, size=400)] + 0.36 * rng.normal(
        size=(400, 20)
    )
    dense_cluster = centres[0] + 0.05 * rng.normal(size=(200, 20))
    vectors = np.concatenate(
        [
            loose_clusters * rng.uniform(0.1, 9, (400, 1)),
            dense_cluster,
            dense_cluster[:20],
        ]
    ).tolist()
    first = vectors[0]
    edge_cases = [
        None,
        [],
        [0.0] * 20,
        [0.0] * 20,
        [math.nan, *first[1:]],
        [math.inf, *first[1:]],
        [None, *first[1:]],
    ]
    edge_cases += [
        [x * 1e200 for x in first],
        [x * 1e-200 for x in first],
        [1.0],
        [3.0],
        [-1.0],
        [1.0, 0.1],
        [1.0, 0.2],
    ]
    ids = rng.permutation(len(vectors) + len(edge_cases)).tolist()
    return [
        *zip(ids, vectors + edge_cases, strict=True),
        (ids[0], first),
        (ids[1], vectors[2]),
        (None, first),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"block_dimensions": 3, "stripe_values": 1500}],
    ids=["one tile", "many blocks and tiles"],
)
def test_neighbour_counts_and_components_match_brute_force(spark, options):
    rows = _generate_embeddings()
    actual = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), 0.9, **options
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(_brute_force_dedup(rows, 0.9))


@pytest.mark.parametrize("block_dimensions", [2, 4])
def test_range_join_with_bounding_box_pruning_returns_each_pair_once(block_dimensions):
    vectors = np.random.default_rng(2).normal(size=(3000, 8)).round(1) + 0.01
    indices = np.arange(3000)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
    subspaces = Subspaces(8, block_dimensions, 0.9, seed=0)
    tiles = [
        (indices[:2000], None),
        (indices[:2000], indices[2000:]),
        (indices[2000:], None),
    ]
    actual = np.concatenate(
        [
            pairs
            for join_sides in tiles
            for pairs in subspaces.links(vectors, *join_sides)
        ],
        axis=1,
    )
    assert sorted(np.sort(actual.T).tolist()) == expected.tolist()


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()
