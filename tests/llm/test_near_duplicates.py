import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pytest

from haulbook.llm import near_duplicates, prefix_filter
from haulbook.llm.chosen_path import (
    ChosenPathForest,
    compute_minhash_signatures,
    find_neighbourhoods,
)
from haulbook.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    build_shingle_sets,
)
from tests.llm.corpora import (
    apply_random_edits,
    find_connected_components,
    generate_edge_case_docs,
    generate_text,
    table,
    canonicalize_rows,
    split_words,
)


def _brute_force_dedup(docs):
    def build_shingles(text):
        words = split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        return {
            tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
        } - {()}

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in docs]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    cluster_ids = find_connected_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(candidates, 2)
        if 185 * len(left & right) >= 85 * (len(left) + len(right))
    )
    for doc_id, shingles in shingle_sets:
        yield doc_id, len(shingles), cluster_ids.get(doc_id, doc_id), cluster_ids.get(
            doc_id, doc_id
        ) == doc_id


def _assert_matches_brute_force(spark, docs, forest, **options):
    actual = cluster_near_duplicates(table(spark, docs), 3, forest, **options).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(_brute_force_dedup(docs))


def test_clusters_edge_cases_chains_and_near_threshold_pairs(spark):
    rng = random.Random(1)
    texts = ["Two Words", "two words", "two  words too", "É a b", "é a b"]
    for prefix_length in [87, 86] * 60:
        words = generate_text(rng, 102).split()
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    rng.shuffle(texts)
    _assert_matches_brute_force(
        spark,
        [*generate_edge_case_docs(rng), *enumerate(texts)],
        ChosenPathForest(0.85),
    )


@pytest.mark.parametrize(
    "block_size", [12, 80], ids=["many strays are filtered", "few strays visit"]
)
def test_large_clusters_spanning_many_nodes_and_blocks_match_brute_force(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(prefix_filter, "_TILE_SIDE", 8)
    rng = random.Random(2)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    lightly_edited = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2])) for _ in range(150)
    ]
    heavily_edited = [apply_random_edits(rng, original, 4) for _ in range(25)]
    texts_with_passage = [
        f"{passage} {generate_text(rng, rng.randrange(3, 40))}" for _ in range(80)
    ]
    texts = [
        *lightly_edited,
        *heavily_edited,
        *(apply_random_edits(rng, text, 1) for text in heavily_edited),
        *texts_with_passage,
    ]
    rng.shuffle(texts)
    _assert_matches_brute_force(
        spark,
        list(enumerate(texts)),
        ChosenPathForest(0.85, leaf_size=4),
        block_size=block_size,
    )


def test_templated_pages_match_brute_force_with_bounded_shuffle(spark, monkeypatch):
    """The base pages have a pairwise similarity of 0.77. The corpus adds a few near-duplicate pairs and two large clusters."""
    rng, shuffled_row_counts = random.Random(6), []
    template = generate_text(rng, 170)
    pages = [f"{template} {generate_text(rng, 25, 10**9)}" for _ in range(600)]
    texts = [
        *pages,
        *(
            apply_random_edits(rng, page, 2)
            for page in [*pages[:30], *pages[30:32] * 100]
        ),
    ]
    for module in (near_duplicates, prefix_filter):

        def map_groups_spy(df, *args, original_map_groups=module.map_groups, **kwargs):
            shuffled_row_counts.append(df.count())
            return original_map_groups(df, *args, **kwargs)

        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    _assert_matches_brute_force(
        spark,
        list(enumerate(texts)),
        ChosenPathForest(0.85, leaf_size=4),
        block_size=40,
    )
    assert sum(shuffled_row_counts) < 12 * len(texts)


def test_long_chain_splits_into_small_neighbourhoods_covering_every_edge(spark):
    words = generate_text(random.Random(5), 12_100, 10**9).split()
    set_ids = random.Random(5).sample(range(2000), 2000)
    texts = pa.array([" ".join(words[6 * i : 6 * i + 100]) for i in range(2000)])
    rows = zip(
        set_ids,
        map(bytes, compute_minhash_signatures(build_shingle_sets(texts, 3))),
        strict=True,
    )
    memberships = find_neighbourhoods(
        spark.createDataFrame(list(rows), "set_id bigint, signature binary"),
        ChosenPathForest(0.85),
    ).collect()
    neighbourhoods_by_set = defaultdict(set)
    for row in memberships:
        neighbourhoods_by_set[row.set_id].add(row.neighbourhood)
    assert all(
        neighbourhoods_by_set[left] & neighbourhoods_by_set[right]
        for left, right in pairwise(set_ids)
    )
    assert max(Counter(row.neighbourhood for row in memberships).values()) < 100


def test_minhash_agreement_approximates_jaccard_similarity():
    rng = random.Random(3)
    word_lists = [generate_text(rng, 102).split() for _ in range(200)]
    texts = pa.array(
        [" ".join(words[:length]) for words in word_lists for length in (102, 62)]
    )
    signatures = compute_minhash_signatures(build_shingle_sets(texts, 3))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(agreement.mean() - 0.6) < 0.01 and agreement.std() < 0.05


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathForest(0.85, recall=0.9).tree_count
        < ChosenPathForest(0.85).tree_count
        < ChosenPathForest(0.85, max_depth=32).tree_count
    )
    assert ChosenPathForest(1.0).tree_count == 1


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(random.Random(4), 200)
    docs_df = table(
        spark,
        [(5, text), (5, text), (7, f"{text} end"), (8, None), (9, None), (None, text)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert canonicalize_rows(
        deduplicated_df.select("doc_id", "kept").collect()
    ) == canonicalize_rows((doc_id, "extra") for doc_id in (5, 8, 9, None))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()
