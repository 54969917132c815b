import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm.decontamination import find_contamination
from haulbook.llm.tiling import find_greedy_tiles
from tests.llm.corpora import (
    apply_random_edits,
    generate_edge_case_docs,
    generate_text,
    table,
    canonicalize_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def _tile_by_brute_force(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(i, j):
        pairs = enumerate(
            zip([*pattern[i:], None], [*text[j : j + len(pattern)], None], strict=False)
        )
        return next(
            length for length, (left, right) in pairs if left is None or left != right
        )

    while True:
        starts = [
            (i, j)
            for i, left in enumerate(pattern)
            for j, right in enumerate(text)
            if left == right
        ]
        neg_length, i, j = min(
            ((-match_length(i, j), i, j) for i, j in starts), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        pattern[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length


def _brute_force_contamination(docs, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    for doc_id, text in docs:
        matches, doc_tokens = [], tokenize(text)
        for item_id, item in set(items):
            item_tokens = tokenize(item)
            tiles = (
                _tile_by_brute_force(item_tokens, doc_tokens, 4)
                if len(doc_tokens) < 5000
                else []
            )
            covered_count = sum(length for *_, length in tiles)
            if tiles and 2 * covered_count >= len(item_tokens):
                matches.append(
                    (-covered_count / len(item_tokens), item_id is None, item_id, tiles)
                )
        neg_coverage, _, item_id, tiles = min(matches, default=(-0.0, None, None, None))
        yield doc_id, bool(matches), len(matches), item_id, -neg_coverage, tiles


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_running_karp_rabin_matches_brute_force_greedy_tiling(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == _tile_by_brute_force(
        pattern, text, min_match
    )


def test_detects_full_reordered_and_partial_contamination_with_edge_cases(spark):
    rng = random.Random(1)
    prompt = "answer the following question briefly"
    item = generate_text(rng, 40)
    words = item.split()
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    questions = [f"{prompt} {generate_text(rng, length)}" for length in (3, 9, 9, 9)]
    null_id_item = generate_text(rng, 12)
    items = [
        (1, item),
        (1, item),
        (2, item),
        *enumerate(questions, 3),
        (None, null_id_item),
        (8, None),
        (9, "a b c"),
    ]
    texts = [
        f"{generate_text(rng, 50)} {item} {generate_text(rng, 50)}",
        " ".join(f"{chunk} {generate_text(rng, 7)}" for chunk in reversed(chunks)),
        item.upper().replace(" ", ",\n"),
        apply_random_edits(rng, item, 3),
        " ".join(words[:20]),
        " ".join(words[:19] * 3),
        " ".join(rng.sample(words, len(words))),
        f"{prompt} {generate_text(rng, 30)}",
        f"{' '.join(questions[1].split()[-4:])} so {prompt}",
        f"a b c {null_id_item}",
    ]
    docs = [
        *generate_edge_case_docs(rng),
        *enumerate(texts),
        (None, texts[0]),
        (0, texts[0]),
    ]
    result = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    actual = [
        (*row[:-1], row.tiles and [tuple(tile) for tile in row.tiles]) for row in result
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(
        _brute_force_contamination(docs, items)
    )
    assert {row.doc_id for row in result if row.contaminated} == {
        0,
        1,
        2,
        3,
        4,
        7,
        8,
        9,
        None,
    }


def test_detects_contamination_at_end_of_long_document(spark):
    rng = random.Random(2)
    item = generate_text(rng, 20)
    docs = table(spark, [(1, f"{generate_text(rng, 300_000)} {item}")])
    (row,) = find_contamination(docs, table(spark, [(7, item)], ITEMS_SCHEMA)).collect()
    assert (row.item_id, row.coverage, tuple(row.tiles[0])) == (
        7,
        1.0,
        (0, 300_000, 20),
    )


def test_handles_empty_inputs(spark):
    rows = [(1, "some words that are made up")]
    assert find_contamination(
        table(spark, []), table(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        not find_contamination(table(spark, rows), table(spark, [], ITEMS_SCHEMA))
        .first()
        .contaminated
    )
