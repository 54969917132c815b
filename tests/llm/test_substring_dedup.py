import math
import random

import pytest

from haulbook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    apply_random_edits,
    generate_edge_case_docs,
    generate_text,
    table,
    canonicalize_rows,
    split_words,
)


def _brute_force_dedup(docs, window):
    def build_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in docs
    ]
    min_rank_by_ngram = {}
    for rank, _, words in ranked_docs:
        for ngram in build_ngrams(words):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for rank, doc_id, words in ranked_docs:
        duplicate_starts = [
            start
            for start, ngram in enumerate(build_ngrams(words))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def _assert_matches_brute_force(spark, docs, window):
    result_df = remove_repeated_passages(table(spark, docs), window)
    actual = result_df.selectExpr(
        "document.doc_id", "n_words", "n_removed", "kept"
    ).collect()
    assert canonicalize_rows(
        (*row[:3], split_words(row.kept)) for row in actual
    ) == canonicalize_rows(_brute_force_dedup(docs, window))


def test_edge_cases_duplicates_and_shared_passages_match_brute_force(spark):
    rng = random.Random(1)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 60).split()
    texts_with_passage = [
        f"{generate_text(rng, 20)} {' '.join(passage[rng.randrange(30) :][: rng.randrange(11, 40)])} {generate_text(rng, 20)}"
        for _ in range(80)
    ]
    texts = [
        original,
        original,
        apply_random_edits(rng, original, 5),
        original.upper(),
        "la " * 40,
        "la " * 13,
        "la " * 12,
    ]
    _assert_matches_brute_force(
        spark,
        [*generate_edge_case_docs(rng), *enumerate(texts + texts_with_passage)],
        13,
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (7, 3)])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    _assert_matches_brute_force(
        spark,
        [
            (doc_id, generate_text(rng, rng.randrange(50), vocabulary))
            for doc_id in range(60)
        ],
        window,
    )


def test_preserves_nulls_and_whitespace_in_remaining_text(spark):
    docs = [(1, " a b c\n"), (2, "x\n\na  b\tc y\n"), (3, "z a b c "), (4, None)]
    rows = (
        remove_repeated_passages(table(spark, docs), window=3)
        .orderBy("document.doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [" a b c\n", "x\n\ny\n", "z ", None]
    assert [[tuple(span) for span in row.removed_spans] for row in rows] == [
        [],
        [(1, 4)],
        [(1, 4)],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()
