"""Test the toxicity classifier, using made-up words as insults and group names."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from haulbook.llm.factorization import FactorizationMachine, SparseRows
from haulbook.llm.hashing import hash_spans, mix64
from haulbook.llm.ragged import Ragged
from haulbook.llm.toxicity import fit_toxicity
from tests.llm.corpora import generate_edge_case_docs, generate_text, table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def _collect_scores(model, docs_df):
    return [tuple(row) for row in docs_df.select("doc_id", model.score()).collect()]


def test_margins_include_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(2, 5))
    )
    features = rng.normal(size=5)
    interaction_sum = sum(
        fm.factors[:, i] @ fm.factors[:, j] * features[i] * features[j]
        for i in range(5)
        for j in range(i)
    )
    rows = SparseRows(Ragged(np.arange(5), np.array([0, 0, 5, 5])), features)
    assert np.allclose(
        fm.margins(rows), [0.3, 0.3 + fm.weights @ features + interaction_sum, 0.3]
    )


def _make_interaction_dataset(spark, generate_filler):
    """Build a dataset where each word is toxic with only one of two groups, so no single word predicts the label."""
    rng, texts, labels = random.Random(2), [], []
    for _ in range(1500):
        word_index = rng.randrange(2)
        group_index = rng.randrange(2)
        text = f"{generate_text(rng, 8, 40)} {['zib', 'quo'][word_index]} {generate_text(rng, 8, 40)} {['fen', 'dal'][group_index]}"
        texts.append(text + generate_filler(rng))
        labels.append(int(word_index == group_index))
    docs_df = table(spark, list(enumerate(texts)))
    labels_df = table(spark, list(enumerate(labels))[:1200], LABELS_SCHEMA)

    def held_out_accuracy(model):
        return np.mean(
            [
                (score >= 0.5) == labels[doc_id]
                for doc_id, score in _collect_scores(
                    model, docs_df.where("doc_id >= 1200")
                )
            ]
        )

    return docs_df, labels_df, held_out_accuracy


def _compute_expected_score(terms, text):
    def hash_word(word):
        return hash_spans(
            np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)])
        )

    words = re.findall("[a-z0-9]+", text.lower())
    fm = terms.machine
    hashes = [
        *map(hash_word, words),
        *(
            mix64(hash_word(word[:n]))
            for word in words
            for n in (4, 6)
            if len(word) > n
        ),
    ]
    column_by_bucket = {
        bucket: column for column, bucket in enumerate(terms.buckets.tolist())
    }
    counts = Counter(column_by_bucket.get(int(value[0]) >> 42) for value in hashes)
    x = {
        column: math.sqrt(count / len(words))
        for column, count in counts.items()
        if column is not None
    }
    interaction_sum = sum(
        fm.factors[:, i] @ fm.factors[:, j] * x[i] * x[j] for i, j in combinations(x, 2)
    )
    return 1 / (
        1
        + math.exp(
            -(fm.bias[0] + sum(fm.weights[i] * x[i] for i in x) + interaction_sum)
        )
    )


def test_learns_interactions_that_a_linear_model_cannot(spark):
    docs_df, labels_df, held_out_accuracy = _make_interaction_dataset(
        spark, lambda rng: ""
    )
    assert held_out_accuracy(fit_toxicity(docs_df, labels_df)) > 0.95
    assert held_out_accuracy(fit_toxicity(docs_df, labels_df, rank=0)) < 0.65


@pytest.mark.parametrize("share", [1, 0.7])
def test_learns_interaction_despite_many_frequent_noise_words(spark, share):
    def generate_noise_words(rng):
        return "".join(f" {number}" for number in range(3000) if rng.random() < share)

    docs_df, labels_df, held_out_accuracy = _make_interaction_dataset(
        spark, generate_noise_words
    )
    model = fit_toxicity(docs_df, labels_df)
    assert held_out_accuracy(model) > 0.95 and len(model.terms.value.buckets) > 3000


def test_scores_match_reference_implementation(spark):
    docs_df, labels_df, _ = _make_interaction_dataset(
        spark, lambda rng: rng.choice([" Longwinded", " longwise, longwise"])
    )
    model = fit_toxicity(docs_df, labels_df)
    rng = random.Random(4)
    texts = [
        "",
        "unseen",
        *(
            f"{generate_text(rng, 60, 50)} {'Zib, ' * n} fen LONGWINDED longer"
            for n in range(4)
        ),
    ]
    scores = [
        score
        for _, score in sorted(
            _collect_scores(model, table(spark, list(enumerate(texts))))
        )
    ]
    assert np.allclose(
        scores,
        [_compute_expected_score(model.terms.value, text) for text in texts],
        atol=1e-4,
    )


def test_edge_cases_are_scored_and_scores_depend_only_on_text(spark):
    rng = random.Random(3)
    training_docs = [
        (doc_id, generate_text(rng, 30, 500) + " grobnik" * 3 * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    unlabeled_docs = [
        (1000, generate_text(rng, 20_000, 500) + " GROBNIK!" * 2000),
        (1001, training_docs[0][1]),
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
        (5000, 1),
    ]
    rows = [*training_docs, *unlabeled_docs, *generate_edge_case_docs(rng)]
    docs_df = table(spark, rows)
    scored_rows = _collect_scores(
        fit_toxicity(
            docs_df, table(spark, labels, LABELS_SCHEMA), max_training_rows=300
        ),
        docs_df,
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score >= 0.5} == {
        *range(0, 400, 4),
        1000,
        1001,
    }
    assert (
        np.isclose(scores[1001], scores[0]) and scores[-1] == scores[-2] == scores[-3]
    )


def test_scores_one_half_without_labels_and_returns_no_rows_for_empty_input(spark):
    docs_df = table(spark, [(1, "made up"), (2, None)])
    model = fit_toxicity(docs_df, table(spark, [], LABELS_SCHEMA))
    assert _collect_scores(model, docs_df) == [(1, 0.5), (2, 0.5)]
    assert not _collect_scores(model, table(spark, []))
