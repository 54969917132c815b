"""Tests for language identification. The languages are synthetic, and related ones share most of their syllables."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from haulbook.llm.language import (
    HierarchicalClassifier,
    fit_language_model,
    compute_ngram_profiles,
)
from haulbook.llm.support_vectors import _MARGIN_LOG_ODDS, OneVersusOne, fit_linear_svm
from tests.llm.corpora import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "es": "la de co ra ta mi ción",
    "pt-BR": "la de co ra ta mi ção",
    "it": "la de co ra ta mi zio",
    "da": "sk en er og ik ved æ",
    "sv": "sk en er och ik ved ä",
    "xx": "ку ра ми то",
}
LANGUAGE_FAMILIES = {
    "es": "romance",
    "pt-BR": "romance",
    "it": "romance",
    "da": "germanic",
    "sv": "germanic",
    "xx": "xx",
}


def _generate_language_text(rng, language, word_count=40):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def _identify_languages(spark, model, texts):
    docs = table(
        spark,
        [(n, text, "misleading") for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    return [
        row.found
        for row in docs.select("doc_id", model.identify().alias("found"))
        .orderBy("doc_id")
        .collect()
    ]


def test_linear_svm_finds_maximum_margin_hyperplane():
    points = np.array([[1, 0], [3, 1], [-1, 0], [-2, -4]], np.float32)
    weights, bias = fit_linear_svm(
        points, np.arange(4), np.array([1.0, 1.0, -1.0, -1.0]), cost=100
    )
    assert np.allclose([*weights, bias], [1, 0, 0], atol=0.06)


def _compute_expected_class(classifier, profile):
    """Return the class with the most votes, its confidence, and whether the vote was tied.

    Ties are broken by highest confidence, then by class order.
    """
    votes = dict.fromkeys(classifier.classes, 0)
    odds_against = dict.fromkeys(classifier.classes, 0)
    for pair, weights, bias in zip(
        classifier.classes[classifier.pairs],
        classifier.weights,
        classifier.biases,
        strict=True,
    ):
        margin = (
            sum(weight * value for weight, value in zip(weights, profile, strict=True))
            + bias
        )
        votes[pair[int(margin < 0)]] += 1
        for label, sign in zip(pair, (-1, 1), strict=True):
            odds_against[label] += math.exp(sign * _MARGIN_LOG_ODDS * margin)
    winner = min(votes, key=lambda label: (-votes[label], odds_against[label]))
    return (
        winner,
        1 / (1 + odds_against[winner]),
        list(votes.values()).count(votes[winner]) > 1,
    )


def test_predictions_and_tie_breaks_match_reference_one_vs_one_voting():
    rng = np.random.default_rng(1)

    def make_random_classifier(labels):
        pairs = np.array([*combinations(range(len(labels)), 2)])
        return OneVersusOne(
            np.array(labels, object),
            pairs,
            rng.normal(size=(len(pairs), 5)),
            np.zeros(len(pairs)),
        )

    classifier = HierarchicalClassifier(
        make_random_classifier([*"abcd"]),
        {
            label: make_random_classifier([f"{label}{n}" for n in range(3)])
            for label in "abcd"
        },
    )
    profiles = 0.2 * rng.normal(size=(300, 5))
    tie_count = 0
    for profile, *actual, score in zip(
        profiles, *classifier.decide(profiles), strict=True
    ):
        family, family_score, is_tied = _compute_expected_class(
            classifier.between_families, profile
        )
        language, language_score, _ = _compute_expected_class(
            classifier.within_family[family], profile
        )
        assert actual == [family, language] and math.isclose(
            score, family_score * language_score
        )
        tie_count += is_tied
    assert tie_count > 20


def test_ngram_profile_is_independent_of_other_rows_in_batch():
    texts = ["ab", "", "Çb, a!", None, "z"]
    batch_profiles = compute_ngram_profiles(pa.array(texts))
    assert all(
        (compute_ngram_profiles(pa.array([text], pa.string()))[0] == row).all()
        for text, row in zip(texts, batch_profiles)
    )


def test_distinguishes_related_languages_and_marks_non_alphabetic_text_undetermined(
    spark,
):
    rng = random.Random(1)
    examples = [
        (None, _generate_language_text(rng, language), language)
        for language in [*SYLLABLES] * 40 + ["es"] * 600
    ]
    examples += [
        examples[0],
        (1, None, "es"),
        (2, "123", "digits"),
        (3, "unlabelled", None),
    ]
    model = fit_language_model(
        table(spark, examples, DOCUMENTS_SCHEMA), max_training_rows=200
    )

    languages = [*SYLLABLES] * 20
    mostly_swedish = f"{_generate_language_text(rng, 'es', 2000)} {_generate_language_text(rng, 'sv', 200_000)}"
    non_alphabetic = [None, "", " \n", "12 + 3 = 15 €", "🙂"]
    predictions = _identify_languages(
        spark,
        model,
        [
            *(_generate_language_text(rng, language) for language in languages),
            mostly_swedish,
            *non_alphabetic,
        ],
    )
    expected = [
        (LANGUAGE_FAMILIES[language], language) for language in [*languages, "sv"]
    ]
    assert [
        (row.family, row.language) for row in predictions[: len(expected)]
    ] == expected
    assert all(0.4 < row.score <= 1 for row in predictions[: len(expected)])
    assert [tuple(row) for row in predictions[len(expected) :]] == [
        (None, "und", 0)
    ] * len(non_alphabetic)


def test_handles_single_language_and_empty_training_sets(spark):
    single_language_model = fit_language_model(
        table(spark, [(1, "made up", "en")], DOCUMENTS_SCHEMA)
    )
    assert tuple(
        _identify_languages(spark, single_language_model, ["anything"])[0]
    ) == ("germanic", "en", 1)
    empty_model = fit_language_model(table(spark, [], DOCUMENTS_SCHEMA))
    assert tuple(_identify_languages(spark, empty_model, ["anything"])[0]) == (
        None,
        "und",
        0,
    )
    assert not _identify_languages(spark, empty_model, [])
