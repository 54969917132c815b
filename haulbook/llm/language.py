"""Hierarchical language identification: predict the family, then the language within that family.

Features that separate Spanish from German do little to separate it from Portuguese. One set of one-versus-one support
vector machines therefore predicts the family, and each family has its own set, trained only on its languages. All use
the same features: a profile of hashed byte n-gram counts from the text's lowercased words.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import lookup, checkpoint, sanitize_utf8
from haulbook.llm.ragged import Ragged
from haulbook.llm.support_vectors import OneVersusOne
from haulbook.llm.tasks import Columns, map_texts, select_columns, apply_text_udf
from haulbook.operators.joins import broadcast_within_limit

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages, by family. Any other language is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

_PROFILE_BITS = 12
_LONGEST_GRAM = 3
_DENSE_ROWS = 256
# Knuth's multiplier for hashing 32-bit numbers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return an L2-normalised vector per text: the square roots of its hashed 1- to 3-byte n-gram frequencies."""
    lowered = pc.utf8_lower(texts).cast(pa.string()).fill_null("")
    padding = " " * (_LONGEST_GRAM - 1)
    padded = Ragged.from_bytes(
        pc.binary_join_element_wise(padding, lowered, padding, "")
    )
    letters = np.frombuffer(
        padded.values.tobytes().translate(_ASCII_NON_LETTERS_TO_SPACE), np.uint8
    )
    # Encode spaces as 0, so that all-space n-grams, including those that span two texts, hash to bucket 0.
    symbols = (letters ^ ord(" ")).astype(np.uint32)
    row_offsets = np.repeat(np.arange(len(texts)) << _PROFILE_BITS, padded.lengths)
    counts = np.zeros(len(texts) << _PROFILE_BITS, np.float32)
    ngrams = np.zeros(len(symbols) + 1, np.uint32)
    for size in range(1, _LONGEST_GRAM + 1):
        ngrams = ngrams[:-1] << 8 | symbols[size - 1 :]
        buckets = (
            ngrams * np.uint32(2 * size - 1) * _HASH_MULTIPLIER >> 32 - _PROFILE_BITS
        )
        counts += np.bincount(
            row_offsets[: len(ngrams)] + buckets, minlength=len(counts)
        )
    counts = counts.reshape(len(texts), -1)
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class HierarchicalClassifier:
    between_families: OneVersusOne
    within_family: dict[str, OneVersusOne]

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predict the family and language of each profile, scored by the product of the two confidences."""
        families, scores = self.between_families.decide(profiles)
        languages = np.empty(len(profiles), object)
        for family in set(families):
            in_family = families == family
            languages[in_family], confidence = self.within_family[family].decide(
                profiles[in_family]
            )
            scores[in_family] *= confidence
        return families, languages, scores


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast `HierarchicalClassifier`, using 16 kB per pair of families and per pair of related languages."""

    hierarchy: Broadcast

    @property
    def knows_a_language(self) -> bool:
        return bool(self.hierarchy.value.within_family)

    def identify(self, text_column: str = "text") -> Column:
        """Classify each text as a whole, returning a struct of `family`, `language` and a `score` from 0 to 1.

        Texts that are null or contain no letters get a null family, language `und` and score 0, as do all texts
        if the training set was empty. Voting ties are broken by highest confidence, then by name.
        """
        schema = "family string, language string, score double"
        return apply_text_udf(
            self._identify_batch, schema, text=sanitize_utf8(text_column)
        )

    def _identify_batch(self, batch: pa.RecordBatch) -> Columns:
        classifier = self.hierarchy.value
        num_rows = len(batch)
        families = np.full(num_rows, None)
        languages = np.full(num_rows, UNDETERMINED, object)
        scores = np.zeros(num_rows)
        if classifier.within_family:
            rows_with_letters = np.flatnonzero(
                pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False)
            )
            for start in range(0, len(rows_with_letters), _DENSE_ROWS):
                rows = rows_with_letters[start : start + _DENSE_ROWS]
                profiles = compute_ngram_profiles(batch["text"].take(rows))
                families[rows], languages[rows], scores[rows] = classifier.decide(
                    profiles
                )
        return {"family": families, "language": languages, "score": scores}


def _profile_batch(batch: pa.RecordBatch) -> Columns:
    chunks = (
        batch["text"].slice(start, _DENSE_ROWS)
        for start in range(0, len(batch), _DENSE_ROWS)
    )
    profiles = [
        row.tobytes()
        for texts in chunks
        for row in compute_ngram_profiles(texts).astype(np.float16)
    ]
    return {**select_columns(batch, ["lot", "lang"]), "profile": profiles}


def _sample_training_data(
    docs: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and profiles of at most `max_rows` distinct texts, roughly balanced across languages."""
    texts = docs.select(F.col("lang").cast("string"), sanitize_utf8()).where(
        F.col("lang").isNotNull()
    )
    texts = texts.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64("*"), 1)
    )
    row_hashes = checkpoint(texts.select("lang", "lot").distinct())
    approx_rank = F.col("lot").cast("double") * F.col("count")
    sampled_hashes = (
        row_hashes.join(lookup(row_hashes.groupBy("lang").count()), "lang")
        .orderBy(approx_rank, "lot")
        .limit(max_rows)
    )
    sample = texts.join(
        broadcast_within_limit(sampled_hashes.select("lot"), max_rows), "lot"
    ).distinct()
    table = map_texts(
        sample, _profile_batch, "lot bigint, lang string, profile binary"
    ).toArrow()

    order = np.argsort(table["lot"].to_numpy())
    profiles = np.empty((len(order), 1 << _PROFILE_BITS), np.float32)
    for row, source_row in enumerate(order):
        profiles[row] = np.frombuffer(
            table["profile"][source_row].as_buffer(), np.float16
        )
    return np.array(table["lang"].to_pylist(), object)[order], profiles


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    max_training_rows: int = 6000,
    cost: float = 10.0,
) -> LanguageModel:
    """Train a classifier on `docs` (`text`, `lang`). `families` lists codes by family; `pt-BR` is looked up as `pt`.

    The SVMs are fitted on at most `max_training_rows` texts, whose profiles are collected to the driver at 8 kB
    each. Rows with a null language or no letters are skipped, and the remaining rows are deduplicated.
    Other columns are ignored.
    """
    languages, profiles = _sample_training_data(docs, max_training_rows)
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_labels = np.array(
        [
            family_by_code.get(re.split("[-_]", tag.lower())[0], tag)
            for tag in languages
        ],
        object,
    )

    classifiers_by_family = {
        family: OneVersusOne.fit(
            profiles,
            np.flatnonzero(family_labels == family),
            languages[family_labels == family],
            cost,
        )
        for family in set(family_labels)
    }
    classifier = HierarchicalClassifier(
        OneVersusOne.fit(profiles, np.arange(len(family_labels)), family_labels, cost),
        classifiers_by_family,
    )
    return LanguageModel(docs.sparkSession.sparkContext.broadcast(classifier))
