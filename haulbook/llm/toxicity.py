"""Toxicity scoring with a factorization machine over hashed term features.

A linear model cannot capture that an insult combined with a group mention is more toxic than the sum of the two. A
factorization machine (see `factorization`) also models pairwise interactions. Features are hash buckets of terms and
their stems, and every bucket seen in training gets a weight and latent factors. Feature screening only sets the priors:
buckets strongly associated with the label may have large weights, and strongly interacting buckets large factors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.factorization import (
    BATCH_SIZE,
    FactorizationMachine,
    SparseRows,
    AdagradTrainer,
    find_interacting_columns,
    logistic,
)
from haulbook.llm.frames import sanitize_utf8
from haulbook.llm.hashing import hash_spans, mix64
from haulbook.llm.ragged import Ragged, lengths_to_bounds
from haulbook.llm.tasks import Columns, map_texts, apply_text_udf
from haulbook.llm.words import split_terms
from haulbook.operators.joins import broadcast_within_limit

_BUCKET_BITS = 22
_STEM_BYTES = (4, 6)

# Prior standard deviations for the weight of a term that is certainly informative, and for the contribution of an
# interacting term with a typical feature value to each factor's sum.
_WEIGHT_PRIOR_STD = 50.0
_INTERACTION_PRIOR_STD = 1.0
# Prior expectation of the number of terms associated with the label.
_EXPECTED_INFORMATIVE_TERMS = 20
_MIN_RELEVANCE = 1e-4
# Log-likelihood ratio above which a term is included in the warm-up (a likelihood ratio of about 20).
_WARM_UP_EVIDENCE = 3
_WARM_UP_STEPS, _EPOCHS = 750, 2


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every term and stem, and the term count of each row."""
    terms = split_terms(texts)
    term_hashes = terms.hashes()
    lengths = terms.ends - terms.starts
    rows = [term_hashes.rows]
    hashes = [term_hashes.values]
    for stem_bytes in _STEM_BYTES:
        to_stem = np.flatnonzero(lengths > stem_bytes)
        rows.append(rows[0][to_stem])
        hashes.append(
            mix64(
                hash_spans(
                    terms.texts.values,
                    terms.starts[to_stem],
                    np.full(len(to_stem), stem_bytes),
                )
            )
        )
    return (
        np.concatenate(rows),
        (np.concatenate(hashes) >> 64 - _BUCKET_BITS).view(np.int64),
        terms.counts,
    )


def extract_term_features(texts: pa.Array) -> SparseRows:
    """Build sparse features with one column per bucket, length-normalized as sqrt(bucket count / term count)."""
    rows, buckets, term_counts = _hash_terms(texts)
    packed_keys, counts = np.unique(rows << _BUCKET_BITS | buckets, return_counts=True)
    rows = packed_keys >> _BUCKET_BITS
    buckets = (packed_keys & (1 << _BUCKET_BITS) - 1).astype(np.int32)
    values = np.sqrt(counts / term_counts[rows], dtype=np.float32)
    return SparseRows(Ragged.from_rows(buckets, rows, len(texts)), values)


def _build_column_lookup(buckets: np.ndarray) -> np.ndarray:
    """Build an array that maps each bucket to its index in `buckets`, or to -1 if it is absent."""
    lookup = np.full(1 << _BUCKET_BITS, -1, np.int32)
    lookup[buckets] = np.arange(len(buckets))
    return lookup


@dataclass(frozen=True)
class TermClassifier:
    """A factorization machine with one feature per entry in `buckets`. Buckets unseen in training are ignored."""

    buckets: np.ndarray
    machine: FactorizationMachine

    @cached_property
    def _column_of_bucket(self) -> np.ndarray:
        return _build_column_lookup(self.buckets)

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = extract_term_features(texts)
        columns = self._column_of_bucket[features.columns.values]
        known = np.flatnonzero(columns >= 0)
        columns = Ragged(
            columns[known], np.searchsorted(known, features.columns.bounds)
        )
        return logistic(
            self.machine.margins(SparseRows(columns, features.values[known])).astype(
                np.float64
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast `TermClassifier`. At rank 8 it takes 40 bytes per observed bucket, for up to four million buckets."""

    terms: Broadcast

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the whole text is toxic. Nulls and texts without terms use only the bias."""
        return apply_text_udf(
            self._score_batch, "score double", text=sanitize_utf8(text_column)
        )["score"]

    def _score_batch(self, batch: pa.RecordBatch) -> Columns:
        return {"score": self.terms.value.scores(batch["text"])}


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct labelled texts. Sampling is by hash and happens before any text is shuffled."""
    doc_labels = (
        labels.where("CAST(toxic AS INT) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic)) AS toxic"))
    )
    texts = docs.select("doc_id", sanitize_utf8()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sampled = (
        texts.drop("text")
        .join(doc_labels, "doc_id")
        .groupBy("text_hash")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = broadcast_within_limit(
        sampled.orderBy("text_hash").limit(max_rows), max_rows
    )
    return (
        texts.join(sampled, "text_hash").select("text_hash", "text", "toxic").distinct()
    )


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    features = extract_term_features(batch["text"])
    values = Ragged(features.values.astype(np.float16), features.columns.bounds)
    serialized = {"buckets": features.columns.to_binary(), "values": values.to_binary()}
    return {"text_hash": batch["text_hash"], "toxic": batch["toxic"], **serialized}


def _collect_features(sample: DataFrame) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Collect the observed buckets, feature rows (one column per observed bucket) and labels, in hash order."""
    table = map_texts(
        sample,
        _featurize_batch,
        "text_hash bigint, toxic int, buckets binary, values binary",
    ).toArrow()
    order = np.argsort(table["text_hash"].to_numpy())

    def decode_column(name: str, dtype: type) -> Ragged:
        rows = [np.frombuffer(table[name][index].as_buffer(), dtype) for index in order]
        return Ragged(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_bounds(np.array([*map(len, rows)], np.int64)),
        )

    row_buckets = decode_column("buckets", np.int32)
    is_seen = np.zeros(1 << _BUCKET_BITS, bool)
    is_seen[row_buckets.values] = True
    buckets = np.flatnonzero(is_seen).astype(np.int32)
    columns = Ragged(
        _build_column_lookup(buckets)[row_buckets.values], row_buckets.bounds
    )
    return (
        buckets,
        SparseRows(columns, decode_column("values", np.float16).values),
        table["toxic"].to_numpy()[order],
    )


def _log_likelihood_ratios(
    text_counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the log-likelihood ratio of each bucket's own toxicity rate against the overall base rate."""
    classes = ((toxic_counts, base_rate), (text_counts - toxic_counts, 1 - base_rate))
    return sum(
        counts * np.log(np.maximum(counts, 1) / (text_counts * rate))
        for counts, rate in classes
    )


def _column_totals(
    features: SparseRows, values: np.ndarray | float, column_count: int
) -> np.ndarray:
    totals = np.zeros(column_count)
    np.add.at(totals, features.columns.values, values)
    return totals


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    pair_search_rows: int = 2048,
    pair_search_terms: int = 1 << 23,
    rank: int = 8,
) -> ToxicityModel:
    """Train a toxicity model on the `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training uses at most `max_training_rows` distinct texts, without truncating them or dropping terms, and collects
    six bytes per term to the driver. The search for pairwise interactions is limited to `pair_search_rows` of those
    texts and `pair_search_terms` terms in total. Terms with wide priors are fitted first as a cheap warm-up, and then
    all terms are fitted jointly.

    Rows with a null id or label are skipped. Texts are deduplicated and count as toxic if any of their labels is. With
    no labelled texts, as with an empty table, every score is 0.5. Other columns are ignored.
    """
    buckets, features, toxic = _collect_features(
        _sample_training_data(docs, labels, max_training_rows)
    )
    text_counts = _column_totals(features, 1.0, len(buckets))
    toxic_counts = _column_totals(
        features.take(np.flatnonzero(toxic)), 1.0, len(buckets)
    )
    log_ratios = _log_likelihood_ratios(
        text_counts, toxic_counts, (toxic.sum() + 0.5) / (len(toxic) + 1)
    )
    relevance = logistic(
        log_ratios + np.log(_EXPECTED_INFORMATIVE_TERMS / (len(buckets) + 1))
    )
    trainer = AdagradTrainer(
        toxic,
        text_counts,
        _WEIGHT_PRIOR_STD * np.sqrt(relevance + _MIN_RELEVANCE),
        rank,
    )
    has_wide_prior = log_ratios > _WARM_UP_EVIDENCE
    trainer.run(features.only(has_wide_prior), _WARM_UP_STEPS)

    sample_rows = np.flatnonzero(features.columns.bounds[1:] <= pair_search_terms)[
        :pair_search_rows
    ]
    sample = features.take(sample_rows)
    interacting = find_interacting_columns(
        sample, logistic(trainer.machine.margins(sample)) - toxic[sample_rows]
    )
    sums = _column_totals(sample, sample.values.astype(np.float64), len(buckets))[
        interacting
    ]
    trainer.widen_factors(
        interacting,
        _INTERACTION_PRIOR_STD
        * _column_totals(sample, 1.0, len(buckets))[interacting]
        / sums,
    )
    has_wide_prior[interacting] = True
    trainer.run(features.only(has_wide_prior), _WARM_UP_STEPS)
    trainer.run(features, _EPOCHS * len(toxic) // BATCH_SIZE + 1)
    return ToxicityModel(
        docs.sparkSession.sparkContext.broadcast(
            TermClassifier(buckets, trainer.machine)
        )
    )
