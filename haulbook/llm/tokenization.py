"""Encode batches of text as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from haulbook.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from haulbook.llm.words import Words, split_words

_CACHED_IDS = 8_000_000
_WORDS_PER_ENCODING = 512


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and its end-of-document token id.

    Set `splits_words` only if the tokenizer drops whitespace and splits letters from trailing punctuation, so that
    encoding a text is equivalent to concatenating the encodings of its words. This enables per-word caching, which is
    several times faster. It is not valid for byte-level vocabularies.
    """

    definition: str
    end_id: int
    splits_words: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, splits_words: bool = False
    ) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, splits_words)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast a copy. Each Python worker retains it, along with its word cache, until it runs unrelated tasks."""
        return spark.sparkContext.broadcast(replace(self))

    @cached_property
    def _encoder(self) -> _CachingEncoder:
        """Build the encoder. Tokenizer parallelism defaults to off because Spark already runs one worker per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return _CachingEncoder(tokenizer)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a row of 32-bit token ids ending in `end_id`. Null text is treated as empty."""
        ids = (
            self._encoder.by_word(texts)
            if self.splits_words
            else self._encoder.whole(texts)
        )
        return Ragged(
            np.insert(ids.values, ids.bounds[1:], self.end_id),
            ids.bounds + np.arange(len(ids) + 1),
        )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word. The whole cache is cleared once it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._forget()

    def whole(self, texts: pa.Array) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        rows = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return Ragged(
            np.concatenate(rows), lengths_to_bounds([len(row) for row in rows])
        )

    def by_word(self, texts: pa.Array) -> Ragged:
        if len(self._ids) + len(self._hashes) > _CACHED_IDS:
            self._forget()
        words = split_words(Ragged.from_bytes(texts), before_marks=True)
        hashes, inverse = np.unique(words.hashes().values, return_inverse=True)
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_miss = cache_indices == np.searchsorted(self._hashes, hashes, "right")
        if is_miss.any():
            word_indices = np.empty(len(hashes), np.int64)
            word_indices[inverse] = np.arange(len(inverse))
            self._learn(
                self._encode_words(words, word_indices[is_miss]),
                hashes[is_miss],
                cache_indices[is_miss],
            )
            cache_indices += np.cumsum(is_miss) - is_miss
        starts = self._starts[cache_indices][inverse]
        lengths = self._lengths[cache_indices][inverse]
        return Ragged(
            self._ids[concat_ranges(starts, lengths)].astype("<u4"),
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        """Reset the cache. Entries are sorted by word hash, and each stores an offset and length into `_ids`."""
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, self._id_type)
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)

    def _encode_words(self, words: Words, indices: np.ndarray) -> Ragged:
        word_bytes = words.texts.excerpts(
            words.starts[indices], words.ends[indices] - words.starts[indices]
        ).to_binary()
        ids, lengths = [], []
        for word_batch in batched(
            word_bytes.cast(pa.string()).to_numpy(zero_copy_only=False),
            _WORDS_PER_ENCODING,
        ):
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        return Ragged(np.concatenate(ids), lengths_to_bounds(np.concatenate(lengths)))

    def _learn(
        self, ids: Ragged, hashes: np.ndarray, cache_indices: np.ndarray
    ) -> None:
        self._hashes = np.insert(self._hashes, cache_indices, hashes)
        self._starts = np.insert(
            self._starts, cache_indices, len(self._ids) + ids.bounds[:-1]
        )
        self._lengths = np.insert(self._lengths, cache_indices, ids.lengths)
        self._ids = np.append(self._ids, ids.values.astype(self._id_type))
