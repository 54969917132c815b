import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulbook.llm import tokenization
from haulbook.llm.packing import (
    DocumentPiece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from haulbook.llm.queries import training_vocabulary
from haulbook.llm.tokenization import Vocabulary
from tests.llm.corpora import generate_edge_case_docs, generate_text, table

VOCABULARY = training_vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\u00a0\u0301'.İes",
    "'s",
    "'re",
    "ΟΔΟΣ",
    "42",
    "!?",
    "<|endoftext|>",
]


def _ids(text, tokenizer=TOKENIZER, end_id=2):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = VOCABULARY.encode(pa.array(texts, pa.string()))
    assert [encoded[i].tolist() for i in range(len(texts))] == [
        _ids(text) for text in texts
    ]


def test_encoding_is_correct_across_word_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHED_IDS", 300)
    rng = random.Random(1)
    for text in [generate_text(rng, 40, 200) for _ in range(10)]:
        assert VOCABULARY.encode(pa.array([text]))[0].tolist() == _ids(text)


def test_whitespace_sensitive_vocabulary_encodes_full_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  blanks\n"
    encoded = Vocabulary.from_file(path, end_id=50256).encode(pa.array([text, None]))
    assert [encoded[0].tolist(), encoded[1].tolist()] == [
        _ids(text, Tokenizer.from_file(path), 50256),
        [50256],
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.integers(1, 10), max_size=60), st.integers(1, 5))
def test_best_fit_matches_linear_scan_of_open_windows(lengths, max_open_windows):
    def remaining_capacity(window):
        return 10 - sum(lengths[doc_id] for doc_id in window)

    emitted, open_windows = [], []
    for doc_id, length in enumerate(lengths):
        best_fit = min(
            (window for window in open_windows if remaining_capacity(window) >= length),
            key=remaining_capacity,
            default=[],
        )
        open_windows = [
            *(window for window in open_windows if window != best_fit),
            [*best_fit, doc_id],
        ]
        if not remaining_capacity(open_windows[-1]):
            emitted.append(open_windows.pop())
        elif len(open_windows) > max_open_windows:
            emitted.append(min(open_windows[:-1], key=remaining_capacity))
            open_windows.remove(emitted[-1])
    packed = pack_best_fit(
        (
            DocumentPiece(doc_id, 0, length, length, b"")
            for doc_id, length in enumerate(lengths)
        ),
        10,
        max_open_windows,
    )
    assert [
        [piece.doc_id for piece in window.pieces] for window in packed
    ] == emitted + sorted(open_windows, key=remaining_capacity)


def test_selects_best_fit_window_and_evicts_fullest():
    pieces = [
        DocumentPiece(None, 0, length, length, b"") for length in (5, 7, 2, 8, 5, 3)
    ]
    windows = [
        ([piece.length for piece in window.pieces], window.left_open)
        for window in pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [([7, 2], False), ([5, 5], False), ([8], True), ([3], True)]


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark):
    rng, capacity = random.Random(2), 256
    docs = [
        *generate_edge_case_docs(rng),
        *((doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(1500)),
    ]
    pieces = pack_documents(
        table(spark, docs),
        VOCABULARY,
        capacity,
        open_windows=32,
        partitions_per_merge=2,
    ).collect()

    expected = Counter(
        (doc_id, start, len(token_ids), tuple(token_ids[start : start + capacity]))
        for doc_id, token_ids in ((doc_id, _ids(text)) for doc_id, text in docs)
        for start in range(0, len(token_ids), capacity)
    )
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            tuple(np.frombuffer(row.ids, "<u4").tolist()),
        )
        for row in pieces
    ]
    assert Counter(actual) == expected

    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    assert sum(row.length for row in pieces) > 0.98 * capacity * len(sequences)


def test_merges_partial_sequences_across_partitions(spark):
    pieces_df = pack_documents(
        table(spark, [(doc_id, "a few words") for doc_id in range(9)]), VOCABULARY
    )
    assert pieces_df.select("sequence_id").distinct().count() == 1


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def make_piece(sequence_id, offset, token_ids):
        return sequence_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()

    pieces = [
        make_piece(1, 2, [7]),
        make_piece(1, 0, [5, 6]),
        make_piece(2, 0, [1, 2, 3, 4]),
    ]
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    rows = (
        assemble_sequences(table(spark, pieces, schema), capacity=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        [5, 6, 7, 9, 9, 9, 9, 9],
        [1, 2, 3, 4],
    ]
    assert [row.piece_lengths for row in rows] == [[2, 1], [4]]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, []), VOCABULARY).isEmpty()
