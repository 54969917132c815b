import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from haulbook.llm.queries import FIFTY_WORDS_BYTES, repeated_bytes
from haulbook.llm.suffix_dedup import remove_repeated_bytes, find_repeated_suffixes
from tests.llm.corpora import (
    apply_random_edits,
    generate_edge_case_docs,
    generate_text,
    table,
    canonicalize_rows,
)


def _brute_force_dedup(docs, window):
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(docs, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = True
        span_count = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(text), span_count, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def _assert_matches_brute_force(spark, docs, window, **options):
    result_df = remove_repeated_bytes(table(spark, docs), window, **options)
    actual = result_df.selectExpr(
        "document.doc_id", "n_bytes", "size(removed_spans)", "kept", "n_repeated"
    ).collect()
    assert canonicalize_rows(
        (*row[:3], bytes(row.kept)) for row in actual
    ) == canonicalize_rows(_brute_force_dedup(docs, window))
    report_rows = _brute_force_dedup(docs, options.get("report_window", window))
    expected = (
        (doc_id, size - len(unique_bytes))
        for doc_id, size, _, unique_bytes in report_rows
    )
    assert canonicalize_rows(
        (row.doc_id, row.n_repeated) for row in actual
    ) == canonicalize_rows(expected)


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 16, 21, 70])
def test_radix_sort_flags_exactly_the_suffixes_matching_up_to_depth(depth):
    data = np.random.default_rng(depth).choice(
        np.array([0, 255], np.uint8), 3000, p=[0.95, 0.05]
    )
    positions = np.arange(len(data) - depth + 1)
    buckets = positions // 1000
    copy_counts = np.where(positions % 97, 1, 2)
    windows = [
        (buckets[start], data[start : start + depth].tobytes()) for start in positions
    ]
    window_counts = Counter(windows)
    expected = [
        window_counts[window] > 1 or count > 1
        for window, count in zip(windows, copy_counts, strict=True)
    ]
    for depths in ([depth], sorted({(depth + 1) // 2, depth})):
        *_, repeated_mask = find_repeated_suffixes(
            data,
            positions,
            np.full_like(positions, len(data)),
            buckets,
            copy_counts,
            depths,
        )
        assert repeated_mask.tolist() == expected


def test_edge_cases_duplicates_and_near_threshold_repeats_match_brute_force(spark):
    rng = random.Random(1)
    original = generate_text(rng, 600)
    line = generate_text(rng, 9) + "\n"
    passage = generate_text(rng, 200)
    docs = [
        *generate_edge_case_docs(rng),
        *enumerate(
            [
                original,
                apply_random_edits(rng, original, 4),
                line * 30,
                line * 7,
                "é" * 201,
                "ab" * 200 + "a",
            ]
        ),
        *(
            (10, f"<{passage[:400]}>"),
            (11, f"[{passage[:400]}]"),
            (12, f"<{passage[-399:]}>"),
            (13, passage[-399:]),
        ),
        *((14, passage[450:700]), (15, passage[700:950]), (16, passage[450:950])),
    ]
    _assert_matches_brute_force(spark, docs, 400)


def test_repartitioning_skewed_buckets_preserves_result(spark):
    rng = random.Random(2)
    shared_phrase = "the same few words on all of them"
    docs = [
        (
            doc_id,
            f"{generate_text(rng, 6, 3)} {shared_phrase} {generate_text(rng, 6, 3)}",
        )
        for doc_id in range(300)
    ]
    _assert_matches_brute_force(spark, docs, 48, max_bucket=40, report_window=44)


def test_query_matches_brute_force_on_sample_and_edge_case_documents(
    spark, sample_dir, tmp_path
):
    rng = random.Random(3)
    sample = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    passages = [generate_text(rng, 200)[:length] for length in (249, 250, 399, 400)]
    docs = [
        *zip(*sample.to_pydict().values(), strict=True),
        *generate_edge_case_docs(rng),
    ]
    docs += [
        (None, f"{delimiter}{passage}{delimiter}")
        for passage in passages
        for delimiter in "<["
    ]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))

    reference_pairs = zip(
        _brute_force_dedup(docs, 400),
        _brute_force_dedup(docs, FIFTY_WORDS_BYTES),
        strict=True,
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
            size - len(unique_bytes),
        )
        for (doc_id, size, span_count, kept_bytes), (
            *_,
            unique_bytes,
        ) in reference_pairs
    ]
    result_df = repeated_bytes(spark, str(tmp_path)).drop("removed_spans")
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_repeated",
    ]
    assert canonicalize_rows(result_df.collect()) == canonicalize_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(
        table(spark, []), report_window=FIFTY_WORDS_BYTES
    ).isEmpty()
