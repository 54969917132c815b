"""Test the corpus queries on sample tables, comparing with reference SQL or evaluating on held-out documents."""

import os
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from haulbook.llm import queries
from tests.support.compare import assert_same_rows

REFERENCE_SQL = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_documents: queries.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_embeddings: queries.NEAR_DUPLICATE_EMBEDDINGS_SQL,
}


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _read_column_by_doc_id(data_dir, table_name, column):
    return dict(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=["doc_id", column]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    conn = duckdb.connect()
    for table_name in ("documents", "pages", "embeddings"):
        conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(table_name)
    result_df = query(spark, sample_dir)
    expected = conn.sql(REFERENCE_SQL[query])
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = _read_column_by_doc_id(large_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert actual[predicted == 1].mean() > 0.95
    assert predicted[actual == 1].mean() > 0.85


def test_language_accuracy_on_held_out_documents(spark, large_dir):
    labels = _read_column_by_doc_id(large_dir, "documents", "lang")
    rows = queries.document_languages(spark, large_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.995


def test_flags_all_benchmark_matches_with_few_false_positives(spark, sample_dir):
    benchmark_items = pq.read_table(f"{sample_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    texts = _read_column_by_doc_id(sample_dir, "documents", "text")
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items if item and text)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * len(texts)
    )


def test_packed_piece_checksums_match_tokenizer_output(spark, sample_dir):
    texts = _read_column_by_doc_id(sample_dir, "documents", "text")
    tokenizer = Tokenizer.from_str(queries.training_vocabulary().definition)
    for piece in queries.packed_sequences(spark, sample_dir).collect():
        token_ids = np.array(
            [
                *tokenizer.encode(
                    texts[piece.doc_id] or "", add_special_tokens=False
                ).ids,
                2,
            ],
            "<u4",
        )
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )


def test_matching_url_rule_overrides_template_verdict(spark, sample_dir):
    verdict_by_rule = {
        rule.name: "block" if rule.blocked else "allow" for rule in queries.URL_RULES
    }
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert len(rows) == pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.purity >= 0.9 else "allow")
        for row in rows
    )
