import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from haulbook.llm.queries import training_vocabulary
from haulbook.sources.scratch import materialize_as_parquet
from tests.llm.corpora import apply_random_edits, generate_text, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def item(tmp_path):
    text = generate_text(random.Random(0), 12)
    pq.write_table(
        pa.table({"item_id": [1], "text": [text]}), tmp_path / "benchmark.parquet"
    )
    return text


def test_each_stage_processes_previous_stage_output(spark, tmp_path, item, capsys):
    rng = random.Random(1)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    unique_text = generate_text(rng, 90)
    docs = [
        *(
            (1, original),
            (1, original),
            (2, apply_random_edits(rng, original, 2)),
            (3, None),
            (4, ""),
            (5, "1 2 3"),
        ),
        *(
            (6, f"{generate_text(rng, 90)} {passage}"),
            (7, f"{passage} {unique_text}"),
            (8, passage),
        ),
        *(
            (9, f"{generate_text(rng, 50)} {item}"),
            (10, generate_text(rng, 20_000)),
            (None, generate_text(rng, 30)),
        ),
    ]
    rows = [
        (doc_id, text, "en" if doc_id != 7 else None, None, len(text) if text else None)
        for doc_id, text in docs
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = stage(spark, docs_df, str(tmp_path))
        docs_df.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") <= 1
        docs_df = materialize_as_parquet(docs_df)
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage[name] = [
            row.doc_id for row in docs_df.orderBy("doc_id").collect()
        ]

    assert doc_ids_by_stage == {
        "language_id": [None, 1, 1, 2, 6, 7, 8, 9, 10],
        "near_dedup": [None, 1, 6, 7, 8, 9, 10],
        "substring_dedup": [None, 1, 6, 7, 9, 10],
        "decontamination": [None, 1, 6, 7, 10],
    }
    trimmed_row = docs_df.where("doc_id = 7").first()
    assert (trimmed_row.text, trimmed_row.n_chars, trimmed_row.kept) == (
        unique_text,
        len(unique_text),
        "extra",
    )

    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    expected = (
        Tokenizer.from_str(training_vocabulary().definition)
        .encode(unique_text, add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(pieces_df.where("doc_id = 7").first().ids, "<u4").tolist() == [
        *expected,
        2,
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path, item):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_run_without_language_labels_warns_and_keeps_valid_documents(
    spark, tmp_path, item
):
    texts = [generate_text(random.Random(seed), 60) for seed in (1, 1, 2)]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*texts, None, item])
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.warns(UserWarning, match="no language"):
        pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_str(training_vocabulary().definition)
    expected = {
        doc_id: [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        for doc_id in (0, 2)
    }
    assert {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    } == expected
