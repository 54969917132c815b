"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory, and processes the full output of the
previous stage. All stages except the last preserve the columns of `docs`, regardless of their names. See each stage's
underlying operator for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.decontamination import drop_contaminated
from haulbook.llm.language import fit_language_model
from haulbook.llm.near_duplicates import drop_near_duplicates
from haulbook.llm.packing import pack_documents
from haulbook.llm.queries import IS_HELD_OUT, read_table, training_vocabulary
from haulbook.llm.substring_dedup import remove_repeated_passages
from haulbook.sources.scratch import materialize_as_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or scores below `MIN_LANGUAGE_SCORE`.

    The model is trained on the `lang` labels in `docs`; unlabelled documents are scored like any other. If there are
    no labels to train on, the stage warns and keeps every document that contains a letter.
    """
    model = fit_language_model(docs.where(f"NOT {IS_HELD_OUT}"))
    if model.knows_a_language:
        return docs.where(model.identify()["score"] >= MIN_LANGUAGE_SCORE)
    docs_with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    if not docs_with_letters.isEmpty():
        warnings.warn(
            "no language could be learned from `lang`, so none is filtered out",
            stacklevel=2,
        )
    return docs_with_letters


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and drop documents whose words are all removed.

    If present, `n_chars` is recomputed for modified documents.
    """
    updated_document = F.col("document").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        updated_document = updated_document.withField(
            "n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeated_passages(docs)
        .where("n_removed = 0 OR n_removed < n_words")
        .select(
            F.when(F.col("n_removed") > 0, updated_document)
            .otherwise(F.col("document"))
            .alias("document")
        )
        .select("document.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4,096-token sequence."""
    return pack_documents(docs, training_vocabulary())


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
