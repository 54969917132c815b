"""Queries that run the corpus operators with production settings on a directory of `<table>.parquet` inputs.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding). Each query covers every row of its input table and returns
digests instead of full texts and token ids.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm import warc
from haulbook.llm.byte_pairs import BytePairVocabulary
from haulbook.llm.chosen_path import ChosenPathForest
from haulbook.llm.decontamination import find_contamination
from haulbook.llm.embedding_dedup import find_near_duplicate_vectors
from haulbook.llm.language import fit_language_model
from haulbook.llm.near_duplicates import cluster_near_duplicates
from haulbook.llm.packing import pack_documents
from haulbook.llm.substring_dedup import remove_repeated_passages
from haulbook.llm.suffix_dedup import remove_repeated_bytes
from haulbook.llm.tokenization import Vocabulary
from haulbook.llm.toxicity import fit_toxicity
from haulbook.llm.url_templates import (
    Rule,
    TemplateTree,
    match_longest_rule,
    extract_host,
    extract_path,
)
from haulbook.session import apply_defaults
from haulbook.sources.scratch import new_scratch_path

# Hold out 20% of the documents from training to evaluate model accuracy. Null ids are never held out.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"

# Approximate lower bound for 50 words of prose: four letters and a space per word.
FIFTY_WORDS_BYTES = 250

URL_RULES = (
    Rule("org", "/", blocked=False),
    Rule("example.org", "/es/", blocked=True),
    Rule("example.org", "/en/1", blocked=True),
    Rule("com", "/fr/", blocked=False),
    Rule("com", "/de/", blocked=True),
)

# Shared fragments of the DuckDB reference queries, which compute the expected results by brute force.
_WORD_PATTERN = r"[^ \t-\r]+"
_CONNECTED_COMPONENTS_CTE = """reached AS (FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other),
lowest_reached AS (SELECT id, min(other) AS lowest FROM reached GROUP BY id)"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary for sequence packing from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary.from_file(path, end_id=2, splits_words=True)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and locate the matches."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage, then read them back and index them. Fail on any gap."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.index_pages(
        warc.read_archives(spark, archive_dir, strict=True).records
    ).selectExpr(
        *(
            "page_id",
            "payload_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
        ),
        *("record_type", "refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           CAST(CAST(unhex(sha1(coalesce(html, ''))) AS BIT) AS VARCHAR) AS bits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', CAST('0b' || substr(bits, i, 5) AS INT) + 1, 1)
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       IF(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each document chunk."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), training_vocabulary(tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once and return per-document removal statistics.

    Passages of just over 50 words are often shorter than that and are retained. `n_repeated` includes their bytes.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, report_window=FIFTY_WORDS_BYTES).selectExpr(
        "document.doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_repeated",
        "removed_spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(f"NOT {IS_HELD_OUT}")
    )
    scored = docs.select(
        "doc_id", F.expr(IS_HELD_OUT).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), 3, ChosenPathForest(threshold=0.85)
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{_WORD_PATTERN}') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       least(lowest, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents d LEFT JOIN lowest_reached ON id = doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to path templates learned from rule matches."""
    url = F.col("url")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", match_longest_rule(url, URL_RULES).alias("rule")
    )
    templates = TemplateTree().learn(pages.select("url", "rule.blocked"))
    return (
        templates.judge(pages)
        .select("page.*", "template", "purity", "rejected")
        .select(
            *(
                "page_id",
                extract_host(url).alias("host"),
                extract_path(url).alias("path"),
                F.col("rule.name").alias("rule"),
            ),
            F.expr("IF(coalesce(rule.blocked, rejected), 'block', 'allow') AS verdict"),
            *("template", "purity"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(f"NOT {IS_HELD_OUT}"))
    return docs.select("doc_id", model.identify().alias("found")).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.family",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word n-gram that occurs in an earlier document and return per-document removal statistics."""
    normalized_text_expr = (
        r"trim(regexp_replace(coalesce(kept, ''), '[ \\t-\\r]{2,}|[\\t-\\r]', ' '))"
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "document.doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i
    FROM (SELECT doc_id, regexp_extract_all(text, '{_WORD_PATTERN}') AS w FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS spelled, count(*) OVER ahead = 13 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY spelled) < doc_id AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.9),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       least(lowest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN lowest_reached ON id = vec_id
"""


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> BytePairVocabulary:
    """Load the multilingual byte-level BPE vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairVocabulary.from_file(
        os.path.join(vocabulary_dir, "byte_bpe_multi_50k.tiktoken")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document into byte-level BPE tokens and decode them again."""
    vocabulary = multilingual_vocabulary(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", vocabulary.encode(F.col("text")).alias("ids")).select(
        *(
            "doc_id",
            F.expr("length(ids) DIV 4 AS n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
        ),
        F.sha2(vocabulary.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
