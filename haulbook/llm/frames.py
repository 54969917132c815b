"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from haulbook.operators.joins import broadcast_within_limit
from haulbook.session import apply_defaults
from haulbook.sources.scratch import pin

# Composite key that distinguishes documents even with null or duplicate ids. See `select_with_key`.
DOC_KEY = ["doc_rank", "text_hash"]
DOC_KEY_SCHEMA = "doc_rank bigint, text_hash bigint"

_NULL_ID_RANK = 2**63 - 1
_SMALL_ROW_COUNT = 10_000


def id_to_rank(id_column: str) -> Column:
    """Convert an id to a non-null rank, with null ids sorting last."""
    return F.coalesce(F.col(id_column).cast("bigint"), F.lit(_NULL_ID_RANK))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes."""
    return F.col(column).cast("string").cast("binary").alias("text")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias("text")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `DOC_KEY` and `columns`, dropping all other columns of `docs` to avoid name collisions."""
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return docs.select(
        id_to_rank("doc_id").alias("doc_rank"), text_hash.alias("text_hash"), *columns
    )


def nest_with_key(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and a `document` struct containing the original row."""
    return select_with_key(docs, F.struct("*").alias("document"))


def checkpoint_and_count(df: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Checkpoint `df` to the shared directory and count the rows matching `where`.

    Upstream shuffle files are removed immediately, as the shuffled text from every phase would otherwise stay on
    disk until a later garbage collection. Small partitions are coalesced on read.
    """
    spark = apply_defaults(df.sparkSession)
    observation = Observation()
    observed = df.observe(
        observation,
        F.expr("count(*) AS total"),
        F.expr(f"count_if({where}) AS matching"),
    )
    checkpointed = pin(observed)
    observed.rdd.cleanShuffleDependencies()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        observation.get["total"] // _SMALL_ROW_COUNT,
    )
    return checkpointed.coalesce(num_partitions), observation.get["matching"]


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` using `checkpoint_and_count`, discarding the count."""
    return checkpoint_and_count(df)[0]


def lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if its row count is within the limit."""
    return broadcast_within_limit(*checkpoint_and_count(df))


def filter_conflicting_keys(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return the rows whose `key` has more than one distinct value in `value_column`.

    Partial aggregation reduces a skewed key to one row per task, and adaptive execution splits it in the join.
    """
    conflicting_keys = (
        df.groupBy(key)
        .agg((F.min(value_column) != F.max(value_column)).alias("differs"))
        .where("differs")
        .select(key)
    )
    return df.join(checkpoint(conflicting_keys).hint("shuffle_hash"), key, "left_semi")
