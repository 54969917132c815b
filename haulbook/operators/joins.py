"""Join helpers for large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.session import BROADCAST_ROWS
from haulbook.sources.scratch import materialize_with_count


def broadcast_within_limit(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow `df` if `max_rows`, an upper bound on its row count, is within the limit.

    Above the limit the join shuffles, and adaptive query execution (AQE) handles skewed keys.
    """
    return F.broadcast(df) if max_rows <= BROADCAST_ROWS.of(df.sparkSession) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize an aggregate and add a broadcast hint if it is small.

    Spark estimates an aggregate to be about as large as its input, so it would otherwise shuffle the
    large side of the join before runtime statistics are available.
    """
    return broadcast_within_limit(*materialize_with_count(df))


def allow_skew_join(lookup: DataFrame, join_key: str) -> DataFrame:
    """Hide from the optimizer that a join or aggregate has already partitioned `lookup` by `join_key`.

    AQE only optimizes a skewed join if both sides come directly from a shuffle. The optimizer does not
    recognize this expression as a no-op, so it inserts another shuffle.
    """
    return lookup.withColumn(join_key, F.expr(f"greatest({join_key}, {join_key})"))


def semi_join_feed(
    df: DataFrame, feed: DataFrame, join_key: str, max_rows: int | None = None
) -> DataFrame:
    """Return the rows of `df` whose join key occurs in `feed`.

    An outer or anti join from a small feed cannot broadcast the feed. This semi join can, so applying
    it first replaces a shuffle of the whole table with a scan. Spark knows the size of a feed read
    directly from files; for other feeds, pass `max_rows` as an upper bound on the row count.
    """
    keys = allow_skew_join(feed.select(join_key).distinct(), join_key)
    return df.join(
        keys if max_rows is None else broadcast_within_limit(keys, max_rows),
        join_key,
        "left_semi",
    )


def prune_below_min_key(df: DataFrame, batch: DataFrame, join_key: str) -> DataFrame:
    """Filter `df` to keys at or above the minimum key in `batch`, since lower keys cannot match in a join.

    Ids mostly increase over time, so for a recent `batch` the scan skips nearly all files using their statistics.
    """
    return df.where(F.col(join_key) >= batch.select(F.min(join_key)).scalar())


def null_safe_join(
    df: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    *added_columns: str,
    how: str = "inner",
) -> DataFrame:
    """Add `added_columns` from `other`, joining on `join_keys` with null-safe equality."""
    join_condition = " AND ".join(
        f"own.{column} <=> other.{column}" for column in join_keys
    )
    joined = df.alias("own").join(other.alias("other"), F.expr(join_condition), how)
    return joined.selectExpr("own.*", *(f"other.{column}" for column in added_columns))
