"""Sessionization, exact quantiles and ranks, built on `Ordering` so that no group has to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import null_safe_join
from haulbook.operators.ordering import Ordering
from haulbook.sources.scratch import materialize_with_count


def with_sessions(
    df: DataFrame,
    group_column: str,
    time_column: str,
    id_column: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Add a per-group `session` number that increments when the gap between rows exceeds `max_gap_seconds`."""
    ordering = Ordering.of(df, [group_column], [time_column, id_column])
    is_same_session = (
        f"{time_column} <= _time_before + INTERVAL {max_gap_seconds} SECONDS"
    )
    df = ordering.previous(df, _time_before=time_column)
    return ordering.running_sums(df, session=f"IF({is_same_session}, 0, 1)").drop(
        "_time_before"
    )


def _compute_cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-group value counts (`occurrences`), and the same counts with a running total (`at_or_below`)."""
    counts, row_count = materialize_with_count(
        df.groupBy(*group_by, value_column).agg(F.expr("count(*) AS occurrences"))
    )
    ordering = Ordering.of(counts, group_by, [value_column], row_count)
    return counts, ordering.running_sums(counts, at_or_below="occurrences")


def compute_order_statistics(
    df: DataFrame, group_by: Sequence[str], value_column: str, **positions: str
) -> DataFrame:
    """Compute exact order statistics per group: the non-null count `n` and the value at each ascending position.

    Each position is a 1-based SQL expression in terms of `n`, such as `median="(n + 1) DIV 2"`.
    """
    counts, cumulative = _compute_cumulative_counts(
        df.where(f"{value_column} IS NOT NULL"), group_by, value_column
    )
    group_sizes = counts.groupBy(*group_by).agg(F.expr("sum(occurrences) AS n"))
    agg_exprs = [
        f"min({value_column}) FILTER (WHERE at_or_below >= {position}) AS {name}"
        for name, position in positions.items()
    ]
    return (
        null_safe_join(cumulative, group_sizes, group_by, "n")
        .groupBy(*group_by, "n")
        .agg(*map(F.expr, agg_exprs))
    )


def with_descending_rank(
    df: DataFrame, group_by: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Rank rows within each group by the numeric `value_column`, descending. Ties share a rank, as in SQL `RANK`."""
    df = df.selectExpr("*", f"-{value_column} AS _negated")
    _, cumulative = _compute_cumulative_counts(df, group_by, "_negated")
    ranks = cumulative.selectExpr(
        "*", f"CAST(at_or_below - occurrences + 1 AS INT) AS {rank_column}"
    )
    return null_safe_join(df, ranks, [*group_by, "_negated"], rank_column).drop(
        "_negated"
    )
