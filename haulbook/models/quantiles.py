"""Approximate quantiles for model fitting that are deterministic regardless of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bins are 0.2% wide. Values at or below the floor fall into the lowest bin.
_BINS_PER_LOG_UNIT = 500
_FLOOR = 1e-9


def compute_binned_quantiles(
    df: DataFrame, key: Sequence[str], value_sql: str, **quantiles: float
) -> DataFrame:
    """Return the named `quantiles` and non-null count (`support`) of the non-negative `value_sql` per `key`.

    Values are counted in logarithmic bins, which reduces a group of any size to at most several thousand
    rows. Unlike a `percentile_approx` sketch, the counts do not depend on merge order.
    """
    partition_by = f"PARTITION BY {', '.join(key)}"
    bin_value = f"IF(bin > round(ln({_FLOOR}) * {_BINS_PER_LOG_UNIT}), exp(bin / {_BINS_PER_LOG_UNIT}), 0)"
    quantile_exprs = [
        f"min({bin_value}) FILTER (WHERE so_far >= {q} * support) AS {name}"
        for name, q in quantiles.items()
    ]
    return (
        df.where(f"({value_sql}) IS NOT NULL")
        .groupBy(
            *key,
            F.expr(
                f"rint(ln(greatest({value_sql}, {_FLOOR})) * {_BINS_PER_LOG_UNIT}) AS bin"
            ),
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_by} ORDER BY bin) AS so_far",
            f"sum(count) OVER ({partition_by}) AS support",
        )
        .groupBy(*key, "support")
        .agg(*map(F.expr, quantile_exprs))
    )


def compute_shrunk_medians(
    df: DataFrame, key: Sequence[str], ratio_sql: str, prior_weight: float
) -> DataFrame:
    """Return the median of `ratio_sql` per `key` as `factor`, with smaller groups shrunk further towards 1.

    The median is weighted by its row count and the prior of 1 by `prior_weight`. Medians above 1 are averaged
    as reciprocals, so ratios of 10 and 1/10 are treated symmetrically.
    """
    weight = f"support / (support + {prior_weight}D)"
    shrunk_median = f"IF(median <= 1, 1 + {weight} * (median - 1), 1 / (1 + {weight} * (1 / median - 1)))"
    return compute_binned_quantiles(df, key, ratio_sql, median=0.5).selectExpr(
        *key, f"{shrunk_median} AS factor"
    )
