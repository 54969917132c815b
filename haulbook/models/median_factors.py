"""A multiplicative model over categorical keys, fitted with medians.

Load weights and grades are products of a few effects, such as equipment times crew, plus data entry
errors. Medians are robust to those errors and minimize the absolute error. There may be millions of
machines, so the factors are stored in DataFrames and joined rather than collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.models.quantiles import compute_shrunk_medians
from haulbook.operators.joins import materialize_lookup, null_safe_join


def _apply_factors(df: DataFrame, key: Sequence[str], factors: DataFrame) -> DataFrame:
    joined = null_safe_join(df, factors, key, "factor", how="left")
    return joined.withColumn("estimate", F.expr("estimate * coalesce(factor, 1)")).drop(
        "factor"
    )


@dataclass(frozen=True)
class MedianFactors:
    """One table of correction factors per key, applied to the estimate in order from coarse to fine."""

    levels: tuple[tuple[Sequence[str], DataFrame], ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: str,
        keys: Sequence[Sequence[str]],
        prior_weight: float = 1,
    ) -> MedianFactors:
        """Fit the model to rows containing `target`, the key columns and an initial `estimate`.

        The median of a small group may itself be a data entry error, so factors are shrunk towards 1 by `prior_weight`.
        """
        levels = []
        for key in keys:
            factors = materialize_lookup(
                compute_shrunk_medians(
                    train_df, key, f"try_divide({target}, estimate)", prior_weight
                )
            )
            levels.append((key, factors))
            train_df = _apply_factors(train_df, key, factors)
        return cls(tuple(levels))

    def refine(self, df: DataFrame) -> DataFrame:
        """Apply the fitted factors to the initial `estimate`. Unseen key values use a factor of 1."""
        for key, factors in self.levels:
            df = _apply_factors(df, key, factors)
        return df
