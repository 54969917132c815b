"""Look up the rows that a batch references in a much larger table, without shuffling that table."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.id_sets import IdSet
from haulbook.sources.scratch import materialize_with_metrics

_BIN_BITS = 10
_MAX_RANGES = 16


def _compute_covering_ranges(
    ids: DataFrame, column: str, span: int
) -> list[tuple[int, int]]:
    """Return up to `_MAX_RANGES` ranges that cover all ids and skip the widest gaps, using about a thousand bins."""
    bins = ids.groupBy(F.shiftright(column, max(span.bit_length() - _BIN_BITS, 0))).agg(
        F.min(column), F.max(column)
    )
    _, min_ids, max_ids = zip(*sorted(bins.collect()), strict=True)
    split_indices = sorted(
        range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )[: _MAX_RANGES - 1]
    return [
        (min_ids[start], max_ids[end - 1])
        for start, end in pairwise([0, *sorted(split_indices), len(min_ids)])
    ]


@dataclass(frozen=True)
class BatchIds(IdSet):
    """The distinct non-null ids in a batch, materialized and counted."""

    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BatchIds:
        distinct_ids = df.select(column).where(f"{column} IS NOT NULL").distinct()
        ids, metrics = materialize_with_metrics(
            distinct_ids,
            size="count(*)",
            lowest=f"min({column})",
            highest=f"max({column})",
        )
        ranges = (
            _compute_covering_ranges(
                ids, column, metrics["highest"] - metrics["lowest"]
            )
            if metrics["size"]
            else []
        )
        return cls(column, ids, metrics["size"], ranges)

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose id is in the batch.

        The range predicates are pushed down to the scan, which skips files and pages using their statistics.
        """
        in_range = " OR ".join(
            f"{self.column} >= {low}L AND {self.column} <= {high}L"
            for low, high in self.ranges
        )
        return super().pick(df.where(in_range or "false"))
