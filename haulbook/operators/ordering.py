"""Skew-tolerant running totals and lagged values within groups of any size.

A standard window processes each group in one task, and a single site, machine or user may account
for a third of all rows. `Ordering` samples the sort key and splits these skewed groups into slices
of similar size. Windows then run per slice and are combined with an aggregate of the preceding
slices. Sampling only determines the slice boundaries; results are always exact. If no group is
skewed, the plan is a standard window.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from haulbook.operators.joins import null_safe_join
from haulbook.session import MIN_SLICE_ROWS

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 24


@dataclass(frozen=True)
class _RunningAggregate:
    """SQL templates for one kind of running aggregate."""

    running: str
    frame_end: str
    slice_summary: str
    combined: str

    def windows(
        self,
        exprs: Mapping[str, str],
        partition_by: Sequence[str],
        order_by: Sequence[str],
        frame_end: str | None = None,
    ) -> list[str]:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end or self.frame_end}"
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame}"
        return [
            f"{self.running.format(term=expr)} OVER ({window}) AS {name}"
            for name, expr in exprs.items()
        ]


_SUM = _RunningAggregate(
    running="sum(coalesce({term}, 0))",
    frame_end="CURRENT ROW",
    slice_summary="sum({term})",
    combined="{own} + coalesce({carried}, 0)",
)
_PREVIOUS = _RunningAggregate(
    running="last({term}, true)",
    frame_end="1 PRECEDING",
    slice_summary="max_by({term}, struct({order})) FILTER (WHERE ({term}) IS NOT NULL)",
    combined="coalesce({own}, {carried})",
)


@dataclass(frozen=True)
class Ordering:
    """A window specification that partitions by `group` and sorts by `order`, ascending with nulls first.

    `hot_groups` holds the hashes of the skewed groups, and `cuts` holds the slice boundaries as
    JSON-encoded sort keys. An ordering applies to any DataFrame with these columns, so it can be
    sampled from a cheap scan and reused on an expensive DataFrame derived from it.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    hot_groups: tuple[int, ...] = ()
    cuts: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> Ordering:
        """Sample `rows` to detect skewed groups. Pass an exact or approximate `row_count` to avoid a scan."""
        unsliced = cls(tuple(group_by), tuple(order_by))
        spark = rows.sparkSession
        row_count = rows.count() if row_count is None else row_count
        slice_count = min(
            row_count // MIN_SLICE_ROWS.of(spark),
            int(spark.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
            _MAX_SLICES,
        )
        if slice_count < 2:
            return unsliced
        samples_per_slice = min(_SAMPLES_PER_SLICE, row_count // slice_count)
        boundaries_sql = f"filter(sort_array(collect_list(key)), (key, i) -> (i + 1) % {samples_per_slice} = 0)"
        (candidates,) = (
            rows.selectExpr(f"{unsliced._sort_key} AS key")
            .sample(slice_count * samples_per_slice / row_count, seed=0)
            .selectExpr(
                f"transform({boundaries_sql}, key -> struct(key._group, to_json(key)))"
            )
            .first()
        )
        boundary_counts = Counter(group_hash for group_hash, _ in candidates)
        skewed_groups = tuple(
            group_hash for group_hash, count in boundary_counts.items() if count > 1
        )
        boundaries = tuple(
            key for group_hash, key in candidates if boundary_counts[group_hash] > 1
        )
        return cls(unsliced.group, unsliced.order, skewed_groups, boundaries)

    def running_sums(
        self, rows: DataFrame, group_lookup: DataFrame | None = None, **exprs: str
    ) -> DataFrame:
        """Add a column per named SQL expression with its running sum within the group, including the current row.

        `group_lookup` must have at most one row per group, and is left-joined without another shuffle of `rows`.
        """
        return self._fold(rows, _SUM, exprs, group_lookup)

    def previous(self, rows: DataFrame, **exprs: str) -> DataFrame:
        """Add a column per named SQL expression with its last non-null value among the group's preceding rows."""
        return self._fold(rows, _PREVIOUS, exprs)

    @property
    def _group_hash(self) -> str:
        return f"xxhash64({', '.join(self.group)})"

    @property
    def _sort_key(self) -> str:
        return f"struct({self._group_hash} AS _group, {', '.join(self.order)})"

    @property
    def _is_hot(self) -> str:
        return f"{self._group_hash} IN ({', '.join(map(str, self.hot_groups))})"

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice` by binary search over the boundaries, using one projection per step to stay within codegen."""
        rows = rows.selectExpr(
            "*", f"IF({self._is_hot}, {self._sort_key}, NULL) AS _key", "0 AS _slice"
        )
        boundaries_type = ArrayType(rows.schema["_key"].dataType)
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self.cuts[2**level - 1 :: 2 ** (level + 1)]
            pivot = F.get(
                F.from_json(F.lit(f"[{','.join(pivots)}]"), boundaries_type), "_slice"
            )
            at_or_after_pivot = F.when(pivot <= F.col("_key"), 1).otherwise(0)
            rows = rows.withColumn("_slice", F.expr("2 * _slice") + at_or_after_pivot)
        return rows.drop("_key")

    def _for_each_slice(self, group_lookup: DataFrame) -> DataFrame:
        """Replicate a skewed group's row for each `_slice` (the number of boundaries at or before a sort key)."""
        group_hashes = [json.loads(boundary)["_group"] for boundary in self.cuts]
        slice_ranges = (
            f"{h}L, sequence({bisect_left(group_hashes, h)}, {bisect_right(group_hashes, h)})"
            for h in set(group_hashes)
        )
        slice_ids = f"coalesce(try_element_at(map({', '.join(slice_ranges)}), {self._group_hash}), array(0))"
        return group_lookup.selectExpr("*", f"explode({slice_ids}) AS _slice")

    def _fold(
        self,
        rows: DataFrame,
        aggregate: _RunningAggregate,
        exprs: Mapping[str, str],
        group_lookup: DataFrame | None = None,
    ) -> DataFrame:
        if not self.cuts:
            windowed = rows.selectExpr(
                "*", *aggregate.windows(exprs, self.group, self.order)
            )
            return (
                windowed
                if group_lookup is None
                else windowed.join(group_lookup, list(self.group), "left")
            )
        sliced = self.sliced(rows)
        slice_keys = (*self.group, "_slice")
        output_columns = rows.columns
        partials = sliced.selectExpr(
            "*", *aggregate.windows(exprs, slice_keys, self.order)
        )
        if group_lookup is not None:
            partials = partials.join(
                self._for_each_slice(group_lookup), list(slice_keys), "left"
            )
            output_columns = [*output_columns, *group_lookup.drop(*self.group).columns]
        # There is one carry-over row per slice of a skewed group, so the boundary count limits the broadcast size.
        carry_over = F.broadcast(self._carried(sliced, aggregate, exprs))
        joined = null_safe_join(
            partials,
            carry_over,
            slice_keys,
            *(f"_carried_{name}" for name in exprs),
            how="left",
        )
        combined = [
            f"{aggregate.combined.format(own=name, carried=f'_carried_{name}')} AS {name}"
            for name in exprs
        ]
        return joined.selectExpr(*output_columns, *combined)

    def _carried(
        self, sliced: DataFrame, aggregate: _RunningAggregate, exprs: Mapping[str, str]
    ) -> DataFrame:
        """Compute the carry-over for each slice of a skewed group: the aggregate of its preceding slices."""
        order_by = ", ".join(self.order)
        summaries = [
            f"{aggregate.slice_summary.format(term=expr, order=order_by)} AS {name}"
            for name, expr in exprs.items()
        ]
        carry_over_exprs = aggregate.windows(
            {f"_carried_{name}": name for name in exprs},
            self.group,
            ["_slice"],
            "1 PRECEDING",
        )
        return (
            sliced.where(self._is_hot)
            .groupBy(*self.group, "_slice")
            .agg(*map(F.expr, summaries))
            .selectExpr(*self.group, "_slice", *carry_over_exprs)
        )
