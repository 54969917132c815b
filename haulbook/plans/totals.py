"""Incrementally maintained totals per site and day, so that cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.times import DayRange
from haulbook.plans.writes import DatedRows, materialize_dated_rows
from haulbook.sources.tables import Table
from haulbook.sources.warehouse import Transaction, WarehouseView


@dataclass(frozen=True)
class RunningTotals:
    """A date-partitioned aggregate table whose non-key columns are sums.

    If it is derived from other tables, `sources` lists them and `recount` recomputes the totals for a date range.
    The totals are current only while every job that wrote to a source has also written to them. Any other
    write makes them stale, and they are recomputed on every read until `catch_up` rebuilds the table.
    """

    table: Table
    sources: tuple[Table, ...] = ()
    recount: Callable[[WarehouseView, DayRange | None], DataFrame] | None = None

    @property
    def _measures(self) -> list[str]:
        return [column for column in self.table.columns if column not in self.table.key]

    def is_current(self, view: WarehouseView) -> bool:
        return all(
            view.written_in(source) <= view.written_in(self.table)
            for source in self.sources
        )

    def read(self, view: WarehouseView, days: DayRange | None = None) -> DataFrame:
        rows = (
            view.read(self.table, days)
            if self.is_current(view)
            else self.recount(view, days)
        )
        return rows.select(self.table.columns)

    def catch_up(self, tx: Transaction) -> None:
        """Rebuild the totals from the full history if they are stale."""
        if not self.is_current(tx):
            tx.replace(self.table, self.read(tx))

    def carry_over(self, tx: Transaction) -> None:
        """Record that a write to a source table does not affect the totals."""
        if self.is_current(tx):
            tx.confirm(self.table)

    def post(
        self, tx: Transaction, added: DataFrame, removed: DataFrame | None = None
    ) -> DatedRows:
        """Add `added` to the totals and subtract `removed`. Return the updated totals for the affected keys."""
        key_columns = list(self.table.key)
        deltas = added.select(self.table.columns)
        if removed is not None:
            deltas = deltas.unionByName(
                removed.selectExpr(
                    *key_columns, *(f"-{name} AS {name}" for name in self._measures)
                )
            )
        net_deltas = materialize_dated_rows(self._summed(deltas), self.table.dated_by)
        if net_deltas.days is None:
            self.carry_over(tx)
            return net_deltas
        if self.is_current(tx):
            tx.rewrite_months(
                self.table,
                lambda existing: self._summed(existing.unionByName(net_deltas.rows)),
                net_deltas.months,
            )
        prior_totals = self.read(tx, net_deltas.days).join(
            net_deltas.lookup, key_columns, "left_semi"
        )
        return net_deltas._replace(
            rows=self._summed(prior_totals.unionByName(net_deltas.rows))
        )

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.table.key).agg(
            *(F.sum(name).alias(name) for name in self._measures)
        )
