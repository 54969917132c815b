"""Write helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from haulbook.functions.times import DayRange
from haulbook.operators.edits import conform_to_schema, replace_matching
from haulbook.operators.joins import broadcast_within_limit
from haulbook.operators.numbering import NumberedRows, assign_ids
from haulbook.sources.scratch import materialize_with_metrics
from haulbook.sources.tables import Table
from haulbook.sources.warehouse import Transaction


class DatedRows(NamedTuple):
    """Materialized rows with their count, date range (None if there are no rows) and distinct months."""

    rows: DataFrame
    row_count: int
    days: DayRange | None
    months: list[date]

    @property
    def lookup(self) -> DataFrame:
        """The rows, with a broadcast hint if their count is within the broadcast limit."""
        return broadcast_within_limit(self.rows, self.row_count)


def materialize_dated_rows(rows: DataFrame, date_column: str) -> DatedRows:
    """Materialize `rows` and, in the same pass, collect the date range and months that writing them affects."""
    date_sql = f"CAST({date_column} AS DATE)"
    date_aggs = {
        "first_day": f"min({date_sql})",
        "last_day": f"max({date_sql})",
        "months": f"collect_set(trunc({date_sql}, 'month'))",
    }
    rows, metrics = materialize_with_metrics(rows, row_count="count(*)", **date_aggs)
    days = (
        DayRange(metrics["first_day"], metrics["last_day"])
        if metrics["first_day"]
        else None
    )
    return DatedRows(rows, metrics["row_count"], days, metrics["months"])


def upsert(tx: Transaction, table: Table, updates: DatedRows) -> None:
    """Upsert rows by key into a date-partitioned summary table, rewriting only the affected months."""
    if updates.days:
        tx.rewrite_months(
            table,
            lambda rows: replace_matching(
                rows, updates.rows, table.key, updates.lookup
            ),
            updates.months,
        )


def append_numbered(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    order_by: Sequence[str],
    where: str = "true",
) -> NumberedRows:
    """Append the rows matching `where`, continuing the table's id sequence in `order_by` order."""
    required_columns = {field.name for field in table.fields if field.required}
    if missing_columns := required_columns - {table.id_column, *rows.columns}:
        raise ValueError(
            f"rows for {table.name} lack {', '.join(sorted(missing_columns))}"
        )
    numbered = assign_ids(rows, table.id_column, tx.next_id(table), order_by, where)
    if numbered.ids_used:
        tx.append(
            table,
            conform_to_schema(numbered.rows.where(where), table),
            numbered.highest_id,
        )
    return numbered
