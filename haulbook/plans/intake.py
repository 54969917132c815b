"""Exactly-once processing of feeds with at-least-once delivery.

Every processed row gets a receipt in the same transaction as its writes, so a duplicate is ignored
whether it arrives in the same run or a later one. Rejected rows are also written to a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from haulbook.operators.ingest import IS_ACCEPTED
from haulbook.operators.joins import (
    prune_below_min_key,
    semi_join_feed,
    allow_skew_join,
)
from haulbook.sources import schemas
from haulbook.sources.schemas import ID, TEXT
from haulbook.sources.scratch import pin
from haulbook.sources.tables import Field, Table
from haulbook.sources.warehouse import Transaction

# Error codes that upstream senders use to identify these two rejection reasons.
ERROR_CODES = {"negative_quantity": -20001, "closed_day": -20002}


@dataclass(frozen=True)
class FeedTracker:
    """Tracks the processed and rejected rows of one feed, in tables prefixed with `name`."""

    name: str
    feed: Table
    # Optional column that groups rows into an atomic unit, which must arrive in a single batch.
    unit: str | None = None

    @property
    def _ids(self) -> list[str]:
        return [self.feed.id_column, *filter(None, [self.unit])]

    @property
    def receipts(self) -> Table:
        """Table of each processed row's `outcome` and the id it was stored under, if any."""
        fields = (
            *(Field(column, ID) for column in self._ids),
            Field("outcome", TEXT),
            Field("stored_id", ID),
        )
        return Table(f"{self.name}_receipt", fields, key=self.feed.key)

    @property
    def quarantine(self) -> Table:
        """Table of rejected rows as received, with the rejection reason and error code."""
        fields = (
            *self.feed.fields,
            Field("reason", TEXT),
            Field("error_code", IntegerType()),
        )
        return Table(f"{self.name}_quarantine", fields, key=self.feed.key)

    def _receipts_sharing(
        self, tx: Transaction, rows: DataFrame, join_key: str
    ) -> DataFrame:
        return allow_skew_join(
            semi_join_feed(
                prune_below_min_key(tx.read(self.receipts), rows, join_key),
                rows,
                join_key,
            ),
            join_key,
        )

    def unhandled(self, tx: Transaction, rows: DataFrame) -> DataFrame:
        """Return the unprocessed rows, i.e. those with no receipt."""
        return rows.join(
            self._receipts_sharing(tx, rows, self.feed.id_column),
            self.feed.id_column,
            "left_anti",
        )

    def sort_out(self, tx: Transaction, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of new units, and the deduplicated late-arriving rows of already processed units."""
        receipts = self._receipts_sharing(tx, rows, self.unit)
        if tx.paths(self.receipts):
            receipts = pin(receipts)
        processed_units = allow_skew_join(
            receipts.select(self.unit).distinct(), self.unit
        )
        late_rows = rows.join(processed_units, self.unit, "left_semi").join(
            receipts, self.feed.id_column, "left_anti"
        )
        return rows.join(processed_units, self.unit, "left_anti"), late_rows.distinct()

    def issue_receipts(
        self, tx: Transaction, validated: DataFrame, stored_id: str = "NULL"
    ) -> None:
        tx.append(
            self.receipts,
            validated.selectExpr(*self._ids, "outcome", f"{stored_id} AS stored_id"),
        )

    def set_aside(self, tx: Transaction, rows: DataFrame, reason_sql: str) -> None:
        """Quarantine `rows`, using the SQL expression `reason_sql` as the rejection reason."""
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {code}" for name, code in ERROR_CODES.items()
        )
        rejected = rows.selectExpr(
            "*",
            f"{reason_sql} AS reason",
            f"CASE {reason_sql} {when_clauses} END AS error_code",
        )
        tx.append(self.quarantine, rejected)

    def acknowledge(
        self, tx: Transaction, validated: DataFrame, stored_id: str
    ) -> None:
        """Write a receipt for every row in `validated` and quarantine those that were not accepted."""
        self.issue_receipts(tx, validated, stored_id)
        self.set_aside(tx, validated.where(f"NOT {IS_ACCEPTED}"), "outcome")


REQUESTS = FeedTracker("extraction_request", schemas.EXTRACTION_REQUEST)
DELIVERIES = FeedTracker("sample_delivery", schemas.SAMPLE_DELIVERY)
STATEMENTS = FeedTracker("event_change", schemas.EVENT_CHANGE, unit="statement_id")
CORRECTIONS = FeedTracker("event_correction", schemas.EVENT_CHANGE)
ALERTS = FeedTracker("alert_request", schemas.ALERT_REQUEST)
AUDIT_ENTRIES = FeedTracker("audit_entry", schemas.AUDIT_ENTRY)
