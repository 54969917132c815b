"""Jobs that load existing records into the warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from haulbook.operators.edits import conform_to_schema
from haulbook.operators.loading import judge_lines
from haulbook.operators.numbering import assign_ids
from haulbook.operators.production import aggregate_assays_by_day
from haulbook.plans.event_writes import add_events, log_bulk_write
from haulbook.plans.grades import regrade
from haulbook.plans.records import get_referenced_events
from haulbook.sources.payloads import scan_payloads
from haulbook.sources.schemas import (
    EXTRACTION_EVENT,
    ID,
    LAB_SAMPLE,
    LOAD_LINE,
    RECORD_TABLES,
    TEXT,
)
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.tables import Field, Table
from haulbook.sources.warehouse import Transaction, WarehouseView

_LINE_DEDUP_KEY = ["load_name", "line_id", "content_hash"]

LOAD_RECEIPT = Table(
    "load_line_receipt",
    (
        Field("load_name", TEXT),
        Field("line_id", ID),
        Field("content_hash", ID),
        Field("outcome", TEXT),
    ),
    key=tuple(_LINE_DEDUP_KEY),
)

LOAD_QUARANTINE = Table(
    "load_line_quarantine",
    (Field("load_name", TEXT), *LOAD_LINE.fields, Field("reason", TEXT)),
)

STAGED_EVENT = Table(
    "staged_event",
    (
        Field("line_id", ID),
        *EXTRACTION_EVENT.sent_fields,
        Field("time_defaulted", BooleanType()),
    ),
)


def attach_snapshot(
    tx: Transaction, snapshot: Snapshot, tables: Iterable[Table] = RECORD_TABLES
) -> None:
    """Initialize tables from a snapshot. Its files are read in place and never modified."""
    for table in tables:
        tx.create(table, attach=snapshot.path(table))


class LoadResult(NamedTuple):
    """Each line's `line_id, table_name, outcome`, and daily assay aggregates for the samples loaded in this run."""

    outcomes: DataFrame
    new_assays: DataFrame


def _store_lines(
    tx: Transaction, validated: DataFrame, as_of: datetime, username: str
) -> DataFrame:
    """Write the valid lines, audit the loaded events and refresh the grades of days with new samples."""
    valid_lines = validated.where("outcome = 'loaded'")
    row_counts = dict(valid_lines.groupBy("table_name").count().collect())
    rows_by_table = {
        table: conform_to_schema(
            valid_lines.where(f"table_name = '{table.name}'"), table, as_of
        )
        for table in RECORD_TABLES
    }
    tx.meanwhile(
        log_bulk_write,
        "load",
        row_counts.get(EXTRACTION_EVENT.name, 0),
        as_of,
        username,
    )
    for table in (table for table in RECORD_TABLES if table.name in row_counts):
        if table == EXTRACTION_EVENT:
            add_events(tx, rows_by_table[table])
        else:
            tx.append(table, rows_by_table[table])
    stored_events = get_referenced_events(tx, rows_by_table[LAB_SAMPLE])
    return regrade(
        tx,
        stored_events.union(
            rows_by_table[EXTRACTION_EVENT].select(stored_events.columns)
        ),
        rows_by_table[LAB_SAMPLE],
    )


def bulk_load(
    tx: Transaction, lines: DataFrame, load_name: str, as_of: datetime, username: str
) -> LoadResult:
    """Load a multi-table file into the record tables, quarantining lines that violate any declared constraint.

    Loaded samples update the reported grade of their days, and one audit row records the loaded event count. A line
    already processed under `load_name` with the same id and content keeps its outcome and is not written again.
    A rerun with no new lines is not audited again.
    """
    lines = lines.withColumns(
        {
            "load_name": F.lit(load_name),
            "content_hash": F.xxhash64("table_name", "payload"),
        }
    )
    receipts = tx.read(LOAD_RECEIPT).where(F.col("load_name") == load_name)
    new_lines = lines.join(receipts, _LINE_DEDUP_KEY, "left_anti")
    prior_outcomes = lines.join(receipts, _LINE_DEDUP_KEY).select(
        "line_id", "table_name", "outcome"
    )
    if not tx.claim(f"bulk_load:{load_name}") and new_lines.isEmpty():
        return LoadResult(
            prior_outcomes,
            aggregate_assays_by_day(
                EXTRACTION_EVENT.empty(tx.spark), LAB_SAMPLE.empty(tx.spark)
            ),
        )

    validated = judge_lines(new_lines, tx.read)
    tx.append(LOAD_RECEIPT, validated)
    tx.append(
        LOAD_QUARANTINE,
        validated.where("outcome != 'loaded'").withColumnRenamed("outcome", "reason"),
    )
    return LoadResult(
        prior_outcomes.union(validated.select(prior_outcomes.columns)),
        _store_lines(tx, validated, as_of, username),
    )


def stage_events(tx: Transaction, lines: DataFrame, as_of: datetime) -> None:
    """Append a load file's parseable event lines to `staged_event`, applying defaults but no validation."""
    parsed = scan_payloads(lines, EXTRACTION_EVENT).where("readable")
    flagged = parsed.selectExpr(
        "*", "array_contains(omitted, 'event_time') AS time_defaulted"
    )
    tx.append(STAGED_EVENT, conform_to_schema(flagged, STAGED_EVENT, as_of))


def renumber_events(target: WarehouseView, events: DataFrame) -> DataFrame:
    """Map each `event_id` to a `new_id` for migration, continuing `target`'s ids in time order without gaps."""
    order_by = ["event_time", "event_id"]
    numbered = assign_ids(
        events.select(order_by), "new_id", target.next_id(EXTRACTION_EVENT), order_by
    )
    return numbered.rows.select("event_id", "new_id")
