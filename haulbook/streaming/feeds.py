"""Streaming versions of the feed jobs. Each micro-batch runs the same code as the batch job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from haulbook.operators.calls import Calls
from haulbook.plans.amendments import apply_event_changes
from haulbook.plans.live import handle_calls
from haulbook.plans.logs import create_alerts, log_audit
from haulbook.plans.recording import record_extractions, record_samples_and_regrade
from haulbook.plans.records import GRADE_TOTALS, LOAD_TOTALS
from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.streaming.runner import RunningJob, start_foreach_batch


def stream_ingest(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> RunningJob:
    """Process extraction requests exactly once: check the write window, validate, assign IDs, store, score and audit.

    History is aggregated once, on first startup. Micro-batches then read daily totals instead of stored events.
    """
    warehouse.run(LOAD_TOTALS.catch_up)
    return start_foreach_batch(requests, warehouse, "ingest", record_extractions, every)


def stream_grade_refresh(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> RunningJob:
    """Store assays and update the reported grade for the affected days, however late the assays arrive."""
    warehouse.run(GRADE_TOTALS.catch_up)
    return start_foreach_batch(
        deliveries, warehouse, "grade_refresh", record_samples_and_regrade, every
    )


def stream_event_changes(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> RunningJob:
    """Apply change statements to the events. All rows of a statement must arrive in the same micro-batch.

    Each micro-batch is merged into the files containing its events, so the table is up to date on commit.
    """
    return start_foreach_batch(
        changes, warehouse, "event_changes", apply_event_changes, every
    )


def stream_live_store(
    warehouse: Warehouse,
    requests: DataFrame,
    changes: DataFrame,
    deliveries: DataFrame,
    every: str | None = None,
    first_event_id: int | None = None,
) -> RunningJob:
    """Process incoming requests, change statements and assays, validating each against the state after earlier calls.

    One query reads all three streams, so a micro-batch's events, samples, logs and grades commit atomically; see
    `handle_calls`. An out-of-order call takes effect on arrival and does not change existing outcomes. Do not set
    `maxFilesPerTrigger` on the sources: after a pause, it would let one feed get ahead of another.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        calls = Calls(
            *(
                batch_df.where(f"{feed} IS NOT NULL").select(f"{feed}.*")
                for feed in Calls._fields
            )
        )
        handle_calls(tx, calls, first_event_id=first_event_id)

    with warehouse.transaction() as tx:
        LOAD_TOTALS.catch_up(tx)
        GRADE_TOTALS.catch_up(tx)
    streams = Calls(requests, changes, deliveries)._asdict()
    struct_dfs = (df.selectExpr(f"struct(*) AS {feed}") for feed, df in streams.items())
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )
    return start_foreach_batch(
        combined_df, warehouse, "live_store", process_batch, every
    )


def stream_alerts(
    warehouse: Warehouse, alerts: DataFrame, every: str | None = None
) -> RunningJob:
    """Write manual alerts to the anomaly log as they are raised."""
    return start_foreach_batch(alerts, warehouse, "alerts", create_alerts, every)


def stream_audit_log(
    warehouse: Warehouse, entries: DataFrame, every: str | None = None
) -> RunningJob:
    """Write application audit entries to the audit log as they arrive."""
    return start_foreach_batch(entries, warehouse, "audit_log", log_audit, every)
