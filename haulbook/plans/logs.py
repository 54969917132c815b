"""Jobs that append to the anomaly and audit logs. Each returns the rows it logged."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from haulbook.operators import anomalies, audit
from haulbook.operators.edits import conform_to_schema
from haulbook.operators.ingest import IS_ACCEPTED
from haulbook.operators.policy import WEEKDAYS
from haulbook.plans.intake import ALERTS, AUDIT_ENTRIES
from haulbook.plans.writes import append_numbered
from haulbook.sources.schemas import (
    ANOMALY_LOG,
    AUDIT_LOG,
    EXTRACTION_EVENT,
    PUBLIC_HOLIDAYS,
)
from haulbook.sources.scratch import pin
from haulbook.sources.warehouse import Transaction


def detect_anomalies(
    tx: Transaction, as_of: datetime, event_ids: DataFrame | None = None
) -> DataFrame:
    """Check all stored events, or only `event_ids`, against the baselines at `as_of`. Reruns log duplicates."""
    detected = pin(
        anomalies.detect_anomalies(tx.read(EXTRACTION_EVENT), as_of, event_ids)
    )
    return append_numbered(tx, ANOMALY_LOG, detected, ["event_id"]).rows.select(
        *ANOMALY_LOG.columns, "deviation_pct"
    )


def log_past_anomalies(tx: Transaction) -> DataFrame:
    """Backfill the anomaly log by applying the volume rule as of the time each stored event was recorded."""
    detected = pin(anomalies.detect_arrival_anomalies(tx.read(EXTRACTION_EVENT)))
    return append_numbered(
        tx, ANOMALY_LOG, detected, ["log_time", "event_id"]
    ).rows.select(ANOMALY_LOG.columns)


def create_alerts(tx: Transaction, alerts: DataFrame) -> DataFrame:
    """Log manual alerts in the order they were raised, and quarantine those that exceed length limits."""
    validated = anomalies.create_alerts(ALERTS.unhandled(tx, alerts))
    validated = append_numbered(
        tx, ANOMALY_LOG, validated, ["raised_at", "alert_id"], IS_ACCEPTED
    ).rows
    ALERTS.acknowledge(tx, validated, "log_id")
    return conform_to_schema(
        validated.where(IS_ACCEPTED), ANOMALY_LOG, keep=["alert_id"]
    )


def log_audit(
    tx: Transaction, entries: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Log application audit entries in time order, and quarantine those that exceed length limits."""
    validated = audit.validate_audit_entries(
        AUDIT_ENTRIES.unhandled(tx, entries), as_of
    )
    validated = append_numbered(
        tx, AUDIT_LOG, validated, ["audit_time", "entry_id"], IS_ACCEPTED
    ).rows
    AUDIT_ENTRIES.acknowledge(tx, validated, "audit_id")
    return conform_to_schema(validated.where(IS_ACCEPTED), AUDIT_LOG, keep=["entry_id"])


def audit_statements(
    tx: Transaction, changes: DataFrame, blocked_days: Collection[int] = WEEKDAYS
) -> DataFrame:
    """Log whether the calendar policy allows each statement in a change feed, without applying any."""
    audit_entries = audit.audit_statements(
        changes, tx.read(PUBLIC_HOLIDAYS), blocked_days
    )
    return append_numbered(tx, AUDIT_LOG, audit_entries, ["statement_id"]).rows.select(
        "statement_id", *AUDIT_LOG.columns
    )
