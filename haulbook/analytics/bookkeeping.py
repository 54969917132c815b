"""Data quality and audit checks: late-arriving events, duplicates, invalid requests and repeated denied writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import DAY_TONNES, sum_or_zero
from haulbook.functions.times import seconds_between
from haulbook.operators.audit import DENIED_STATUS
from haulbook.operators.ingest import with_request_error_flags
from haulbook.operators.joins import materialize_lookup, null_safe_join
from haulbook.operators.production import REPORT_KEY, with_report_date
from haulbook.operators.sequences import with_sessions
from haulbook.sources.scratch import pin
from haulbook.sources.tables import TableReader

LOAD_DEDUP_KEY = ["site_id", "equip_id", "crew_id", "event_time", "quantity_tonnes"]


def find_late_restatements(events: DataFrame) -> DataFrame:
    """Find daily reports affected by loads recorded after the report date, with on-time and late tonnage."""
    return (
        with_report_date(events)
        .selectExpr(
            "*", "datediff(CAST(recorded_at AS DATE), report_date) AS days_late"
        )
        .groupBy(REPORT_KEY)
        .agg(
            F.expr("count_if(days_late > 0) AS late_events"),
            sum_or_zero("IF(days_late > 0, NULL, quantity_tonnes)", DAY_TONNES).alias(
                "on_time_tonnes"
            ),
            sum_or_zero("IF(days_late > 0, quantity_tonnes, NULL)", DAY_TONNES).alias(
                "late_tonnes"
            ),
            F.expr("max(days_late) AS max_days_late"),
        )
        .where("late_events > 0")
    )


def find_duplicate_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Find events duplicated under a different id, and link each to the earliest recorded event."""
    columns = dict.fromkeys(
        [*LOAD_DEDUP_KEY, "event_id", "recorded_at", *extra_columns]
    )
    timestamped_events = events.where("event_time IS NOT NULL")
    duplicate_keys = (
        timestamped_events.groupBy(LOAD_DEDUP_KEY)
        .agg(F.expr("count(*) AS entries"))
        .where("entries > 1")
    )
    matched_events = pin(
        null_safe_join(
            timestamped_events.select(*columns),
            materialize_lookup(duplicate_keys),
            LOAD_DEDUP_KEY,
        )
    )
    originals = matched_events.groupBy(LOAD_DEDUP_KEY).agg(
        F.expr("min(struct(recorded_at, event_id)) AS original")
    )
    return (
        null_safe_join(matched_events, originals, LOAD_DEDUP_KEY, "original")
        .where("event_id != original.event_id")
        .select(
            "event_id",
            F.expr("original.event_id AS original_id"),
            "site_id",
            "quantity_tonnes",
            seconds_between("original.recorded_at", "recorded_at").alias(
                "seconds_later"
            ),
            *extra_columns,
        )
    )


def summarize_feed_quality(requests: DataFrame, read: TableReader) -> DataFrame:
    """Count rows received, distinct requests and requests with each type of validation error, per sender."""
    distinct_requests = requests.groupBy(requests.columns).agg(
        F.expr("count(*) AS copies")
    )
    error_flags = [
        "closed_day",
        "negative_quantity",
        "bad_reference",
        "too_big",
        "incomplete",
    ]
    return (
        with_request_error_flags(distinct_requests, read)
        .selectExpr("*", "event_time IS NULL OR quantity_tonnes IS NULL AS incomplete")
        .groupBy("username")
        .agg(
            F.expr("sum(copies) AS rows_received"),
            F.expr("count(*) AS requests"),
            *(F.expr(f"count_if({flag}) AS {flag}") for flag in error_flags),
            F.expr(f"count_if(NOT ({' OR '.join(error_flags)})) AS clean"),
        )
    )


def find_denied_write_bursts(
    audit_entries: DataFrame, max_gap_seconds: int = 600, min_attempts: int = 3
) -> DataFrame:
    """Sessionize denied writes by user and return sessions with at least `min_attempts` attempts."""
    denied_writes = audit_entries.where(f"status = '{DENIED_STATUS}'").select(
        "entry_id", "username", "audit_time", "table_name"
    )
    return (
        with_sessions(
            pin(denied_writes.distinct()),
            "username",
            "audit_time",
            "entry_id",
            max_gap_seconds,
        )
        .groupBy("username", "session")
        .agg(
            F.expr("min(audit_time) AS started_at"),
            F.expr("max(audit_time) AS ended_at"),
            F.expr("count(*) AS attempts"),
            F.expr("count(DISTINCT nullif(table_name, '')) AS tables_tried"),
        )
        .where(f"attempts >= {min_attempts}")
        .drop("session")
    )
