"""Data quality analyses of the stored records and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.analytics import bookkeeping
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import open_snapshot
from haulbook.sources.schemas import AUDIT_ENTRY, EXTRACTION_REQUEST


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily reports affected by events recorded after the day ended, with on-time and late tonnage."""
    return bookkeeping.find_late_restatements(open_snapshot(spark, data_dir).events)


LATE_RESTATEMENTS_SQL = """
WITH timed AS (
    SELECT *, CAST(event_time AS DATE) AS report_date, CAST(recorded_at AS DATE) - CAST(event_time AS DATE) AS delay
    FROM extraction_event)
SELECT report_date, site_id, count(*) FILTER (delay > 0) AS late_events,
       CAST(coalesce(sum(quantity_tonnes) FILTER (delay <= 0), 0) AS DECIMAL(14, 3)) AS on_time_tonnes,
       CAST(coalesce(sum(quantity_tonnes) FILTER (delay > 0), 0) AS DECIMAL(14, 3)) AS late_tonnes,
       CAST(max(delay) AS INTEGER) AS max_days_late
FROM timed GROUP BY 1, 2 HAVING max(delay) > 0
"""


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate events recorded under a different id, each with the id of its original."""
    return bookkeeping.find_duplicate_events(open_snapshot(spark, data_dir).events)


DOUBLE_ENTRIES_SQL = """
SELECT event_id, first(event_id) OVER entries AS original_id, site_id, quantity_tonnes,
       date_diff('second', first(recorded_at) OVER entries, recorded_at) AS seconds_later
FROM extraction_event WHERE event_time IS NOT NULL
WINDOW entries AS (PARTITION BY site_id, equip_id, crew_id, event_time, quantity_tonnes ORDER BY recorded_at, event_id)
QUALIFY row_number() OVER entries > 1
"""


def feed_quality_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate, closed-day, invalid and incomplete records in the request feed, by user."""
    snapshot = open_snapshot(spark, data_dir)
    return bookkeeping.summarize_feed_quality(
        snapshot.read(EXTRACTION_REQUEST), snapshot.read
    )


FEED_QUALITY_SQL = f"""
WITH faults AS (
    SELECT username, request_id, NOT {sql.is_write_allowed("submitted_at")} AS closed,
           coalesce(quantity_tonnes < 0, false) AS negative, {sql.BAD_REFERENCE} AS orphaned,
           {sql.REQUEST_TOO_BIG} AS oversized, event_time IS NULL OR quantity_tonnes IS NULL AS gappy
    FROM extraction_request)
SELECT username, count(*) AS rows_received, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (closed) AS closed_day,
       count(DISTINCT request_id) FILTER (negative) AS negative_quantity,
       count(DISTINCT request_id) FILTER (orphaned) AS bad_reference,
       count(DISTINCT request_id) FILTER (oversized) AS too_big,
       count(DISTINCT request_id) FILTER (gappy) AS incomplete,
       count(DISTINCT request_id) FILTER (NOT (closed OR negative OR orphaned OR oversized OR gappy)) AS clean
FROM faults GROUP BY username
"""


def denied_write_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of repeated denied write attempts, by user."""
    return bookkeeping.find_denied_write_bursts(
        open_snapshot(spark, data_dir).read(AUDIT_ENTRY)
    )


DENIED_BURSTS_SQL = """
WITH denied AS (SELECT DISTINCT * FROM audit_entry WHERE status = 'DENIED'),
starts AS (
    SELECT DISTINCT username, audit_time AS started_at FROM denied d
    WHERE NOT EXISTS (
        SELECT 1 FROM denied p WHERE p.username = d.username
           AND p.audit_time < d.audit_time AND p.audit_time >= d.audit_time - INTERVAL 600 SECOND))
SELECT d.username, started_at, max(audit_time) AS ended_at, count(*) AS attempts,
       count(DISTINCT table_name) FILTER (table_name <> '') AS tables_tried
FROM denied d ASOF JOIN starts s ON s.username = d.username AND audit_time >= started_at
GROUP BY 1, 2 HAVING count(*) >= 3
"""
