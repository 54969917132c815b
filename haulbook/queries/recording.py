"""Ingestion jobs for extraction events, assays and bulk load files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.times import DayRange
from haulbook.operators import policy
from haulbook.operators.production import REPORT_KEY
from haulbook.operators.reports import REPORT_DAYS
from haulbook.plans import closing, loading, recording
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import (
    BATCH_USER,
    SNAPSHOT_TIME,
    create_empty_warehouse,
    open_snapshot,
    create_working_copy,
)
from haulbook.sources.payloads import scan_payloads
from haulbook.sources.schemas import (
    EXTRACTION_REQUEST,
    LAB_SAMPLE,
    LOAD_LINE,
    PRODUCTION_DAILY,
    SAMPLE_DELIVERY,
)


def record_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extraction request feed and return the outcome of each request."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    return warehouse.run(
        recording.record_extractions, snapshot.read(EXTRACTION_REQUEST)
    )


REQUEST_OUTCOMES_SQL = f"SELECT request_id, outcome, event_id, deviation_pct, anomalous FROM {sql.SCORED_REQUESTS}"


def operation_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the calendar policy allows each request, and its earliest allowed submission date."""
    snapshot = open_snapshot(spark, data_dir)
    requests = (
        snapshot.read(EXTRACTION_REQUEST)
        .select("request_id", "submitted_at")
        .distinct()
    )
    checked_requests = policy.operation_allowed(
        requests, "submitted_at", snapshot.holidays
    )
    return policy.with_next_open_date(
        checked_requests, "submitted_at", snapshot.holidays
    ).drop("submitted_at")


OPERATION_ALLOWED_SQL = f"""
WITH chances AS (
    SELECT request_id, submitted_at, CAST(submitted_at AS DATE)
           + CAST(unnest(range(7 * (SELECT count(*) + 1 FROM public_holidays))) AS INTEGER) AS day
    FROM extraction_request)
SELECT request_id, min(day) = CAST(submitted_at AS DATE) AS allowed, min(day) AS next_open_date
FROM chances WHERE {sql.is_write_allowed("day")} GROUP BY request_id, submitted_at
"""


def record_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest lab assay deliveries and return the outcome of each delivery."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    outcomes = warehouse.run(recording.record_samples, snapshot.read(SAMPLE_DELIVERY))
    return outcomes.select(
        "delivery_id", "outcome", "sample_id", "assay_grade", "moisture_pct"
    )


DELIVERY_OUTCOMES_SQL = f"""
SELECT delivery_id, outcome,
       (SELECT coalesce(max(sample_id), 4999) FROM lab_sample) + row_number() OVER (ORDER BY delivery_id) AS sample_id,
       CAST(round(assay_grade, 4) AS DECIMAL(6, 4)) AS assay_grade,
       CAST(round(moisture_pct, 2) AS DECIMAL(5, 2)) AS moisture_pct
FROM {sql.VALIDATED_DELIVERIES} WHERE outcome = 'accepted'
UNION ALL
SELECT delivery_id, outcome, NULL, NULL, NULL FROM {sql.VALIDATED_DELIVERIES} WHERE outcome <> 'accepted'
"""


def refresh_avg_grade(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rebuild reports for the last 31 days, then ingest delivered assays and refresh the average grades."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(
        closing.rebuild_reports, as_of, DayRange.through_today(as_of, REPORT_DAYS)
    )
    new_assays = warehouse.run(
        recording.record_samples_and_regrade, snapshot.read(SAMPLE_DELIVERY)
    )
    return (
        warehouse.read(PRODUCTION_DAILY)
        .join(new_assays, REPORT_KEY, "left")
        .selectExpr(
            *REPORT_KEY,
            "total_tonnes",
            "avg_grade",
            "sample_count IS NOT NULL AS refreshed",
        )
    )


REFRESHED_GRADES_SQL = f"""
SELECT report_date, site_id, earlier.total_tonnes, later.avg_grade, EXISTS (
    SELECT 1 FROM {sql.VALIDATED_DELIVERIES} JOIN extraction_event e USING (event_id)
    WHERE outcome = 'accepted' AND e.site_id = earlier.site_id AND CAST(event_time AS DATE) = earlier.report_date
) AS refreshed
FROM {sql.daily_report()} earlier
JOIN {sql.daily_report(samples=sql.OLD_AND_NEW_SAMPLES)} later USING (report_date, site_id)
WHERE report_date BETWEEN '2025-05-29' AND '2025-06-28'
"""


def bulk_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest the multi-table load file into the record tables and return the outcome of each line."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    result = warehouse.run(
        loading.bulk_load,
        snapshot.read(LOAD_LINE),
        snapshot.path(LOAD_LINE),
        as_of,
        BATCH_USER,
    )
    return result.outcomes


def load_and_regrade(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rebuild reports through the `as_of` date, then ingest the load file and refresh grades from its assays."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(closing.rebuild_reports, as_of, DayRange(last=as_of.date()))
    result = warehouse.run(
        loading.bulk_load,
        snapshot.read(LOAD_LINE),
        snapshot.path(LOAD_LINE),
        as_of,
        BATCH_USER,
    )
    return (
        warehouse.read(PRODUCTION_DAILY)
        .join(result.new_assays, REPORT_KEY, "left")
        .selectExpr(
            *REPORT_KEY,
            "total_tonnes",
            "avg_grade",
            "coalesce(sample_count, 0) AS new_samples",
        )
    )


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the load file's assay lines with the declared schema and flag whether each parsed successfully."""
    return scan_payloads(
        open_snapshot(spark, data_dir).read(LOAD_LINE), LAB_SAMPLE
    ).drop("omitted")


def append_with_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Stage the load file's event lines, defaulting omitted timestamps to `as_of` but preserving explicit nulls."""
    snapshot = open_snapshot(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    warehouse.run(loading.stage_events, snapshot.read(LOAD_LINE), as_of)
    return warehouse.read(loading.STAGED_EVENT)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gapless IDs that a new warehouse would assign to the events, in event time order."""
    return loading.renumber_events(
        create_empty_warehouse(spark).view(), open_snapshot(spark, data_dir).events
    )


NEW_EVENT_IDS_SQL = """
SELECT event_id, 999 + row_number() OVER (ORDER BY event_time NULLS LAST, event_id) AS new_id FROM extraction_event
"""
