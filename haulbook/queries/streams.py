"""Replay a snapshot through the streaming jobs in micro-batches. Each query returns the job's final output."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.times import DayRange
from haulbook.operators.edits import union_all
from haulbook.operators.forecast import latest_weighted_mean
from haulbook.operators.ingest import IS_ACCEPTED
from haulbook.operators.joins import semi_join_feed
from haulbook.plans.closing import rebuild_reports
from haulbook.plans.intake import REQUESTS
from haulbook.plans.live import CALL_VERDICT
from haulbook.queries import sql_parts as sql
from haulbook.queries.change_sql import (
    CHANGE_STEPS,
    CHANGED_EVENTS,
    event_versions_sql,
    resolve_changes_sql,
)
from haulbook.queries.common import SNAPSHOT_TIME, create_working_copy
from haulbook.sources.schemas import (
    ALERT_REQUEST,
    ANOMALY_LOG,
    AUDIT_ENTRY,
    AUDIT_LOG,
    EVENT_CHANGE,
    EXTRACTION_EVENT,
    EXTRACTION_REQUEST,
    FORECAST_7DAY,
    LAB_SAMPLE,
    PRODUCTION_DAILY,
    SAMPLE_DELIVERY,
)
from haulbook.streaming import feeds, monitoring, production
from haulbook.streaming.replay import ReplaySource, replay, replay_calls

_EVENTS = ReplaySource(EXTRACTION_EVENT, "recorded_at")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extraction request stream and return the event for each accepted request."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    replay(
        snapshot,
        [ReplaySource(EXTRACTION_REQUEST, "submitted_at")],
        partial(feeds.stream_ingest, warehouse),
    )
    accepted_df = (
        warehouse.read(REQUESTS.receipts)
        .where(IS_ACCEPTED)
        .selectExpr("request_id", "stored_id AS event_id")
    )
    return (
        accepted_df.join(warehouse.read(EXTRACTION_EVENT), "event_id")
        .join(warehouse.read(ANOMALY_LOG), "event_id", "left")
        .selectExpr("*", "log_id IS NOT NULL AS anomalous")
        .select(
            "request_id",
            "event_id",
            "site_id",
            "event_time",
            "quantity_tonnes",
            "anomalous",
        )
    )


ACCEPTED_REQUESTS_SQL = f"""
SELECT request_id, event_id, site_id, event_time, quantity_tonnes, anomalous
FROM {sql.SCORED_REQUESTS} WHERE outcome = 'accepted'
"""


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous loads as they are recorded."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    replay(snapshot, [_EVENTS], partial(monitoring.stream_anomalies, warehouse))
    return warehouse.read(monitoring.FLAGGED_LOAD)


ARRIVAL_ANOMALIES_SQL = f"""
SELECT event_id, site_id, recorded_at AS log_time, {sql.DEVIATION_PCT} AS deviation_pct
FROM {sql.scored_on_arrival()} WHERE {sql.IS_ANOMALOUS}
"""


def stream_grade_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build reports for completed days, then update their grades as assays arrive."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(rebuild_reports, as_of, DayRange.completed(as_of))
    replay(
        snapshot,
        [ReplaySource(SAMPLE_DELIVERY, "delivery_id")],
        partial(feeds.stream_grade_refresh, warehouse),
    )
    return warehouse.read(PRODUCTION_DAILY).drop("created_at")


REGRADED_HISTORY_SQL = f"""
SELECT report_date, site_id, earlier.total_tonnes, later.avg_grade
FROM {sql.daily_report()} earlier
JOIN {sql.daily_report(samples=sql.OLD_AND_NEW_SAMPLES)} later USING (report_date, site_id)
WHERE report_date <= '2025-06-27'
"""


def stream_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply change statements as they arrive and return the final state of each referenced event."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    replay(
        snapshot,
        [ReplaySource(EVENT_CHANGE, "statement_id")],
        partial(feeds.stream_event_changes, warehouse),
    )
    referenced_ids_df = (
        snapshot.read(EVENT_CHANGE)
        .where("event_id IS NOT NULL")
        .select("event_id")
        .distinct()
    )
    events_df = semi_join_feed(
        warehouse.read(EXTRACTION_EVENT), referenced_ids_df, "event_id"
    )
    return referenced_ids_df.join(events_df, "event_id", "left").selectExpr(
        "event_id",
        "recorded_at IS NOT NULL AS present",
        "site_id",
        "event_time",
        "quantity_tonnes",
    )


NAMED_EVENTS_SQL = f"""
SELECT event_id, recorded_at IS NOT NULL AS present, site_id, event_time, quantity_tonnes
FROM (SELECT DISTINCT event_id FROM event_change WHERE event_id IS NOT NULL) LEFT JOIN {CHANGED_EVENTS} USING (event_id)
"""


def stream_live_store(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Replay requests, change statements and assays into one warehouse in time order and return each outcome.

    Reports for completed days are built first. New event IDs start above the highest one referenced in the snapshot.
    """
    snapshot, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(rebuild_reports, as_of, DayRange.completed(as_of))
    event_id_dfs = map(
        snapshot.read, (EXTRACTION_EVENT, LAB_SAMPLE, EVENT_CHANGE, SAMPLE_DELIVERY)
    )
    (next_event_id,) = (
        union_all(df.select("event_id") for df in event_id_dfs)
        .selectExpr("max(event_id) + 1")
        .first()
    )
    replay_calls(
        snapshot,
        partial(feeds.stream_live_store, warehouse, first_event_id=next_event_id),
    )
    return warehouse.read(CALL_VERDICT)


CALL_VERDICTS_SQL = f"""
WITH calls AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY call_time NULLS LAST, source, source_id) AS call_no
    FROM (SELECT 'change' AS source, statement_id AS source_id, call_time FROM {CHANGE_STEPS}
          UNION SELECT 'request', request_id, submitted_at FROM extraction_request
          UNION SELECT 'sample', delivery_id, received_time FROM sample_delivery)),
deliveries AS (FROM {sql.VALIDATED_DELIVERIES} JOIN calls ON source = 'sample' AND source_id = delivery_id),
requests AS (
    SELECT call_no, call_time, outcome, site_id, event_time, quantity_tonnes
    FROM {sql.SCORED_REQUESTS} JOIN calls ON source = 'request' AND source_id = request_id),
contenders AS (
    SELECT s.*, call_no FROM {CHANGE_STEPS} s JOIN calls ON source = 'change' AND source_id = statement_id
    UNION ALL BY NAME
    SELECT call_no, event_id, 'ASSAY' AS kind, outcome IN ('accepted', 'unknown_event') AS allowed FROM deliveries),
fates AS MATERIALIZED {resolve_changes_sql("contenders")},
loads AS (
    SELECT call_no, ended_by, site_id, event_time, quantity_tonnes FROM {event_versions_sql("fates")}
    UNION ALL
    SELECT call_no, NULL, site_id, event_time, quantity_tonnes FROM requests WHERE outcome = 'accepted'),
baselines AS (
    SELECT r.*, sum(b.quantity_tonnes) AS s, count(b.quantity_tonnes) AS n
    FROM requests r LEFT JOIN loads b
      ON b.site_id = r.site_id AND b.event_time >= CAST(r.call_time AS DATE) - 7
     AND (b.call_no > r.call_no OR b.ended_by < r.call_no) IS NOT TRUE
    GROUP BY ALL),
verdicts AS (
    SELECT call_no, outcome, CAST(outcome = 'accepted' AS BIGINT) AS rows_changed,
           {sql.DEVIATION_PCT} AS deviation_pct, {sql.IS_ANOMALOUS} AS anomalous
    FROM baselines
    UNION ALL
    SELECT call_no, outcome, count(*) FILTER (took_effect), NULL, NULL
    FROM fates WHERE statement_id IS NOT NULL GROUP BY call_no, outcome
    UNION ALL
    SELECT call_no, CASE WHEN took_effect THEN 'accepted' WHEN allowed THEN 'unknown_event' ELSE d.outcome END,
           CAST(took_effect AS BIGINT), NULL, NULL
    FROM deliveries d JOIN fates USING (call_no))
SELECT * EXCLUDE (call_no) FROM calls JOIN verdicts USING (call_no)
"""


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log manual alerts as they are raised and return the anomaly log."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    replay(
        snapshot,
        [ReplaySource(ALERT_REQUEST, "raised_at")],
        partial(feeds.stream_alerts, warehouse),
    )
    return warehouse.read(ANOMALY_LOG)


ALERT_LOG_SQL = f"SELECT * EXCLUDE (alert_id) FROM {sql.LOGGED_ALERTS}"


def stream_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log application audit entries as they arrive and return the audit log."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    replay(
        snapshot,
        [ReplaySource(AUDIT_ENTRY, "audit_time")],
        partial(feeds.stream_audit_log, warehouse),
    )
    return warehouse.read(AUDIT_LOG)


AUDIT_LOG_SQL = f"SELECT * EXCLUDE (entry_id) FROM {sql.LOGGED_AUDIT_ENTRIES}"


def stream_daily_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the daily report from a stream of events and a stream of assays."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    start_job = partial(production.stream_daily_report, warehouse, clock=lambda: as_of)
    replay(snapshot, [_EVENTS, ReplaySource(LAB_SAMPLE, "received_time")], start_job)
    return warehouse.read(PRODUCTION_DAILY).drop("created_at")


DAILY_REPORT_SQL = f"SELECT * FROM {sql.daily_report()}"


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Refresh each site's forecast as its events arrive."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    replay(
        snapshot,
        [_EVENTS],
        partial(production.stream_forecast_refresh, warehouse, clock=lambda: as_of),
    )
    means_df = latest_weighted_mean(
        production.FORECAST_INPUT_TOTALS.read(
            warehouse.view(), DayRange.completed(as_of)
        )
    )
    return (
        warehouse.read(FORECAST_7DAY)
        .join(means_df.select("site_id", "history_days"), "site_id")
        .select("forecast_date", "site_id", "predicted_tonnes", "history_days")
    )


COMPLETED_DAYS_FORECAST_SQL = f"""
WITH reported AS (SELECT * FROM {sql.daily_report()} WHERE report_date <= '2025-06-27')
SELECT DATE '2025-06-28' + unnest([1, 2, 3, 4, 5, 6, 7]) AS forecast_date, site_id, predicted_tonnes, history_days
FROM {sql.weighted_mean("reported")}
"""


def stream_site_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's throughput as events arrive, using 24-hour windows that slide every six hours."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    replay(snapshot, [_EVENTS], partial(monitoring.stream_site_throughput, warehouse))
    return warehouse.read(monitoring.SITE_THROUGHPUT)


SITE_THROUGHPUT_SQL = f"""
SELECT site_id, period_start, count(*) AS event_count, {sql.TONNES} AS tonnes, max(quantity_tonnes) AS largest_load
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS period_start
      FROM extraction_event WHERE event_time IS NOT NULL)
GROUP BY 1, 2
"""
