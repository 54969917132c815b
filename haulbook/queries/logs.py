"""Queries for the volume deviation rule and the jobs that populate the anomaly and audit logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators import anomalies
from haulbook.plans import logs
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import SNAPSHOT_TIME, open_snapshot, create_working_copy
from haulbook.sources.schemas import ALERT_REQUEST, AUDIT_ENTRY, EVENT_CHANGE


def site_7day_avg(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each site's mean tonnes per event over the last seven days."""
    snapshot = open_snapshot(spark, data_dir)
    return anomalies.site_7day_avg(snapshot.events, snapshot.sites, as_of)


SITE_7DAY_AVG_SQL = """
SELECT site_id, coalesce(avg(quantity_tonnes) FILTER (event_time >= '2025-06-21'), 0) AS avg_tonnes
FROM mine_site LEFT JOIN extraction_event USING (site_id) GROUP BY site_id
"""


def detect_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Log every stored event that deviates by more than 30% from its site's current mean."""
    _, warehouse = create_working_copy(spark, data_dir)
    return warehouse.run(logs.detect_anomalies, as_of)


CURRENT_ANOMALIES_SQL = f"""
WITH baselines AS (
    SELECT site_id, sum(quantity_tonnes) AS s, count(quantity_tonnes) AS n
    FROM extraction_event WHERE event_time >= '2025-06-21' GROUP BY site_id),
flagged AS (
    SELECT event_id, {sql.DEVIATION_PCT} AS deviation_pct
    FROM extraction_event JOIN baselines USING (site_id) WHERE {sql.IS_ANOMALOUS})
SELECT 8999 + row_number() OVER (ORDER BY event_id) AS log_id, event_id, TIMESTAMP '2025-06-28 12:00:00' AS log_time,
       'VOLUME_DEVIATION' AS anomaly_type, {sql.DEVIATION_DETAILS} AS details, deviation_pct
FROM flagged
"""


def replay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that deviated by more than 30% from the site mean as of their event time."""
    return anomalies.replay_anomalies(open_snapshot(spark, data_dir).events)


REPLAYED_ANOMALIES_SQL = f"""
WITH flagged AS (
    SELECT *, {sql.DEVIATION_PCT} AS deviation_pct FROM {sql.scored_on_arrival("event_time")} WHERE {sql.IS_ANOMALOUS})
SELECT event_id, site_id, event_time AS log_time, 'VOLUME_DEVIATION' AS anomaly_type,
       {sql.DEVIATION_DETAILS} AS details, deviation_pct
FROM flagged
"""


def create_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manual alerts to the anomaly log."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    return warehouse.run(logs.create_alerts, snapshot.read(ALERT_REQUEST))


LOGGED_ALERTS_SQL = f"SELECT * FROM {sql.LOGGED_ALERTS}"


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write application audit entries to the audit log."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    return warehouse.run(logs.log_audit, snapshot.read(AUDIT_ENTRY))


LOGGED_AUDIT_ENTRIES_SQL = f"SELECT * FROM {sql.LOGGED_AUDIT_ENTRIES}"


def audit_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an ALLOWED or DENIED row to the audit log for each statement in the change feed."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    return warehouse.run(logs.audit_statements, snapshot.read(EVENT_CHANGE))


STATEMENT_AUDIT_SQL = f"""
WITH statements AS (
    SELECT *, {sql.is_write_allowed("op_time")} AS allowed, count(*) OVER (PARTITION BY statement_id) AS size
    FROM (SELECT DISTINCT * FROM event_change)
    QUALIFY change_id = min(change_id) OVER (PARTITION BY statement_id))
SELECT statement_id, 3999 + row_number() OVER (ORDER BY statement_id) AS audit_id, op_time AS audit_time, username,
       if(allowed, 'DML', 'BATCH_CHECK') AS operation,
       'EXTRACTION_EVENT' AS table_name,
       if(allowed, 'rows=' || size, NULL) AS row_id,
       if(allowed, 'ALLOWED', 'DENIED') AS status,
       if(allowed, 'DML operation completed successfully',
          'DML operations are not allowed today (weekday/holiday)') AS details
FROM statements
"""
