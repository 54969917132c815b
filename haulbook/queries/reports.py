"""The seven standard reports, the installation job that publishes them, and the load fact table for dashboards."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.times import DayRange
from haulbook.operators import anomalies, reports
from haulbook.operators.audit import validate_audit_entries
from haulbook.operators.edits import conform_to_schema
from haulbook.operators.forecast import forecast_7day
from haulbook.operators.numbering import assign_ids_to_last_rows
from haulbook.plans import install
from haulbook.plans.intake import IS_ACCEPTED
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import (
    SNAPSHOT_TIME,
    open_snapshot,
    compute_reported_tonnage,
    get_or_create_warehouse,
    create_working_copy,
)
from haulbook.sources.schemas import ALERT_REQUEST, AUDIT_ENTRY, AUDIT_LOG
from haulbook.sources.scratch import pin


def install_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run a full installation, by default in a new directory, and return the row count of each table and report."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    outputs = install.install(warehouse, open_snapshot(spark, data_dir), as_of)
    return install.row_counts(warehouse.view(), outputs)


def publish_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the load fact table: each load with its site, equipment, crew, assays and flags."""
    _, warehouse = create_working_copy(spark, data_dir)
    return warehouse.read(warehouse.run(install.publish_load_facts))


LOAD_FACTS_SQL = f"""
WITH assays AS (
    SELECT event_id, count(*) AS samples, {sql.divide_half_up("sum(assay_grade)", "count(assay_grade)", 6, 4)} AS avg_grade
    FROM lab_sample GROUP BY event_id)
SELECT event_id, CAST(event_time AS DATE) AS report_date, e.site_id, site_name, location, equip_id, equip_type,
       crew_id, shift, material_type, quantity_tonnes, coalesce(samples, 0) AS sample_count, avg_grade,
       {sql.IS_ANOMALOUS} AS anomalous,
       IF(event_time IS NULL, NULL, nullif(first(event_id) OVER entries, event_id)) AS original_id
FROM {sql.scored_on_arrival()} e
LEFT JOIN mine_site USING (site_id) LEFT JOIN equipment USING (equip_id) LEFT JOIN crew USING (crew_id)
LEFT JOIN assays USING (event_id)
WINDOW entries AS (
    PARTITION BY e.site_id, equip_id, crew_id, event_time, quantity_tonnes ORDER BY recorded_at, event_id)
"""


def production_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return reported tonnage per day and site over the last 30 days."""
    daily_df = compute_reported_tonnage(
        spark, data_dir, DayRange.through_today(as_of, reports.REPORT_DAYS)
    )
    return reports.production_trend(daily_df, as_of)


PRODUCTION_TREND_SQL = f"""
SELECT report_date, site_id, CAST(total_tonnes AS DECIMAL(20, 3)) AS total
FROM {sql.daily_report()} WHERE report_date BETWEEN '2025-05-29' AND '2025-06-28'
"""


def production_by_site(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return reported tonnage per site over the last 30 days, in descending order."""
    daily_df = compute_reported_tonnage(
        spark, data_dir, DayRange.through_today(as_of, reports.REPORT_DAYS)
    )
    return reports.production_by_site(daily_df, as_of)


PRODUCTION_BY_SITE_SQL = f"""
SELECT site_id, CAST(sum(total) AS DECIMAL(20, 3)) AS total_30d FROM ({PRODUCTION_TREND_SQL}) GROUP BY site_id
"""


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    made_days_ago: int = 4,
) -> DataFrame:
    """Compare the forecast as of `made_days_ago` days ago with the tonnage reported since."""
    forecast_time = as_of - timedelta(days=made_days_ago)
    daily_df = pin(
        compute_reported_tonnage(spark, data_dir, DayRange(last=as_of.date()))
    )
    history_df = daily_df.where(
        DayRange(last=forecast_time.date()).covers("report_date")
    )
    return reports.forecast_vs_actual(
        forecast_7day(history_df, forecast_time), daily_df
    )


FORECAST_VS_ACTUAL_SQL = f"""
WITH reported AS (SELECT * FROM {sql.daily_report()} WHERE report_date <= '2025-06-28'),
known_then AS (SELECT * FROM reported WHERE report_date <= '2025-06-24'),
week AS (
    SELECT *, DATE '2025-06-24' + unnest([1, 2, 3, 4, 5, 6, 7]) AS report_date FROM {sql.weighted_mean("known_then")})
SELECT site_id, report_date AS forecast_date, predicted_tonnes, total_tonnes AS actual
FROM week LEFT JOIN reported USING (site_id, report_date)
"""


def top_crews(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top five crews by tonnage extracted in the last 14 days."""
    snapshot = open_snapshot(spark, data_dir)
    return reports.top_crews(snapshot.events, snapshot.crews, as_of)


TOP_CREWS_SQL = """
SELECT crew_id, crew_name, CAST(sum(quantity_tonnes) AS DECIMAL(20, 3)) AS total
FROM extraction_event JOIN crew USING (crew_id) WHERE event_time >= '2025-06-14'
GROUP BY ALL ORDER BY total DESC NULLS FIRST, crew_id LIMIT 5
"""


def equipment_utilization(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return tonnage relative to capacity for each machine used in the last 30 days."""
    snapshot = open_snapshot(spark, data_dir)
    return reports.equipment_utilization(snapshot.events, snapshot.equipment, as_of)


EQUIPMENT_UTILIZATION_SQL = f"""
WITH moved AS (
    SELECT equip_id, sum(quantity_tonnes) AS tonnes FROM extraction_event WHERE event_time >= '2025-05-29' GROUP BY 1)
SELECT equip_id, equip_name, CAST(tonnes AS DECIMAL(20, 3)) AS total_30d, capacity_tonnes,
       {sql.divide_half_up("100 * tonnes", "30 * CAST(coalesce(capacity_tonnes, 1) AS DECIMAL(24, 3))", 24, 2)} AS est_util_pct
FROM moved JOIN equipment USING (equip_id)
"""


def anomaly_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count flagged loads and manual alerts by type over the last 30 days."""
    snapshot = open_snapshot(spark, data_dir)
    recorded_range = DayRange.since(as_of, reports.REPORT_DAYS)
    flagged_df = anomalies.detect_arrival_anomalies(
        snapshot.events, recorded_from=recorded_range.first
    )
    alerts_df = anomalies.create_alerts(snapshot.read(ALERT_REQUEST)).where(IS_ACCEPTED)
    return reports.anomaly_summary(
        flagged_df.unionByName(alerts_df, allowMissingColumns=True), as_of
    )


ANOMALY_SUMMARY_SQL = f"""
WITH logged AS (
    SELECT recorded_at AS log_time, 'VOLUME_DEVIATION' AS anomaly_type
    FROM {sql.scored_on_arrival()} WHERE {sql.IS_ANOMALOUS}
    UNION ALL
    SELECT log_time, anomaly_type FROM {sql.LOGGED_ALERTS})
SELECT anomaly_type, count(*) AS cnt FROM logged WHERE log_time >= '2025-05-29 12:00:00' GROUP BY ALL
"""


def recent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 audit log rows built from application audit entries."""
    entries_df = validate_audit_entries(
        open_snapshot(spark, data_dir).read(AUDIT_ENTRY)
    ).where(IS_ACCEPTED)
    latest_df = assign_ids_to_last_rows(
        entries_df,
        "audit_id",
        AUDIT_LOG.first_id,
        ["audit_time", "entry_id"],
        reports.RECENT_AUDIT_ROWS,
    )
    return reports.recent_audit(conform_to_schema(latest_df, AUDIT_LOG))


RECENT_AUDIT_SQL = f"SELECT * EXCLUDE (entry_id) FROM {sql.LOGGED_AUDIT_ENTRIES} ORDER BY audit_id DESC LIMIT 50"
