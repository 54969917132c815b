"""Site production queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.analytics import output
from haulbook.functions.times import DayRange, days_before
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import HISTORY_START, SNAPSHOT_TIME, open_snapshot
from haulbook.sources.schemas import ALERT_REQUEST


def daily_report_true_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full-history daily report, counting each event once and showing the overcount from repeat assays."""
    snapshot = open_snapshot(spark, data_dir)
    return output.build_true_tonnage_report(snapshot.events, snapshot.samples)


TRUE_TONNAGE_SQL = f"""
WITH counted AS (
    SELECT CAST(event_time AS DATE) AS report_date, site_id, count(*) AS event_count,
           CAST(coalesce(sum(quantity_tonnes), 0) AS DECIMAL(14, 3)) AS weighed
    FROM extraction_event GROUP BY ALL)
SELECT report_date, site_id, event_count, weighed AS total_tonnes,
       CAST(standard.total_tonnes - weighed AS DECIMAL(14, 3)) AS overcount_tonnes, avg_grade
FROM counted JOIN {sql.daily_report()} standard USING (report_date, site_id)
"""


def site_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize the last 30 days of production, grade, fleet usage and alerts in one row per site."""
    snapshot = open_snapshot(spark, data_dir)
    alerts = snapshot.read(ALERT_REQUEST)
    return output.build_site_dashboard(
        snapshot.sites,
        snapshot.equipment,
        snapshot.events,
        snapshot.samples,
        alerts,
        as_of,
    )


SITE_DASHBOARD_SQL = f"""
WITH recent AS (SELECT * FROM extraction_event WHERE event_time >= '2025-05-29')
SELECT site_id, site_name,
    (SELECT {sql.TONNES} FROM recent WHERE site_id = m.site_id) AS tonnes_30d,
    (SELECT {sql.TONNES} FROM recent WHERE site_id = m.site_id AND CAST(event_time AS DATE) = '2025-06-27')
        AS tonnes_yesterday,
    (SELECT {sql.divide_half_up("sum(assay_grade)", "count(assay_grade)", 6, 4)}
     FROM recent JOIN lab_sample USING (event_id) WHERE site_id = m.site_id) AS avg_grade_30d,
    (SELECT count(*) FROM equipment WHERE site_id = m.site_id) AS machines_based,
    (SELECT count(DISTINCT equip_id) FROM recent WHERE site_id = m.site_id) AS machines_used_30d,
    (SELECT count(DISTINCT alert_id) FROM alert_request WHERE site_id = m.site_id AND raised_at >= '2025-05-29')
        AS alerts_30d
FROM mine_site m
"""


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate production by month, region and site, with subtotals."""
    snapshot = open_snapshot(spark, data_dir)
    return output.build_production_rollup(snapshot.events, snapshot.sites)


_ROLLUP_MEASURES = f"count(*) AS event_count, {sql.TONNES} AS tonnes, count(DISTINCT equip_id) AS machines"

PRODUCTION_ROLLUP_SQL = f"""
WITH placed AS (
    SELECT *, {sql.MONTH_START} AS month_start
    FROM extraction_event LEFT JOIN mine_site USING (site_id) WHERE event_time IS NOT NULL)
SELECT 'site' AS grain, month_start, location, site_id, {_ROLLUP_MEASURES} FROM placed GROUP BY 2, 3, 4
UNION ALL SELECT 'location', month_start, location, NULL, {_ROLLUP_MEASURES} FROM placed GROUP BY 2, 3
UNION ALL SELECT 'month', month_start, NULL, NULL, {_ROLLUP_MEASURES} FROM placed GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, NULL, {_ROLLUP_MEASURES} FROM placed HAVING count(*) > 0
"""


def production_to_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    first_day: date = HISTORY_START,
) -> DataFrame:
    """Build a gap-filled daily series per site with month-to-date and trailing seven-day tonnage."""
    snapshot = open_snapshot(spark, data_dir)
    return output.compute_production_to_date(
        snapshot.events, snapshot.sites, DayRange(first_day, as_of.date())
    )


PRODUCTION_TO_DATE_SQL = f"""
WITH days AS (SELECT site_id, DATE '2025-03-01' + CAST(unnest(range(120)) AS INTEGER) AS day FROM mine_site),
sums AS (
    SELECT d.site_id, day,
           coalesce(sum(total_tonnes) FILTER (report_date = day), 0) AS own,
           coalesce(sum(total_tonnes) FILTER (report_date >= date_trunc('month', day)), 0) AS month,
           coalesce(sum(total_tonnes) FILTER (report_date > day - 7), 0) AS week,
           sum(total_tonnes) FILTER (report_date BETWEEN day - 13 AND day - 7) AS week_before
    FROM days d LEFT JOIN {sql.weighed_totals()} t ON t.site_id = d.site_id AND report_date BETWEEN '2025-03-01' AND day
    GROUP BY ALL)
SELECT site_id, day AS report_date, CAST(own AS DECIMAL(14, 3)) AS tonnes,
       CAST(month AS DECIMAL(20, 3)) AS month_to_date, CAST(week AS DECIMAL(20, 3)) AS trailing_7d,
       {sql.divide_half_up("100 * (week - week_before)", "week_before", 24, 2)} AS week_change_pct
FROM sums
"""


def material_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each material's share of monthly tonnage per site."""
    return output.compute_material_mix(open_snapshot(spark, data_dir).events)


MATERIAL_MIX_SQL = f"""
SELECT *, 100 * tonnes / nullif(sum(tonnes) OVER (PARTITION BY site_id, month_start), 0) AS share_pct
FROM (SELECT site_id, {sql.MONTH_START} AS month_start, {sql.MATERIAL} AS material,
             count(*) AS event_count, {sql.TONNES} AS tonnes
      FROM extraction_event WHERE event_time IS NOT NULL GROUP BY ALL)
"""


def report_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    first_day: date = HISTORY_START,
) -> DataFrame:
    """Find ranges of consecutive completed days on which a site has no events."""
    snapshot = open_snapshot(spark, data_dir)
    return output.find_report_gaps(
        snapshot.events, snapshot.sites, DayRange(first_day, days_before(as_of, 1))
    )


REPORT_GAPS_SQL = """
WITH silent AS (
    SELECT site_id, DATE '2025-03-01' + CAST(unnest(range(119)) AS INTEGER) AS day FROM mine_site
    EXCEPT
    SELECT site_id, CAST(event_time AS DATE) FROM extraction_event)
SELECT site_id, min(day) AS first_date, max(day) AS last_date, CAST(count(*) AS INTEGER) AS gap_days,
       max(day) = '2025-06-27' AS ongoing
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY site_id ORDER BY day) AS INTEGER) AS gap FROM silent)
GROUP BY site_id, gap
"""
