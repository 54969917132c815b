"""Queries that analyze anomalous loads, manual alerts and the volume deviation rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.analytics import flags
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import open_snapshot
from haulbook.sources.schemas import ALERT_REQUEST


def anomaly_rate_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's anomaly rate, with counts of overweight and underweight loads."""
    snapshot = open_snapshot(spark, data_dir)
    return flags.compute_anomaly_rate_by_equipment(snapshot.events, snapshot.equipment)


ANOMALY_RATE_SQL = f"""
SELECT equip_id, equip_type, count(*) AS weighed_loads,
       count(*) FILTER ({sql.IS_ANOMALOUS} AND quantity_tonnes * n > s) AS heavy_loads,
       count(*) FILTER ({sql.IS_ANOMALOUS} AND quantity_tonnes * n < s) AS light_loads,
       {sql.divide_half_up(f"100 * count(*) FILTER ({sql.IS_ANOMALOUS})", "count(*)", 5, 2)} AS anomaly_pct
FROM {sql.scored_on_arrival()} JOIN equipment USING (equip_id) WHERE quantity_tonnes IS NOT NULL GROUP BY 1, 2
"""


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive anomalous loads per machine."""
    return flags.find_anomaly_streaks(open_snapshot(spark, data_dir).events)


ANOMALY_STREAKS_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY equip_id ORDER BY event_time, event_id) AS place
    FROM {sql.scored_on_arrival()} WHERE event_time IS NOT NULL AND quantity_tonnes IS NOT NULL),
flagged AS (
    SELECT *, place - row_number() OVER (PARTITION BY equip_id ORDER BY place) AS streak
    FROM placed WHERE {sql.IS_ANOMALOUS})
SELECT equip_id, arg_min(event_id, place) AS first_event_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS event_count, {sql.TONNES} AS tonnes
FROM flagged GROUP BY equip_id, streak HAVING count(*) >= 3
"""


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged loads per site across a range of thresholds around the default 30%."""
    return flags.sweep_thresholds(open_snapshot(spark, data_dir).events)


THRESHOLD_SWEEP_SQL = f"""
SELECT site_id, threshold_pct, count(*) AS scored_events,
       count(*) FILTER (abs(quantity_tonnes * n - s) * 100 > threshold_pct * s) AS flagged_events
FROM (SELECT *, unnest([10, 20, 30, 50, 100]) AS threshold_pct FROM {sql.scored_on_arrival()})
WHERE quantity_tonnes IS NOT NULL AND s > 0 GROUP BY 1, 2
"""


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate load tonnage percentiles per site and overall."""
    return flags.estimate_load_percentiles(open_snapshot(spark, data_dir).events)


def trimmed_site_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's mean load, excluding outliers under the 30% deviation rule."""
    return flags.compute_trimmed_baseline(open_snapshot(spark, data_dir).events)


TRIMMED_BASELINE_SQL = """
WITH RECURSIVE kept (site_id, pass, n, s) AS (
    SELECT site_id, 0, count(*), sum(quantity_tonnes) FROM extraction_event WHERE quantity_tonnes IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT k.site_id, pass + 1, coalesce(nullif(count(quantity_tonnes), 0), n), coalesce(sum(quantity_tonnes), s)
    FROM kept k LEFT JOIN extraction_event e ON e.site_id = k.site_id AND abs(quantity_tonnes * n - s) * 100 <= 30 * s
    WHERE pass < 10 GROUP BY k.site_id, pass, n, s)
SELECT site_id, plain.n AS load_count, plain.s / plain.n AS plain_mean,
       trimmed.n AS kept_count, trimmed.s / trimmed.n AS trimmed_mean
FROM kept plain JOIN kept trimmed USING (site_id) WHERE plain.pass = 0 AND trimmed.pass = 10
"""


def alert_production_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare site production in the 24 hours before and after each manual alert."""
    snapshot = open_snapshot(spark, data_dir)
    return flags.compute_alert_impact(snapshot.read(ALERT_REQUEST), snapshot.events)


ALERT_IMPACT_SQL = """
SELECT alert_id, a.site_id, raised_at,
       count(*) FILTER (event_time < raised_at) AS loads_before,
       CAST(coalesce(sum(quantity_tonnes) FILTER (event_time < raised_at), 0) AS DECIMAL(20, 3)) AS tonnes_before,
       count(*) FILTER (event_time >= raised_at) AS loads_after,
       CAST(coalesce(sum(quantity_tonnes) FILTER (event_time >= raised_at), 0) AS DECIMAL(20, 3)) AS tonnes_after
FROM (SELECT DISTINCT * FROM alert_request) a LEFT JOIN extraction_event e ON e.site_id = a.site_id
 AND event_time >= raised_at - INTERVAL 24 HOUR AND event_time < raised_at + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
"""
