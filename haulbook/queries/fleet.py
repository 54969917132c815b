"""Equipment and crew utilization queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.analytics import fleet
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import SNAPSHOT_TIME, open_snapshot


def equipment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where the machine belongs to another site or the load exceeds its capacity."""
    snapshot = open_snapshot(spark, data_dir)
    return fleet.find_equipment_mismatches(snapshot.events, snapshot.equipment)


EQUIPMENT_MISMATCHES_SQL = """
SELECT event_id, equip_id, e.site_id, m.site_id AS home_site_id, e.site_id <> m.site_id AS wrong_site,
       coalesce(capacity_tonnes > 0 AND quantity_tonnes > capacity_tonnes, false) AS over_capacity,
       CAST(CASE WHEN over_capacity THEN quantity_tonnes - capacity_tonnes END AS DECIMAL(12, 3)) AS excess_tonnes
FROM extraction_event e JOIN equipment m USING (equip_id) WHERE wrong_site OR over_capacity
"""


def fleet_idle_time(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the idle time of each machine."""
    snapshot = open_snapshot(spark, data_dir)
    return fleet.compute_idle_time(snapshot.events, snapshot.equipment, as_of)


FLEET_IDLE_TIME_SQL = """
WITH past AS (
    SELECT equip_id, event_time, lag(event_time) OVER (PARTITION BY equip_id ORDER BY event_time) AS time_before
    FROM extraction_event WHERE event_time <= '2025-06-28 12:00:00')
SELECT equip_id, site_id, status, max(event_time) AS last_event_time,
       date_diff('second', max(event_time), TIMESTAMP '2025-06-28 12:00:00') AS idle_seconds,
       max(date_diff('second', time_before, event_time)) AS longest_gap_seconds,
       count(DISTINCT CAST(event_time AS DATE)) FILTER (event_time >= '2025-05-29') AS active_days_30d
FROM equipment LEFT JOIN past USING (equip_id) GROUP BY 1, 2, 3
"""


def equipment_work_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's events into continuous work runs."""
    return fleet.sessionize_equipment_events(open_snapshot(spark, data_dir).events)


WORK_RUNS_SQL = f"""
WITH starts AS (
    SELECT DISTINCT equip_id, event_time AS started_at FROM extraction_event e
    WHERE event_time IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM extraction_event p WHERE p.equip_id = e.equip_id
           AND p.event_time < e.event_time AND p.event_time > e.event_time - INTERVAL 7200 SECOND))
SELECT e.equip_id, started_at, max(event_time) AS ended_at, count(*) AS event_count, {sql.TONNES} AS tonnes,
       count(DISTINCT crew_id) AS crews
FROM extraction_event e ASOF JOIN starts s ON s.equip_id = e.equip_id AND event_time >= started_at
GROUP BY 1, 2
"""


def crew_shift_productivity(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank crews by tonnes per working day within each site and shift."""
    snapshot = open_snapshot(spark, data_dir)
    return fleet.compute_crew_productivity(snapshot.events, snapshot.crews, as_of)


CREW_PRODUCTIVITY_SQL = f"""
WITH worked AS (
    SELECT site_id, crew_id, nullif(lower(trim(shift, ' ')), '') AS shift, {sql.TONNES} AS tonnes,
           count(DISTINCT CAST(event_time AS DATE)) AS days_worked
    FROM extraction_event JOIN crew USING (crew_id) WHERE event_time >= '2025-06-14' GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY site_id, shift ORDER BY tonnes_per_day DESC) AS INTEGER) AS shift_rank
FROM (SELECT *, {sql.divide_half_up("tonnes", "days_worked", 20, 3)} AS tonnes_per_day FROM worked)
"""


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active machines, crews and clerks per site over a rolling seven-day window."""
    return fleet.estimate_active_counts(open_snapshot(spark, data_dir).events)
