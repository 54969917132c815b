"""Analyses of lab assay results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.analytics import assays
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import open_snapshot


def contained_metal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tonnage-weighted grade and contained metal of assayed loads, by site and material."""
    snapshot = open_snapshot(spark, data_dir)
    return assays.compute_contained_metal(snapshot.events, snapshot.samples)


CONTAINED_METAL_SQL = f"""
WITH loads AS (
    SELECT event_id, site_id, {sql.MATERIAL} AS material, avg(assay_grade) AS grade,
           max(quantity_tonnes)
               * (1 - coalesce(avg(moisture_pct) FILTER (moisture_pct BETWEEN 0 AND 100), 0) / 100) AS dry
    FROM extraction_event JOIN lab_sample USING (event_id) WHERE quantity_tonnes > 0 GROUP BY 1, 2, 3)
SELECT site_id, material, count(*) AS assayed_events, sum(dry) AS dry_tonnes, sum(dry * grade / 100) AS metal_tonnes,
       sum(dry * grade) / nullif(sum(dry), 0) AS weighted_grade
FROM loads WHERE grade IS NOT NULL GROUP BY 1, 2
"""


def assay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assay coverage and turnaround time to the first result, by site and month."""
    snapshot = open_snapshot(spark, data_dir)
    return assays.compute_assay_coverage(snapshot.events, snapshot.samples)


ASSAY_COVERAGE_SQL = f"""
WITH loads AS (
    SELECT event_id, site_id, {sql.MONTH_START} AS month_start, count(sample_id) AS samples,
           min(date_diff('second', event_time, received_time)) FILTER (received_time >= event_time) AS wait,
           count(*) FILTER (received_time < event_time) AS early
    FROM extraction_event LEFT JOIN lab_sample USING (event_id) WHERE event_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT site_id, month_start, count(*) AS event_count, count(*) FILTER (samples > 0) AS sampled_events,
       list(wait ORDER BY wait NULLS LAST)[CAST(ceil(count(wait) / 2) AS BIGINT)] AS median_wait_seconds,
       list(wait ORDER BY wait NULLS LAST)[CAST(ceil(9 * count(wait) / 10) AS BIGINT)] AS p90_wait_seconds,
       CAST(sum(early) AS BIGINT) AS early_samples
FROM loads GROUP BY 1, 2
"""


def assay_technician_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's grade bias relative to peers who assayed the same loads."""
    return assays.compute_technician_bias(open_snapshot(spark, data_dir).samples)


TECHNICIAN_BIAS_SQL = """
WITH compared AS (
    SELECT s.sample_id, s.lab_technician, s.assay_grade, sum(p.assay_grade) AS total, count(p.assay_grade) AS peers
    FROM lab_sample s JOIN lab_sample p ON p.event_id = s.event_id AND p.lab_technician <> s.lab_technician
    WHERE s.assay_grade IS NOT NULL GROUP BY ALL HAVING sum(p.assay_grade) > 0)
SELECT lab_technician, count(*) AS compared_samples, median(assay_grade * peers / total) AS median_ratio,
       count(*) FILTER (assay_grade * peers > total) AS higher_samples
FROM compared GROUP BY 1
"""
