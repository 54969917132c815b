"""Queries on how the change feed affects stored events and their reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.times import DayRange
from haulbook.operators.changes import judge_changes
from haulbook.operators.production import REPORT_KEY
from haulbook.plans import amendments, cleaning, closing, event_writes, logs, periods
from haulbook.queries import sql_parts as sql
from haulbook.queries.change_sql import (
    CHANGED_EVENTS,
    RESOLVED_CHANGES,
    event_versions_sql,
)
from haulbook.queries.common import (
    BATCH_USER,
    SNAPSHOT_TIME,
    open_snapshot,
    create_working_copy,
)
from haulbook.sources.schemas import (
    EVENT_CHANGE,
    EXTRACTION_EVENT,
    FORECAST_7DAY,
    PRODUCTION_DAILY,
)
from haulbook.sources.warehouse import WarehouseView


def change_statement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each statement would be applied, denied or refused, and how many rows it would change."""
    snapshot = open_snapshot(spark, data_dir)
    return judge_changes(snapshot.read(EVENT_CHANGE), snapshot.read).outcomes()


STATEMENT_OUTCOMES_SQL = f"""
SELECT statement_id, outcome, count(*) FILTER (took_effect) AS rows_changed FROM {RESOLVED_CHANGES} GROUP BY ALL
"""


def apply_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the resulting event table."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(amendments.apply_event_changes, snapshot.read(EVENT_CHANGE))
    return warehouse.read(EXTRACTION_EVENT).drop("recorded_at")


CHANGED_EVENTS_SQL = f"SELECT * EXCLUDE (recorded_at) FROM {CHANGED_EVENTS}"


def reports_after_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the reported tonnage per site and day before and after applying the change feed."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(closing.rebuild_reports, as_of, DayRange(last=as_of.date()))
    before = warehouse.read(PRODUCTION_DAILY).selectExpr(
        *REPORT_KEY, "total_tonnes AS tonnes_before"
    )
    warehouse.run(
        amendments.apply_changes_and_restate, snapshot.read(EVENT_CHANGE), as_of
    )
    after = warehouse.read(PRODUCTION_DAILY).selectExpr(
        *REPORT_KEY, "total_tonnes AS tonnes_after"
    )
    return before.join(after, REPORT_KEY, "full")


REPORTS_AFTER_CHANGES_SQL = f"""
SELECT report_date, site_id, earlier.total_tonnes AS tonnes_before, later.total_tonnes AS tonnes_after
FROM {sql.daily_report()} earlier FULL JOIN {sql.daily_report(CHANGED_EVENTS)} later USING (report_date, site_id)
WHERE report_date <= '2025-06-28'
"""


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every event, derived from the change feed."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(amendments.write_version_history, snapshot.read(EVENT_CHANGE))
    return warehouse.read(amendments.EVENT_HISTORY)


EVENT_VERSIONS_SQL = f"""
SELECT event_id, version_no, valid_from, valid_to, site_id, event_time, quantity_tonnes
FROM {event_versions_sql(RESOLVED_CHANGES)}
"""


def audit_event_writes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write events via bulk load, corrections, statements and requests, and return the combined audit trail."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    periods.take_in_events(warehouse, snapshot, as_of, BATCH_USER, correct=True)
    return event_writes.audit_trail(warehouse.view())


def update_matching(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply the feed's updates as bulk corrections to quantity and material, and return the resulting events."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    feed = snapshot.read(EVENT_CHANGE)
    feed_name = snapshot.path(EVENT_CHANGE)
    corrected = warehouse.run(
        amendments.correct_events, feed, feed_name, as_of, BATCH_USER
    )
    return (
        warehouse.read(EXTRACTION_EVENT)
        .join(corrected.selectExpr("*", "true AS corrected"), "event_id", "left")
        .selectExpr(
            "event_id",
            "site_id",
            "event_time",
            "quantity_tonnes",
            "material_type",
            "corrected IS NOT NULL AS updated",
        )
    )


CORRECTED_EVENTS_SQL = """
WITH corrections AS (
    SELECT DISTINCT * FROM event_change WHERE op = 'UPDATE'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY event_id))
SELECT event_id, e.site_id, e.event_time,
       CASE WHEN change_id IS NULL THEN e.quantity_tonnes ELSE c.quantity_tonnes END AS quantity_tonnes,
       CASE WHEN change_id IS NULL THEN e.material_type ELSE c.material_type END AS material_type,
       change_id IS NOT NULL AS updated
FROM extraction_event e LEFT JOIN corrections c USING (event_id)
"""


def reconcile_anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill anomalies, apply the change feed, and classify each anomaly as confirmed, cleared, orphaned or new."""
    snapshot, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(logs.log_past_anomalies)
    warehouse.run(amendments.apply_changes_and_reconcile, snapshot.read(EVENT_CHANGE))
    return warehouse.read(amendments.ANOMALY_REVIEW)


def _anomaly_status_sql(events: str) -> str:
    return f"""(
    SELECT event_id, site_id, {sql.DEVIATION_PCT} AS deviation, {sql.IS_ANOMALOUS} AS flagged
    FROM {sql.scored_on_arrival(events=events)})"""


ANOMALY_REVIEW_SQL = f"""
WITH changed AS MATERIALIZED {CHANGED_EVENTS}
SELECT event_id, coalesce(later.site_id, earlier.site_id) AS site_id,
       CASE WHEN later.flagged AND earlier.flagged THEN 'confirmed' WHEN later.flagged THEN 'new'
            WHEN NOT later.flagged THEN 'cleared' ELSE 'orphaned' END AS outcome,
       earlier.deviation AS deviation_before, later.deviation AS deviation_after
FROM {_anomaly_status_sql("extraction_event")} earlier FULL JOIN {_anomaly_status_sql("changed")} later USING (event_id)
WHERE earlier.flagged OR later.flagged
"""


def _read_tonnages(view: WarehouseView, alias: str) -> DataFrame:
    report_exprs = [
        "'report' AS kind",
        "report_date AS for_date",
        "site_id",
        f"total_tonnes AS {alias}",
    ]
    forecast_exprs = ["'forecast'", "forecast_date", "site_id", "predicted_tonnes"]
    return (
        view.read(PRODUCTION_DAILY)
        .selectExpr(report_exprs)
        .union(view.read(FORECAST_7DAY).selectExpr(forecast_exprs))
    )


def merge_double_entries(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each report and forecast before and after merging duplicate events into their originals."""
    _, warehouse = create_working_copy(spark, data_dir)
    warehouse.run(closing.rebuild_reports, as_of, DayRange(last=as_of.date()))
    warehouse.run(closing.generate_7day_forecast, as_of)
    before = _read_tonnages(warehouse.view(), "tonnes_before")
    warehouse.run(cleaning.merge_double_entries, as_of, BATCH_USER)

    join_keys = ["kind", "for_date", "site_id"]
    count_columns = ["events_removed", "samples_moved"]
    merged = warehouse.read(cleaning.MERGED_ENTRY).selectExpr(
        "*", "'report' AS kind", "report_date AS for_date"
    )
    merge_counts = (
        merged.groupBy(join_keys)
        .agg(F.count("*"), F.sum("samples_moved"))
        .toDF(*join_keys, *count_columns)
    )
    return (
        before.join(_read_tonnages(warehouse.view(), "tonnes_after"), join_keys)
        .join(merge_counts, join_keys, "left")
        .withColumns(
            {
                name: F.expr(f"IF(kind = 'report', coalesce({name}, 0), NULL)")
                for name in count_columns
            }
        )
    )


MERGED_DOUBLE_ENTRIES_SQL = f"""
WITH copies AS (
    SELECT *, first(event_id) OVER (PARTITION BY site_id, equip_id, crew_id, event_time, quantity_tonnes
                                    ORDER BY recorded_at, event_id) AS original_id
    FROM extraction_event WHERE event_time IS NOT NULL AND {sql.is_write_allowed("DATE '2025-06-28'")}
    QUALIFY event_id <> original_id),
kept AS (FROM extraction_event ANTI JOIN copies USING (event_id)),
moved AS (
    SELECT coalesce(original_id, event_id) AS event_id, assay_grade FROM lab_sample LEFT JOIN copies USING (event_id)),
removed AS (
    SELECT CAST(event_time AS DATE) AS report_date, site_id, count(DISTINCT event_id) AS events, count(sample_id) AS n
    FROM copies LEFT JOIN lab_sample USING (event_id) GROUP BY ALL),
earlier AS (FROM {sql.daily_report()} WHERE report_date <= '2025-06-28'),
later AS (FROM {sql.daily_report("kept", "moved")} WHERE report_date <= '2025-06-28')
SELECT 'report' AS kind, report_date AS for_date, site_id, earlier.total_tonnes AS tonnes_before,
       later.total_tonnes AS tonnes_after, coalesce(events, 0) AS events_removed, coalesce(n, 0) AS samples_moved
FROM earlier JOIN later USING (report_date, site_id) LEFT JOIN removed USING (report_date, site_id)
UNION ALL
SELECT 'forecast', DATE '2025-06-28' + unnest([1, 2, 3, 4, 5, 6, 7]), site_id, a.predicted_tonnes, b.predicted_tonnes,
       NULL, NULL
FROM {sql.weighted_mean("earlier")} a JOIN {sql.weighted_mean("later")} b USING (site_id)
"""
