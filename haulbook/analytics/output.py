"""Site production analytics. Events are counted once and aggregated by site and day before any window function."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import (
    DAY_TONNES,
    GRADE,
    PERCENT,
    TOTAL_TONNES,
    float_ratio,
    rounded_ratio,
    sum_or_zero,
)
from haulbook.functions.text import normalize_label
from haulbook.functions.times import DayRange, date_sql, days_before, month_of
from haulbook.operators.production import (
    REPORT_KEY,
    aggregate_assays_by_event,
    with_report_date,
    compute_daily_sums,
    reported_grade,
    compute_weighed_totals,
)
from haulbook.operators.reports import REPORT_DAYS
from haulbook.sources.scratch import pin


def build_true_tonnage_report(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Build the daily report counting each event once, with the standard report's overcount from repeated assays."""
    return compute_daily_sums(events, samples).select(
        *REPORT_KEY,
        "event_count",
        F.expr("weighed_tonnes AS total_tonnes"),
        F.expr("total_tonnes - weighed_tonnes")
        .cast(DAY_TONNES)
        .alias("overcount_tonnes"),
        reported_grade(),
    )


def build_site_dashboard(
    sites: DataFrame,
    equipment: DataFrame,
    events: DataFrame,
    samples: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Return one row per site with recent production, grade, fleet and alert metrics."""
    date_range = DayRange.since(as_of, days)
    yesterday_sql = date_sql(days_before(as_of, 1))
    production = (
        with_report_date(events, date_range)
        .join(aggregate_assays_by_event(samples), "event_id", "left")
        .groupBy("site_id")
        .agg(
            F.expr("sum(quantity_tonnes) AS tonnes_30d"),
            F.expr(
                f"sum(IF(report_date = {yesterday_sql}, quantity_tonnes, NULL)) AS tonnes_yesterday"
            ),
            rounded_ratio("sum(grade_sum)", "sum(grade_count)", GRADE).alias(
                "avg_grade_30d"
            ),
            F.expr("count(DISTINCT equip_id) AS machines_used_30d"),
        )
    )
    equipment_counts = equipment.groupBy("site_id").agg(
        F.expr("count(*) AS machines_based")
    )
    recent_alerts = alerts.where(date_range.covers("raised_at"))
    alert_counts = recent_alerts.groupBy("site_id").agg(
        F.expr("count(DISTINCT alert_id) AS alerts_30d")
    )
    tonnes_type = TOTAL_TONNES.simpleString()
    return (
        sites.join(production, "site_id", "left")
        .join(equipment_counts, "site_id", "left")
        .join(alert_counts, "site_id", "left")
        .selectExpr(
            "site_id",
            "site_name",
            f"CAST(coalesce(tonnes_30d, 0) AS {tonnes_type}) AS tonnes_30d",
            f"CAST(coalesce(tonnes_yesterday, 0) AS {tonnes_type}) AS tonnes_yesterday",
            "avg_grade_30d",
            "coalesce(machines_based, 0) AS machines_based",
            "coalesce(machines_used_30d, 0) AS machines_used_30d",
            "coalesce(alerts_30d, 0) AS alerts_30d",
        )
    )


def build_production_rollup(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up production by month, location and site. `grain` distinguishes subtotal nulls from missing locations."""
    equipment_totals = (
        events.where("event_time IS NOT NULL")
        .groupBy(month_of("event_time").alias("month_start"), "site_id", "equip_id")
        .agg(F.expr("count(*) AS loads"), F.expr("sum(quantity_tonnes) AS moved"))
    )
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'site' WHEN 1 THEN 'location' WHEN 3 THEN 'month' ELSE 'all' END"
    return (
        equipment_totals.join(sites, "site_id", "left")
        .rollup("month_start", "location", "site_id")
        .agg(
            F.expr(f"{grain_sql} AS grain"),
            F.expr("sum(loads) AS event_count"),
            sum_or_zero("moved").alias("tonnes"),
            F.expr("count(DISTINCT equip_id) AS machines"),
        )
        .select(
            "grain",
            "month_start",
            "location",
            "site_id",
            "event_count",
            "tonnes",
            "machines",
        )
    )


def compute_production_to_date(
    events: DataFrame, sites: DataFrame, date_range: DayRange
) -> DataFrame:
    """Return a gap-filled daily series per site with month-to-date, trailing 7-day and week-over-week metrics."""
    date_spine = sites.selectExpr(
        "site_id",
        f"explode(sequence({date_sql(date_range.first)}, {date_sql(date_range.last)})) AS report_date",
    )
    site_window = "PARTITION BY site_id ORDER BY report_date"
    month_window = (
        "PARTITION BY site_id, trunc(report_date, 'month') ORDER BY report_date"
    )
    tonnes_type = TOTAL_TONNES.simpleString()
    return (
        date_spine.join(compute_weighed_totals(events, date_range), REPORT_KEY, "left")
        .selectExpr("site_id", "report_date", "coalesce(total_tonnes, 0) AS tonnes")
        .selectExpr(
            "*",
            f"CAST(sum(tonnes) OVER ({site_window} ROWS 6 PRECEDING) AS {tonnes_type}) AS trailing_7d",
        )
        .selectExpr("*", f"lag(trailing_7d, 7) OVER ({site_window}) AS week_before")
        .select(
            "site_id",
            "report_date",
            "tonnes",
            F.expr(
                f"CAST(sum(tonnes) OVER ({month_window}) AS {tonnes_type}) AS month_to_date"
            ),
            "trailing_7d",
            rounded_ratio(
                "(trailing_7d - week_before) * 100", "week_before", PERCENT
            ).alias("week_change_pct"),
        )
    )


def compute_material_mix(events: DataFrame) -> DataFrame:
    """Compute each material's share of monthly site tonnage, ignoring case and surrounding spaces in labels."""
    raw_label_totals = pin(
        events.where("event_time IS NOT NULL")
        .groupBy(
            "site_id", month_of("event_time").alias("month_start"), "material_type"
        )
        .agg(F.expr("count(*) AS loads"), F.expr("sum(quantity_tonnes) AS moved"))
    )
    material_totals = raw_label_totals.groupBy(
        "site_id", "month_start", normalize_label("material_type").alias("material")
    ).agg(F.expr("sum(loads) AS event_count"), sum_or_zero("moved").alias("tonnes"))
    monthly_totals = raw_label_totals.groupBy("site_id", "month_start").agg(
        F.expr("sum(moved) AS month_tonnes")
    )
    return (
        material_totals.join(monthly_totals, ["site_id", "month_start"])
        .withColumn("share_pct", float_ratio("tonnes * 100", "month_tonnes"))
        .drop("month_tonnes")
    )


def find_report_gaps(
    events: DataFrame, sites: DataFrame, date_range: DayRange
) -> DataFrame:
    """Find intervals in `date_range` during which a site has no events. The forecast silently skips these gaps."""
    start_date_sql = date_sql(date_range.first)
    end_date_sql = date_sql(date_range.last)
    end_sentinels = sites.selectExpr(
        f"date_add({end_date_sql}, 1) AS report_date", "site_id"
    )
    active_days = (
        with_report_date(events, date_range)
        .select(REPORT_KEY)
        .distinct()
        .join(sites, "site_id", "left_semi")
    )
    previous_date_sql = (
        "lag(report_date) OVER (PARTITION BY site_id ORDER BY report_date)"
    )
    return (
        active_days.unionByName(end_sentinels)
        .selectExpr(
            "site_id",
            f"coalesce(date_add({previous_date_sql}, 1), {start_date_sql}) AS first_date",
            "date_sub(report_date, 1) AS last_date",
        )
        .where("first_date <= last_date")
        .selectExpr(
            "*",
            "datediff(last_date, first_date) + 1 AS gap_days",
            f"last_date = {end_date_sql} AS ongoing",
        )
    )
