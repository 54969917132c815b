"""Diagnostics for flagged loads and manual alerts, and calibration of the volume anomaly rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from haulbook.functions.decimals import float_ratio, rounded_ratio, sum_or_zero
from haulbook.functions.times import date_of
from haulbook.operators.anomalies import (
    EXCESS,
    IS_SCORED,
    THRESHOLD_PCT,
    exceeds_threshold_sql,
    with_arrival_baseline,
)
from haulbook.operators.edits import union_all
from haulbook.operators.joins import broadcast_within_limit
from haulbook.operators.ordering import Ordering
from haulbook.sources.scratch import (
    pin,
    materialize_with_count,
    materialize_with_metrics,
)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def compute_anomaly_rate_by_equipment(
    events: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Compute the count and percentage of each machine's weighed loads flagged on arrival as too heavy or light."""
    anomaly_pct = rounded_ratio(
        "(heavy_loads + light_loads) * 100", "weighed_loads", DecimalType(5, 2)
    )
    return (
        with_arrival_baseline(events.where("quantity_tonnes IS NOT NULL"))
        .selectExpr(
            "equip_id", f"IF({exceeds_threshold_sql()}, {EXCESS} > 0, NULL) AS is_heavy"
        )
        .groupBy("equip_id")
        .agg(
            F.expr("count(*) AS weighed_loads"),
            F.expr("count_if(is_heavy) AS heavy_loads"),
            F.expr("count_if(NOT is_heavy) AS light_loads"),
        )
        .join(equipment, "equip_id")
        .select("equip_id", "equip_type", "weighed_loads", "heavy_loads", "light_loads")
        .withColumn("anomaly_pct", anomaly_pct)
    )


def find_anomaly_streaks(events: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive flagged loads per machine, which suggest a fault rather than random variation.

    Uses gaps-and-islands grouping: loads in a streak share the same running count of unflagged loads.
    """
    row_count = events.count()
    weighed_events = events.where("quantity_tonnes IS NOT NULL")
    equipment_ordering = Ordering.of(
        weighed_events, ["equip_id"], ["event_time", "event_id"], row_count
    )
    events_with_flags = (
        with_arrival_baseline(weighed_events, row_count=row_count)
        .where("event_time IS NOT NULL")
        .selectExpr(
            "equip_id",
            "event_time",
            "event_id",
            "quantity_tonnes",
            f"{exceeds_threshold_sql()} AS flagged",
        )
    )
    return (
        equipment_ordering.running_sums(
            events_with_flags, ordinary_so_far="IF(flagged, 0, 1)"
        )
        .where("flagged")
        .groupBy("equip_id", "ordinary_so_far")
        .agg(
            F.expr("min(struct(event_time, event_id)).event_id AS first_event_id"),
            F.expr("min(event_time) AS started_at"),
            F.expr("max(event_time) AS ended_at"),
            F.expr("count(*) AS event_count"),
            sum_or_zero("quantity_tonnes").alias("tonnes"),
        )
        .where(f"event_count >= {min_length}")
        .drop("ordinary_so_far")
    )


def sweep_thresholds(
    events: DataFrame, thresholds: Sequence[int] = (10, 20, 30, 50, 100)
) -> DataFrame:
    """Count the loads that would have been flagged on arrival, per site and threshold."""
    count_exprs = [
        F.expr(f"count_if({exceeds_threshold_sql(threshold)}) AS over_{threshold}")
        for threshold in thresholds
    ]
    stack_args = ", ".join(f"{threshold}, over_{threshold}" for threshold in thresholds)
    return (
        with_arrival_baseline(events.where("quantity_tonnes IS NOT NULL"))
        .where(IS_SCORED)
        .groupBy("site_id")
        .agg(F.expr("count(*) AS scored_events"), *count_exprs)
        .selectExpr(
            "*",
            f"stack({len(thresholds)}, {stack_args}) AS (threshold_pct, flagged_events)",
        )
        .select("site_id", "threshold_pct", "scored_events", "flagged_events")
    )


def estimate_load_percentiles(events: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of load size per site and overall (null `site_id`)."""
    percentiles_sql = f"percentile_approx(quantity_tonnes, array(0.01, 0.5, 0.99), {_PERCENTILE_ACCURACY})"
    return (
        events.where("quantity_tonnes IS NOT NULL")
        .rollup("site_id")
        .agg(F.expr("count(*) AS load_count"), F.expr(f"{percentiles_sql} AS sizes"))
        .selectExpr(
            "site_id",
            "load_count",
            "sizes[0] AS p01",
            "sizes[1] AS p50",
            "sizes[2] AS p99",
        )
    )


def _trim_once(
    load_histogram: DataFrame, site_stats: DataFrame, threshold_pct: float
) -> DataFrame:
    """Recompute `site_stats` from loads within the threshold of the current mean; `moved` marks changed sites."""
    within_threshold_sql = f"abs(quantity_tonnes * kept_count - kept_tonnes) * 100 <= {threshold_pct} * kept_tonnes"
    return (
        load_histogram.join(site_stats, "site_id")
        .selectExpr("*", f"{within_threshold_sql} AS is_near")
        .groupBy(site_stats.columns)
        .agg(
            F.expr("sum(loads) FILTER (WHERE is_near) AS near_count"),
            F.expr("sum(tonnes) FILTER (WHERE is_near) AS near_tonnes"),
        )
        .selectExpr(
            "site_id",
            "load_count",
            "all_tonnes",
            "coalesce(near_count, kept_count) AS kept_count",
            "coalesce(near_tonnes, kept_tonnes) AS kept_tonnes",
            "(near_count != kept_count OR near_tonnes != kept_tonnes) IS TRUE AS moved",
        )
    )


def compute_trimmed_baseline(
    events: DataFrame, threshold_pct: float = THRESHOLD_PCT, max_iterations: int = 10
) -> DataFrame:
    """Compute each site's baseline load size as an iteratively trimmed mean.

    Starting from all loads, each iteration averages those within `threshold_pct` of the current mean. A site
    converges when an iteration changes nothing or would exclude every load. Iterations use a histogram of
    load sizes and only process unconverged sites.
    """
    load_histogram = pin(
        events.where("quantity_tonnes IS NOT NULL")
        .groupBy("site_id", "quantity_tonnes")
        .agg(F.expr("count(*) AS loads"), F.expr("sum(quantity_tonnes) AS tonnes"))
    )
    unconverged, site_count = materialize_with_count(
        load_histogram.groupBy("site_id")
        .agg(F.expr("sum(loads) AS load_count"), F.expr("sum(tonnes) AS all_tonnes"))
        .selectExpr("*", "load_count AS kept_count", "all_tonnes AS kept_tonnes")
    )
    converged = []
    for _ in range(max_iterations):
        trimmed = _trim_once(
            load_histogram,
            broadcast_within_limit(unconverged, site_count),
            threshold_pct,
        )
        trimmed, metrics = materialize_with_metrics(trimmed, moving="count_if(moved)")
        converged.append(trimmed.where("NOT moved").drop("moved"))
        unconverged = trimmed.where("moved").drop("moved")
        site_count = metrics["moving"]
        if not site_count:
            break
    return union_all([*converged, unconverged]).select(
        "site_id",
        "load_count",
        float_ratio("all_tonnes", "load_count").alias("plain_mean"),
        "kept_count",
        float_ratio("kept_tonnes", "kept_count").alias("trimmed_mean"),
    )


def _compute_totals_before(cutoffs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute cumulative `loads` and `tonnes` strictly before each distinct `site_id, moment` in `cutoffs`.

    Events and cutoffs are pre-aggregated to one row per second, so the seconds in a day bound each window's size.
    """
    load_rows = events.where("event_time IS NOT NULL").selectExpr(
        "site_id", "event_time AS moment", "quantity_tonnes", "true AS is_load"
    )
    cutoff_rows = cutoffs.selectExpr("site_id", "moment", "false AS is_load")
    timeline = load_rows.unionByName(cutoff_rows, allowMissingColumns=True).withColumn(
        "day", date_of("moment")
    )
    agg_exprs = [
        F.expr("count_if(is_load) AS loads"),
        sum_or_zero("quantity_tonnes").alias("tonnes"),
    ]

    def prior_totals_sql(window: str, suffix: str) -> list[str]:
        return [
            f"sum({column}) OVER ({window}) - {column} AS {column}_{suffix}"
            for column in ("loads", "tonnes")
        ]

    prior_days_totals = (
        timeline.groupBy("site_id", "day")
        .agg(*agg_exprs)
        .selectExpr(
            "site_id",
            "day",
            *prior_totals_sql("PARTITION BY site_id ORDER BY day", "earlier"),
        )
    )
    return (
        timeline.groupBy("site_id", "day", "moment")
        .agg(*agg_exprs, F.expr("bool_or(NOT is_load) AS is_asked"))
        .selectExpr(
            "*", *prior_totals_sql("PARTITION BY site_id, day ORDER BY moment", "today")
        )
        .where("is_asked")
        .join(prior_days_totals, ["site_id", "day"])
        .selectExpr(
            "site_id",
            "moment",
            "loads_earlier + loads_today AS loads",
            "tonnes_earlier + tonnes_today AS tonnes",
        )
    )


def compute_alert_impact(
    alerts: DataFrame, events: DataFrame, hours: int = 24
) -> DataFrame:
    """Compute the site's load count and tonnage in the `hours` before and after each alert.

    Subtracting the site's running totals at three cutoff times avoids a range join between alerts
    and events.
    """
    cutoffs = (
        alerts.select("alert_id", "site_id", "raised_at")
        .distinct()
        .selectExpr("*", "explode(array(-1, 0, 1)) AS side")
        .selectExpr("*", f"raised_at + side * INTERVAL {hours} HOURS AS moment")
    )
    before_sign_sql = "CASE side WHEN -1 THEN -1 WHEN 0 THEN 1 END"
    after_sign_sql = "CASE side WHEN 0 THEN -1 WHEN 1 THEN 1 END"
    return (
        cutoffs.join(
            _compute_totals_before(cutoffs, events), ["site_id", "moment"], "left"
        )
        .groupBy("alert_id", "site_id", "raised_at")
        .agg(
            F.expr(f"coalesce(sum({before_sign_sql} * loads), 0) AS loads_before"),
            sum_or_zero(f"{before_sign_sql} * tonnes").alias("tonnes_before"),
            F.expr(f"coalesce(sum({after_sign_sql} * loads), 0) AS loads_after"),
            sum_or_zero(f"{after_sign_sql} * tonnes").alias("tonnes_after"),
        )
    )
