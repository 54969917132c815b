"""Production trend analysis by site. The input is `total_tonnes` per `site_id` and `report_date`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import float_ratio
from haulbook.functions.times import date_sql
from haulbook.operators.forecast import HORIZON_DAYS

# Relative tolerance for treating split gains as tied, to allow for floating-point rounding error.
_TIE_TOLERANCE = 1e-14


def detect_level_shift(daily_totals: DataFrame, min_segment_size: int = 7) -> DataFrame:
    """Find the change point that splits each site's series into two segments with the least squared error.

    This is equivalent to maximizing the between-segment sum of squares, which is computed for all candidate
    dates at once from running totals. Ties resolve to the earliest date.
    """
    preceding_window = "OVER (PARTITION BY site_id ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    site_window = "OVER (PARTITION BY site_id)"
    splits = (
        daily_totals.selectExpr(
            "site_id",
            "report_date AS shift_date",
            f"count(*) {preceding_window} AS days_before",
            f"sum(total_tonnes) {preceding_window} AS tonnes_before",
            f"count(*) {site_window} - count(*) {preceding_window} AS days_after",
            f"sum(total_tonnes) {site_window} - sum(total_tonnes) {preceding_window} AS tonnes_after",
        )
        .where(f"least(days_before, days_after) >= {min_segment_size}")
        .selectExpr(
            "*",
            "pow(tonnes_before * days_after - tonnes_after * days_before, 2) / (days_before * days_after) AS gain",
        )
    )
    return (
        splits.selectExpr(
            "*", f"gain >= max(gain) {site_window} * (1 - {_TIE_TOLERANCE}D) AS is_best"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY site_id ORDER BY is_best DESC, shift_date) AS choice",
        )
        .where("choice = 1")
        .select(
            "site_id",
            "shift_date",
            float_ratio("tonnes_before", "days_before").alias("mean_before"),
            float_ratio("tonnes_after", "days_after").alias("mean_after"),
        )
    )


def fit_linear_trend(daily_totals: DataFrame, today: date) -> DataFrame:
    """Fit a least-squares line to each site's totals and return the daily slope and fitted value for `today`."""
    return (
        daily_totals.selectExpr(
            "site_id",
            f"datediff(report_date, {date_sql(today)}) AS x",
            "total_tonnes AS y",
        )
        .groupBy("site_id")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("regr_slope(y, x) AS slope_per_day"),
            F.expr("regr_intercept(y, x) AS tonnes_today"),
            F.expr("IF(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared"),
        )
        .where("day_count >= 2")
    )


def forecast_holt_linear(
    daily_totals: DataFrame,
    last_day: date,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast with Holt's linear smoothing of each site's history through `last_day`, filling missing days with 0.

    The recurrence is evaluated over one array per site, whose size is bounded by the number of calendar days.
    """
    last_day_sql = date_sql(last_day)
    residual_sql = (
        "(coalesce(try_element_at(tonnes_on, day), 0D) - state.level - state.trend)"
    )
    final_state_sql = f"""aggregate(
        filter(sequence(first_day, {last_day_sql}), day -> day > first_day),
        named_struct('level', tonnes_on[first_day], 'trend', 0D),
        (state, day) -> named_struct(
            'level', state.level + state.trend + {level_weight}D * {residual_sql},
            'trend', state.trend + {level_weight}D * {trend_weight}D * {residual_sql}))"""
    return (
        daily_totals.where(f"report_date <= {last_day_sql}")
        .groupBy("site_id")
        .agg(
            F.expr("min(report_date) AS first_day"),
            F.expr(
                "map_from_entries(collect_list(struct(report_date, CAST(total_tonnes AS DOUBLE)))) AS tonnes_on"
            ),
        )
        .selectExpr("site_id", f"{final_state_sql} AS final")
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS ahead")
        .selectExpr(
            "site_id",
            f"date_add({last_day_sql}, ahead) AS forecast_date",
            "greatest(final.level + ahead * final.trend, 0D) AS predicted_tonnes",
        )
    )
