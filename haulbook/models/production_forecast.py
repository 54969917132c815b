"""A production forecast trained across all sites, and its evaluation on a holdout week.

A site's tonnage is modelled as level x calendar x activity:

- the *calendar* factor is the typical tonnage across all sites for that weekday, adjusted for holidays;
- the *level* is the site's recent tonnage per unit of calendar factor, including idle days;
- the *activity* factor is the median ratio of actual tonnage to level x calendar over all past forecasts
  for sites with similar regularity and idle time. It captures that a site idle for two weeks tends to
  stay idle, and that a site active one day a week most likely produces nothing on a given day.

All steps after the first aggregation operate on one row per site and day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.times import DayRange, date_sql
from haulbook.models.quantiles import compute_shrunk_medians
from haulbook.operators.forecast import HORIZON_DAYS, latest_weighted_mean
from haulbook.operators.production import REPORT_KEY, compute_weighed_totals
from haulbook.sources.scratch import pin

_BY_DATE = "PARTITION BY site_id ORDER BY report_date"
# Trailing window sizes in days. The level sums over all of them, so the latest week has the highest weight.
_LEVEL_SPANS = (7, 14, 28)
_REGULARITY_BANDS = 8
_MAX_IDLE_BAND = 4


def _build_site_date_spine(
    daily_totals: DataFrame, holidays: DataFrame, last_day: date
) -> DataFrame:
    """Return one row per site and day from its first report to `last_day`, with `tonnes`, `weekday` and `is_holiday`."""
    return (
        daily_totals.groupBy("site_id")
        .agg(
            F.expr("min(report_date) AS opened"),
            F.expr("median(nullif(total_tonnes, 0)) AS usual_day"),
        )
        .selectExpr(
            "*", f"explode(sequence(opened, {date_sql(last_day)})) AS report_date"
        )
        .join(daily_totals, REPORT_KEY, "left")
        .join(holidays, F.expr("report_date = holiday_date"), "left")
        .selectExpr(
            *REPORT_KEY,
            "usual_day",
            "coalesce(total_tonnes, 0) AS tonnes",
            "weekday(report_date) AS weekday",
            "holiday_date IS NOT NULL AS is_holiday",
        )
    )


def _with_calendar_factor(site_days: DataFrame) -> DataFrame:
    """Add the `calendar` factor, computed from medians over dates with positive production."""
    active_days = (
        site_days.groupBy("report_date", "weekday", "is_holiday")
        .agg(F.expr("CAST(sum(tonnes) AS DOUBLE) / count(*) AS per_site"))
        .where("per_site > 0")
    )
    weekday_medians = (
        active_days.where("NOT is_holiday")
        .groupBy("weekday")
        .agg(F.expr("median(per_site) AS usual"))
    )
    holiday_factors = (
        active_days.join(weekday_medians, "weekday")
        .groupBy("is_holiday")
        .agg(F.expr("median(per_site / usual) AS share"))
    )
    return (
        site_days.join(weekday_medians, "weekday", "left")
        .join(holiday_factors, "is_holiday", "left")
        .selectExpr(
            *site_days.columns, "coalesce(usual, 0) * coalesce(share, 1) AS calendar"
        )
    )


def _build_rolling_forecasts(
    site_days: DataFrame, horizon: int, cap_multiplier: float
) -> DataFrame:
    """Return level x calendar forecasts and actuals for the `horizon` days following each site and day."""

    def trailing_sum_sql(column: str) -> str:
        return " + ".join(
            f"sum({column}) OVER ({_BY_DATE} ROWS {span - 1} PRECEDING)"
            for span in _LEVEL_SPANS
        )

    active_ratio = f"avg(IF(tonnes > 0, 1, 0)) OVER ({_BY_DATE} ROWS {max(_LEVEL_SPANS) - 1} PRECEDING)"
    days_idle = f"datediff(report_date, max(IF(tonnes > 0, report_date, NULL)) OVER ({_BY_DATE}))"
    horizon_window = (
        f"OVER ({_BY_DATE} ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)"
    )
    return (
        site_days.selectExpr(
            "*", f"least(tonnes, {cap_multiplier} * usual_day) AS counted"
        )
        .selectExpr(
            *REPORT_KEY,
            f"coalesce(try_divide({trailing_sum_sql('counted')}, {trailing_sum_sql('calendar')}), 0) AS level",
            f"floor({active_ratio} * {_REGULARITY_BANDS}) AS regularity",
            f"least(floor(log2({days_idle} + 1)), {_MAX_IDLE_BAND}) AS idleness",
            f"collect_list(struct(report_date AS forecast_date, tonnes, calendar)) {horizon_window} AS coming",
        )
        .selectExpr(*REPORT_KEY, "level", "regularity", "idleness", "inline(coming)")
        .selectExpr("*", "level * calendar AS plain")
    )


def forecast_production(
    daily_totals: DataFrame,
    holidays: DataFrame,
    first_day: date,
    horizon: int = HORIZON_DAYS,
    cap_multiplier: float = 4,
    prior_weight: float = 7,
) -> DataFrame:
    """Return `predicted_tonnes` per site for `horizon` days from `first_day`, using only totals before that day.

    When computing a site's level, daily tonnage is capped at `cap_multiplier` times its median on active days, so
    one mistyped load does not inflate a month of forecasts. Activity factors are shrunk towards 1, with
    `prior_weight` acting as a pseudo-count of exact forecasts.
    """
    cutoff = date_sql(first_day)
    activity_key = ["regularity", "idleness"]
    history = daily_totals.where(f"report_date < {cutoff}")
    site_days = pin(
        _build_site_date_spine(
            history, holidays, first_day + timedelta(days=horizon - 1)
        )
    )
    forecasts = _build_rolling_forecasts(
        _with_calendar_factor(site_days), horizon, cap_multiplier
    )
    past_forecasts = forecasts.where(f"forecast_date < {cutoff}")
    activity_factors = compute_shrunk_medians(
        past_forecasts, activity_key, "try_divide(tonnes, plain)", prior_weight
    )
    return (
        forecasts.where(f"report_date = date_sub({cutoff}, 1)")
        .join(activity_factors, activity_key, "left")
        .selectExpr(
            "site_id",
            "forecast_date",
            "greatest(plain * coalesce(factor, 1), 0D) AS predicted_tonnes",
        )
    )


def evaluate_holdout_week(
    events: DataFrame, holidays: DataFrame, first_day: date
) -> DataFrame:
    """Return the model forecast, weighted-mean baseline and actual tonnage for the week starting on `first_day`."""
    key = ["site_id", "forecast_date"]
    daily_totals = pin(
        compute_weighed_totals(
            events, DayRange(last=first_day + timedelta(days=HORIZON_DAYS - 1))
        )
    )
    baselines = latest_weighted_mean(
        daily_totals.where(f"report_date < {date_sql(first_day)}")
    )
    return (
        forecast_production(daily_totals, holidays, first_day)
        .join(
            baselines.selectExpr("site_id", "predicted_tonnes AS baseline_tonnes"),
            "site_id",
        )
        .join(
            daily_totals.withColumnRenamed("report_date", "forecast_date"), key, "left"
        )
        .selectExpr(
            *key,
            "coalesce(total_tonnes, 0) AS actual_tonnes",
            "baseline_tonnes",
            "predicted_tonnes",
        )
    )
