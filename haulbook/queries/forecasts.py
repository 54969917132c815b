"""Queries for production trends, alternative forecasts and the accuracy of the standard forecast."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.analytics import accuracy, trends
from haulbook.functions.times import DayRange, days_before
from haulbook.operators.forecast import latest_weighted_mean
from haulbook.operators.production import compute_weighed_totals
from haulbook.queries import sql_parts as sql
from haulbook.queries.common import (
    HISTORY_START,
    SNAPSHOT_TIME,
    open_snapshot,
    compute_reported_tonnage,
)

_REPORTED = f"reported AS (SELECT * FROM {sql.daily_report()} WHERE report_date <= '2025-06-27')"
_WEIGHED = f"weighed AS (SELECT * FROM {sql.weighed_totals()} WHERE report_date <= '2025-06-27')"
_EARLIER_TOTALS = """earlier AS (
    SELECT h.*, r.report_date AS day, r.total_tonnes AS actual
    FROM reported r JOIN reported h ON h.site_id = r.site_id AND h.report_date < r.report_date)"""


def forecast_misses(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find days when a site's tonnage deviated by more than 30% from the forecast based on prior totals."""
    return accuracy.find_forecast_misses(
        compute_reported_tonnage(spark, data_dir, DayRange.completed(as_of))
    )


FORECAST_MISSES_SQL = f"""
WITH {_REPORTED}, {_EARLIER_TOTALS}
SELECT site_id, day AS report_date, predicted_tonnes, actual,
       {sql.divide_half_up("100 * CAST(actual - predicted_tonnes AS DECIMAL(24, 3))", "predicted_tonnes", 24, 2)}
           AS deviation_pct
FROM {sql.weighted_mean("earlier", by="site_id, day, actual")}
WHERE predicted_tonnes > 0 AND abs(actual - predicted_tonnes) > 0.3 * predicted_tonnes
"""


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backtest the forecast over the full history and return its error by site and horizon."""
    return accuracy.backtest_forecasts(
        compute_reported_tonnage(spark, data_dir, DayRange.completed(as_of))
    )


FORECAST_BACKTEST_SQL = f"""
WITH {_REPORTED},
known AS (
    SELECT h.*, r.report_date AS made_on
    FROM reported r JOIN reported h ON h.site_id = r.site_id AND h.report_date <= r.report_date)
SELECT site_id, CAST(report_date - made_on AS INTEGER) AS days_ahead, count(*) AS pairs,
       CAST(sum(predicted_tonnes - total_tonnes) AS DECIMAL(20, 3)) AS bias_tonnes,
       CAST(sum(abs(predicted_tonnes - total_tonnes)) AS DECIMAL(20, 3)) AS abs_error_tonnes,
       100 * sum(abs(predicted_tonnes - total_tonnes)) / nullif(sum(total_tonnes), 0) AS error_pct
FROM {sql.weighted_mean("known", by="site_id, made_on")} JOIN reported USING (site_id)
WHERE report_date - made_on BETWEEN 1 AND 7 GROUP BY 1, 2
"""


def forecast_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each site's forecast with a prediction interval based on its historical errors."""
    return accuracy.compute_forecast_intervals(
        compute_reported_tonnage(spark, data_dir, DayRange.completed(as_of))
    )


FORECAST_INTERVALS_SQL = f"""
WITH {_REPORTED}, {_EARLIER_TOTALS},
errors AS (
    SELECT site_id, actual - predicted_tonnes AS miss, count(*) OVER (PARTITION BY site_id) AS m,
           row_number() OVER (PARTITION BY site_id ORDER BY actual - predicted_tonnes) AS place
    FROM {sql.weighted_mean("earlier", by="site_id, day, actual")})
SELECT site_id, predicted_tonnes, count(miss) AS error_count,
       CAST(min(greatest(predicted_tonnes + miss, 0)) FILTER (10 * place >= m) AS DECIMAL(20, 3)) AS low_tonnes,
       CAST(min(greatest(predicted_tonnes + miss, 0)) FILTER (10 * place >= 9 * m) AS DECIMAL(20, 3)) AS high_tonnes
FROM {sql.weighted_mean("reported")} LEFT JOIN errors USING (site_id) GROUP BY 1, 2
"""


def forecast_history_tuning(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Select the lookback length that minimizes each site's forecast error."""
    return accuracy.tune_history_length(
        compute_reported_tonnage(spark, data_dir, DayRange.completed(as_of))
    )


BEST_HISTORY_LENGTH_SQL = f"""
WITH {_REPORTED}, {_EARLIER_TOTALS},
past_trials AS (SELECT *, unnest([3, 7, 14, 28]) AS k FROM earlier),
final_trials AS (SELECT *, unnest([3, 7, 14, 28]) AS k FROM reported),
errors AS (
    SELECT site_id, k, CAST(sum(abs(actual - predicted_tonnes)) AS DECIMAL(20, 3)) AS miss
    FROM {sql.weighted_mean("past_trials", by="site_id, k, day, actual", length="k")} GROUP BY ALL)
SELECT site_id, k AS best_length, miss AS best_error,
       max(miss) FILTER (k = 14) OVER (PARTITION BY site_id) AS default_error, predicted_tonnes
FROM errors JOIN {sql.weighted_mean("final_trials", by="site_id, k", length="k")} USING (site_id, k)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY miss, k) = 1
"""


def equipment_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast each machine's tonnage for its next working day using a weighted moving average."""
    totals = compute_weighed_totals(
        open_snapshot(spark, data_dir).events, DayRange.completed(as_of), by="equip_id"
    )
    return latest_weighted_mean(totals, by="equip_id")


EQUIPMENT_FORECAST_SQL = f"""
WITH worked AS (SELECT * FROM {sql.weighed_totals("equip_id")} WHERE report_date <= '2025-06-27')
SELECT * FROM {sql.weighted_mean("worked", by="equip_id")}
"""


def smoothed_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    first_day: date = HISTORY_START,
) -> DataFrame:
    """Forecast the next seven days for each site using Holt's linear trend method."""
    date_range = DayRange(first_day, days_before(as_of, 1))
    return trends.forecast_holt_linear(
        compute_weighed_totals(open_snapshot(spark, data_dir).events, date_range),
        date_range.last,
    )


SMOOTHED_TREND_FORECAST_SQL = f"""
WITH RECURSIVE {_WEIGHED},
states (site_id, day, level, trend) AS (
    SELECT site_id, min(report_date), CAST(arg_min(total_tonnes, report_date) AS DOUBLE), CAST(0 AS DOUBLE)
    FROM weighed WHERE report_date >= '2025-03-01' GROUP BY site_id
    UNION ALL
    SELECT site_id, day + 1, new_level, 0.1 * (new_level - level) + 0.9 * trend
    FROM (SELECT s.*, 0.3 * CAST(coalesce(total_tonnes, 0) AS DOUBLE) + 0.7 * (level + trend) AS new_level
          FROM states s LEFT JOIN weighed w ON w.site_id = s.site_id AND report_date = day + 1
          WHERE day < '2025-06-27'))
SELECT site_id, day + h AS forecast_date, greatest(level + h * trend, 0) AS predicted_tonnes
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS h FROM states WHERE day = '2025-06-27')
"""


def production_level_shift(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect the strongest change point in each site's mean daily production."""
    return trends.detect_level_shift(
        compute_weighed_totals(
            open_snapshot(spark, data_dir).events, DayRange.completed(as_of)
        )
    )


LEVEL_SHIFT_SQL = f"""
WITH {_WEIGHED},
pieces AS (
    SELECT site_id, s.report_date AS shift_date, w.report_date >= s.report_date AS is_later,
           count(*) AS n, avg(w.total_tonnes) AS mean, count(*) * var_pop(w.total_tonnes) AS squares
    FROM weighed s JOIN weighed w USING (site_id) GROUP BY ALL HAVING count(*) >= 7)
SELECT site_id, shift_date, arg_min(mean, is_later) AS mean_before, arg_max(mean, is_later) AS mean_after
FROM pieces GROUP BY site_id, shift_date HAVING count(*) = 2
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY sum(squares), shift_date) = 1
"""


def site_trend_fit(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fit a linear trend to each site's daily production."""
    totals = compute_weighed_totals(
        open_snapshot(spark, data_dir).events, DayRange.completed(as_of)
    )
    return trends.fit_linear_trend(totals, as_of.date())


SITE_TREND_SQL = f"""
WITH {_WEIGHED}
SELECT site_id, count(*) AS day_count, covar_pop(x, y) / var_pop(x) AS slope_per_day,
       avg(y) - avg(x) * covar_pop(x, y) / var_pop(x) AS tonnes_today,
       CASE WHEN min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM (SELECT site_id, report_date - DATE '2025-06-28' AS x, total_tonnes AS y FROM weighed)
GROUP BY site_id HAVING count(*) >= 2
"""
