"""Accuracy metrics for the weighted forecast. The input is `total_tonnes` per `site_id` and `report_date`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import (
    PERCENT,
    TOTAL_TONNES,
    float_ratio,
    rounded_ratio,
    sum_or_zero,
)
from haulbook.operators.anomalies import THRESHOLD_PCT
from haulbook.operators.forecast import (
    HISTORY_DAYS,
    HORIZON_DAYS,
    with_rolling_forecasts,
)

_SITE_DATE_WINDOW = "PARTITION BY site_id ORDER BY report_date"


def _previous_forecast_sql(forecast_col: str) -> str:
    return f"lag({forecast_col}) OVER ({_SITE_DATE_WINDOW})"


def find_forecast_misses(
    daily_totals: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Find days whose total deviates by more than `threshold_pct` from the forecast based on prior site totals."""
    return (
        with_rolling_forecasts(daily_totals, forecast=HISTORY_DAYS)
        .selectExpr(
            "site_id",
            "report_date",
            f"{_previous_forecast_sql('forecast')} AS predicted_tonnes",
            "total_tonnes AS actual",
        )
        .where(
            f"predicted_tonnes > 0 AND abs(actual - predicted_tonnes) * 100 > {threshold_pct} * predicted_tonnes"
        )
        .withColumn(
            "deviation_pct",
            rounded_ratio(
                "(actual - predicted_tonnes) * 100", "predicted_tonnes", PERCENT
            ),
        )
    )


def backtest_forecasts(
    daily_totals: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest a forecast from every report date and aggregate the errors by site and days ahead."""
    horizon_window = (
        f"OVER ({_SITE_DATE_WINDOW} RANGE BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)"
    )
    actuals_sql = f"collect_list(struct(report_date AS due_on, total_tonnes AS actual)) {horizon_window}"
    return (
        with_rolling_forecasts(daily_totals, forecast=HISTORY_DAYS)
        .selectExpr("site_id", "report_date", "forecast", f"{actuals_sql} AS outcomes")
        .selectExpr("*", "inline(outcomes)")
        .groupBy("site_id", F.expr("datediff(due_on, report_date) AS days_ahead"))
        .agg(
            F.expr("count(*) AS pairs"),
            sum_or_zero("forecast - actual").alias("bias_tonnes"),
            sum_or_zero("abs(forecast - actual)").alias("abs_error_tonnes"),
            float_ratio("sum(abs(forecast - actual)) * 100", "sum(actual)").alias(
                "error_pct"
            ),
        )
    )


def compute_forecast_intervals(
    daily_totals: DataFrame, low_pct: int = 10, high_pct: int = 90
) -> DataFrame:
    """Return each site's forecast with a prediction interval based on percentiles of its historical errors."""

    def bound_sql(percentile: int) -> str:
        error_sql = (
            f"get(errors, CAST((size(errors) * {percentile} + 99) DIV 100 - 1 AS INT))"
        )
        tonnes_sql = (
            f"IF(size(errors) > 0, greatest(predicted_tonnes + {error_sql}, 0), NULL)"
        )
        return f"CAST({tonnes_sql} AS {TOTAL_TONNES.simpleString()})"

    return (
        with_rolling_forecasts(daily_totals, forecast=HISTORY_DAYS)
        .selectExpr(
            "*", f"total_tonnes - {_previous_forecast_sql('forecast')} AS error"
        )
        .groupBy("site_id")
        .agg(
            F.expr("max_by(forecast, report_date) AS predicted_tonnes"),
            F.expr("sort_array(collect_list(error)) AS errors"),
        )
        .selectExpr(
            "site_id",
            "predicted_tonnes",
            "CAST(size(errors) AS BIGINT) AS error_count",
            f"{bound_sql(low_pct)} AS low_tonnes",
            f"{bound_sql(high_pct)} AS high_tonnes",
        )
    )


def tune_history_length(
    daily_totals: DataFrame, lengths: Sequence[int] = (3, 7, 14, 28)
) -> DataFrame:
    """Return each site's history length with the lowest total absolute error (shortest on ties) and its forecast."""
    all_lengths = sorted({*lengths, HISTORY_DAYS})
    error_exprs = [
        f"abs(total_tonnes - {_previous_forecast_sql(f'forecast_{length}')}) AS error_{length}"
        for length in all_lengths
    ]
    candidates_sql = ", ".join(
        f"struct(sum(error_{length}) AS error, {length} AS length, max_by(forecast_{length}, report_date) AS forecast)"
        for length in lengths
    )
    tonnes_type = TOTAL_TONNES.simpleString()
    return (
        with_rolling_forecasts(
            daily_totals, **{f"forecast_{length}": length for length in all_lengths}
        )
        .selectExpr("*", *error_exprs)
        .groupBy("site_id")
        .agg(
            F.expr(f"array_min(array({candidates_sql})) AS best"),
            F.expr(f"sum(error_{HISTORY_DAYS}) AS default_error"),
        )
        .where("default_error IS NOT NULL")
        .selectExpr(
            "site_id",
            "best.length AS best_length",
            f"CAST(best.error AS {tonnes_type}) AS best_error",
            f"CAST(default_error AS {tonnes_type}) AS default_error",
            "best.forecast AS predicted_tonnes",
        )
    )
