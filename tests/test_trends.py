"""Tests for trend analysis on ties and constant series, which rarely occur in the sample data."""

from datetime import date, timedelta

import pytest

from haulbook.analytics.trends import (
    detect_level_shift,
    forecast_holt_linear,
    fit_linear_trend,
)
from haulbook.sources.schemas import PRODUCTION_DAILY
from tests.support.builders import make_dataframe
from tests.support.compare import collect_rows, collect_sorted_rows

FIRST_DAY = date(2025, 6, 1)


def _make_daily_production(spark, totals):
    days = [FIRST_DAY + timedelta(days=offset) for offset in range(len(totals))]
    rows = [
        {"site_id": 1, "report_date": day, "total_tonnes": total}
        for day, total in zip(days, totals)
    ]
    return make_dataframe(spark, PRODUCTION_DAILY, rows)


@pytest.mark.parametrize(
    ("totals", "shift_days"),
    [
        ([10] * 9 + [20] * 8, [10]),
        (["0.1"] * 20, [8]),
        (["0.1"] * 8 + ["7.3"] * 5 + ["0.1"] * 8, [9]),
        ([10] * 6 + [20] * 7, []),
    ],
    ids=["a step", "flat", "two equal splits", "too short"],
)
def test_level_shift_selects_earliest_optimal_split(spark, totals, shift_days):
    assert [
        day.day
        for (day,) in collect_rows(
            detect_level_shift(_make_daily_production(spark, totals)), "shift_date"
        )
    ] == shift_days


def test_linear_trend_has_null_r_squared_for_constant_series(spark):
    assert collect_rows(
        fit_linear_trend(_make_daily_production(spark, ["0.1"] * 3), date(2025, 6, 28))
    ) == [(1, 3, 0, 0.1, None)]


def test_holt_forecast_declines_after_idle_days_and_is_clipped_at_zero(spark):
    forecast_df = forecast_holt_linear(
        _make_daily_production(spark, [100]), date(2025, 6, 2), horizon=30
    )
    predicted = [
        tonnes
        for _, tonnes in collect_sorted_rows(
            forecast_df, "forecast_date", "predicted_tonnes"
        )
    ]
    assert predicted == pytest.approx(
        [max(70 - 3 * days_ahead, 0) for days_ahead in range(1, 31)]
    )
