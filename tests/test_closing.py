"""Tests for the daily report and forecast against manually calculated results."""

from datetime import date

import pytest
from haulbook.operators.production import build_daily_report
from haulbook.sources.schemas import (
    EXTRACTION_EVENT,
    FORECAST_7DAY,
    LAB_SAMPLE,
    PRODUCTION_DAILY,
)
from tests.support.builders import SATURDAY, make_event, make_dataframe, sample
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize(("count_events_once", "tonnes"), [(False, 250), (True, 150)])
def test_event_is_counted_per_assay_unless_count_events_once_is_set(
    spark, count_events_once, tonnes
):
    events_df = make_dataframe(
        spark,
        EXTRACTION_EVENT,
        [
            make_event(1, 100),
            make_event(2, 50),
            make_event(3, None, site_id=2),
            make_event(4, 9, None),
        ],
    )
    samples_df = make_dataframe(spark, LAB_SAMPLE, [sample(1, 1, 2), sample(2, 1, 4)])
    report_df = build_daily_report(
        events_df, samples_df, SATURDAY, count_events_once=count_events_once
    )
    assert collect_sorted_rows(report_df, "site_id", "total_tonnes", "avg_grade") == [
        (1, tonnes, 3),
        (2, 0, 0),
    ]
