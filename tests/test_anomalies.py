"""Test volume anomaly detection and logging against hand-computed results."""

from datetime import date

import pytest

from haulbook.operators import anomalies
from haulbook.plans import logs
from haulbook.sources.schemas import (
    ALERT_REQUEST,
    ANOMALY_LOG,
    AUDIT_ENTRY,
    AUDIT_LOG,
    EVENT_CHANGE,
    EXTRACTION_EVENT,
    MINE_SITE,
)
from tests.support.builders import (
    DIMENSIONS,
    SATURDAY,
    change,
    make_event,
    make_dataframe,
)
from tests.support.compare import collect_sorted_rows


def _make_load_events(spark, *quantities):
    return make_dataframe(
        spark,
        EXTRACTION_EVENT,
        [
            make_event(event_id, tonnes)
            for event_id, tonnes in enumerate(quantities, start=1)
        ],
    )


@pytest.mark.parametrize(
    ("tonnes", "logged"),
    [
        ((100, 100, 200), [(3, "Deviation  50.00% from 7-day avg")]),
        ((70, 130), []),
        ((70, "130.001"), [(2, "Deviation  30.00% from 7-day avg")]),
        ((10, 10, 100), [(3, "Deviation ######% from 7-day avg")]),
        ((0, 0, None), []),
    ],
)
def test_replay_baseline_uses_current_and_preceding_events(spark, tonnes, logged):
    assert (
        collect_sorted_rows(
            anomalies.replay_anomalies(_make_load_events(spark, *tonnes)),
            "event_id",
            "details",
        )
        == logged
    )


def test_detection_baseline_uses_full_7day_window(spark):
    events_df = _make_load_events(spark, 10, 10, 100)
    all_anomalies_df = anomalies.detect_anomalies(events_df, SATURDAY)
    filtered_anomalies_df = anomalies.detect_anomalies(
        events_df, SATURDAY, event_ids=events_df.where("event_id = 2")
    )
    assert collect_sorted_rows(all_anomalies_df, "event_id", "deviation_pct") == [
        (1, 75),
        (2, 75),
        (3, 150),
    ]
    assert collect_sorted_rows(filtered_anomalies_df, "event_id", "deviation_pct") == [
        (2, 75)
    ]


def test_7day_window_starts_at_midnight_and_has_no_upper_bound(spark):
    events = [
        make_event(1, 1000, "2025-06-20 23:59:59"),
        make_event(2, 10, "2025-06-21 00:00"),
        make_event(3, 30, "2025-07-10 00:00"),
    ]
    sites_df = make_dataframe(spark, MINE_SITE, DIMENSIONS[MINE_SITE])
    averages_df = anomalies.site_7day_avg(
        make_dataframe(spark, EXTRACTION_EVENT, events), sites_df, SATURDAY
    )
    assert collect_sorted_rows(averages_df) == [(1, 20), (2, 0), (3, 0)]


def test_arrival_baseline_includes_future_dated_events_and_excludes_stale_events(spark):
    events = [
        make_event(1, 1, "2025-06-20 08:00", recorded_at="2025-06-01 08:00"),
        make_event(2, 10, "2025-06-01 09:00"),
        make_event(3, 100, "2025-05-01 08:00", recorded_at="2025-06-08 08:00"),
        make_event(4, 1000, None, recorded_at="2025-06-09 08:00"),
        make_event(5, 10000, "2025-06-28 08:00"),
    ]
    baselines_df = anomalies.with_arrival_baseline(
        make_dataframe(spark, EXTRACTION_EVENT, events)
    )
    assert collect_sorted_rows(
        baselines_df, "event_id", "baseline_tonnes", "baseline_loads"
    ) == [
        (1, 1, 1),
        (2, 11, 2),
        (3, 11, 2),
        (4, 1, 1),
        (5, 10000, 1),
    ]
    recent_anomalies_df = anomalies.detect_arrival_anomalies(
        make_dataframe(spark, EXTRACTION_EVENT, events), recorded_from=date(2025, 6, 9)
    )
    assert collect_sorted_rows(recent_anomalies_df, "event_id", "deviation_pct") == [
        (4, 99900)
    ]
