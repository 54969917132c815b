"""Tests that physical plans are suitable for large and skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from haulbook.functions.times import DayRange
from haulbook.operators.anomalies import replay_anomalies
from haulbook.operators.ingest import validate_deliveries
from haulbook.operators.joins import materialize_lookup
from haulbook.plans.records import read_events_and_samples
from haulbook.queries import (
    bookkeeping,
    flags,
    fleet,
    forecasts,
    logs,
    output,
    quality,
    recording,
    reports,
)
from haulbook.queries.common import open_snapshot, create_working_copy
from haulbook.session import BROADCAST_ROWS
from haulbook.sources.schemas import EXTRACTION_EVENT, SAMPLE_DELIVERY
from tests.support.builders import make_event, make_dataframe, sample, settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.production_trend,
        reports.anomaly_summary,
        recording.assign_ids,
        recording.operation_allowed,
        recording.typed_scan,
        quality.check_foreign_keys,
        logs.replay_anomalies,
        output.production_to_date,
        output.report_gaps,
        forecasts.forecast_backtest,
        forecasts.smoothed_trend_forecast,
        fleet.approx_active_counts,
        flags.alert_production_impact,
        bookkeeping.double_entries,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )


def test_reports_push_down_time_filter_and_prune_columns(spark, sample_dir, plan_of):
    plan = plan_of(reports.top_crews(spark, sample_dir))
    assert "GreaterThanOrEqual(event_time,2025-06-14T00:00)" in plan
    assert (
        "ReadSchema: struct<crew_id:bigint,event_time:timestamp_ntz,quantity_tonnes:decimal(12,3)>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_single_day_report_skips_other_days_and_older_samples(
    spark, sample_dir, plan_of
):
    _, warehouse = create_working_copy(spark, sample_dir)
    events_df, samples_df = read_events_and_samples(
        warehouse.view(), DayRange(date(2025, 6, 27), date(2025, 6, 27))
    )
    assert "GreaterThanOrEqual(_day,2025-06-27)" in plan_of(events_df)
    assert "GreaterThanOrEqual(event_id,ScalarSubquery" in plan_of(samples_df)


def test_window_for_skewed_site_and_day_is_partitioned_by_slice(
    spark, awkward_dir, tight_limits, plan_of
):
    plan = plan_of(replay_anomalies(open_snapshot(spark, awkward_dir).events))
    assert re.search(
        r"windowspecdefinition\(site_id#\w+, _arrival_date#\w+, _slice#\w+, event_time",
        plan,
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, limit, is_broadcast):
    with settings(spark, NO_AUTOMATIC_BROADCAST | {BROADCAST_ROWS.setting: limit}):
        plan = plan_of(
            spark.range(1000).join(materialize_lookup(spark.range(10)), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_delivery_validation_uses_aqe_skew_join_for_hot_event_id(spark, plan_of):
    events_df = make_dataframe(
        spark, EXTRACTION_EVENT, [make_event(event_id, 1) for event_id in range(3000)]
    )
    deliveries_df = make_dataframe(
        spark,
        SAMPLE_DELIVERY,
        [sample(n, n if n % 3 else 0, n / 1000) for n in range(30_000)],
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, NO_AUTOMATIC_BROADCAST | skew_join_conf):
        validated_df = validate_deliveries(deliveries_df, events_df)
        validated_df.collect()
    assert "skew=true" in plan_of(validated_df)
