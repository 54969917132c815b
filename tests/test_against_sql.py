"""Compare every query expressible in plain SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from haulbook.queries import (
    amendments,
    assays,
    bookkeeping,
    flags,
    fleet,
    forecasts,
    logs,
    output,
    quality,
    recording,
    reports,
    streams,
)
from tests.support.builders import LOW_THRESHOLD_CONF, settings
from tests.support.compare import assert_matches_sql, run_with_schema_check

REFERENCE_SQL = {
    reports.publish_load_facts: reports.LOAD_FACTS_SQL,
    reports.production_trend: reports.PRODUCTION_TREND_SQL,
    reports.production_by_site: reports.PRODUCTION_BY_SITE_SQL,
    reports.forecast_vs_actual: reports.FORECAST_VS_ACTUAL_SQL,
    reports.top_crews: reports.TOP_CREWS_SQL,
    reports.equipment_utilization: reports.EQUIPMENT_UTILIZATION_SQL,
    reports.anomaly_summary: reports.ANOMALY_SUMMARY_SQL,
    reports.recent_audit: reports.RECENT_AUDIT_SQL,
    recording.record_extractions: recording.REQUEST_OUTCOMES_SQL,
    recording.operation_allowed: recording.OPERATION_ALLOWED_SQL,
    recording.record_samples: recording.DELIVERY_OUTCOMES_SQL,
    recording.refresh_avg_grade: recording.REFRESHED_GRADES_SQL,
    recording.assign_ids: recording.NEW_EVENT_IDS_SQL,
    amendments.change_statement_outcomes: amendments.STATEMENT_OUTCOMES_SQL,
    amendments.apply_event_changes: amendments.CHANGED_EVENTS_SQL,
    amendments.reports_after_changes: amendments.REPORTS_AFTER_CHANGES_SQL,
    amendments.event_version_history: amendments.EVENT_VERSIONS_SQL,
    amendments.reconcile_anomaly_log: amendments.ANOMALY_REVIEW_SQL,
    amendments.update_matching: amendments.CORRECTED_EVENTS_SQL,
    amendments.merge_double_entries: amendments.MERGED_DOUBLE_ENTRIES_SQL,
    logs.site_7day_avg: logs.SITE_7DAY_AVG_SQL,
    logs.detect_anomalies: logs.CURRENT_ANOMALIES_SQL,
    logs.replay_anomalies: logs.REPLAYED_ANOMALIES_SQL,
    logs.create_alerts: logs.LOGGED_ALERTS_SQL,
    logs.log_audit: logs.LOGGED_AUDIT_ENTRIES_SQL,
    logs.audit_statements: logs.STATEMENT_AUDIT_SQL,
    quality.check_not_null: quality.MISSING_VALUES_SQL,
    quality.check_ranges: quality.OUT_OF_RANGE_VALUES_SQL,
    quality.check_types: quality.OVERSIZED_VALUES_SQL,
    quality.check_primary_key: quality.REPEATED_KEYS_SQL,
    quality.check_foreign_keys: quality.ORPHANS_SQL,
    output.daily_report_true_tonnage: output.TRUE_TONNAGE_SQL,
    output.site_dashboard: output.SITE_DASHBOARD_SQL,
    output.production_rollup: output.PRODUCTION_ROLLUP_SQL,
    output.production_to_date: output.PRODUCTION_TO_DATE_SQL,
    output.material_mix: output.MATERIAL_MIX_SQL,
    output.report_gaps: output.REPORT_GAPS_SQL,
    forecasts.forecast_misses: forecasts.FORECAST_MISSES_SQL,
    forecasts.forecast_backtest: forecasts.FORECAST_BACKTEST_SQL,
    forecasts.forecast_intervals: forecasts.FORECAST_INTERVALS_SQL,
    forecasts.forecast_history_tuning: forecasts.BEST_HISTORY_LENGTH_SQL,
    forecasts.equipment_forecast: forecasts.EQUIPMENT_FORECAST_SQL,
    forecasts.smoothed_trend_forecast: forecasts.SMOOTHED_TREND_FORECAST_SQL,
    forecasts.production_level_shift: forecasts.LEVEL_SHIFT_SQL,
    forecasts.site_trend_fit: forecasts.SITE_TREND_SQL,
    fleet.equipment_mismatches: fleet.EQUIPMENT_MISMATCHES_SQL,
    fleet.fleet_idle_time: fleet.FLEET_IDLE_TIME_SQL,
    fleet.equipment_work_runs: fleet.WORK_RUNS_SQL,
    fleet.crew_shift_productivity: fleet.CREW_PRODUCTIVITY_SQL,
    assays.contained_metal: assays.CONTAINED_METAL_SQL,
    assays.assay_coverage: assays.ASSAY_COVERAGE_SQL,
    assays.assay_technician_bias: assays.TECHNICIAN_BIAS_SQL,
    flags.anomaly_rate_by_equipment: flags.ANOMALY_RATE_SQL,
    flags.anomaly_streaks: flags.ANOMALY_STREAKS_SQL,
    flags.anomaly_threshold_sweep: flags.THRESHOLD_SWEEP_SQL,
    flags.trimmed_site_baseline: flags.TRIMMED_BASELINE_SQL,
    flags.alert_production_impact: flags.ALERT_IMPACT_SQL,
    bookkeeping.late_event_restatement: bookkeeping.LATE_RESTATEMENTS_SQL,
    bookkeeping.double_entries: bookkeeping.DOUBLE_ENTRIES_SQL,
    bookkeeping.feed_quality_by_user: bookkeeping.FEED_QUALITY_SQL,
    bookkeeping.denied_write_bursts: bookkeeping.DENIED_BURSTS_SQL,
    streams.stream_ingest: streams.ACCEPTED_REQUESTS_SQL,
    streams.stream_anomalies: streams.ARRIVAL_ANOMALIES_SQL,
    streams.stream_grade_refresh: streams.REGRADED_HISTORY_SQL,
    streams.stream_event_changes: streams.NAMED_EVENTS_SQL,
    streams.stream_live_store: streams.CALL_VERDICTS_SQL,
    streams.stream_alerts: streams.ALERT_LOG_SQL,
    streams.stream_audit_log: streams.AUDIT_LOG_SQL,
    streams.stream_daily_report: streams.DAILY_REPORT_SQL,
    streams.stream_forecast_refresh: streams.COMPLETED_DAYS_FORECAST_SQL,
    streams.stream_site_throughput: streams.SITE_THROUGHPUT_SQL,
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Run the selected comparisons on one snapshot concurrently, since a small query leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_queries = [
        case["query"]
        for case in reversed(cases)
        if case["comparisons"] == request.param
    ]

    def compare(query):
        assert_matches_sql(
            run_with_schema_check(query, spark, data_dir),
            data_dir,
            REFERENCE_SQL[query],
        )

    with settings(
        spark, LOW_THRESHOLD_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
