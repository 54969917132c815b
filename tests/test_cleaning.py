"""Tests for merging duplicate events and reconciling the anomaly log with changed events."""

from datetime import date

import pytest
from haulbook.plans.cleaning import MERGED_ENTRY, merge_double_entries
from haulbook.queries.amendments import reconcile_anomaly_log
from haulbook.sources import schemas
from tests.support.builders import change, sample
from tests.support.calls_by_hand import compute_expected_anomaly
from tests.support.changes_by_hand import simulate_changes
from tests.support.compare import assert_same_rows, read_records, run_with_schema_check


def test_reconciliation_matches_per_event_checks_before_and_after_changes(
    spark, data_dir
):
    def evaluate_anomalies(events):
        sorted_events = sorted(
            events, key=lambda row: (row["recorded_at"], row["event_id"])
        )
        evaluated = (
            (row, compute_expected_anomaly(row, sorted_events[: index + 1]))
            for index, row in enumerate(sorted_events)
        )
        return {row["event_id"]: (row["site_id"], *result) for row, result in evaluated}

    records, expected = read_records(data_dir), []
    before = evaluate_anomalies(records[schemas.EXTRACTION_EVENT])
    after = evaluate_anomalies(simulate_changes(records).events.values())
    for event_id, (site_id, _, _) in (before | after).items():
        (_, old_value, was_flagged), (_, new_value, is_flagged) = (
            results.get(event_id, [None] * 3) for results in (before, after)
        )
        outcome = (
            ("confirmed" if was_flagged else "new")
            if is_flagged
            else ("cleared" if event_id in after else "orphaned")
        )
        expected += (
            [(event_id, site_id, outcome, old_value, new_value)]
            if was_flagged or is_flagged
            else []
        )
    assert_same_rows(
        run_with_schema_check(reconcile_anomaly_log, spark, data_dir), expected
    )
