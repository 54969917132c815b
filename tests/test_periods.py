"""Tests for multiple feeds writing to one warehouse against a row-by-row reference implementation."""

from datetime import date

import pytest
from haulbook.queries.amendments import audit_event_writes
from haulbook.queries.recording import bulk_load, load_and_regrade
from tests.support.builders import SATURDAY, change, request, sample, write_snapshot
from tests.support.compare import assert_same_rows, read_records, run_with_schema_check
from tests.support.period_by_hand import ReferencePeriod

ALLOWED = ("DML", "ALLOWED", "DML operation completed successfully")
DENIED = (
    "BATCH_CHECK",
    "DENIED",
    "DML operations are not allowed today (weekday/holiday)",
)


def test_loaded_assays_update_grades_but_not_tonnage(spark, data_dir):
    period = ReferencePeriod(read_records(data_dir))
    before = period.report(SATURDAY.date())
    period.load()
    after = period.report(SATURDAY.date())
    expected = [
        (
            *key,
            old_row["tonnes"],
            after[key]["grade"],
            after[key]["samples"] - old_row["samples"],
        )
        for key, old_row in before.items()
    ]
    assert_same_rows(run_with_schema_check(load_and_regrade, spark, data_dir), expected)


def test_empty_load_file_has_no_outcomes(spark, tmp_path):
    assert run_with_schema_check(
        bulk_load, spark, write_snapshot(tmp_path, {})
    ).isEmpty()


def test_all_four_write_paths_share_one_audit_trail_on_partitioned_events(
    spark, awkward_dir, partitioned_dir
):
    period = ReferencePeriod(read_records(awkward_dir))
    expected = []
    for stage in (period.load, period.correct, period.change, period.request):
        stage()
    for audit_id, (*write_fields, user, row_count) in enumerate(
        period.trail, start=4000
    ):
        (operation, *outcome), row_id = (
            (DENIED, None) if row_count is None else (ALLOWED, f"rows={row_count}")
        )
        expected.append(
            (
                audit_id,
                *write_fields,
                user or None,
                operation,
                "EXTRACTION_EVENT",
                row_id,
                *outcome,
            )
        )
    assert_same_rows(
        run_with_schema_check(audit_event_writes, spark, partitioned_dir), expected
    )
