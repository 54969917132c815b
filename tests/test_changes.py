"""Tests for change feed processing against a row-by-row reference implementation."""

import random
from collections import Counter
from datetime import date

import pytest
from haulbook.queries import amendments, streams
from haulbook.sources.schemas import (
    AUDIT_LOG,
    EVENT_CHANGE,
    EXTRACTION_EVENT,
    LAB_SAMPLE,
    PRODUCTION_DAILY,
)
from tests.support.builders import (
    DIMENSIONS,
    SATURDAY,
    change,
    make_event,
    sample,
    write_snapshot,
)
from tests.support.changes_by_hand import simulate_changes
from tests.support.compare import assert_same_rows, read_records, run_with_schema_check


def _compute_expected_outcomes(data_dir):
    return [
        (statement_id, *outcome)
        for statement_id, outcome in simulate_changes(
            read_records(data_dir)
        ).outcomes.items()
    ]


def test_statement_outcomes(spark, data_dir):
    assert_same_rows(
        run_with_schema_check(amendments.change_statement_outcomes, spark, data_dir),
        _compute_expected_outcomes(data_dir),
    )


def test_final_events(spark, data_dir):
    result_df = run_with_schema_check(amendments.apply_event_changes, spark, data_dir)
    events = simulate_changes(read_records(data_dir)).events.values()
    assert_same_rows(
        result_df, [[row[column] for column in result_df.columns] for row in events]
    )


def test_version_history(spark, data_dir):
    expected = [
        (event_id, version_number, *version.values())
        for event_id, versions in simulate_changes(
            read_records(data_dir)
        ).versions.items()
        for version_number, version in enumerate(versions, start=1)
    ]
    assert_same_rows(
        run_with_schema_check(amendments.event_version_history, spark, data_dir),
        expected,
    )


def test_reports_before_and_after_changes(spark, data_dir):
    records = read_records(data_dir)
    assay_counts = Counter(row["event_id"] for row in records[LAB_SAMPLE])

    def compute_daily_tonnage(events):
        totals = Counter()
        for row in events:
            if row["event_time"] and row["event_time"].date() <= SATURDAY.date():
                tonnes = (row["quantity_tonnes"] or 0) * max(
                    assay_counts[row["event_id"]], 1
                )
                totals[row["event_time"].date(), row["site_id"]] += tonnes
        return totals

    before = compute_daily_tonnage(records[EXTRACTION_EVENT])
    after = compute_daily_tonnage(simulate_changes(records).events.values())
    expected = [(*key, before.get(key), after.get(key)) for key in {*before, *after}]
    assert_same_rows(
        run_with_schema_check(amendments.reports_after_changes, spark, data_dir),
        expected,
    )


def test_streaming_changes_produce_same_final_events(
    spark, awkward_dir, partitioned_dir
):
    records = read_records(awkward_dir)
    events = simulate_changes(records).events
    expected = [
        (
            event_id,
            event_id in events,
            *map(
                events.get(event_id, {}).get,
                ["site_id", "event_time", "quantity_tonnes"],
            ),
        )
        for event_id in {row["event_id"] for row in records[EVENT_CHANGE]} - {None}
    ]
    assert_same_rows(
        run_with_schema_check(streams.stream_event_changes, spark, partitioned_dir),
        expected,
    )


def _make_conflicting_inserts(num_statements):
    """Build a chain of two-row INSERT statements, each sharing one event ID with the previous statement."""
    return [
        change(2 * statement_id + offset, statement_id, "INSERT", statement_id + offset)
        for statement_id in range(num_statements)
        for offset in (0, 1)
    ]


@pytest.mark.parametrize("seed", [100, 100_000])
def test_outcomes_of_many_conflicting_statements(spark, tmp_path, seed):
    rng = random.Random(seed)
    events = [make_event(event_id, 1) for event_id in range(0, 1200, 3)]
    samples = [sample(event_id, event_id, 1) for event_id in range(0, 1200, 21)]
    changes = []
    for statement_id in range(-3000, 3000):
        base_event_id = rng.randrange(1200)
        for _ in range(rng.randint(1, 3)):
            op = rng.choice(["INSERT", "INSERT", "DELETE", "DELETE", "UPDATE"])
            crew_id = rng.choice([1] * 9 + [None])
            changes.append(
                change(
                    len(changes),
                    statement_id,
                    op,
                    base_event_id + rng.randrange(3),
                    crew_id=crew_id,
                )
            )
    snapshot_dir = write_snapshot(
        tmp_path,
        {
            **DIMENSIONS,
            EXTRACTION_EVENT: events,
            LAB_SAMPLE: samples,
            EVENT_CHANGE: changes,
        },
    )
    assert_same_rows(
        run_with_schema_check(
            amendments.change_statement_outcomes, spark, snapshot_dir
        ),
        _compute_expected_outcomes(snapshot_dir),
    )
