"""Tests for requests, change statements and assays in one warehouse against a sequential reference implementation."""

import random
from datetime import date, timedelta

import pytest
from haulbook.operators.calls import Calls
from haulbook.plans.records import GRADE_TOTALS, LOAD_TOTALS
from haulbook.queries import streams
from haulbook.sources import schemas
from haulbook.sources.schemas import (
    CALL_FEEDS,
    EVENT_CHANGE,
    EXTRACTION_EVENT,
    LAB_SAMPLE,
)
from tests.support.builders import (
    DIMENSIONS,
    SATURDAY,
    change,
    make_event,
    request,
    sample,
    write_snapshot,
)
from tests.support.calls_by_hand import ReferenceLiveStore
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    read_records,
    run_with_schema_check,
)

FRIDAY = date(2025, 6, 27)
FIRST_EVENT_ID = 2**60


def _generate_conflicting_calls(seed):
    """Generate calls that repeatedly insert, update, assay and delete the same events, with a third on one hot key."""
    rng = random.Random(seed)

    def generate_timestamp():
        return SATURDAY + timedelta(
            days=rng.choice([0, 0, 0, 1, 1, 2, 7, 8, 8]), minutes=rng.randrange(40)
        )

    def generate_event_id():
        return 0 if rng.random() < 0.33 else rng.randrange(250)

    def generate_event_fields():
        event_time = rng.choice(
            [
                None,
                *(SATURDAY - timedelta(days=days) for days in (-1, 1, 1, 2, 7, 8, 40)),
            ]
        )
        tonnes = rng.choice([None, 0, 60, 99])
        return {
            "site_id": rng.choice([1, 1, 2]),
            "event_time": event_time,
            "quantity_tonnes": tonnes,
        }

    changes = []
    for statement_id in range(700):
        for _ in range(rng.choice([1, 1, 2, 3])):
            op = rng.choice(["INSERT", "UPDATE", "DELETE"])
            crew_id = rng.choice([1] * 15 + [None])
            changes.append(
                change(
                    len(changes),
                    statement_id,
                    op,
                    generate_event_id(),
                    op_time=generate_timestamp(),
                    crew_id=crew_id,
                    **generate_event_fields(),
                )
            )
    return DIMENSIONS | {
        EXTRACTION_EVENT: [
            make_event(event_id, 0) | generate_event_fields()
            for event_id in range(1, 250, 2)
        ],
        LAB_SAMPLE: [sample(event_id, event_id, 2) for event_id in range(1, 250, 14)],
        EVENT_CHANGE: changes,
        schemas.EXTRACTION_REQUEST: [
            request(request_id, 0, generate_timestamp()) | generate_event_fields()
            for request_id in range(200)
        ],
        schemas.SAMPLE_DELIVERY: [
            sample(
                n,
                generate_event_id(),
                rng.choice([None, -1, 1, 3, 8]),
                received_time=rng.choice([generate_timestamp()] * 9 + [None]),
            )
            for n in range(350)
        ],
    }


def _assert_totals_match_recount(view):
    for totals, count_column in ((LOAD_TOTALS, "loads"), (GRADE_TOTALS, "grade_count")):
        assert totals.is_current(view)
        recomputed_df = (
            totals.recount(view, None)
            .where(f"{count_column} != 0")
            .select(totals.table.columns)
        )
        assert_same_rows(
            view.read(totals.table).where(f"{count_column} != 0"),
            recomputed_df.collect(),
        )


@pytest.mark.parametrize("seed", range(3))
def test_sql_outcomes_match_reference_for_conflicting_calls(tmp_path, seed):
    snapshot_dir = write_snapshot(
        tmp_path / "tangle", _generate_conflicting_calls(seed)
    )
    expected = ReferenceLiveStore(
        read_records(snapshot_dir), FRIDAY, FIRST_EVENT_ID
    ).verdicts
    assert sorted(
        connect_duckdb(snapshot_dir).sql(streams.CALL_VERDICTS_SQL).fetchall()
    ) == sorted(map(tuple, expected))


def test_streaming_call_outcomes_match_reference(spark, awkward_dir):
    expected = ReferenceLiveStore(
        read_records(awkward_dir), FRIDAY, FIRST_EVENT_ID
    ).verdicts
    assert_same_rows(
        run_with_schema_check(streams.stream_live_store, spark, awkward_dir), expected
    )
