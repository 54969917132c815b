"""Sequential reference implementations of request, change and assay processing and volume anomaly detection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

from haulbook.sources import schemas
from tests.support.builders import Record, Records
from tests.support.changes_by_hand import simulate_changes
from tests.support.period_by_hand import (
    ReferencePeriod,
    distinct,
    fits_byte_limit,
    round_half_up,
)


def compute_expected_anomaly(
    event: Record, known_events: Iterable[Record]
) -> tuple[Decimal | None, bool]:
    """Return an event's percentage deviation and anomaly flag, given all events known when it is recorded."""
    window_start = event["recorded_at"].date() - timedelta(days=7)
    tonnes = event["quantity_tonnes"]
    site_events = (
        row
        for row in known_events
        if row["site_id"] == event["site_id"] and row["quantity_tonnes"] is not None
    )
    loads = [
        row["quantity_tonnes"]
        for row in site_events
        if row["event_time"] and row["event_time"].date() >= window_start
    ]
    if tonnes is None or not sum(loads):
        return None, False
    scaled_deviation = 100 * abs(tonnes * len(loads) - sum(loads))
    return round_half_up(scaled_deviation / sum(loads), 2), scaled_deviation > 30 * sum(
        loads
    )


def get_ordered_calls(
    records: Records,
) -> list[tuple[datetime | None, str, int, list[Record]]]:
    """Return deduplicated calls as (time, source, id, rows), ordered by time (nulls last), source and ID."""
    statements = defaultdict(list)
    for row in distinct(records[schemas.EVENT_CHANGE], "change_id"):
        statements[row["statement_id"]].append(row)
    calls = [
        (rows[0]["op_time"], "change", statement_id, rows)
        for statement_id, rows in statements.items()
    ]
    for row in distinct(records[schemas.EXTRACTION_REQUEST], "request_id"):
        calls.append((row["submitted_at"], "request", row["request_id"], [row]))
    for row in distinct(records[schemas.SAMPLE_DELIVERY], "delivery_id"):
        calls.append((row["received_time"], "sample", row["delivery_id"], [row]))
    return sorted(calls, key=lambda call: (call[0] or datetime.max, *call[1:3]))


class ReferenceLiveStore:
    """Reference implementation of the live store that processes one call at a time.

    `trail` lists audited calls as (source, id, rows changed or None if denied).
    `grades` holds the reported average grade per (date, site).
    """

    def __init__(self, records: Records, reported_through: date, first_event_id: int):
        self.tables = {table: list(rows) for table, rows in records.items()}
        self.grades = {
            key: row["grade"]
            for key, row in ReferencePeriod(records).report(reported_through).items()
        }
        self.verdicts = []
        self.trail = []
        self.anomalies = []
        self._next_event_id = first_event_id
        for call_time, source, source_id, rows in get_ordered_calls(records):
            outcome, rows_changed, *score = getattr(self, f"_{source}")(*rows)
            self.verdicts.append(
                (
                    source,
                    source_id,
                    call_time,
                    outcome,
                    rows_changed,
                    *(score or [None, None]),
                )
            )
            if source != "sample" and outcome in (
                "applied",
                "accepted",
                "denied",
                "closed_day",
            ):
                self.trail.append(
                    (
                        source,
                        source_id,
                        None if outcome in ("denied", "closed_day") else rows_changed,
                    )
                )

    def _change(self, *rows: Record) -> tuple:
        """Apply one change statement, passing only the events it references to `simulate_changes`."""
        target_ids = {row["event_id"] for row in rows}
        events = self.tables[schemas.EXTRACTION_EVENT]
        target_events = [row for row in events if row["event_id"] in target_ids]
        result = simulate_changes(
            self.tables
            | {schemas.EVENT_CHANGE: rows, schemas.EXTRACTION_EVENT: target_events}
        )
        events[:] = [
            *(row for row in events if row["event_id"] not in target_ids),
            *result.events.values(),
        ]
        return result.outcomes[rows[0]["statement_id"]]

    def _request(self, row: Record) -> tuple:
        day = row["submitted_at"].date()
        tonnes = round_half_up(row["quantity_tonnes"], 3)
        parents = (schemas.MINE_SITE, schemas.EQUIPMENT, schemas.CREW)
        parents_exist = all(
            row[t.id_column] in [parent[t.id_column] for parent in self.tables[t]]
            for t in parents
        )
        if (row["quantity_tonnes"] or 0) < 0:
            return "negative_quantity", 0, None, False
        if day.weekday() < 5 or day in [
            holiday["holiday_date"] for holiday in self.tables[schemas.PUBLIC_HOLIDAYS]
        ]:
            return "closed_day", 0, None, False
        fits_schema = (
            (tonnes or 0) < 10**9
            and fits_byte_limit(row["material_type"], 50)
            and fits_byte_limit(row["recorded_by"], 100)
        )
        if not (parents_exist and fits_schema):
            return "constraint", 0, None, False
        event = row | {
            "event_id": self._next_event_id,
            "quantity_tonnes": tonnes,
            "recorded_at": row["submitted_at"],
        }
        self._next_event_id += 1
        self.tables[schemas.EXTRACTION_EVENT].append(event)
        deviation, is_anomalous = compute_expected_anomaly(
            event, self.tables[schemas.EXTRACTION_EVENT]
        )
        self.anomalies += [event["event_id"]] * is_anomalous
        return "accepted", 1, deviation, is_anomalous

    def _sample(self, row: Record) -> tuple:
        grade = round_half_up(row["assay_grade"], 4)
        samples = self.tables[schemas.LAB_SAMPLE]
        report_keys = {
            event["event_id"]: (
                event["event_time"] and event["event_time"].date(),
                event["site_id"],
            )
            for event in self.tables[schemas.EXTRACTION_EVENT]
        }
        has_overflow = (
            abs(grade or 0) >= 100
            or abs(round_half_up(row["moisture_pct"], 2) or 0) >= 1000
        )
        violations = {
            "missing_event": row["event_id"] is None,
            "too_big": has_overflow or not fits_byte_limit(row["lab_technician"], 100),
            "out_of_range": (grade or 0) < 0,
            "unknown_event": row["event_id"] not in report_keys,
        }
        if any(violations.values()):
            return max(violations, key=violations.get), 0
        sample_id = max((sample["sample_id"] for sample in samples), default=4999) + 1
        samples.append(row | {"sample_id": sample_id, "assay_grade": grade})
        if (report_key := report_keys[row["event_id"]]) in self.grades:
            grades = [
                sample["assay_grade"]
                for sample in samples
                if report_keys.get(sample["event_id"]) == report_key
            ]
            grades = [grade for grade in grades if grade is not None]
            self.grades[report_key] = (
                round_half_up(sum(grades) / len(grades), 4) if grades else 0
            )
        return "accepted", 1
