"""Pure-Python reference implementation that applies a period's feeds in order, each to the previous step's output."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

from haulbook.sources import schemas
from tests.support.builders import SATURDAY, Record, Records
from tests.support.changes_by_hand import simulate_changes
from tests.support.loads_by_hand import simulate_load


def round_half_up(value: Decimal | None, scale: int) -> Decimal | None:
    return (
        None
        if value is None
        else Decimal(value).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    )


def fits_byte_limit(text: str | None, max_bytes: int) -> bool:
    return len((text or "").encode()) <= max_bytes


def distinct(rows: list[Record], *key_columns: str) -> list[Record]:
    return [
        row
        for _, row in sorted(
            {tuple(row[column] for column in key_columns): row for row in rows}.items()
        )
    ]


class ReferencePeriod:
    """Reference implementation of a period's batch processing.

    `trail` lists audited writes as (source, source_id, time, user, rows changed or None if denied).
    """

    def __init__(self, records: Records):
        self.tables = dict(records)
        self.trail = []
        self.anomalous = set()

    def load(self) -> None:
        _, loaded_tables = simulate_load(self.tables)
        inserted_count = len(loaded_tables[schemas.EXTRACTION_EVENT]) - len(
            self.tables[schemas.EXTRACTION_EVENT]
        )
        self.tables |= {
            table: list(rows.values()) for table, rows in loaded_tables.items()
        }
        self.trail.append(("load", None, SATURDAY, "batch", inserted_count))

    def correct(self) -> None:
        updates = [
            row
            for row in distinct(self.tables[schemas.EVENT_CHANGE], "change_id")
            if row["op"] == "UPDATE"
        ]
        latest = {
            row["event_id"]: {
                name: row[name] for name in ("quantity_tonnes", "material_type")
            }
            for row in updates
        }
        events = self.tables[schemas.EXTRACTION_EVENT]
        self.tables[schemas.EXTRACTION_EVENT] = [
            row | latest.get(row["event_id"], {}) for row in events
        ]
        self.trail.append(
            (
                "correction",
                None,
                SATURDAY,
                "batch",
                sum(row["event_id"] in latest for row in events),
            )
        )

    def change(self) -> None:
        result = simulate_changes(self.tables)
        self.tables[schemas.EXTRACTION_EVENT] = list(result.events.values())
        first_rows = {
            row["statement_id"]: row
            for row in distinct(self.tables[schemas.EVENT_CHANGE], "change_id")[::-1]
        }
        for statement_id, (outcome, row_count) in result.outcomes.items():
            if outcome != "refused":
                first_row = first_rows[statement_id]
                rows_changed = row_count if outcome == "applied" else None
                self.trail.append(
                    (
                        "change",
                        statement_id,
                        first_row["op_time"],
                        first_row["username"],
                        rows_changed,
                    )
                )

    def request(self) -> None:
        events = self.tables[schemas.EXTRACTION_EVENT] = list(
            self.tables[schemas.EXTRACTION_EVENT]
        )
        holidays = {row["holiday_date"] for row in self.tables[schemas.PUBLIC_HOLIDAYS]}
        parent_keys = {
            table.id_column: {row[table.id_column] for row in self.tables[table]}
            for table in (schemas.MINE_SITE, schemas.EQUIPMENT, schemas.CREW)
        }
        event_id = max((row["event_id"] for row in events), default=999)
        for row in distinct(
            self.tables[schemas.EXTRACTION_REQUEST], "submitted_at", "request_id"
        ):
            day = row["submitted_at"].date()
            tonnes = round_half_up(row["quantity_tonnes"], 3)
            audit_fields = (
                "request",
                row["request_id"],
                row["submitted_at"],
                row["username"],
            )
            fits_schema = (
                (tonnes or 0) < 10**9
                and fits_byte_limit(row["material_type"], 50)
                and fits_byte_limit(row["recorded_by"], 100)
            )
            if (row["quantity_tonnes"] or 0) < 0:
                continue
            if day.weekday() < 5 or day in holidays:
                self.trail.append((*audit_fields, None))
            elif fits_schema and all(
                row[column] in keys for column, keys in parent_keys.items()
            ):
                self.trail.append((*audit_fields, 1))
                event_id += 1
                events.append(row | {"event_id": event_id, "quantity_tonnes": tonnes})
                loads = self._loads_since(
                    row["site_id"], datetime.combine(day - timedelta(days=7), time())
                )
                if tonnes is not None and 0 < 30 * sum(loads) < 100 * abs(
                    tonnes * len(loads) - sum(loads)
                ):
                    self.anomalous.add(event_id)

    def _loads_since(self, site_id: int, start: datetime) -> list[Decimal]:
        events = (
            row
            for row in self.tables[schemas.EXTRACTION_EVENT]
            if row["site_id"] == site_id
        )
        recent_tonnes = (
            row["quantity_tonnes"]
            for row in events
            if row["event_time"] and row["event_time"] >= start
        )
        return [tonnes for tonnes in recent_tonnes if tonnes is not None]

    def deliver(self) -> None:
        event_ids = {row["event_id"] for row in self.tables[schemas.EXTRACTION_EVENT]}
        deliveries = distinct(self.tables[schemas.SAMPLE_DELIVERY], "delivery_id")
        self.tables[schemas.LAB_SAMPLE] = self.tables[schemas.LAB_SAMPLE] + [
            row | {"assay_grade": grade}
            for row in deliveries
            if 0 <= ((grade := round_half_up(row["assay_grade"], 4)) or 0) < 100
            and abs(round_half_up(row["moisture_pct"], 2) or 0) < 1000
            and fits_byte_limit(row["lab_technician"], 100)
            and row["event_id"] in event_ids
        ]

    def report(self, end_date: date) -> dict[tuple[date, int], Record]:
        """Aggregate by date and site: `tonnes`, `grade`, and counts of `events`, `anomalies` and `samples`."""
        grades_by_event = defaultdict(list)
        groups = defaultdict(list)
        for row in self.tables[schemas.LAB_SAMPLE]:
            grades_by_event[row["event_id"]].append(row["assay_grade"])
        for row in self.tables[schemas.EXTRACTION_EVENT]:
            if row["event_time"] and row["event_time"].date() <= end_date:
                groups[row["event_time"].date(), row["site_id"]].append(
                    row | {"grades": grades_by_event[row["event_id"]]}
                )

        def aggregate_events(events: list[Record]) -> Record:
            grades = [
                grade for row in events for grade in row["grades"] if grade is not None
            ]
            return {
                "tonnes": sum(
                    (row["quantity_tonnes"] or 0) * max(len(row["grades"]), 1)
                    for row in events
                ),
                "grade": round_half_up(sum(grades) / len(grades), 4) if grades else 0,
                "events": len(events),
                "anomalies": sum(row["event_id"] in self.anomalous for row in events),
                "samples": sum(len(row["grades"]) for row in events),
            }

        return {key: aggregate_events(events) for key, events in sorted(groups.items())}

    def forecast(
        self, start_date: date, today: date
    ) -> dict[tuple[date, int], Decimal]:
        daily_totals, forecasts = defaultdict(list), {}
        for (day, site_id), row in self.report(today).items():
            if day >= start_date:
                daily_totals[site_id].append(Decimal(row["tonnes"]))
        for site_id, history in daily_totals.items():
            weighted = list(enumerate(history[-14:], start=1))
            mean = sum(weight * tonnes for weight, tonnes in weighted) / sum(
                weight for weight, _ in weighted
            )
            forecasts |= {
                (today + timedelta(days=horizon), site_id): round_half_up(mean, 3)
                for horizon in range(1, 8)
            }
        return forecasts
