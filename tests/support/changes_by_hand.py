"""Reference implementation that replays a change feed row by row, as a database would."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from haulbook.sources import schemas
from tests.support.builders import Record, Records


@dataclass
class ChangeReplayResult:
    events: dict[int, Record]
    outcomes: dict[int, tuple[str, int]]
    versions: dict[int, list[Record]]


def _make_version(row: Record, valid_from: object) -> Record:
    values = {
        column: row[column] for column in ("site_id", "event_time", "quantity_tonnes")
    }
    return {"valid_from": valid_from, "valid_to": None} | values


def simulate_changes(records: Records) -> ChangeReplayResult:
    holidays = {row["holiday_date"] for row in records[schemas.PUBLIC_HOLIDAYS]}
    assayed_event_ids = {row["event_id"] for row in records[schemas.LAB_SAMPLE]}
    parent_keys = {
        table.id_column: {row[table.id_column] for row in records[table]}
        for table in (schemas.MINE_SITE, schemas.EQUIPMENT, schemas.CREW)
    }
    events = {row["event_id"]: row for row in records[schemas.EXTRACTION_EVENT]}
    result = ChangeReplayResult(
        events,
        {},
        {key: [_make_version(row, row["recorded_at"])] for key, row in events.items()},
    )

    def is_valid(row: Record) -> bool:
        return (
            all(row[column] in keys for column, keys in parent_keys.items())
            and (row["quantity_tonnes"] or 0) >= 0
            and len((row["material_type"] or "").encode()) <= 50
            and len((row["recorded_by"] or "").encode()) <= 100
        )

    def get_effective_rows(rows: list[Record]) -> list[Record] | None:
        """Return the statement's rows excluding no-ops, or None if it violates a constraint."""
        exists_by_id, effective_rows = {}, []
        for row in rows:
            key, op = row["event_id"], row["op"]
            exists = exists_by_id.get(key, key in events)
            if op == "INSERT" and (exists or key is None or not is_valid(row)):
                return None
            if exists and (
                op == "UPDATE"
                and not is_valid(row)
                or op == "DELETE"
                and key in assayed_event_ids
            ):
                return None
            if op == "INSERT" or exists and op in ("UPDATE", "DELETE"):
                exists_by_id[key] = op != "DELETE"
                effective_rows.append(row)
        return effective_rows

    def apply_change(row: Record) -> None:
        key = row["event_id"]
        old_row = events.pop(key, None)
        versions = result.versions.setdefault(key, [])
        if old_row:
            versions[-1]["valid_to"] = row["op_time"]
        if row["op"] != "DELETE":
            new_row = row | {
                "recorded_at": old_row["recorded_at"] if old_row else row["op_time"]
            }
            events[key] = {
                name: None if new_row[name] == "" else new_row[name]
                for name in schemas.EXTRACTION_EVENT.columns
            }
            versions.append(_make_version(row, row["op_time"]))

    deduplicated = {
        (row["statement_id"], row["change_id"]): row
        for row in records[schemas.EVENT_CHANGE]
    }
    for statement_id, change_keys in groupby(
        sorted(deduplicated), key=lambda change_key: change_key[0]
    ):
        rows = [deduplicated[change_key] for change_key in change_keys]
        day = rows[0]["op_time"].date()
        if day.weekday() < 5 or day in holidays:
            result.outcomes[statement_id] = ("denied", 0)
        elif (effective_rows := get_effective_rows(rows)) is None:
            result.outcomes[statement_id] = ("refused", 0)
        else:
            result.outcomes[statement_id] = ("applied", len(effective_rows))
            for row in effective_rows:
                apply_change(row)
    return result
