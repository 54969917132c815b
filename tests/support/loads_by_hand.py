"""Reference implementation that parses and ingests a load file line by line using Python's JSON parser."""

from __future__ import annotations

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import Any

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from haulbook.sources import schemas
from haulbook.sources.tables import Field, Table
from tests.support.builders import SATURDAY, Record, Records


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def _parse_value(field: Field, raw_value: Any) -> Any:
    match field.type, raw_value:
        case _, None:
            return None
        case StringType(), str():
            return raw_value or None
        case LongType(), Decimal() if raw_value == raw_value.to_integral_value():
            return int(raw_value)
        case DecimalType(scale=scale), Decimal():
            return raw_value.quantize(
                Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=500)
            )
        case DateType(), str() if re.fullmatch(r"\d{4}-\d\d-\d\d", raw_value):
            return date.fromisoformat(raw_value)
        case TimestampNTZType(), str() if re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", raw_value
        ):
            return datetime.strptime(raw_value, "%Y-%m-%d %H:%M:%S")
    raise ValueError(raw_value)


def parse_payload(table: Table, payload: str | None) -> Record | None:
    """Return typed values for the columns present in the payload, or None if it is malformed."""
    try:
        raw_record = json.loads(
            payload or "",
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_json_constant,
        )
        if not isinstance(raw_record, dict):
            return None
        present_fields = [
            field
            for field in table.fields
            if field.name in raw_record and field.name != "recorded_at"
        ]
        return {
            field.name: _parse_value(field, raw_record[field.name])
            for field in present_fields
        }
    except ValueError:
        return None


def has_overflow(table: Table, row: Record) -> bool:
    for field in table.fields:
        match field.type, row.get(field.name):
            case LongType(), int(number) if not -(2**63) <= number < 2**63:
                return True
            case DecimalType() as dtype, Decimal() as number if abs(number) >= 10 ** (
                dtype.precision - dtype.scale
            ):
                return True
    return False


def _get_load_outcome(table: Table, row: Record, tables: dict[Table, dict]) -> str:
    non_null_fields = [
        (field, row[field.name])
        for field in table.fields
        if row[field.name] is not None
    ]
    if any(field.required and row[field.name] is None for field in table.fields):
        return "missing_value"
    if has_overflow(table, row) or any(
        field.max_bytes and len(text.encode()) > field.max_bytes
        for field, text in non_null_fields
    ):
        return "too_big"
    if (row.get("quantity_tonnes") or row.get("assay_grade") or 0) < 0:
        return "out_of_range"
    if any(
        field.parent and key not in tables[field.parent]
        for field, key in non_null_fields
    ):
        return "unknown_parent"
    return "duplicate_key" if row[table.id_column] in tables[table] else "loaded"


def simulate_load(records: Records) -> tuple[dict[int, str], dict[Table, dict]]:
    """Return each line's load outcome and the resulting record tables, indexed by primary key."""
    tables = {
        table: {row[table.id_column]: row for row in records[table]}
        for table in schemas.RECORD_TABLES
    }
    lines = sorted(records[schemas.LOAD_LINE], key=lambda line: line["line_id"])
    outcomes = {line["line_id"]: "unknown_table" for line in lines}
    for table in schemas.RECORD_TABLES:
        defaults = {
            name: SATURDAY if name in ("event_time", "recorded_at") else None
            for name in table.columns
        }
        for line in lines:
            if line["table_name"] == table.name:
                parsed_row = parse_payload(table, line["payload"])
                outcome = (
                    "malformed"
                    if parsed_row is None
                    else _get_load_outcome(table, defaults | parsed_row, tables)
                )
                outcomes[line["line_id"]] = outcome
                if outcome == "loaded":
                    tables[table][parsed_row[table.id_column]] = defaults | parsed_row
    return outcomes, tables
