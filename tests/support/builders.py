"""Build small test tables from dictionaries. All names and values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType
from haulbook.session import BROADCAST_ROWS, MIN_SLICE_ROWS
from haulbook.sources import schemas
from haulbook.sources.tables import Table

Record = dict[str, Any]
Records = Mapping[Table, list[Record]]

SATURDAY = datetime(2025, 6, 28, 12)
MONDAY = datetime(2025, 6, 30, 12)
HOLIDAY = datetime(2025, 7, 5, 12)

# Lower the thresholds so a few hundred rows exercise the code paths meant for billions.
LOW_THRESHOLD_CONF = {
    BROADCAST_ROWS.setting: 3,
    MIN_SLICE_ROWS.setting: 10,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}

DIMENSIONS: Records = {
    schemas.MINE_SITE: [
        {"site_id": site, "site_name": f"pit {site}"} for site in (1, 2, 3)
    ],
    schemas.PUBLIC_HOLIDAYS: [{"holiday_date": HOLIDAY.date()}],
    schemas.EQUIPMENT: [
        {"equip_id": 1, "equip_name": "shovel", "site_id": 1, "capacity_tonnes": 120}
    ],
    schemas.CREW: [{"crew_id": 1, "crew_name": "first gang"}],
}


def _cast_value(value: Any, data_type: DataType) -> Any:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value


def make_arrow_table(table: Table, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table. Omitted values become null; decimals, dates and timestamps may be given as strings."""
    typed_rows = [
        {
            field.name: _cast_value(record.get(field.name), field.type)
            for field in table.fields
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, records: Iterable[Record]
) -> DataFrame:
    arrow_table = make_arrow_table(table, records)
    return (
        spark.createDataFrame(arrow_table, table.schema)
        if len(arrow_table)
        else table.empty(spark)
    )


def write_snapshot(folder: Path, records: Records) -> str:
    """Write every record table and feed as Parquet; those not in `records` are empty."""
    folder.mkdir(exist_ok=True)
    for table in (*schemas.RECORD_TABLES, *schemas.FEEDS):
        pq.write_table(
            make_arrow_table(table, records.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def make_event(
    event_id: int, tonnes: Any, time: Any = "2025-06-27 08:00", **overrides: Any
) -> Record:
    """Build an event that defaults to site, equipment and crew ID 1, recorded at its event time."""
    ids = {"event_id": event_id, "site_id": 1, "equip_id": 1, "crew_id": 1}
    return (
        ids
        | {
            "event_time": time,
            "quantity_tonnes": tonnes,
            "recorded_at": time or SATURDAY,
        }
        | overrides
    )


def sample(
    sample_id: int, event_id: int | None, grade: Any, **overrides: Any
) -> Record:
    """Build a record usable as either a stored lab sample or a sample delivery."""
    return {
        "sample_id": sample_id,
        "delivery_id": sample_id,
        "event_id": event_id,
        "assay_grade": grade,
    } | overrides


def request(
    request_id: int, tonnes: Any, submitted_at: datetime = SATURDAY, **overrides: Any
) -> Record:
    return (
        make_event(
            0,
            tonnes,
            submitted_at,
            request_id=request_id,
            submitted_at=submitted_at,
            username="clerk",
        )
        | overrides
    )


def change(
    change_id: int,
    statement_id: int,
    op: str | None,
    event_id: int | None,
    **overrides: Any,
) -> Record:
    metadata = {
        "change_id": change_id,
        "statement_id": statement_id,
        "op": op,
        "op_time": SATURDAY,
        "username": "clerk",
    }
    return make_event(event_id, 50) | metadata | overrides


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, Any]) -> Iterator[None]:
    """Set session config options for a block and unset them on exit. Previous values are not restored."""
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)
