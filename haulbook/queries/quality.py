"""Data quality checks that validate incoming feeds against the declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators import quality
from haulbook.operators.edits import union_all
from haulbook.queries.common import open_snapshot
from haulbook.sources.schemas import (
    EVENT_CHANGE,
    EXTRACTION_EVENT,
    EXTRACTION_REQUEST,
    LAB_SAMPLE,
    RECORD_TABLES,
    SAMPLE_DELIVERY,
)
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.tables import Table

_IS_INSERT_OR_UPDATE = "op IN ('INSERT', 'UPDATE')"


def _read_feeds(snapshot: Snapshot) -> list[tuple[DataFrame, Table, Table]]:
    """Return a (rows to write, source table, target table) tuple for each feed."""
    return [
        (snapshot.read(EXTRACTION_REQUEST), EXTRACTION_REQUEST, EXTRACTION_EVENT),
        (snapshot.read(SAMPLE_DELIVERY), SAMPLE_DELIVERY, LAB_SAMPLE),
        (
            snapshot.read(EVENT_CHANGE).where(_IS_INSERT_OR_UPDATE),
            EVENT_CHANGE,
            EXTRACTION_EVENT,
        ),
    ]


def _violations_sql(*checks: tuple[str, str, str, str]) -> str:
    """Build a UNION query of violations from (table, rule, column, condition) checks."""
    return "\nUNION\n".join(
        f"SELECT '{table}' AS table_name, #1 AS row_key, '{rule}' AS rule, '{column}' AS column_name "
        f"FROM {table} WHERE ({condition}) AND {_IS_INSERT_OR_UPDATE if table == 'event_change' else 'true'}"
        for table, rule, column, condition in checks
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the feeds' required columns."""
    return union_all(
        quality.check_not_null(*feed)
        for feed in _read_feeds(open_snapshot(spark, data_dir))
    )


MISSING_VALUES_SQL = _violations_sql(
    *(
        (table, "not_null", column, f"{column} IS NULL")
        for table, columns in [
            ("extraction_request", ["site_id", "equip_id", "crew_id"]),
            ("sample_delivery", ["event_id"]),
            ("event_change", ["event_id", "site_id", "equip_id", "crew_id"]),
        ]
        for column in columns
    )
)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with a negative tonnage or a grade outside 0 to 100."""
    return union_all(
        quality.check_ranges(*feed)
        for feed in _read_feeds(open_snapshot(spark, data_dir))
    )


OUT_OF_RANGE_VALUES_SQL = _violations_sql(
    ("extraction_request", "range", "quantity_tonnes", "quantity_tonnes < 0"),
    ("event_change", "range", "quantity_tonnes", "quantity_tonnes < 0"),
    ("sample_delivery", "range", "assay_grade", "assay_grade NOT BETWEEN 0 AND 100"),
)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed the target column's string length or numeric precision."""
    return union_all(
        quality.check_types(*feed)
        for feed in _read_feeds(open_snapshot(spark, data_dir))
    )


OVERSIZED_VALUES_SQL = _violations_sql(
    ("extraction_request", "length", "material_type", "strlen(material_type) > 50"),
    ("extraction_request", "length", "recorded_by", "strlen(recorded_by) > 100"),
    (
        "extraction_request",
        "overflow",
        "quantity_tonnes",
        "abs(quantity_tonnes) >= 999999999.9995",
    ),
    ("event_change", "length", "material_type", "strlen(material_type) > 50"),
    ("event_change", "length", "recorded_by", "strlen(recorded_by) > 100"),
    ("sample_delivery", "length", "lab_technician", "strlen(lab_technician) > 100"),
    ("sample_delivery", "overflow", "assay_grade", "abs(assay_grade) >= 99.99995"),
    ("sample_delivery", "overflow", "moisture_pct", "abs(moisture_pct) >= 999.995"),
)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the feeds, and inserts that conflict with each other or with stored events."""
    snapshot = open_snapshot(spark, data_dir)
    changes = snapshot.read(EVENT_CHANGE)
    event_ids = snapshot.events.select("event_id").unionByName(
        changes.where("op = 'INSERT'").select("event_id")
    )
    return union_all(
        [
            quality.check_primary_key(
                snapshot.read(EXTRACTION_REQUEST), EXTRACTION_REQUEST
            ),
            quality.check_primary_key(snapshot.read(SAMPLE_DELIVERY), SAMPLE_DELIVERY),
            quality.check_primary_key(
                changes, EVENT_CHANGE, key=["statement_id", "event_id"]
            ),
            quality.check_primary_key(event_ids, EXTRACTION_EVENT),
        ]
    )


REPEATED_KEYS_SQL = """
WITH keys (table_name, column_name, row_key) AS (
    SELECT 'extraction_request', 'request_id', CAST(request_id AS VARCHAR) FROM extraction_request
    UNION ALL SELECT 'sample_delivery', 'delivery_id', CAST(delivery_id AS VARCHAR) FROM sample_delivery
    UNION ALL SELECT 'event_change', 'statement_id,event_id', statement_id || ',' || event_id FROM event_change
    UNION ALL SELECT 'extraction_event', 'event_id', CAST(event_id AS VARCHAR) FROM extraction_event
    UNION ALL SELECT 'extraction_event', 'event_id', CAST(event_id AS VARCHAR) FROM event_change WHERE op = 'INSERT')
SELECT table_name, row_key, 'primary_key' AS rule, column_name, count(*) AS occurrences
FROM keys WHERE row_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows in stored tables and feeds that reference a missing site, machine, crew or event."""
    snapshot = open_snapshot(spark, data_dir)
    stored_inputs = [
        (snapshot.read(table), table, table)
        for table in RECORD_TABLES
        if table.foreign_keys
    ]
    return union_all(
        quality.check_foreign_keys(*child, snapshot.read)
        for child in stored_inputs + _read_feeds(snapshot)
    )


ORPHANS_SQL = _violations_sql(
    *(
        (
            child,
            "foreign_key",
            column,
            f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})",
        )
        for parent, column, children in [
            (
                "mine_site",
                "site_id",
                ["equipment", "extraction_event", "extraction_request", "event_change"],
            ),
            (
                "equipment",
                "equip_id",
                ["extraction_event", "extraction_request", "event_change"],
            ),
            (
                "crew",
                "crew_id",
                ["extraction_event", "extraction_request", "event_change"],
            ),
            ("extraction_event", "event_id", ["lab_sample", "sample_delivery"]),
        ]
        for child in children
    )
)
