"""Table and feed definitions. Schemas are never inferred from data files."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from haulbook.functions.decimals import DAY_TONNES, GRADE, LOAD_TONNES, MOISTURE
from haulbook.sources.tables import Field, Table

ID = LongType()
COUNT = LongType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()

# Record tables

MINE_SITE = Table(
    "mine_site",
    (
        Field("site_id", ID, required=True),
        Field("site_name", TEXT, required=True, max_bytes=100),
        Field("location", TEXT, max_bytes=100),
    ),
    key=("site_id",),
)

PUBLIC_HOLIDAYS = Table(
    "public_holidays",
    (
        Field("holiday_date", DAY, required=True),
        Field("description", TEXT, max_bytes=200),
    ),
    key=("holiday_date",),
)

EQUIPMENT = Table(
    "equipment",
    (
        Field("equip_id", ID, required=True),
        Field("equip_name", TEXT, required=True, max_bytes=100),
        Field("equip_type", TEXT, max_bytes=50),
        Field("site_id", ID, required=True, parent=MINE_SITE),
        Field("status", TEXT, max_bytes=20),
        Field("capacity_tonnes", LOAD_TONNES),
    ),
    key=("equip_id",),
)

CREW = Table(
    "crew",
    (
        Field("crew_id", ID, required=True),
        Field("crew_name", TEXT, required=True, max_bytes=100),
        Field("shift", TEXT, max_bytes=20),
    ),
    key=("crew_id",),
)

EXTRACTION_EVENT = Table(
    "extraction_event",
    (
        Field("event_id", ID, required=True),
        Field("site_id", ID, required=True, parent=MINE_SITE),
        Field("equip_id", ID, required=True, parent=EQUIPMENT),
        Field("crew_id", ID, required=True, parent=CREW),
        Field("event_time", TIME, defaults_to_clock=True),
        Field("quantity_tonnes", LOAD_TONNES, minimum=0),
        Field("material_type", TEXT, max_bytes=50),
        Field("recorded_by", TEXT, max_bytes=100),
        Field(
            "recorded_at",
            TIME,
            required=True,
            defaults_to_clock=True,
            set_by_store=True,
        ),
    ),
    key=("event_id",),
    first_id=1000,
    dated_by="event_time",
    clustered_by="event_id",
)

LAB_SAMPLE = Table(
    "lab_sample",
    (
        Field("sample_id", ID, required=True),
        Field("event_id", ID, required=True, parent=EXTRACTION_EVENT),
        Field("assay_grade", GRADE, minimum=0, maximum=100),
        Field("moisture_pct", MOISTURE),
        Field("received_time", TIME),
        Field("lab_technician", TEXT, max_bytes=100),
    ),
    key=("sample_id",),
    first_id=5000,
    clustered_by="event_id",
)

# Derived tables, populated by the jobs

ANOMALY_LOG = Table(
    "anomaly_log",
    (
        Field("log_id", ID, required=True),
        Field("event_id", ID),
        Field("log_time", TIME, defaults_to_clock=True),
        Field("anomaly_type", TEXT, max_bytes=50),
        Field("details", TEXT, max_bytes=4000),
    ),
    key=("log_id",),
    first_id=9000,
    dated_by="log_time",
)

PRODUCTION_DAILY = Table(
    "production_daily",
    (
        Field("report_date", DAY, required=True),
        Field("site_id", ID, required=True, parent=MINE_SITE),
        Field("total_tonnes", DAY_TONNES),
        Field("avg_grade", GRADE),
        Field("created_at", TIME, defaults_to_clock=True),
    ),
    key=("report_date", "site_id"),
    dated_by="report_date",
)

FORECAST_7DAY = Table(
    "forecast_7day",
    (
        Field("forecast_date", DAY, required=True),
        Field("site_id", ID, required=True, parent=MINE_SITE),
        Field("predicted_tonnes", DAY_TONNES),
        Field("prediction_generated_at", TIME, defaults_to_clock=True),
    ),
    key=("forecast_date", "site_id"),
    dated_by="forecast_date",
)

AUDIT_LOG = Table(
    "audit_log",
    (
        Field("audit_id", ID, required=True),
        Field("audit_time", TIME, defaults_to_clock=True),
        Field("username", TEXT, max_bytes=100),
        Field("operation", TEXT, max_bytes=20),
        Field("table_name", TEXT, max_bytes=100),
        Field("row_id", TEXT, max_bytes=200),
        Field("status", TEXT, max_bytes=20),
        Field("details", TEXT, max_bytes=4000),
    ),
    key=("audit_id",),
    first_id=4000,
    dated_by="audit_time",
)

# In foreign key dependency order: parent tables first.
RECORD_TABLES = (
    MINE_SITE,
    PUBLIC_HOLIDAYS,
    EQUIPMENT,
    CREW,
    EXTRACTION_EVENT,
    LAB_SAMPLE,
)
DERIVED_TABLES = (PRODUCTION_DAILY, FORECAST_7DAY, ANOMALY_LOG, AUDIT_LOG)

# Feeds: unvalidated input with at-least-once delivery. Rows with the same key are duplicates.

EXTRACTION_REQUEST = Table(
    "extraction_request",
    (
        Field("request_id", ID),
        Field("submitted_at", TIME),
        Field("username", TEXT),
        Field("site_id", ID),
        Field("equip_id", ID),
        Field("crew_id", ID),
        Field("event_time", TIME),
        Field("quantity_tonnes", DecimalType(18, 5)),
        Field("material_type", TEXT),
        Field("recorded_by", TEXT),
    ),
    key=("request_id",),
)

SAMPLE_DELIVERY = Table(
    "sample_delivery",
    (
        Field("delivery_id", ID),
        Field("event_id", ID),
        Field("assay_grade", DecimalType(12, 6)),
        Field("moisture_pct", DecimalType(10, 4)),
        Field("received_time", TIME),
        Field("lab_technician", TEXT),
    ),
    key=("delivery_id",),
)

EVENT_CHANGE = Table(
    "event_change",
    (
        Field("change_id", ID),
        Field("statement_id", ID),
        Field("op", TEXT),
        Field("op_time", TIME),
        Field("username", TEXT),
        Field("event_id", ID),
        Field("site_id", ID),
        Field("equip_id", ID),
        Field("crew_id", ID),
        Field("event_time", TIME),
        Field("quantity_tonnes", LOAD_TONNES),
        Field("material_type", TEXT),
        Field("recorded_by", TEXT),
    ),
    key=("change_id",),
)

ALERT_REQUEST = Table(
    "alert_request",
    (
        Field("alert_id", ID),
        Field("raised_at", TIME),
        Field("site_id", ID),
        Field("alert_type", TEXT),
        Field("message", TEXT),
    ),
    key=("alert_id",),
)

AUDIT_ENTRY = Table(
    "audit_entry",
    (
        Field("entry_id", ID),
        Field("audit_time", TIME),
        Field("username", TEXT),
        Field("operation", TEXT),
        Field("table_name", TEXT),
        Field("row_id", TEXT),
        Field("status", TEXT),
        Field("details", TEXT),
    ),
    key=("entry_id",),
)

LOAD_LINE = Table(
    "load_line",
    (
        Field("line_id", ID),
        Field("table_name", TEXT),
        Field("payload", TEXT),
    ),
    key=("line_id",),
)

FEEDS = (
    EXTRACTION_REQUEST,
    SAMPLE_DELIVERY,
    EVENT_CHANGE,
    ALERT_REQUEST,
    AUDIT_ENTRY,
    LOAD_LINE,
)
# Feeds that write to the record tables during live operation.
CALL_FEEDS = (EXTRACTION_REQUEST, EVENT_CHANGE, SAMPLE_DELIVERY)
