"""Shared query helpers: default snapshot dates and scratch warehouses for running jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.times import DayRange
from haulbook.operators.production import find_reassayed_events, compute_reported_totals
from haulbook.plans.loading import attach_snapshot
from haulbook.session import apply_defaults
from haulbook.sources.scratch import new_scratch_path
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.warehouse import Warehouse

# Default snapshot timestamp and history start date; callers can override both.
SNAPSHOT_TIME = datetime(2025, 6, 28, 12)
HISTORY_START = date(2025, 3, 1)
# Username recorded in the audit log for bulk loads and corrections.
BATCH_USER = "batch"


def open_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    return Snapshot(apply_defaults(spark), str(data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def get_or_create_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse at `output_dir`, or a new scratch warehouse if no path is given."""
    return Warehouse(spark, output_dir) if output_dir else create_empty_warehouse(spark)


def create_working_copy(
    spark: SparkSession, data_dir: str
) -> tuple[Snapshot, Warehouse]:
    """Return the snapshot and a new warehouse initialized with its record tables."""
    snapshot = open_snapshot(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    warehouse.run(attach_snapshot, snapshot)
    return snapshot, warehouse


def compute_reported_tonnage(
    spark: SparkSession, data_dir: str, date_range: DayRange
) -> DataFrame:
    """Compute the tonnage that `production_daily` would contain after reporting `date_range`."""
    snapshot = open_snapshot(spark, data_dir)
    return compute_reported_totals(
        snapshot.events, find_reassayed_events(snapshot.samples), date_range
    )
