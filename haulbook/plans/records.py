"""Filtered reads of the record tables, and the running totals derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from haulbook.functions.decimals import TOTAL_TONNES
from haulbook.functions.times import ALL_DAYS, DayRange
from haulbook.operators.anomalies import aggregate_loads_by_day
from haulbook.operators.joins import broadcast_within_limit, prune_below_min_key
from haulbook.operators.lookups import BatchIds
from haulbook.operators.production import REPORT_KEY, compute_daily_sums
from haulbook.plans.totals import RunningTotals
from haulbook.sources.schemas import (
    COUNT,
    DAY,
    EXTRACTION_EVENT,
    ID,
    LAB_SAMPLE,
    PRODUCTION_DAILY,
)
from haulbook.sources.scratch import pin
from haulbook.sources.tables import Field, Table
from haulbook.sources.warehouse import WarehouseView


def get_referenced_events(view: WarehouseView, rows: DataFrame) -> DataFrame:
    """Return `event_id`, `site_id` and `event_time` of the events referenced by `rows`, in one table scan."""
    event_ids = BatchIds.of(rows, "event_id")
    events = event_ids.pick(view.read(EXTRACTION_EVENT)).select(
        "event_id", "site_id", "event_time"
    )
    return broadcast_within_limit(pin(events), event_ids.size)


def read_events_and_samples(
    view: WarehouseView, days: DayRange
) -> tuple[DataFrame, DataFrame]:
    """Return the events within `days` and a superset of their samples."""
    events = view.read(EXTRACTION_EVENT, days)
    samples = view.read(LAB_SAMPLE)
    return events, (
        prune_below_min_key(samples, events, "event_id") if days.first else samples
    )


def filter_to_reported_days(view: WarehouseView, daily_sums: DataFrame) -> DataFrame:
    """Filter `daily_sums` to the site and day combinations that have a report."""
    return daily_sums.join(view.read(PRODUCTION_DAILY), REPORT_KEY, "left_semi")


# Tonnage and load count per site and day, used to compute the volume rule's baselines.
LOAD_TOTALS = RunningTotals(
    Table(
        "load_total",
        (
            Field("site_id", ID),
            Field("event_date", DAY),
            Field("tonnes", TOTAL_TONNES),
            Field("loads", COUNT),
        ),
        key=("site_id", "event_date"),
        dated_by="event_date",
    ),
    sources=(EXTRACTION_EVENT,),
    recount=lambda view, days: aggregate_loads_by_day(
        view.read(EXTRACTION_EVENT, days or ALL_DAYS)
    ),
)

# Grade sum and count for each daily report row, over all current samples of its events.
GRADE_TOTALS = RunningTotals(
    Table(
        "grade_total",
        (
            Field("report_date", DAY),
            Field("site_id", ID),
            Field("grade_sum", DecimalType(24, 4)),
            Field("grade_count", COUNT),
        ),
        key=("report_date", "site_id"),
        dated_by="report_date",
    ),
    sources=(EXTRACTION_EVENT, LAB_SAMPLE, PRODUCTION_DAILY),
    recount=lambda view, days: filter_to_reported_days(
        view, compute_daily_sums(*read_events_and_samples(view, days or ALL_DAYS))
    ),
)


def has_grade_totals(view: WarehouseView) -> bool:
    """Return whether reports exist with up-to-date grade totals, which jobs must then maintain."""
    return bool(view.paths(PRODUCTION_DAILY)) and GRADE_TOTALS.is_current(view)
