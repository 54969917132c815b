"""Streaming jobs that incrementally update the daily report and the forecast.

These jobs replace the batch jobs that write the same two tables, so they need the full history. Either the input
streams start with it, or `from_stored` backfills it from the warehouse at the first start and the streams supply the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from haulbook.functions.decimals import DAY_TONNES, GRADE, LOAD_TONNES
from haulbook.functions.times import DayRange
from haulbook.operators.edits import replace_matching
from haulbook.operators.forecast import forecast_7day, supersede
from haulbook.operators.joins import semi_join_feed
from haulbook.operators.lookups import BatchIds
from haulbook.operators.production import (
    REPORT_KEY,
    build_report_from_sums,
    compute_daily_sums,
    find_reassayed_events,
    compute_reported_totals,
)
from haulbook.plans.records import GRADE_TOTALS
from haulbook.plans.totals import RunningTotals
from haulbook.plans.writes import upsert
from haulbook.sources.schemas import (
    DAY,
    EXTRACTION_EVENT,
    FORECAST_7DAY,
    ID,
    LAB_SAMPLE,
    PRODUCTION_DAILY,
    TIME,
)
from haulbook.sources.scratch import pin
from haulbook.sources.tables import Field, Table
from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.streaming.runner import RunningJob, start_foreach_batch, seed

Clock = Callable[[], datetime]

# Union of all events and samples received so far. `sample_id` is set for samples and null for events.
REPORT_ARRIVAL = Table(
    "report_arrival",
    (
        Field("event_id", ID),
        Field("site_id", ID),
        Field("event_time", TIME),
        Field("quantity_tonnes", LOAD_TONNES),
        Field("sample_id", ID),
        Field("assay_grade", GRADE),
    ),
    clustered_by="event_id",
)

REPORT_TOTALS = RunningTotals(
    Table(
        "report_sum",
        (*GRADE_TOTALS.table.fields, Field("total_tonnes", DAY_TONNES)),
        key=("report_date", "site_id"),
        dated_by="report_date",
    )
)

FORECAST_INPUT_TOTALS = RunningTotals(
    Table(
        "forecast_basis",
        (
            Field("report_date", DAY),
            Field("site_id", ID),
            Field("total_tonnes", DAY_TONNES),
        ),
        key=("report_date", "site_id"),
        dated_by="report_date",
    )
)


def _union_arrivals(events: DataFrame, samples: DataFrame) -> DataFrame:
    return events.unionByName(samples, allowMissingColumns=True).select(
        REPORT_ARRIVAL.columns
    )


def _update_report(tx: Transaction, arrivals: DataFrame, clock: Clock) -> None:
    """Apply the delta between the affected events' new and previous sums, so no day has to be re-aggregated."""
    tx.append(REPORT_ARRIVAL, arrivals)
    previous_arrivals = pin(
        BatchIds.of(arrivals, "event_id").pick(tx.read(REPORT_ARRIVAL))
    )
    new_sums, previous_sums = (
        compute_daily_sums(
            df.where("sample_id IS NULL"), df.where("sample_id IS NOT NULL")
        )
        for df in (previous_arrivals.unionByName(arrivals), previous_arrivals)
    )
    changed_totals = REPORT_TOTALS.post(tx, new_sums, removed=previous_sums)
    upsert(
        tx,
        PRODUCTION_DAILY,
        changed_totals._replace(
            rows=build_report_from_sums(changed_totals.rows, clock())
        ),
    )


def stream_daily_report(
    warehouse: Warehouse,
    events: DataFrame,
    samples: DataFrame,
    every: str | None = None,
    clock: Clock = datetime.now,
    from_stored: bool = False,
) -> RunningJob:
    """Incrementally update `production_daily` from streams of events and samples, which may arrive in either order.

    A sample can arrive arbitrarily late, so a stream-stream join would keep the full history in
    executor state. Both streams are appended to a Parquet table instead, sorted by event id so that
    each micro-batch reads only the id ranges it needs.
    """
    process_batch = partial(_update_report, clock=clock)
    if from_stored:
        seed(
            warehouse,
            REPORT_ARRIVAL,
            process_batch,
            lambda tx: _union_arrivals(tx.read(EXTRACTION_EVENT), tx.read(LAB_SAMPLE)),
        )
    return start_foreach_batch(
        _union_arrivals(events, samples),
        warehouse,
        "daily_report",
        process_batch,
        every,
    )


def _update_forecasts(tx: Transaction, events: DataFrame, clock: Clock) -> None:
    samples = BatchIds.of(events, "event_id").pick(tx.read(LAB_SAMPLE))
    as_of = clock()
    changed_totals = FORECAST_INPUT_TOTALS.post(
        tx, compute_reported_totals(events, find_reassayed_events(samples))
    )
    if not changed_totals.days:
        return
    changed_totals = changed_totals._replace(rows=pin(changed_totals.rows))
    stored_totals = semi_join_feed(
        FORECAST_INPUT_TOTALS.read(tx),
        changed_totals.rows,
        "site_id",
        changed_totals.row_count,
    )
    daily_totals = replace_matching(
        stored_totals, changed_totals.rows, REPORT_KEY, changed_totals.rows
    )
    forecasts = forecast_7day(
        daily_totals.where(DayRange.completed(as_of).covers("report_date")), as_of
    )
    tx.rewrite(
        FORECAST_7DAY,
        lambda existing: supersede(existing, forecasts),
        DayRange(first=as_of.date()),
    )


def stream_forecast_refresh(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = None,
    clock: Clock = datetime.now,
    from_stored: bool = False,
) -> RunningJob:
    """Recompute a site's forecast from its completed days whenever new or late events change its totals.

    Each event uses the samples already stored when it arrives. A micro-batch looks up samples only for its own events.
    """
    process_batch = partial(_update_forecasts, clock=clock)
    if from_stored:
        seed(
            warehouse,
            FORECAST_INPUT_TOTALS.table,
            process_batch,
            lambda tx: tx.read(EXTRACTION_EVENT),
        )
    return start_foreach_batch(
        events, warehouse, "forecast_refresh", process_batch, every
    )
