"""The daily production report: tonnes and mean ore grade per site and day.

Reported tonnage counts each event once per assay, and at least once, so a load that was assayed three
times is counted three times. Forecasts and reports depend on that figure; use `compute_weighed_totals`
or `count_events_once` for the tonnage that was actually moved.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import DAY_TONNES, GRADE, rounded_ratio, sum_or_zero
from haulbook.functions.times import ALL_DAYS, DayRange, date_of, time_sql
from haulbook.operators.edits import update_matching
from haulbook.operators.id_sets import IdSet
from haulbook.sources.scratch import pin

REPORT_KEY = ["report_date", "site_id"]

_REPORTED_TONNES = (
    "IF(sample_count > 1, quantity_tonnes * sample_count, quantity_tonnes)"
)


def with_report_date(events: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Filter events to `days` and add `report_date`. Events with a null `event_time` are dropped."""
    return events.where(days.covers("event_time")).withColumn(
        "report_date", date_of("event_time")
    )


def aggregate_assays_by_event(samples: DataFrame) -> DataFrame:
    """Aggregate samples to one row per event, avoiding fan-out and skew when joining to events."""
    return samples.groupBy("event_id").agg(
        F.expr("count(*) AS sample_count"),
        F.expr("sum(assay_grade) AS grade_sum"),
        F.expr("count(assay_grade) AS grade_count"),
    )


def reported_grade() -> Column:
    """Return the unweighted mean grade from `grade_sum` and `grade_count`, or 0 for a day with no grades."""
    return rounded_ratio("grade_sum", "greatest(grade_count, 1)", GRADE).alias(
        "avg_grade"
    )


def _aggregate_by_day(events_with_assays: DataFrame) -> DataFrame:
    return events_with_assays.groupBy(REPORT_KEY).agg(
        F.expr("count(*) AS event_count"),
        sum_or_zero("quantity_tonnes", DAY_TONNES).alias("weighed_tonnes"),
        sum_or_zero(_REPORTED_TONNES, DAY_TONNES).alias("total_tonnes"),
        F.expr("coalesce(sum(grade_sum), 0) AS grade_sum"),
        F.expr("coalesce(sum(grade_count), 0) AS grade_count"),
    )


def compute_daily_sums(
    events: DataFrame, samples: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute additive measures per site and day. Samples count toward their event's day, even if they arrive late."""
    return _aggregate_by_day(
        with_report_date(events, days).join(
            aggregate_assays_by_event(samples), "event_id", "left"
        )
    )


def materialize_daily_sums(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Materialize the `compute_daily_sums` result for a long history, shuffling only assayed events for the join."""
    assayed_ids = IdSet("event_id", samples.select("event_id"), samples.count())
    return pin(
        _aggregate_by_day(
            assayed_ids.left_join(
                with_report_date(events), aggregate_assays_by_event(samples)
            )
        )
    )


def build_report_from_sums(
    daily_sums: DataFrame, as_of: datetime, tonnes_column: str = "total_tonnes"
) -> DataFrame:
    """Build `production_daily` rows from the output of `compute_daily_sums`."""
    return daily_sums.select(
        *REPORT_KEY,
        F.expr(f"{tonnes_column} AS total_tonnes"),
        reported_grade(),
        F.expr(f"{time_sql(as_of)} AS created_at"),
    )


def build_daily_report(
    events: DataFrame,
    samples: DataFrame,
    as_of: datetime,
    days: DayRange = ALL_DAYS,
    count_events_once: bool = False,
) -> DataFrame:
    """Build `production_daily` rows for `days`. A site has no row for a day without events."""
    return build_report_from_sums(
        compute_daily_sums(events, samples, days),
        as_of,
        "weighed_tonnes" if count_events_once else "total_tonnes",
    )


def find_reassayed_events(samples: DataFrame) -> DataFrame:
    """Return sample counts for the few events with multiple assays. Reported tonnage needs no other sample data."""
    return (
        aggregate_assays_by_event(samples)
        .where("sample_count > 1")
        .select("event_id", "sample_count")
    )


def compute_reported_totals(
    events: DataFrame, reassayed: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute the reported `total_tonnes` from batch or streaming events and the output of `find_reassayed_events`."""
    return (
        with_report_date(events, days)
        .join(reassayed, "event_id", "left")
        .groupBy(REPORT_KEY)
        .agg(sum_or_zero(_REPORTED_TONNES, DAY_TONNES).alias("total_tonnes"))
    )


def compute_weighed_totals(
    events: DataFrame, days: DayRange = ALL_DAYS, by: str = "site_id"
) -> DataFrame:
    """Compute `total_tonnes` per day and site or machine, counting each event once."""
    return (
        with_report_date(events, days)
        .groupBy("report_date", by)
        .agg(sum_or_zero("quantity_tonnes", DAY_TONNES).alias("total_tonnes"))
    )


def build_end_of_day_reports(
    events: DataFrame, samples: DataFrame, days: DayRange
) -> DataFrame:
    """Build a point-in-time report for each of `days`, using only data that had arrived by the end of that day."""
    on_time_events = with_report_date(events, days).where(
        "CAST(recorded_at AS DATE) <= report_date"
    )
    join_condition = F.expr(
        "sample.event_id = event.event_id AND CAST(received_time AS DATE) <= report_date"
    )
    on_time_samples = samples.alias("sample").join(
        on_time_events.alias("event"), join_condition, "left_semi"
    )
    end_of_day = F.expr("CAST(date_add(report_date, 1) AS TIMESTAMP_NTZ) AS created_at")
    return compute_daily_sums(on_time_events, on_time_samples).select(
        *REPORT_KEY, "total_tonnes", reported_grade(), end_of_day
    )


def aggregate_assays_by_day(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute `sample_count`, `grade_sum` and `grade_count` for each site and day that has samples."""
    return (
        with_report_date(events)
        .join(aggregate_assays_by_event(samples), "event_id")
        .groupBy(REPORT_KEY)
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("sample_count", "grade_sum", "grade_count")
            )
        )
    )


def refresh_avg_grade(daily_reports: DataFrame, daily_sums: DataFrame) -> DataFrame:
    """Update only `avg_grade`, using `grade_sum` and `grade_count` from `daily_sums`. No rows are inserted."""
    return update_matching(
        daily_reports,
        daily_sums.select(*REPORT_KEY, reported_grade()),
        REPORT_KEY,
        ["avg_grade"],
    )
