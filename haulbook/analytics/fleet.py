"""Equipment and crew utilization analytics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import (
    LOAD_TONNES,
    TOTAL_TONNES,
    rounded_ratio,
    sum_or_zero,
)
from haulbook.functions.text import normalize_label
from haulbook.functions.times import DayRange, seconds_between, time_sql
from haulbook.operators.ordering import Ordering
from haulbook.operators.production import REPORT_KEY, with_report_date
from haulbook.operators.reports import CREW_RANKING_DAYS, REPORT_DAYS
from haulbook.operators.sequences import with_descending_rank, with_sessions
from haulbook.sources.scratch import pin

# A HyperLogLog sketch with 2^13 registers has a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13


def find_equipment_mismatches(events: DataFrame, equipment: DataFrame) -> DataFrame:
    """Find events that satisfy the declared constraints but use another site's machine or exceed its capacity."""
    machines = equipment.selectExpr(
        "equip_id", "site_id AS home_site_id", "capacity_tonnes"
    )
    over_capacity_sql = "capacity_tonnes > 0 AND quantity_tonnes > capacity_tonnes"
    excess_sql = (
        f"CAST(quantity_tonnes - capacity_tonnes AS {LOAD_TONNES.simpleString()})"
    )
    return (
        events.join(machines, "equip_id")
        .selectExpr(
            "event_id",
            "equip_id",
            "site_id",
            "home_site_id",
            "site_id != home_site_id AS wrong_site",
            f"({over_capacity_sql}) IS TRUE AS over_capacity",
            f"IF({over_capacity_sql}, {excess_sql}, NULL) AS excess_tonnes",
        )
        .where("wrong_site OR over_capacity")
    )


def compute_idle_time(
    events: DataFrame, equipment: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Compute time since the last load, longest gap and recent active days per machine, including unused ones."""
    as_of_sql = time_sql(as_of)
    past_events = events.where(f"event_time <= {as_of_sql}").select(
        "equip_id", "event_time", "event_id"
    )
    lagged_events = Ordering.of(
        past_events, ["equip_id"], ["event_time", "event_id"]
    ).previous(past_events, time_before="event_time")
    is_new_active_day_sql = (
        f"{DayRange.since(as_of, days).covers_sql('event_time')} "
        "AND CAST(event_time AS DATE) IS DISTINCT FROM CAST(time_before AS DATE)"
    )
    activity = lagged_events.groupBy("equip_id").agg(
        F.expr("max(event_time) AS last_event_time"),
        F.max(seconds_between("time_before", "event_time")).alias(
            "longest_gap_seconds"
        ),
        F.expr(f"count_if({is_new_active_day_sql}) AS active_days"),
    )
    return equipment.join(activity, "equip_id", "left").select(
        "equip_id",
        "site_id",
        "status",
        "last_event_time",
        seconds_between("last_event_time", as_of_sql).alias("idle_seconds"),
        "longest_gap_seconds",
        F.expr("coalesce(active_days, 0) AS active_days_30d"),
    )


def sessionize_equipment_events(
    events: DataFrame, session_gap_seconds: int = 7200
) -> DataFrame:
    """Group each machine's events into sessions. A gap of at least `session_gap_seconds` ends a session."""
    timestamped_events = events.where("event_time IS NOT NULL")
    return (
        with_sessions(
            timestamped_events,
            "equip_id",
            "event_time",
            "event_id",
            max_gap_seconds=session_gap_seconds - 1,
        )
        .groupBy("equip_id", "session")
        .agg(
            F.expr("min(event_time) AS started_at"),
            F.expr("max(event_time) AS ended_at"),
            F.expr("count(*) AS event_count"),
            sum_or_zero("quantity_tonnes").alias("tonnes"),
            F.expr("count(DISTINCT crew_id) AS crews"),
        )
        .drop("session")
    )


def compute_crew_productivity(
    events: DataFrame, crews: DataFrame, as_of: datetime, days: int = CREW_RANKING_DAYS
) -> DataFrame:
    """Compute each crew's recent tonnes per working day at a site, ranked within site and shift."""
    productivity = (
        with_report_date(events, DayRange.since(as_of, days))
        .groupBy("site_id", "crew_id")
        .agg(
            sum_or_zero("quantity_tonnes").alias("tonnes"),
            F.expr("count(DISTINCT report_date) AS days_worked"),
        )
        .join(crews, "crew_id")
        .select(
            "site_id",
            "crew_id",
            normalize_label("shift").alias("shift"),
            "tonnes",
            "days_worked",
            rounded_ratio("tonnes", "days_worked", TOTAL_TONNES).alias(
                "tonnes_per_day"
            ),
        )
    )
    return with_descending_rank(
        pin(productivity), ["site_id", "shift"], "tonnes_per_day", "shift_rank"
    )


def estimate_active_counts(events: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct machines, crews and clerks per site over the trailing `days`, for each day with events.

    Events are aggregated into daily HyperLogLog sketches; only the sketches are replicated across overlapping windows.
    """
    distinct_exprs = {
        "machines": "equip_id",
        "crews": "crew_id",
        "clerks": "nvl2(recorded_by, xxhash64(recorded_by), NULL)",
    }
    sketch_exprs = [
        f"hll_sketch_agg({expr}, {_HLL_LG_CONFIG_K}) AS {name}"
        for name, expr in distinct_exprs.items()
    ]
    estimate_exprs = [
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in distinct_exprs
    ]
    return (
        with_report_date(events)
        .groupBy(REPORT_KEY)
        .agg(F.expr("count(*) AS loads"), *map(F.expr, sketch_exprs))
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_later")
        .groupBy("site_id", F.expr("date_add(report_date, days_later) AS report_date"))
        .agg(
            F.expr("min(days_later) = 0 AS has_events"),
            F.expr("sum(loads) AS event_count"),
            *map(F.expr, estimate_exprs),
        )
        .where("has_events")
        .drop("has_events")
    )
