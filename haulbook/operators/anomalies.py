"""Volume anomaly detection and manual alerts.

A load is anomalous if it deviates by more than 30% from its site's baseline: the mean load of events
dated from midnight seven days ago, including future-dated events. A baseline is represented as a sum and
a count, `baseline_tonnes` and `baseline_loads`, so the rule is evaluated exactly, without division.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import PERCENT, float_ratio, rounded_ratio
from haulbook.functions.times import DayRange, date_of, time_sql
from haulbook.operators.joins import materialize_lookup, semi_join_feed
from haulbook.operators.ordering import Ordering
from haulbook.operators.rules import Rules, any_of
from haulbook.sources.schemas import ANOMALY_LOG

BASELINE_DAYS = 7
THRESHOLD_PCT = 30

# Anomaly log messages. The percentage field is six characters wide and overflows at 100.
VOLUME_DEVIATION = "VOLUME_DEVIATION"
DEVIATION_DETAILS = "Deviation %6s%% from 7-day avg"
OVERFLOWED_PERCENTAGE = "######"
ALERT_DETAILS = "Site %s: %s"

# A load's signed deviation from its baseline, multiplied by `baseline_loads`.
EXCESS = "(quantity_tonnes * baseline_loads - baseline_tonnes)"
IS_SCORED = "(baseline_tonnes > 0 AND quantity_tonnes IS NOT NULL)"


def _substitute_baseline(baseline: str, sql: str) -> str:
    return sql.replace("baseline_", f"{baseline}_")


def exceeds_threshold_sql(
    threshold_pct: float = THRESHOLD_PCT, baseline: str = "baseline"
) -> str:
    """Return the SQL predicate for the volume rule. It never evaluates to null."""
    return _substitute_baseline(
        baseline,
        f"(({IS_SCORED} AND abs({EXCESS}) * 100 > {threshold_pct} * baseline_tonnes) IS TRUE)",
    )


def deviation_pct(baseline: str = "baseline") -> Column:
    """Return the absolute percentage deviation from the baseline, or null without a quantity or positive baseline."""
    return rounded_ratio(
        _substitute_baseline(baseline, f"abs({EXCESS}) * 100"),
        f"greatest({baseline}_tonnes, 0)",
        PERCENT,
    )


def _compute_current_baselines(
    events: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    return (
        events.where(DayRange.since(as_of, days).covers("event_time"))
        .groupBy("site_id")
        .agg(
            F.expr("sum(quantity_tonnes) AS baseline_tonnes"),
            F.expr("count(quantity_tonnes) AS baseline_loads"),
        )
    )


def site_7day_avg(
    events: DataFrame, sites: DataFrame, as_of: datetime, days: int = BASELINE_DAYS
) -> DataFrame:
    """Return each site's current baseline as `avg_tonnes`: the mean per event, or 0 if it has no weighed loads."""
    mean = float_ratio("coalesce(baseline_tonnes, 0)", "greatest(baseline_loads, 1)")
    baselines = _compute_current_baselines(events, as_of, days)
    return sites.join(baselines, "site_id", "left").select(
        "site_id", mean.alias("avg_tonnes")
    )


def aggregate_loads_by_day(events: DataFrame) -> DataFrame:
    """Sum `tonnes` and count weighed `loads` per `site_id` and `event_date`. Baselines need no other history."""
    return events.groupBy("site_id", date_of("event_time").alias("event_date")).agg(
        F.expr("coalesce(sum(quantity_tonnes), 0) AS tonnes"),
        F.expr("count(quantity_tonnes) AS loads"),
    )


def _baseline_contributions_sql(
    signs: Mapping[str, str], tonnes_sql: str
) -> dict[str, str]:
    """Return SQL expressions for a row's contribution to the sum and count of each baseline."""
    contributions = {}
    for baseline, sign in signs.items():
        contributions[f"{baseline}_tonnes"] = (
            f"CASE {sign} WHEN 1 THEN {tonnes_sql} WHEN -1 THEN -{tonnes_sql} END"
        )
        contributions[f"{baseline}_loads"] = f"nvl2({tonnes_sql}, {sign}, 0)"
    return contributions


def _compute_opening_baselines(
    events: DataFrame, history: DataFrame | None, days: int, signs: Mapping[str, str]
) -> DataFrame:
    """Compute start-of-day baselines per site and `_arrival_date` from events that arrived on earlier days.

    Daily totals are added on the day after they arrive and subtracted on the day they leave the window,
    so one running sum per site handles late, on-time and future-dated events.
    History has no arrival date and is added first.
    """
    contributions = _baseline_contributions_sql(signs, "quantity_tonnes")
    totals = events.groupBy(
        "site_id", date_of("event_time").alias("event_date"), "_arrival_date"
    ).agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in contributions.items()
        )
    )
    if history is not None:
        history = history.selectExpr(
            "site_id",
            "event_date",
            *(f"{name.split('_')[-1]} AS {name}" for name in contributions),
        )
        totals = totals.unionByName(
            history.where("event_date IS NOT NULL"), allowMissingColumns=True
        )
    is_in_window = f"(_arrival_date IS NULL OR event_date >= date_sub(_arrival_date, {days})) IS TRUE"
    deltas_sql = f"""inline(array(
        struct(_arrival_date AS booked_on, 0 AS sign),
        struct(date_add(_arrival_date, 1) AS booked_on, 1 AS sign),
        struct(date_add(event_date, {days + 1}) AS booked_on, -1 AS sign)))"""
    cumulative_window = "OVER (PARTITION BY site_id ORDER BY booked_on NULLS FIRST)"
    return (
        totals.selectExpr(
            "site_id", *contributions, f"{is_in_window} AS counts", deltas_sql
        )
        .where("counts OR sign = 0")
        .repartition("site_id")
        .groupBy("site_id", "booked_on")
        .agg(*(F.expr(f"sum(sign * {name}) AS {name}") for name in contributions))
        .selectExpr(
            "site_id",
            "booked_on AS _arrival_date",
            *(
                f"sum({name}) {cumulative_window} AS _opening_{name}"
                for name in contributions
            ),
        )
    )


def with_arrival_baseline(
    events: DataFrame,
    clock: str = "recorded_at",
    history: DataFrame | None = None,
    days: int = BASELINE_DAYS,
    row_count: int | None = None,
    tie_break: str = "event_id",
    **signs: str,
) -> DataFrame:
    """Add each event's baseline as of its arrival time, including the event itself.

    Events are ordered by `(clock, tie_break)`. `history` is the `aggregate_loads_by_day` output for all earlier
    arrivals. Events that are undated or older than the window get a baseline but do not contribute to one.

    Each keyword in `signs` defines a named baseline that replaces the default; all are computed in one pass. Its value
    is a SQL expression for whether a row is added to that baseline (1), subtracted from it (-1) or ignored (0).
    """
    signs = signs or {"baseline": "1"}
    arrivals = events.withColumn("_arrival_date", date_of(clock))
    tonnes_in_window = (
        f"IF(event_time >= date_sub(_arrival_date, {days}), quantity_tonnes, NULL)"
    )
    intraday_ordering = Ordering.of(
        arrivals, ["site_id", "_arrival_date"], [clock, tie_break], row_count
    )
    opening_baselines = _compute_opening_baselines(arrivals, history, days, signs)
    contributions = _baseline_contributions_sql(signs, tonnes_in_window)
    running_totals = intraday_ordering.running_sums(
        arrivals,
        opening_baselines,
        **{f"_day_{name}": expr for name, expr in contributions.items()},
    )
    return running_totals.selectExpr(
        *events.columns,
        *(f"_opening_{name} + _day_{name} AS {name}" for name in contributions),
    )


def build_deviation_log_entries(
    baselined_events: DataFrame, log_time: str, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Build log rows for anomalous events, including `site_id` and `deviation_pct`. Log IDs are not assigned."""
    formatted_pct = f"IF(deviation_pct < 100, CAST(deviation_pct AS STRING), '{OVERFLOWED_PERCENTAGE}')"
    return (
        baselined_events.where(exceeds_threshold_sql(threshold_pct))
        .withColumn("deviation_pct", deviation_pct())
        .selectExpr(
            "event_id",
            "site_id",
            f"{log_time} AS log_time",
            f"'{VOLUME_DEVIATION}' AS anomaly_type",
            f"format_string('{DEVIATION_DETAILS}', {formatted_pct}) AS details",
            "deviation_pct",
        )
    )


def detect_anomalies(
    events: DataFrame,
    as_of: datetime,
    event_ids: DataFrame | None = None,
    days: int = BASELINE_DAYS,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Check all events, or only those in `event_ids`, against the baselines at `as_of`."""
    candidates = (
        events if event_ids is None else semi_join_feed(events, event_ids, "event_id")
    )
    baselined_events = candidates.join(
        materialize_lookup(_compute_current_baselines(events, as_of, days)), "site_id"
    )
    return build_deviation_log_entries(baselined_events, time_sql(as_of), threshold_pct)


def detect_arrival_anomalies(
    events: DataFrame,
    recorded_from: date | None = None,
    days: int = BASELINE_DAYS,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Return anomaly log rows as of each event's `recorded_at`, optionally only from `recorded_from` onwards."""
    in_recorded_range = DayRange(first=recorded_from).covers("recorded_at")
    if recorded_from:
        in_baseline_range = DayRange(first=recorded_from - timedelta(days=days)).covers(
            "event_time"
        )
        events = events.where(in_recorded_range | in_baseline_range)
    return build_deviation_log_entries(
        with_arrival_baseline(events, days=days).where(in_recorded_range),
        "recorded_at",
        threshold_pct,
    )


def replay_anomalies(
    events: DataFrame, days: int = BASELINE_DAYS, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return the anomaly log rows that would result if every load had been recorded at its `event_time`."""
    baselined_events = with_arrival_baseline(
        events.where("event_time IS NOT NULL"), clock="event_time", days=days
    )
    return build_deviation_log_entries(baselined_events, "event_time", threshold_pct)


def create_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate manual alerts and add log columns and `outcome`: `accepted`, or `too_big` if text is too long.

    The site is not validated, and text is never truncated.
    """
    details = f"format_string('{ALERT_DETAILS}', coalesce(CAST(site_id AS STRING), ''), coalesce(message, ''))"
    entries = alerts.distinct().selectExpr(
        "*",
        "raised_at AS log_time",
        "nullif(alert_type, '') AS anomaly_type",
        f"{details} AS details",
    )
    too_long = any_of(Rules(ANOMALY_LOG, entries.columns).too_long)
    return entries.selectExpr("*", f"IF({too_long}, 'too_big', 'accepted') AS outcome")
