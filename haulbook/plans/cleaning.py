"""Deduplicate loads that were entered into the warehouse more than once."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.analytics.bookkeeping import find_duplicate_events
from haulbook.functions.times import DayRange, time_sql
from haulbook.operators.changes import stored_facts
from haulbook.operators.edits import replace_matching
from haulbook.operators.forecast import forecast_7day, supersede
from haulbook.operators.joins import broadcast_within_limit, semi_join_feed
from haulbook.operators.lookups import BatchIds
from haulbook.operators.policy import WEEKDAYS, operation_allowed
from haulbook.operators.production import (
    REPORT_KEY,
    with_report_date,
    find_reassayed_events,
    compute_reported_totals,
)
from haulbook.plans.event_writes import Effect, change_events, log_bulk_write
from haulbook.plans.records import GRADE_TOTALS, read_events_and_samples
from haulbook.plans.writes import materialize_dated_rows, upsert
from haulbook.sources import schemas
from haulbook.sources.schemas import COUNT, DAY, ID, LAB_SAMPLE, PRODUCTION_DAILY, TIME
from haulbook.sources.scratch import pin, materialize_with_metrics
from haulbook.sources.tables import STORED_IN, Field, Table
from haulbook.sources.warehouse import Transaction

# Maps each deleted duplicate to its original, for consumers that still reference the deleted id.
MERGED_ENTRY = Table(
    "merged_entry",
    (
        Field("event_id", ID),
        Field("original_id", ID),
        Field("report_date", DAY),
        Field("site_id", ID),
        Field("samples_moved", COUNT),
        Field("merged_at", TIME),
    ),
)


def _is_write_allowed(
    tx: Transaction, as_of: datetime, blocked_days: Collection[int]
) -> bool:
    as_of_df = tx.spark.sql(f"SELECT {time_sql(as_of)} AS clock")
    return (
        operation_allowed(
            as_of_df, "clock", tx.read(schemas.PUBLIC_HOLIDAYS), blocked_days
        )
        .first()
        .allowed
    )


def _build_duplicate_deletes(tx: Transaction) -> Effect:
    duplicates = find_duplicate_events(
        tx.locate(schemas.EXTRACTION_EVENT), "event_time", "recorded_at", STORED_IN
    )
    before_image = F.struct(*stored_facts(duplicates))
    deletes = duplicates.select(
        "event_id",
        "original_id",
        before_image.alias("former"),
        F.lit(False).alias("present"),
    )
    return Effect.of(
        deletes.unionByName(
            schemas.EXTRACTION_EVENT.empty(tx.spark), allowMissingColumns=True
        )
    )


def _reassign_samples(tx: Transaction, duplicates: Effect) -> DataFrame:
    """Reassign samples from duplicates to their originals. Return them with the old event id as `copy_id`."""
    id_mapping = broadcast_within_limit(
        duplicates.rows.select("event_id", "original_id"), duplicates.size
    )
    reassigned = (
        BatchIds.of(duplicates.rows, "event_id")
        .pick(tx.locate(LAB_SAMPLE))
        .join(id_mapping, "event_id")
    )
    reassigned = reassigned.withColumnRenamed("event_id", "copy_id").withColumnRenamed(
        "original_id", "event_id"
    )
    reassigned, metrics = materialize_with_metrics(
        reassigned, holders=f"collect_set({STORED_IN})"
    )
    if metrics["holders"]:
        tx.merge(
            LAB_SAMPLE,
            reassigned,
            metrics["holders"],
            duplicates.untouched,
            tx.known_highest_id(LAB_SAMPLE),
        )
    return reassigned


def _recompute_reports_and_forecasts(
    tx: Transaction, duplicates: Effect, reassigned: DataFrame, as_of: datetime
) -> None:
    """Recompute the totals of existing reports affected by duplicates, and the forecasts for their sites.

    A duplicate has the same site and day as its original, so grades do not change.
    """
    daily_reports = tx.read(PRODUCTION_DAILY)
    affected_keys = (
        with_report_date(duplicates.rows.select("former.*"))
        .select(REPORT_KEY)
        .distinct()
    )
    reports = materialize_dated_rows(
        daily_reports.join(affected_keys, REPORT_KEY, "left_semi").drop("total_tonnes"),
        "report_date",
    )
    if not reports.days:
        return
    events, samples = read_events_and_samples(tx, reports.days)
    events = with_report_date(duplicates.untouched(events)).join(
        reports.lookup, REPORT_KEY, "left_semi"
    )
    totals = compute_reported_totals(
        events, find_reassayed_events(samples.union(reassigned.select(samples.columns)))
    )
    restated = totals.join(reports.lookup, REPORT_KEY).withColumn(
        "created_at", F.expr(time_sql(as_of))
    )
    reports = reports._replace(rows=pin(restated))
    upsert(tx, PRODUCTION_DAILY, reports)

    site_history = semi_join_feed(
        daily_reports, reports.rows, "site_id", reports.row_count
    )
    forecasts = forecast_7day(
        replace_matching(site_history, reports.rows, REPORT_KEY, reports.lookup), as_of
    )
    tx.rewrite(
        schemas.FORECAST_7DAY,
        lambda stored: supersede(stored, forecasts),
        DayRange(first=as_of.date()),
    )


def merge_double_entries(
    tx: Transaction,
    as_of: datetime,
    username: str,
    blocked_days: Collection[int] = WEEKDAYS,
) -> int:
    """Delete the duplicates found by `find_duplicate_events` in one audited statement and return their count.

    Their samples are reassigned to the original events. Affected reports are recomputed, as are the future
    forecasts for those sites. On a blocked day the statement is denied and nothing else changes. A rerun with the
    same `as_of` that deletes nothing is not audited again.
    """
    is_rerun = not tx.claim(
        "merge_double_entries", (as_of - datetime.min) // timedelta(seconds=1)
    )
    duplicates = (
        _build_duplicate_deletes(tx)
        if _is_write_allowed(tx, as_of, blocked_days)
        else None
    )
    duplicate_count = duplicates.size if duplicates else 0
    if duplicate_count or not is_rerun:
        tx.meanwhile(
            log_bulk_write,
            "merge",
            duplicate_count,
            as_of,
            username,
            duplicates is not None,
        )
    if not duplicate_count:
        return 0

    change_events(tx, duplicates)
    reassigned = _reassign_samples(tx, duplicates)
    sample_counts = reassigned.groupBy(F.col("copy_id").alias("event_id")).count()
    merged = with_report_date(
        duplicates.rows.select("event_id", "original_id", "former.*")
    ).join(sample_counts, "event_id", "left")
    merged = merged.selectExpr(
        "*", "coalesce(count, 0) AS samples_moved", f"{time_sql(as_of)} AS merged_at"
    )
    tx.append(MERGED_ENTRY, merged)
    GRADE_TOTALS.carry_over(tx)
    _recompute_reports_and_forecasts(tx, duplicates, reassigned, as_of)
    return duplicate_count
