"""Re-evaluate volume anomaly flags after changes to stored events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.operators.anomalies import (
    exceeds_threshold_sql,
    build_deviation_log_entries,
    deviation_pct,
    with_arrival_baseline,
)
from haulbook.operators.changes import STORED_FACTS
from haulbook.operators.id_sets import IdSet
from haulbook.operators.rules import first_match

_OUTCOMES = {
    "confirmed": "before.flagged AND after.flagged",
    "new": "after.flagged",
    "orphaned": "after IS NULL",
}


def _anomaly_status(snapshot: str) -> Column:
    """Build an event's anomaly status struct for the `before` or `after` snapshot; null if the row is not in it."""
    baseline = [
        F.col(f"{snapshot}_{measure}").alias(f"baseline_{measure}")
        for measure in ("tonnes", "loads")
    ]
    anomaly_columns = [
        deviation_pct(snapshot).alias("deviation"),
        F.expr(exceeds_threshold_sql(baseline=snapshot)).alias("flagged"),
    ]
    return F.when(
        F.col(f"is_{snapshot}"), F.struct(*STORED_FACTS, *baseline, *anomaly_columns)
    ).alias(snapshot)


def review_anomaly_flags(
    events: DataFrame, net_changes: DataFrame, max_changes: int
) -> DataFrame:
    """Return the events that are anomalous on arrival, either before or after applying `net_changes`.

    `net_changes` is a `JudgedChanges.net_effect` with at most `max_changes` rows. `outcome` is `confirmed` if the event
    is flagged in both snapshots, `new` if only after, `orphaned` if it was deleted, and otherwise `cleared`. `site_id`
    is its latest site. `deviation_before` and `deviation_after` are null when that snapshot lacks the event, its
    quantity or a positive baseline.

    The history is sorted once for both snapshots. An unchanged event is one row that contributes to both baselines,
    while a changed event has one row per snapshot. Only changed or flagged events then need to be grouped by id.
    """
    event_columns = ["event_id", *STORED_FACTS]
    stored = IdSet("event_id", net_changes.select("event_id"), max_changes).mark(
        events, "changed"
    )
    versions = stored.selectExpr(
        *event_columns, "true AS is_before", "NOT changed AS is_after"
    ).union(net_changes.where("present").selectExpr(*event_columns, "false", "true"))
    return (
        with_arrival_baseline(versions, before="int(is_before)", after="int(is_after)")
        .where(
            f"is_before != is_after OR {exceeds_threshold_sql(baseline='before')} OR {exceeds_threshold_sql(baseline='after')}"
        )
        .select("event_id", _anomaly_status("before"), _anomaly_status("after"))
        .groupBy("event_id")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .where("before.flagged OR after.flagged")
        .selectExpr(
            "event_id",
            "coalesce(after.site_id, before.site_id) AS site_id",
            f"{first_match(_OUTCOMES, 'cleared')} AS outcome",
            *(
                "before.deviation AS deviation_before",
                "after.deviation AS deviation_after",
                "after",
            ),
        )
    )


def build_new_anomaly_entries(review: DataFrame) -> DataFrame:
    """Build log entries, without ids, for the `new` anomalies from `review_anomaly_flags`, dated by `recorded_at`."""
    return build_deviation_log_entries(
        review.where("outcome = 'new'").select("event_id", "after.*"), "recorded_at"
    )
