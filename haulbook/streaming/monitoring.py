"""Streaming anomaly detection and sliding-window throughput for recorded events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import LOAD_TONNES, PERCENT, TOTAL_TONNES, sum_or_zero
from haulbook.operators.anomalies import (
    build_deviation_log_entries,
    aggregate_loads_by_day,
    with_arrival_baseline,
)
from haulbook.operators.production import with_report_date
from haulbook.plans.records import LOAD_TOTALS
from haulbook.plans.totals import RunningTotals
from haulbook.plans.writes import append_numbered, materialize_dated_rows, upsert
from haulbook.sources.schemas import ANOMALY_LOG, COUNT, ID, TIME
from haulbook.sources.scratch import pin
from haulbook.sources.tables import Field, Table
from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.streaming.runner import RunningJob, start_foreach_batch, seed

BASELINE_STATE = RunningTotals(replace(LOAD_TOTALS.table, name="baseline_state"))

FLAGGED_LOAD = Table(
    "flagged_load",
    (
        Field("event_id", ID),
        Field("site_id", ID),
        Field("log_time", TIME),
        Field("deviation_pct", PERCENT),
    ),
    key=("event_id",),
    dated_by="log_time",
)

SITE_THROUGHPUT = Table(
    "site_throughput",
    (
        Field("site_id", ID),
        Field("period_start", TIME),
        Field("event_count", COUNT),
        Field("tonnes", TOTAL_TONNES),
        Field("largest_load", LOAD_TONNES),
    ),
    key=("site_id", "period_start"),
    dated_by="period_start",
)


def _flag_anomalous_loads(tx: Transaction, events: DataFrame) -> None:
    tx.meanwhile(BASELINE_STATE.post, aggregate_loads_by_day(with_report_date(events)))
    anomalies = pin(
        build_deviation_log_entries(
            with_arrival_baseline(events, history=BASELINE_STATE.read(tx)),
            "recorded_at",
        )
    )
    tx.append(
        FLAGGED_LOAD,
        append_numbered(tx, ANOMALY_LOG, anomalies, ["log_time", "event_id"]).rows,
    )


def stream_anomalies(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = None,
    from_stored: bool = False,
) -> RunningJob:
    """Compare each load with its site's running baseline and append anomalies to `anomaly_log` and `flagged_load`.

    Use this for events recorded elsewhere, since `stream_ingest` already checks the events it ingests. Baselines
    cover the events this stream has processed. With `from_stored`, they also include the events already stored at
    the first start, which are not checked for anomalies. Baseline state is a table of totals per site and day,
    because streaming state keyed by site would route all loads of the busiest site through a single task.
    """
    if from_stored:
        seed(warehouse, BASELINE_STATE.table, BASELINE_STATE.post, LOAD_TOTALS.read)
    return start_foreach_batch(
        events, warehouse, "anomalies", _flag_anomalous_loads, every
    )


def compute_site_throughput(
    events: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Aggregate loads by site and sliding window. Accepts a batch or streaming DataFrame."""
    return (
        events.groupBy(
            "site_id", F.window("event_time", window_duration, slide_duration)
        )
        .agg(
            F.expr("count(*) AS event_count"),
            sum_or_zero("quantity_tonnes").alias("tonnes"),
            F.expr("max(quantity_tonnes) AS largest_load"),
        )
        .selectExpr(
            "site_id",
            "window.start AS period_start",
            "event_count",
            "tonnes",
            "largest_load",
        )
    )


def _upsert_throughput(tx: Transaction, changed: DataFrame) -> None:
    upsert(tx, SITE_THROUGHPUT, materialize_dated_rows(changed, "period_start"))


def stream_site_throughput(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> RunningJob:
    """Incrementally update `site_throughput`. State holds one row per site and window, regardless of event volume.

    The number of state partitions is fixed by `spark.sql.shuffle.partitions` at the first start.
    """
    return start_foreach_batch(
        compute_site_throughput(events),
        warehouse,
        "site_throughput",
        _upsert_throughput,
        every,
        mode="update",
    )
