"""Denormalized fact table with one row per load, so dashboards need no joins or business logic of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.analytics.bookkeeping import find_duplicate_events
from haulbook.functions.decimals import GRADE, rounded_ratio
from haulbook.functions.times import date_of
from haulbook.operators.anomalies import exceeds_threshold_sql, with_arrival_baseline
from haulbook.operators.production import aggregate_assays_by_event
from haulbook.sources.schemas import (
    CREW,
    EQUIPMENT,
    EXTRACTION_EVENT,
    LAB_SAMPLE,
    MINE_SITE,
)
from haulbook.sources.tables import TableReader


def build_load_facts(read: TableReader) -> DataFrame:
    """Enrich every event with its site, equipment, crew and assay data.

    `anomalous` is the result of the volume anomaly rule as of the time the event was recorded. For duplicates,
    `original_id` references the earliest recorded event; duplicates are retained and included in baselines.
    """
    events = read(EXTRACTION_EVENT)
    return (
        with_arrival_baseline(events.drop("recorded_by"))
        .join(read(MINE_SITE), "site_id", "left")
        .join(read(EQUIPMENT).select("equip_id", "equip_type"), "equip_id", "left")
        .join(read(CREW).select("crew_id", "shift"), "crew_id", "left")
        .join(aggregate_assays_by_event(read(LAB_SAMPLE)), "event_id", "left")
        .join(
            find_duplicate_events(events).select("event_id", "original_id"),
            "event_id",
            "left",
        )
        .select(
            "event_id",
            date_of("event_time").alias("report_date"),
            *(
                "site_id",
                "site_name",
                "location",
                "equip_id",
                "equip_type",
                "crew_id",
                "shift",
            ),
            *("material_type", "quantity_tonnes"),
            F.expr("coalesce(sample_count, 0) AS sample_count"),
            rounded_ratio("grade_sum", "grade_count", GRADE).alias("avg_grade"),
            F.expr(f"{exceeds_threshold_sql()} AS anomalous"),
            "original_id",
        )
    )
