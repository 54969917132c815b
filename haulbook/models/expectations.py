"""Predict load weight and grade with models trained on events before a cutoff date.

Every event gets an estimate and a `role`: `train`, `test` (has a target value but falls on or after the cutoff, so
it is held out from training) or `other`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from haulbook.functions.decimals import GRADE, rounded_ratio
from haulbook.functions.text import normalize_label
from haulbook.functions.times import date_sql
from haulbook.models.median_factors import MedianFactors
from haulbook.operators.production import aggregate_assays_by_event
from haulbook.sources.scratch import materialize_with_metrics


def _fit_and_predict(
    df: DataFrame,
    target: str,
    cutoff: date,
    keys: Sequence[Sequence[str]],
    initial_estimate: str = "NULL",
) -> DataFrame:
    """Fit the model and add `role` and `estimate`. Rows with a null `initial_estimate` start from the training mean."""
    role = f"""CASE WHEN {target} IS NULL OR event_time IS NULL THEN 'other'
        WHEN event_time < {date_sql(cutoff)} THEN 'train' ELSE 'test' END"""
    df = df.selectExpr(
        "*", f"{role} AS role", f"CAST({initial_estimate} AS DOUBLE) AS estimate"
    )
    key_columns = sorted({column for key in keys for column in key})
    train_df = df.where("role = 'train'").select(*key_columns, "estimate", target)
    train_df, metrics = materialize_with_metrics(train_df, mean=f"avg({target})")
    fallback = {"estimate": float(metrics["mean"] or 0)}
    return MedianFactors.fit(train_df.fillna(fallback), target, keys).refine(
        df.fillna(fallback)
    )


def predict_grades(events: DataFrame, samples: DataFrame, cutoff: date) -> DataFrame:
    """Compute each load's `predicted_grade` from its material's typical grade and site and site-material effects."""
    assayed = aggregate_assays_by_event(samples).select(
        "event_id",
        rounded_ratio("grade_sum", "grade_count", GRADE).alias("assayed_grade"),
    )
    loads = events.join(assayed, "event_id", "left").withColumn(
        "material", normalize_label("material_type")
    )
    keys = [["material"], ["site_id"], ["site_id", "material"]]
    return _fit_and_predict(loads, "assayed_grade", cutoff, keys).selectExpr(
        "event_id",
        "role",
        "assayed_grade",
        "least(greatest(estimate, 0D), 100D) AS predicted_grade",
    )


def predict_load_tonnes(
    events: DataFrame, equipment: DataFrame, crews: DataFrame, cutoff: date
) -> DataFrame:
    """Compute each load's `expected_tonnes` from the machine's capacity, adjusted for shift, machine and crew.

    Machines and crews with no training history fall back to the coarser grouping levels.
    """
    machines = equipment.selectExpr(
        "equip_id", "capacity_tonnes", "(capacity_tonnes > 0) IS TRUE AS is_rated"
    )
    shifts = crews.select("crew_id", normalize_label("shift").alias("shift"))
    loads = events.join(machines, "equip_id", "left").join(shifts, "crew_id", "left")
    keys = [["is_rated", "shift"], ["equip_id"], ["crew_id"]]
    return _fit_and_predict(
        loads, "quantity_tonnes", cutoff, keys, "IF(is_rated, capacity_tonnes, NULL)"
    ).selectExpr(
        "event_id",
        "role",
        "quantity_tonnes",
        "greatest(estimate, 0D) AS expected_tonnes",
    )
