"""Queries that fit models and return their results with the data needed to evaluate them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.times import days_before
from haulbook.models import (
    crew_effects,
    expectations,
    oddity,
    production_forecast,
    segments,
)
from haulbook.operators.forecast import HORIZON_DAYS
from haulbook.queries.common import SNAPSHOT_TIME, open_snapshot


def learned_production_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare model forecasts for the last seven completed days with the weighted-mean baseline and actuals."""
    snapshot = open_snapshot(spark, data_dir)
    return production_forecast.evaluate_holdout_week(
        snapshot.events, snapshot.holidays, days_before(as_of, HORIZON_DAYS)
    )


def grade_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict each load's grade with a model trained on data before the `as_of` month."""
    snapshot = open_snapshot(spark, data_dir)
    return expectations.predict_grades(
        snapshot.events, snapshot.samples, as_of.date().replace(day=1)
    )


def expected_load_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict each load's tonnage with a model trained on data before the `as_of` month."""
    snapshot = open_snapshot(spark, data_dir)
    return expectations.predict_load_tonnes(
        snapshot.events, snapshot.equipment, snapshot.crews, as_of.date().replace(day=1)
    )


def crew_machine_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each machine and each crew on load tonnage."""
    return crew_effects.fit_crew_machine_effects(open_snapshot(spark, data_dir).events)


def equipment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines into four segments by usage pattern."""
    return segments.cluster_equipment(open_snapshot(spark, data_dir).events)


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature and combined anomaly scores for each event's weight, machine, crew, hour, material and grade."""
    snapshot = open_snapshot(spark, data_dir)
    return oddity.compute_anomaly_scores(
        snapshot.events, snapshot.equipment, snapshot.crews, snapshot.samples
    )
