"""Assay analytics: contained metal, sampling coverage, lab turnaround and technician bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import float_ratio
from haulbook.functions.text import normalize_label
from haulbook.functions.times import month_of, seconds_between
from haulbook.operators.joins import allow_skew_join
from haulbook.operators.sequences import compute_order_statistics
from haulbook.sources.scratch import pin


def compute_contained_metal(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute dry tonnes, contained metal and tonnage-weighted grade of assayed loads, by site and material.

    Moisture readings outside 0 to 100 are invalid and ignored; a load with no valid reading is treated as dry.
    """
    valid_moisture_sql = "IF(moisture_pct BETWEEN 0 AND 100, moisture_pct, NULL)"
    assays = samples.groupBy("event_id").agg(
        float_ratio("sum(assay_grade)", "count(assay_grade)").alias("grade"),
        float_ratio(f"sum({valid_moisture_sql})", f"count({valid_moisture_sql})").alias(
            "moisture"
        ),
    )
    return (
        events.where("quantity_tonnes > 0")
        .join(assays.where("grade IS NOT NULL"), "event_id")
        .selectExpr(
            "*",
            "CAST(quantity_tonnes AS DOUBLE) * (1 - coalesce(moisture, 0) / 100) AS dry",
        )
        .groupBy("site_id", normalize_label("material_type").alias("material"))
        .agg(
            F.expr("count(*) AS assayed_events"),
            F.expr("sum(dry) AS dry_tonnes"),
            F.expr("sum(dry * grade / 100) AS metal_tonnes"),
        )
        .withColumn("weighted_grade", float_ratio("metal_tonnes * 100", "dry_tonnes"))
    )


def compute_assay_coverage(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute assayed load counts and the exact median and 90th percentile turnaround time per site and month."""
    group_keys = ["site_id", "month_start"]
    timestamped_events = events.where("event_time IS NOT NULL").withColumn(
        "month_start", month_of("event_time")
    )
    assayed_events = pin(
        samples.groupBy("event_id", "received_time")
        .agg(F.expr("count(*) AS results"))
        .join(timestamped_events, "event_id")
        .withColumn("delay", seconds_between("event_time", "received_time"))
        .groupBy("event_id", *group_keys)
        .agg(
            F.expr("min(IF(delay >= 0, delay, NULL)) AS wait"),
            F.expr("sum(IF(delay < 0, results, 0)) AS early"),
        )
    )
    coverage = assayed_events.groupBy(group_keys).agg(
        F.expr("count(*) AS sampled"), F.expr("sum(early) AS early")
    )
    wait_percentiles = compute_order_statistics(
        assayed_events,
        group_keys,
        "wait",
        median_wait_seconds="(n + 1) DIV 2",
        p90_wait_seconds="(9 * n + 9) DIV 10",
    )
    return (
        timestamped_events.groupBy(group_keys)
        .agg(F.expr("count(*) AS event_count"))
        .join(coverage, group_keys, "left")
        .join(wait_percentiles, group_keys, "left")
        .selectExpr(
            *group_keys,
            "event_count",
            "coalesce(sampled, 0) AS sampled_events",
            "median_wait_seconds",
            "p90_wait_seconds",
            "coalesce(early, 0) AS early_samples",
        )
    )


def compute_technician_bias(samples: DataFrame) -> DataFrame:
    """Compare each technician's grades with peer grades for the same load.

    Peer totals are the load total minus the technician's own, which avoids a pairwise self-join of samples.
    """
    graded_samples = samples.where(
        "assay_grade IS NOT NULL AND lab_technician IS NOT NULL"
    )
    technician_totals = graded_samples.groupBy("event_id", "lab_technician").agg(
        F.expr("sum(assay_grade) AS own_sum"), F.expr("count(*) AS own_count")
    )
    shared_load_totals = (
        technician_totals.groupBy("event_id")
        .agg(
            F.expr("sum(own_sum) AS load_sum"),
            F.expr("sum(own_count) AS load_count"),
            F.expr("count(*) AS readers"),
        )
        .where("readers > 1")
    )
    peer_totals = technician_totals.join(
        allow_skew_join(shared_load_totals, "event_id"), "event_id"
    ).selectExpr(
        "event_id",
        "lab_technician",
        "load_sum - own_sum AS peer_sum",
        "load_count - own_count AS peer_count",
    )
    comparisons = pin(
        graded_samples.join(
            peer_totals.where("peer_sum > 0"), ["event_id", "lab_technician"]
        ).select(
            "lab_technician",
            float_ratio("assay_grade * peer_count", "peer_sum").alias("ratio"),
            F.expr("assay_grade * peer_count > peer_sum AS is_higher"),
        )
    )
    median_bounds = compute_order_statistics(
        comparisons,
        ["lab_technician"],
        "ratio",
        lower="(n + 1) DIV 2",
        upper="n DIV 2 + 1",
    )
    higher_counts = comparisons.groupBy("lab_technician").agg(
        F.expr("count_if(is_higher) AS higher_samples")
    )
    return median_bounds.join(higher_counts, "lab_technician").selectExpr(
        "lab_technician",
        "n AS compared_samples",
        "(lower + upper) / 2 AS median_ratio",
        "higher_samples",
    )
