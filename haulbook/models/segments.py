"""Equipment clustering by usage pattern, for comparing utilization among similar machines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import float_ratio
from haulbook.operators.production import with_report_date
from haulbook.sources.scratch import materialize_with_count, materialize_with_metrics

_MEASURES = ("active_days", "loads_per_day", "mean_load")
_MAX_ITERATIONS = 20
# k-means has converged once the centroids move less than this many standard deviations.
_TOLERANCE = 0.02


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Fit k-means repeatedly on distinct weighted points and select by fewest empty clusters, then lowest cost."""

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            weightCol="count",
        ).fit(points)
        summary = model.summary
        return (
            num_clusters - sum(size > 0 for size in summary.clusterSizes),
            summary.trainingCost,
            seed,
            model,
        )

    with ThreadPoolExecutor(num_runs) as pool:
        futures = [
            pool.submit(inheritable_thread_target(points.sparkSession)(fit), seed)
            for seed in range(num_runs)
        ]
        return min(future.result() for future in futures)[-1]


def _aggregate_usage(events: DataFrame) -> DataFrame:
    # Divide whole kilograms so that machines with equal means get identical doubles.
    mean_load = float_ratio("sum(quantity_tonnes) * 1000", "count(*) * 1000")
    return (
        with_report_date(events.where("quantity_tonnes IS NOT NULL"))
        .groupBy("equip_id")
        .agg(
            F.expr("count(DISTINCT report_date) AS active_days"),
            F.expr("count(*) / count(DISTINCT report_date) AS loads_per_day"),
            mean_load.alias("mean_load"),
        )
    )


def cluster_equipment(
    events: DataFrame, num_clusters: int = 4, num_runs: int = 8
) -> DataFrame:
    """Cluster the machines by their standardized active days, loads per day and mean load.

    Runs k-means with `num_runs` random initializations and keeps the best fit. Segments are numbered from
    least to most active.
    """
    stats_template = "struct(avg({0}) AS mean, IF(min({0}) = max({0}), 0D, stddev_pop({0})) AS deviation)"
    usage, stats = materialize_with_metrics(
        _aggregate_usage(events),
        **{measure: stats_template.format(measure) for measure in _MEASURES},
    )
    z_scores = [
        f"({measure} - {mean}D) / {stddev}D"
        for measure, (mean, stddev) in stats.items()
        if stddev
    ]
    if not z_scores:
        return usage.selectExpr("*", "0 AS segment")

    standardized = usage.selectExpr("*", f"array({', '.join(z_scores)}) AS point")
    features = array_to_vector(F.col("point"))
    points, point_count = materialize_with_count(standardized.groupBy("point").count())
    model = _fit_best_kmeans(
        points.withColumn("features", features),
        min(num_clusters, point_count),
        num_runs,
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment = F.get(
        F.lit([sorted(centroids).index(centroid) for centroid in centroids]),
        "prediction",
    )
    return model.transform(standardized.withColumn("features", features)).select(
        *usage.columns, segment.alias("segment")
    )
