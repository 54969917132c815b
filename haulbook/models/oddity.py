"""Multi-feature anomaly scores for loads, complementing the volume rule.

Six features are scored on the same scale: the negative natural log of the value's likelihood relative
to the most common value in its context. Summing the scores assumes independent features, as in
histogram-based outlier scoring, and the largest identifies the main contributor. Null features score 0.

    feature    value                           context
    weight     tonnes                          machine
    machine    site, if not the home site      machine
    crew       crew                            machine
    hour       hour of the day                 the crew's shift
    material   material                        site
    grade      mean grade                      site and material
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.decimals import float_ratio
from haulbook.functions.text import normalize_label
from haulbook.models.quantiles import compute_binned_quantiles
from haulbook.operators.joins import materialize_lookup, null_safe_join
from haulbook.operators.production import aggregate_assays_by_event
from haulbook.sources.scratch import materialize_as_parquet

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Assume at least about 5% measurement error, and more for contexts with few observations.
_MIN_DEVIATION = 0.05


@dataclass(frozen=True)
class _CategoricalFeature:
    """A feature scored by the frequency of its value."""

    name: str
    value: str
    context: str

    def scored(self, df: DataFrame, reference_df: DataFrame) -> DataFrame:
        key = [self.context, self.value]
        counts = reference_df.where(f"{self.value} IS NOT NULL").groupBy(key).count()
        max_counts = counts.groupBy(self.context).agg(F.expr("max(count) AS most"))
        scores = null_safe_join(counts, max_counts, [self.context], "most").selectExpr(
            *key, "ln(most / count) AS score"
        )
        return null_safe_join(df, materialize_lookup(scores), key, "score", how="left")


@dataclass(frozen=True)
class _NumericFeature:
    """A feature scored by its distance from the median on a log scale.

    Uses Student's t distribution with four degrees of freedom, whose heavy tails keep a single data entry
    error from dominating the other features. `offset` is added to the value to avoid log(0).
    """

    name: str
    value: str
    context: Sequence[str]
    offset: float

    def scored(self, df: DataFrame, reference_df: DataFrame) -> DataFrame:
        value_sql = f"{self.value} + {self.offset}D"
        deviation_sql = f"greatest(ln(try_divide(upper, lower)) / {_NORMAL_IQR}, {_MIN_DEVIATION}) + 1 / support"
        quartiles = compute_binned_quantiles(
            reference_df, self.context, value_sql, lower=0.25, centre=0.5, upper=0.75
        )
        stats = materialize_lookup(
            quartiles.selectExpr(
                *self.context, "centre", f"{deviation_sql} AS deviation"
            )
        )
        score_sql = (
            f"2.5 * log1p(pow(ln(try_divide({value_sql}, centre)) / deviation, 2) / 4)"
        )
        joined = null_safe_join(
            df, stats, self.context, "centre", "deviation", how="left"
        )
        return joined.selectExpr(*df.columns, f"{score_sql} AS score")


ANOMALY_FEATURES = (
    _NumericFeature("weight", "quantity_tonnes", ["equip_id"], offset=1),
    _CategoricalFeature("machine", "site_id", "equip_id"),
    _CategoricalFeature("crew", "crew_id", "equip_id"),
    _CategoricalFeature("hour", "hour", "shift"),
    _CategoricalFeature("material", "material", "site_id"),
    _NumericFeature("grade", "grade", ["site_id", "material"], offset=0.01),
)


def _build_load_features(
    events: DataFrame, equipment: DataFrame, crews: DataFrame, samples: DataFrame
) -> DataFrame:
    return (
        events.join(aggregate_assays_by_event(samples), "event_id", "left")
        .join(
            equipment.selectExpr("equip_id", "site_id AS home_site_id"),
            "equip_id",
            "left",
        )
        .join(
            crews.select("crew_id", normalize_label("shift").alias("shift")),
            "crew_id",
            "left",
        )
        .select(
            "event_id",
            "site_id",
            "home_site_id",
            "equip_id",
            "crew_id",
            "shift",
            "quantity_tonnes",
            F.hour("event_time").alias("hour"),
            normalize_label("material_type").alias("material"),
            float_ratio("grade_sum", "grade_count").alias("grade"),
        )
    )


def compute_anomaly_scores(
    events: DataFrame, equipment: DataFrame, crews: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each event's `<feature>_score` for `ANOMALY_FEATURES`, their sum `anomaly_score`, and `main_aspect`."""
    scored_df = features_df = materialize_as_parquet(
        _build_load_features(events, equipment, crews, samples)
    )
    for feature in ANOMALY_FEATURES:
        scored_df = feature.scored(scored_df, features_df).selectExpr(
            *scored_df.columns, f"coalesce(score, 0D) AS {feature.name}_score"
        )

    score_columns = [f"{feature.name}_score" for feature in ANOMALY_FEATURES]
    when_clauses = " ".join(
        f"WHEN {feature.name}_score THEN '{feature.name}'"
        for feature in ANOMALY_FEATURES
    )
    return scored_df.withColumn(
        "machine_score", F.expr("IF(site_id = home_site_id, 0D, machine_score)")
    ).selectExpr(
        "event_id",
        "site_id",
        *score_columns,
        f"{' + '.join(score_columns)} AS anomaly_score",
        f"CASE nullif(greatest({', '.join(score_columns)}), 0) {when_clauses} END AS main_aspect",
    )
