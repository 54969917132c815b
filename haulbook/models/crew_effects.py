"""Estimate each crew's effect on load size, controlling for the machines it operates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import broadcast_within_limit, allow_skew_join
from haulbook.sources.scratch import pin, materialize_with_count


def _refit_factors(pairs: DataFrame, group_key: str) -> DataFrame:
    """Refit each group's factor as its actual tonnes divided by the tonnes predicted by the joined `factor` alone."""
    return pairs.groupBy(group_key).agg(
        F.expr("sum(loads) AS load_count"),
        F.expr("sum(tonnes) / sum(loads * factor) AS factor"),
    )


def _join_factors(
    pairs: DataFrame, factors: DataFrame, join_key: str, factor_count: int
) -> DataFrame:
    return pairs.join(
        broadcast_within_limit(allow_skew_join(factors, join_key), factor_count),
        join_key,
    )


def fit_crew_machine_effects(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit load size as a machine factor times a crew factor by alternating updates, with crew factors starting at 1.

    Events are scanned once. Iterations run on aggregates with one row per observed (machine, crew) pair.
    """
    pairs = pin(
        events.where("quantity_tonnes > 0")
        .groupBy("equip_id", "crew_id")
        .agg(
            F.expr("count(*) AS loads"),
            F.expr("CAST(sum(quantity_tonnes) AS DOUBLE) AS tonnes"),
        )
    )
    machines, machine_count = materialize_with_count(
        _refit_factors(pairs.selectExpr("*", "1D AS factor"), "equip_id")
    )
    crews, crew_count = materialize_with_count(
        _refit_factors(
            _join_factors(pairs, machines, "equip_id", machine_count), "crew_id"
        )
    )
    for _ in range(iterations - 1):
        machines = pin(
            _refit_factors(
                _join_factors(pairs, crews, "crew_id", crew_count), "equip_id"
            )
        )
        crews = _refit_factors(
            _join_factors(pairs, machines, "equip_id", machine_count), "crew_id"
        )
    return machines.selectExpr(
        "'machine' AS kind", "equip_id AS member_id", "load_count", "factor"
    ).unionByName(
        crews.selectExpr(
            "'crew' AS kind", "crew_id AS member_id", "load_count", "factor"
        )
    )
