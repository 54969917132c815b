"""Connected components by hooking and pointer jumping. The number of passes is logarithmic in component size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import allow_skew_join
from haulbook.sources.scratch import (
    pin,
    materialize_with_count,
    materialize_with_metrics,
)


def find_roots(parents: DataFrame) -> DataFrame:
    """Set the `parent` of each `component` in a forest to its root. Each pass doubles the pointer distance."""
    while True:
        grandparents = parents.selectExpr(
            "component AS parent", "parent AS grandparent"
        )
        joined, metrics = materialize_with_metrics(
            parents.join(grandparents, "parent", "left"), climbing="count(grandparent)"
        )
        parents = joined.selectExpr(
            "component", "coalesce(grandparent, parent) AS parent"
        )
        if not metrics["climbing"]:
            return parents


def with_components(df: DataFrame, node_column: str, link_column: str) -> DataFrame:
    """Add `component`: the minimum `node_column` value reachable through shared `link_column` values."""
    df = df.selectExpr("*", f"{node_column} AS component")
    while True:
        min_components = df.groupBy(link_column).agg(F.expr("min(component) AS lowest"))
        parents, merge_count = materialize_with_count(
            df.join(allow_skew_join(min_components, link_column), link_column)
            .where("lowest < component")
            .groupBy("component")
            .agg(F.expr("min(lowest) AS parent"))
        )
        if not merge_count:
            return df
        merged = df.join(find_roots(parents), "component", "left")
        df = pin(
            merged.withColumn("component", F.coalesce("parent", "component")).select(
                df.columns
            )
        )
