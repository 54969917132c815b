"""Insert, update and replace operations that return the resulting table as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from haulbook.functions.times import time_sql
from haulbook.sources.tables import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(
    df: DataFrame, table: Table, as_of: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the columns of `table` cast to its types, with empty strings as null.

    An omitted column takes its default, either the `as_of` timestamp or null, while an explicit null
    stays null. A column is omitted if it is missing from `df` or listed in the row's `omitted` array.
    """
    input_columns = set(df.columns)
    select_exprs = []
    for field in table.fields:
        default = time_sql(as_of) if field.defaults_to_clock and as_of else "NULL"
        if field.name not in input_columns:
            value = default
        elif field.defaults_to_clock and "omitted" in input_columns:
            value = (
                f"IF(array_contains(omitted, '{field.name}'), {default}, {field.name})"
            )
        elif isinstance(field.type, StringType):
            value = f"nullif({field.name}, '')"
        else:
            value = field.name
        select_exprs.append(f"CAST({value} AS {field.sql_type}) AS {field.name}")
    return df.selectExpr(*keep, *select_exprs)


def replace_slice(
    target: DataFrame, replacements: DataFrame, predicate: Column
) -> DataFrame:
    """Replace the `target` rows matching `predicate`. They are removed even if `replacements` is empty."""
    return target.where(~predicate.eqNullSafe(True)).unionByName(
        replacements.select(target.columns)
    )


def replace_matching(
    target: DataFrame,
    replacements: DataFrame,
    key: Sequence[str],
    keys_to_replace: DataFrame,
) -> DataFrame:
    """Remove the `target` rows whose key is in `keys_to_replace` and append `replacements`."""
    return target.join(keys_to_replace, list(key), "left_anti").unionByName(
        replacements.select(target.columns)
    )


def update_matching(
    target: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` of matching rows with values from `updates`, including nulls, and flag them as `updated`.

    `updates` must have at most one row per key. No rows are inserted.
    """
    update_structs = updates.selectExpr(
        *key, f"struct({', '.join(columns)}) AS _update"
    )
    select_exprs = [
        (
            f"IF(_update IS NULL, {column}, _update.{column}) AS {column}"
            if column in columns
            else column
        )
        for column in target.columns
    ]
    return target.join(update_structs, list(key), "left").selectExpr(
        *select_exprs, "_update IS NOT NULL AS updated"
    )
