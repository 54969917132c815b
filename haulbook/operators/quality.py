"""Data quality checks for declared table constraints, which Parquet does not enforce.

Each check validates `df`, read from the table or feed `source`, against the constraints of `target`,
and returns deduplicated violations as `table_name, row_key, rule, column_name`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.rules import Conditions, Rules, any_of
from haulbook.sources.tables import Table, TableReader


def _key_to_string_sql(key: Sequence[str]) -> str:
    return f"concat_ws(',', {', '.join(f'CAST({column} AS STRING)' for column in key)})"


def _find_violations(
    df: DataFrame, table_name: str, row_key: str, rules: Mapping[str, Conditions]
) -> DataFrame:
    checks_sql = ", ".join(
        f"struct('{rule}' AS rule, '{column}' AS column_name, {predicate} AS broken)"
        for rule, conditions in rules.items()
        for column, predicate in conditions.items()
    )
    checks_type = "ARRAY<STRUCT<rule: STRING, column_name: STRING, broken: BOOLEAN>>"
    return (
        df.where(any_of(*rules.values()))
        .selectExpr(
            f"{row_key} AS row_key",
            f"inline(CAST(array({checks_sql}) AS {checks_type}))",
        )
        .where("broken")
        .selectExpr(f"'{table_name}' AS table_name", "row_key", "rule", "column_name")
        .distinct()
    )


def check_not_null(df: DataFrame, source: Table, target: Table) -> DataFrame:
    """Find nulls in required columns."""
    return _find_violations(
        df,
        source.name,
        source.id_column,
        {"not_null": Rules(target, df.columns).missing},
    )


def check_ranges(df: DataFrame, source: Table, target: Table) -> DataFrame:
    """Find numbers that are out of range before rounding. Nulls pass."""
    return _find_violations(
        df,
        source.name,
        source.id_column,
        {"range": Rules(target, df.columns).out_of_range},
    )


def check_types(df: DataFrame, source: Table, target: Table) -> DataFrame:
    """Find strings that exceed their UTF-8 byte limit and numbers that overflow after rounding."""
    rules = Rules(target, df.columns)
    return _find_violations(
        df,
        source.name,
        source.id_column,
        {"length": rules.too_long, "overflow": rules.overflowing},
    )


def check_foreign_keys(
    df: DataFrame, source: Table, target: Table, read_table: TableReader
) -> DataFrame:
    """Find foreign keys with no parent row in the tables loaded by `read_table`. Nulls pass."""
    rules = Rules(target, df.columns)
    return _find_violations(
        rules.look_up_parents(df, read_table),
        source.name,
        source.id_column,
        {"foreign_key": rules.orphaned},
    )


def check_primary_key(
    df: DataFrame, source: Table, key: Sequence[str] | None = None
) -> DataFrame:
    """Find duplicate values of `key` (the declared primary key by default) and count their `occurrences`.

    Exact duplicate rows are counted, and `row_key` is a string. Keys containing a null are skipped.
    """
    key = key or source.key
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.expr("count(*) AS occurrences"))
        .where("occurrences > 1")
        .selectExpr(
            f"'{source.name}' AS table_name",
            f"{_key_to_string_sql(key)} AS row_key",
            "'primary_key' AS rule",
            f"'{','.join(key)}' AS column_name",
            "occurrences",
        )
    )


def check_table(table: Table, read_table: TableReader) -> DataFrame:
    """Find all constraint violations in a stored table, using one scan for row-level rules and one for the key."""
    df = read_table(table)
    rules = Rules(table, table.columns)
    row_rules = {
        "not_null": rules.missing,
        "range": rules.out_of_range,
        "length": rules.too_long,
        "foreign_key": rules.orphaned,
    }
    violations = _find_violations(
        rules.look_up_parents(df, read_table),
        table.name,
        _key_to_string_sql(table.key),
        row_rules,
    )
    return violations.unionByName(check_primary_key(df, table).drop("occurrences"))
