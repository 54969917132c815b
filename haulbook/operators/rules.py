"""A table's declared constraints as SQL predicates, each true for a row that violates the constraint.

Data quality checks and the jobs that reject invalid rows share these predicates, which keeps them consistent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from haulbook.sources.tables import Table, TableReader

Conditions = Mapping[str, str]


def any_of(*conditions: Conditions) -> str:
    """Build a SQL predicate that is true if any condition holds. It never evaluates to null."""
    predicates = [
        predicate for by_column in conditions for predicate in by_column.values()
    ]
    return f"(({' OR '.join(predicates) or 'false'}) IS TRUE)"


def first_match(conditions: Conditions, default: str | None = None) -> str:
    """Build a CASE expression that returns the name of the first matching condition, or `default`."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{name}'" for name, predicate in conditions.items()
    )
    return f"CASE {cases} ELSE {repr(default) if default else 'NULL'} END"


class Rules:
    """The constraints of `table` that apply to the given columns. Conditions are keyed by column name."""

    def __init__(self, table: Table, columns: Iterable[str]):
        column_names = set(columns)
        self._fields = [field for field in table.fields if field.name in column_names]

    @property
    def missing(self) -> Conditions:
        return {
            field.name: f"{field.name} IS NULL"
            for field in self._fields
            if field.required
        }

    @property
    def too_long(self) -> Conditions:
        return {
            field.name: f"octet_length({field.name}) > {field.max_bytes}"
            for field in self._fields
            if field.max_bytes
        }

    @property
    def overflowing(self) -> Conditions:
        """Conditions for decimal overflow after rounding. Extra decimal places alone are not a violation."""
        return {
            field.name: f"({field.name} IS NOT NULL AND try_cast({field.name} AS {field.sql_type}) IS NULL)"
            for field in self._fields
            if isinstance(field.type, DecimalType)
        }

    @property
    def out_of_range(self) -> Conditions:
        """Conditions for numbers that are out of range before rounding."""
        return self._out_of_range("{name}")

    @property
    def out_of_range_once_rounded(self) -> Conditions:
        return self._out_of_range("try_cast({name} AS {type})")

    @property
    def orphaned(self) -> Conditions:
        """Conditions for non-null foreign keys with no parent row. Requires the columns added by `look_up_parents`."""
        return {
            field.name: f"({field.name} IS NOT NULL AND _found_{field.name} IS NULL)"
            for field in self._fields
            if field.parent
        }

    def look_up_parents(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        """Left-join each foreign key to the unique keys of its parent table, adding a `_found_<column>` flag."""
        for field in self._fields:
            if field.parent:
                parent_keys = read_table(field.parent).selectExpr(
                    f"{field.parent.id_column} AS {field.name}",
                    f"true AS _found_{field.name}",
                )
                df = df.join(parent_keys, field.name, "left")
        return df

    def _out_of_range(self, template: str) -> Conditions:
        conditions = {}
        for field in self._fields:
            value = template.format(name=field.name, type=field.sql_type)
            bounds = (("<", field.minimum), (">", field.maximum))
            predicates = [
                f"{value} {operator} {bound}"
                for operator, bound in bounds
                if bound is not None
            ]
            if predicates:
                conditions[field.name] = f"({' OR '.join(predicates)})"
        return conditions
