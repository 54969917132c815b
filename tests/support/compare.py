"""Helpers for collecting query results and snapshots as Python objects and comparing them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.schemas import FEEDS, RECORD_TABLES
from haulbook.sources.tables import Table
from tests.support.builders import Records

_RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def run_with_schema_check(
    query: Callable[..., DataFrame], spark: SparkSession, data_dir: str, *args: Any
) -> DataFrame:
    """Run a query and assert that its column names and types match the schema its consumers expect."""
    result_df = query(spark, data_dir, *args)
    assert ", ".join(map(" ".join, result_df.dtypes)) == _RESULT_COLUMNS[query.__name__]
    return result_df


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sorted(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order, nulls first. Float values are ignored when sorting."""
    return _sorted(collect_rows(df, *columns))


def _alike(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: doubles within a 1e-9 tolerance, all other values exactly."""
    actual, expected = collect_sorted_rows(df), _sorted(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if len(pair[0]) != len(pair[1]) or not all(map(_alike, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first as (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the snapshot."""
    connection = duckdb.connect()
    for table in (*RECORD_TABLES, *FEEDS):
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def read_records(data_dir: str) -> Records:
    return {
        table: pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
        for table in (*RECORD_TABLES, *FEEDS)
    }
