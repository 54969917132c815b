"""Build audit log rows. IDs are assigned separately."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.times import time_sql
from haulbook.operators.policy import WEEKDAYS, operation_allowed
from haulbook.operators.rules import Rules, any_of
from haulbook.sources.schemas import AUDIT_LOG

# Audit log values and messages for writes to the event table.
AUDITED_TABLE = "EXTRACTION_EVENT"
ALLOWED_OPERATION = "DML"
ALLOWED_STATUS = "ALLOWED"
ALLOWED_DETAILS = "DML operation completed successfully"
DENIED_OPERATION = "BATCH_CHECK"
DENIED_STATUS = "DENIED"
DENIED_DETAILS = "DML operations are not allowed today (weekday/holiday)"


def audit_writes(
    writes: DataFrame, id_column: str, time_column: str, row_count: str
) -> DataFrame:
    """Build one audit row per write to the event table. `writes` must also contain `username` and `allowed`."""
    return writes.selectExpr(
        id_column,
        f"{time_column} AS audit_time",
        "username",
        f"IF(allowed, '{ALLOWED_OPERATION}', '{DENIED_OPERATION}') AS operation",
        f"'{AUDITED_TABLE}' AS table_name",
        f"IF(allowed, concat('rows=', {row_count}), NULL) AS row_id",
        f"IF(allowed, '{ALLOWED_STATUS}', '{DENIED_STATUS}') AS status",
        f"IF(allowed, '{ALLOWED_DETAILS}', '{DENIED_DETAILS}') AS details",
    )


def check_statement_calendar(
    changes: DataFrame,
    holidays: DataFrame,
    blocked_days: Collection[int] = WEEKDAYS,
    **aggregates: str,
) -> DataFrame:
    """Return `row_count`, `allowed` and the first row's `op_time` and `username` per statement in distinct `changes`."""
    statements = changes.groupBy("statement_id").agg(
        F.expr("min_by(op_time, change_id) AS op_time"),
        F.expr("min_by(username, change_id) AS username"),
        F.expr("count(*) AS row_count"),
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()),
    )
    return operation_allowed(statements, "op_time", holidays, blocked_days)


def audit_statements(
    changes: DataFrame, holidays: DataFrame, blocked_days: Collection[int] = WEEKDAYS
) -> DataFrame:
    """Build one allowed or denied audit row per change feed statement, based only on the calendar policy."""
    distinct_changes = changes.select(
        "change_id", "statement_id", "op_time", "username"
    ).distinct()
    return audit_writes(
        check_statement_calendar(distinct_changes, holidays, blocked_days),
        "statement_id",
        "op_time",
        "row_count",
    )


def validate_audit_entries(
    entries: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Deduplicate entries and add `outcome`: `accepted`, or `too_big` if any text exceeds its length limit.

    Missing `username` and `audit_time` columns default to the session user and `as_of`, respectively.
    """
    if "username" not in entries.columns:
        entries = entries.selectExpr("*", "session_user() AS username")
    if "audit_time" not in entries.columns:
        entries = entries.selectExpr(
            "*", f"{time_sql(as_of or datetime.now())} AS audit_time"
        )
    too_long = any_of(Rules(AUDIT_LOG, entries.columns).too_long)
    return entries.distinct().selectExpr(
        "*", f"IF({too_long}, 'too_big', 'accepted') AS outcome"
    )
