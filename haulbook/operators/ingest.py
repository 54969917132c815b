"""Validate incoming loads and assays. Invalid rows get a rejection reason and never fail the job."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from haulbook.operators.policy import WEEKDAYS, operation_allowed
from haulbook.operators.rules import Rules, any_of, first_match
from haulbook.sources.schemas import EXTRACTION_EVENT, LAB_SAMPLE, PUBLIC_HOLIDAYS
from haulbook.sources.tables import TableReader

IS_ACCEPTED = "outcome = 'accepted'"


def with_request_error_flags(
    requests: DataFrame,
    read_table: TableReader,
    blocked_days: Collection[int] = WEEKDAYS,
) -> DataFrame:
    """Add the flags `negative_quantity`, `closed_day`, `bad_reference` and `too_big`; several may be set."""
    rules = Rules(EXTRACTION_EVENT, requests.columns)
    policy_checked = operation_allowed(
        requests, "submitted_at", read_table(PUBLIC_HOLIDAYS), blocked_days
    )
    return rules.look_up_parents(policy_checked, read_table).selectExpr(
        *requests.columns,
        f"{any_of(rules.out_of_range)} AS negative_quantity",
        "NOT allowed AS closed_day",
        f"{any_of(rules.missing, rules.orphaned)} AS bad_reference",
        f"{any_of(rules.overflowing, rules.too_long)} AS too_big",
    )


def validate_requests(
    requests: DataFrame,
    read_table: TableReader,
    blocked_days: Collection[int] = WEEKDAYS,
) -> DataFrame:
    """Deduplicate extraction requests and add their validation `outcome`. A null time or quantity is allowed."""
    error_conditions = {
        "negative_quantity": "negative_quantity",
        "closed_day": "closed_day",
        "constraint": "bad_reference OR too_big",
    }
    return with_request_error_flags(
        requests.distinct(), read_table, blocked_days
    ).selectExpr(
        *requests.columns, f"{first_match(error_conditions, 'accepted')} AS outcome"
    )


def validate_deliveries(
    deliveries: DataFrame, events: DataFrame | None = None
) -> DataFrame:
    """Deduplicate lab deliveries and add their validation `outcome`. Numbers are checked at their stored precision.

    `events` only needs to contain the events that the deliveries reference. If omitted, the foreign key is not checked.
    """
    rules = Rules(LAB_SAMPLE, deliveries.columns)
    error_conditions = {
        "missing_event": any_of(rules.missing),
        "too_big": any_of(rules.overflowing, rules.too_long),
        "out_of_range": any_of(rules.out_of_range_once_rounded),
    }
    df = deliveries.distinct()
    if events is not None:
        df, error_conditions["unknown_event"] = rules.look_up_parents(
            df, lambda _: events
        ), any_of(rules.orphaned)
    return df.selectExpr(
        *deliveries.columns, f"{first_match(error_conditions, 'accepted')} AS outcome"
    )
