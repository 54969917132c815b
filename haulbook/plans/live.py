"""Ingest requests, change statements and assays into one warehouse in submission order.

Every table ends up as if the calls had been processed sequentially, regardless of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from haulbook.functions.decimals import PERCENT
from haulbook.operators.anomalies import (
    exceeds_threshold_sql,
    build_deviation_log_entries,
    deviation_pct,
)
from haulbook.operators.audit import audit_writes
from haulbook.operators.calls import CALL_COLUMNS, Calls, ValidatedCalls, validate_calls
from haulbook.operators.edits import conform_to_schema
from haulbook.operators.ingest import IS_ACCEPTED
from haulbook.operators.numbering import NumberedRows, assign_ids
from haulbook.operators.policy import WEEKDAYS
from haulbook.plans.amendments import acknowledge_statements
from haulbook.plans.event_writes import Effect, change_events, log_trail
from haulbook.plans.grades import regrade_in_order
from haulbook.plans.intake import DELIVERIES, REQUESTS, STATEMENTS
from haulbook.plans.recording import recent_loads
from haulbook.plans.writes import append_numbered
from haulbook.sources.schemas import (
    ANOMALY_LOG,
    COUNT,
    EXTRACTION_EVENT,
    ID,
    LAB_SAMPLE,
    PRODUCTION_DAILY,
    TEXT,
    TIME,
)
from haulbook.sources.scratch import pin
from haulbook.sources.tables import Field, Table
from haulbook.sources.warehouse import Transaction

# The outcome of each call. `deviation_pct` and `anomalous` are only populated for requests.
CALL_VERDICT = Table(
    "call_verdict",
    (
        Field("source", TEXT),
        Field("source_id", ID),
        Field("call_time", TIME),
        Field("outcome", TEXT),
        Field("rows_changed", COUNT),
        Field("deviation_pct", PERCENT),
        Field("anomalous", BooleanType()),
    ),
    key=("source", "source_id"),
    dated_by="call_time",
)

_ONE_ROW_IF_ACCEPTED = f"bigint({IS_ACCEPTED}) AS rows_changed"


def _store_samples(tx: Transaction, validated: ValidatedCalls) -> None:
    deliveries = append_numbered(
        tx, LAB_SAMPLE, validated.deliveries, ["call_no"], IS_ACCEPTED
    ).rows
    DELIVERIES.acknowledge(tx, deliveries, "sample_id")
    if tx.paths(PRODUCTION_DAILY):
        regrade_in_order(tx, validated.grade_moves(tx.read(LAB_SAMPLE)))


def _build_new_events(requests: NumberedRows) -> DataFrame:
    return conform_to_schema(
        requests.rows.where(IS_ACCEPTED),
        EXTRACTION_EVENT,
        keep=[*CALL_COLUMNS, "call_no", "outcome"],
    )


def _store_events(
    tx: Transaction, validated: ValidatedCalls, first_event_id: int | None
) -> NumberedRows:
    """Apply the statements' net changes and the requests' inserts in one merge. Return the requests with ids."""
    effect = Effect.of(validated.statements.net_effect())
    id_after_inserts = (
        None if effect.highest_present is None else effect.highest_present + 1
    )
    start_id = max(
        bound
        for bound in (tx.next_id(EXTRACTION_EVENT), id_after_inserts, first_event_id)
        if bound is not None
    )
    requests = validated.requests.selectExpr("*", "submitted_at AS recorded_at")
    requests = assign_ids(requests, "event_id", start_id, ["call_no"], IS_ACCEPTED)
    change_events(
        tx,
        (
            effect.with_new(_build_new_events(requests), requests.highest_id)
            if requests.ids_used
            else effect
        ),
    )
    REQUESTS.acknowledge(tx, requests.rows, "event_id")
    return requests


def _audit_calls(tx: Transaction, statements: DataFrame, requests: DataFrame) -> None:
    """Write audit entries for calls that succeeded or were denied by the calendar policy."""
    writes = (
        statements.unionByName(
            requests.selectExpr(
                *CALL_COLUMNS, "call_no", "username", "outcome", _ONE_ROW_IF_ACCEPTED
            )
        )
        .selectExpr(
            "*",
            "outcome IN ('applied', 'accepted') AS allowed",
            "struct(call_no, source, source_id) AS call",
        )
        .where("allowed OR outcome IN ('denied', 'closed_day')")
    )
    log_trail(
        tx,
        audit_writes(writes, "call", "call_time", "rows_changed").select("call.*", "*"),
        ["call_no"],
    )


def _score_requests(
    tx: Transaction, validated: ValidatedCalls, requests: NumberedRows
) -> DataFrame:
    """Log anomalous requests and return a verdict for every request."""
    rejected = requests.rows.where(f"NOT {IS_ACCEPTED}").selectExpr(
        *CALL_COLUMNS, "outcome", "false AS anomalous"
    )
    if not requests.ids_used:
        return rejected
    events = _build_new_events(requests).drop(
        "equip_id", "crew_id", "material_type", "recorded_by"
    )
    scored = pin(validated.with_baselines(events, recent_loads(tx, events)))
    tx.meanwhile(
        append_numbered,
        ANOMALY_LOG,
        build_deviation_log_entries(scored, "recorded_at"),
        ["event_id"],
    )
    scored = scored.withColumn("deviation_pct", deviation_pct())
    scored = scored.selectExpr(
        *CALL_COLUMNS,
        "outcome",
        "deviation_pct",
        f"{exceeds_threshold_sql()} AS anomalous",
    )
    return rejected.unionByName(scored, allowMissingColumns=True)


def handle_calls(
    tx: Transaction,
    calls: Calls,
    blocked_days: Collection[int] = WEEKDAYS,
    first_event_id: int | None = None,
) -> None:
    """Validate, store, audit and record verdicts for new calls, ordered by time (nulls last), source and id.

    Each call is validated with the rules of its standalone job, against the table state left by earlier calls. So an
    accepted assay blocks later deletes of its event, an assay for a missing event is rejected, and baselines reflect
    earlier changes. An accepted assay refreshes the reported grade for its event's date as of that call.

    Requests are assigned event ids above all stored ids, starting no lower than `first_event_id`. To avoid id
    collisions, set it above the range that senders use for their own inserts.
    """
    changes, late_changes = STATEMENTS.sort_out(tx, calls.changes)
    new_calls = Calls(
        REQUESTS.unhandled(tx, calls.requests),
        changes,
        DELIVERIES.unhandled(tx, calls.deliveries),
    )
    validated = validate_calls(
        Calls(*tx.side_by_side(pin, new_calls)), tx.locate, blocked_days
    )
    tx.meanwhile(_store_samples, validated)
    source_changes = (
        validated.statements.with_outcomes()
        .drop("statement_id")
        .withColumnRenamed("source_id", "statement_id")
    )
    acknowledge_statements(tx, source_changes, late_changes)

    requests = _store_events(tx, validated, first_event_id)
    statements = pin(validated.statement_outcomes())
    tx.meanwhile(_audit_calls, statements, requests.rows)
    single_row_calls = _score_requests(tx, validated, requests).unionByName(
        validated.deliveries, allowMissingColumns=True
    )
    verdicts = statements.unionByName(
        single_row_calls.selectExpr("*", _ONE_ROW_IF_ACCEPTED), allowMissingColumns=True
    )
    tx.append(CALL_VERDICT, conform_to_schema(verdicts, CALL_VERDICT))
