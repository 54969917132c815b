"""Validate requests, change statements and assays as one call sequence, each against the state after earlier calls.

Calls do not need to be replayed sequentially, because their dependencies reduce to three cases:

- A statement depends on earlier statements, and on assays attached to an event it deletes. An assay is accepted
  if its event exists at the time, so statements can be resolved before any assay (see `conflicts`).
- Once statements are resolved, one pass over each event's calls gives its state before every change and assay.
- A request's outcome is independent of other calls. Its baseline is a running sum, in which a change subtracts the
  load's old values and adds its new ones.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.times import date_of
from haulbook.operators.anomalies import with_arrival_baseline
from haulbook.operators.changes import LEAVES_PRESENT, JudgedChanges, judge_changes
from haulbook.operators.edits import conform_to_schema, union_all
from haulbook.operators.ingest import (
    IS_ACCEPTED,
    validate_deliveries,
    validate_requests,
)
from haulbook.operators.joins import broadcast_within_limit, allow_skew_join
from haulbook.operators.lookups import BatchIds
from haulbook.operators.numbering import assign_ids
from haulbook.operators.policy import WEEKDAYS
from haulbook.operators.production import aggregate_assays_by_event
from haulbook.sources.schemas import EXTRACTION_EVENT, LAB_SAMPLE
from haulbook.sources.scratch import pin
from haulbook.sources.tables import TableReader

CALL_COLUMNS = ["source", "source_id", "call_time"]

# The source name and ID column for each feed in `Calls`.
_SOURCES = (
    ("request", "request_id"),
    ("change", "statement_id"),
    ("sample", "delivery_id"),
)
_LOAD_COLUMNS = ("site_id", "event_time", "quantity_tonnes")
_LOAD_STRUCT = f"struct({', '.join(_LOAD_COLUMNS)})"


class Calls(NamedTuple):
    """DataFrames for the three input feeds."""

    requests: DataFrame
    changes: DataFrame
    deliveries: DataFrame

    def _statement_times(self) -> DataFrame:
        statements = self.changes.where("statement_id IS NOT NULL").groupBy(
            "statement_id"
        )
        return statements.agg(F.expr("min_by(op_time, change_id) AS call_time"))

    def timed(self) -> Calls:
        """Add `call_time` to each row. A statement uses the `op_time` of its lowest `change_id`."""
        return Calls(
            self.requests.selectExpr("*", "submitted_at AS call_time"),
            self.changes.join(
                allow_skew_join(self._statement_times(), "statement_id"), "statement_id"
            ),
            self.deliveries.selectExpr("*", "received_time AS call_time"),
        )

    def numbered(self) -> tuple[Calls, int]:
        """Add `CALL_COLUMNS` and `call_no`, ordered by time (nulls last), source and ID. Also return the call count."""
        timed_feeds = self.timed()._replace(changes=self._statement_times())
        calls = union_all(
            df.selectExpr(
                f"'{source}' AS source", f"{id_column} AS source_id", "call_time"
            )
            for df, (source, id_column) in zip(timed_feeds, _SOURCES, strict=True)
        )
        calls, call_count, _ = assign_ids(
            pin(calls.distinct()), "call_no", 0, ["call_time", "source", "source_id"]
        )
        calls = broadcast_within_limit(calls, call_count)
        numbered_feeds = (
            df.join(calls, F.expr(f"source = '{source}' AND source_id = {id_column}"))
            for df, (source, id_column) in zip(self, _SOURCES, strict=True)
        )
        return Calls(*numbered_feeds), call_count


@dataclass(frozen=True)
class ValidatedCalls:
    """Deduplicated `requests` and `deliveries` with their `outcome`, and `statements` that use `call_no` as their ID.

    `encounters` has one row per applied change and valid delivery. Its `met` column holds the load's values before
    the call, or null if the event did not exist.
    """

    requests: DataFrame
    statements: JudgedChanges
    deliveries: DataFrame
    encounters: DataFrame
    call_count: int

    def statement_outcomes(self) -> DataFrame:
        """Return each statement's `CALL_COLUMNS`, `call_no`, `username`, `outcome` and `rows_changed`."""
        counts = broadcast_within_limit(
            self.encounters.groupBy("call_no").count(), self.call_count
        )
        call_metadata = broadcast_within_limit(
            self.statements.changes.select("call_no", *CALL_COLUMNS).distinct(),
            self.call_count,
        )
        statements = self.statements.statements.withColumnRenamed(
            "statement_id", "call_no"
        )
        return (
            statements.join(call_metadata, "call_no")
            .join(counts, "call_no", "left")
            .selectExpr(
                *CALL_COLUMNS,
                "call_no",
                "username",
                "outcome",
                "coalesce(count, 0) AS rows_changed",
            )
        )

    def with_baselines(
        self, new_events: DataFrame, history: DataFrame | None
    ) -> DataFrame:
        """Add a baseline reflecting all earlier calls to each event from an accepted request."""
        changes = self.encounters.where("op IS NOT NULL")
        order_columns = ["call_no", "call_time"]
        retractions = changes.where("met IS NOT NULL").selectExpr(
            *order_columns, "met.*", "-1 AS sign"
        )
        additions = changes.where("op != 'DELETE'").selectExpr(
            *order_columns, *_LOAD_COLUMNS, "1 AS sign"
        )
        deltas = new_events.withColumn("sign", F.lit(1)).unionByName(
            retractions.union(additions), allowMissingColumns=True
        )
        max_rows = self.call_count + 2 * self.statements.change_count
        return with_arrival_baseline(
            deltas,
            "call_time",
            history,
            row_count=max_rows,
            tie_break="call_no",
            baseline="sign",
        ).where("source IS NOT NULL")

    def grade_moves(self, stored_samples: DataFrame) -> DataFrame:
        """Return each call's `grade_sum` and `grade_count` deltas by site and day, with an `is_assay` flag.

        An accepted assay counts towards its event's site and day at that time. Updating either moves all its assays.
        """
        same_site_and_date = (
            "met.site_id = site_id AND date(met.event_time) <=> date(event_time)"
        )
        grade_calls = self.encounters.where(
            f"met IS NOT NULL AND (op IS NULL OR op = 'UPDATE' AND NOT ({same_site_and_date}))"
        )
        grade_exprs = {
            "grade_sum": "coalesce(assay_grade, 0)",
            "grade_count": "nvl2(assay_grade, 1, 0)",
        }
        running_sum_exprs = {f"new_{name}": expr for name, expr in grade_exprs.items()}
        moved_ids = BatchIds.of(grade_calls.where("op = 'UPDATE'"), "event_id")
        stored_grades = broadcast_within_limit(
            aggregate_assays_by_event(moved_ids.pick(stored_samples)), moved_ids.size
        )
        before_after_sql = f"inline(array(struct(met AS load, -1 AS sign), struct({_LOAD_STRUCT} AS load, 1 AS sign)))"
        update_deltas = (
            self.statements.by_event.running_sums(grade_calls, **running_sum_exprs)
            .where("op = 'UPDATE'")
            .join(stored_grades, "event_id", "left")
            .selectExpr("*", before_after_sql)
            .selectExpr(
                "call_no",
                "op",
                "load",
                *(
                    f"sign * (new_{name} + coalesce({name}, 0)) AS {name}"
                    for name in grade_exprs
                ),
            )
        )
        assay_deltas = grade_calls.where("op IS NULL").selectExpr(
            "call_no", "op", "met", *grade_exprs.values()
        )
        report_key = [date_of("load.event_time").alias("report_date"), "load.site_id"]
        return update_deltas.union(assay_deltas).select(
            *report_key, *grade_exprs, "call_no", F.isnull("op").alias("is_assay")
        )


def _resolve_event_states(
    statements: JudgedChanges, assays: DataFrame, events: DataFrame
) -> DataFrame:
    event_ids = BatchIds.of(assays, "event_id")
    stored_events = event_ids.pick(events).selectExpr(
        "event_id", f"{_LOAD_STRUCT} AS at_first"
    )
    assays = assays.join(
        broadcast_within_limit(stored_events, event_ids.size), "event_id", "left"
    )
    stored_fields = ", ".join(f"stored.{column}" for column in _LOAD_COLUMNS)
    changes = statements.applied().selectExpr(
        "*", f"nvl2(stored, struct({stored_fields}), NULL) AS at_first"
    )
    calls = changes.unionByName(assays, allowMissingColumns=True)
    written_values = f"IF(op IN ('INSERT', 'UPDATE'), {_LOAD_STRUCT}, NULL)"
    # While an event exists, its current values are those of its latest insert or update.
    with_previous_state = statements.by_event.previous(
        calls, present=LEAVES_PRESENT, last_sent=written_values
    )
    return with_previous_state.selectExpr(
        *(
            "event_id",
            "statement_id",
            "change_id",
            "call_no",
            "call_time",
            "op",
            *_LOAD_COLUMNS,
            "assay_grade",
        ),
        "IF(coalesce(present, at_first IS NOT NULL), coalesce(last_sent, at_first), NULL) AS met",
    ).where("op IS NULL OR op = 'INSERT' OR met IS NOT NULL")


def validate_calls(
    calls: Calls, read_table: TableReader, blocked_days: Collection[int] = WEEKDAYS
) -> ValidatedCalls:
    """Validate each call against the tables from `read_table` and the effects of earlier calls."""
    calls, call_count = calls.numbered()
    deliveries = pin(validate_deliveries(calls.deliveries))
    assays = conform_to_schema(
        deliveries.where(IS_ACCEPTED), LAB_SAMPLE, keep=["call_no", "call_time"]
    )
    assays = assays.selectExpr(
        "event_id", "call_no AS statement_id", "call_no", "call_time", "assay_grade"
    )
    statements = judge_changes(
        calls.changes.withColumn("statement_id", F.col("call_no")),
        read_table,
        blocked_days,
        assays,
    )
    event_states = pin(
        _resolve_event_states(statements, assays, read_table(EXTRACTION_EVENT))
    )

    unmatched_assays = event_states.where("op IS NULL AND met IS NULL").selectExpr(
        "call_no", "'unknown_event' AS fault"
    )
    deliveries = deliveries.join(
        broadcast_within_limit(unmatched_assays, call_count), "call_no", "left"
    )
    deliveries = deliveries.withColumn("outcome", F.coalesce("fault", "outcome")).drop(
        "fault"
    )
    requests = validate_requests(calls.requests, read_table, blocked_days)
    return ValidatedCalls(requests, statements, deliveries, event_states, call_count)
