"""Minimum-cost repair of conversation structure, with an audit trail of the edits.

Spark flags invalid turns and encodes each conversation as a string of symbols. Only those strings are sent to Python,
which chooses the edits (see `role_edits`); Spark then applies them to the text.

A conversation too long for one row is split into parts. Each part is summarized by its state transition (a dozen
numbers), and only these summaries are combined to find the optimal state at each part boundary. All parts are then
repaired in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm import role_edits
from haulbook.llm.frames import checkpoint, checkpoint_and_count, sanitize_utf8
from haulbook.llm.role_edits import CLOSED, DELETE, INSERT, FORCE_DELETE, OPENING
from haulbook.llm.tasks import Columns, map_partitions, apply_text_udf
from haulbook.operators.joins import broadcast_within_limit, null_safe_join
from haulbook.operators.numbering import assign_ids

FAULT_TYPES = ["blank", "duplicate", "truncated"]
COUNT_COLUMNS = ["gaps", *FAULT_TYPES, "illegal", "cost"]

_MAX_GAPS = 2**63 - 1
_AUDITS_PER_BATCH = 1000
_HAS_CONTENT = r"text RLIKE '[^ \\t-\\r]'"
_ENDS_A_SENTENCE = r"text RLIKE '[.!?][ \\t-\\r]*+\\z'"


def _split_long_conversations(df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a `part`, and set `seen_before` if the same role and text appear in an earlier part."""
    df = checkpoint(
        df.selectExpr(
            "*",
            "struct(turn, role) AS nulls_first",
            "monotonically_increasing_id() AS row_id",
        )
    )
    numbered = assign_ids(
        df, "place", 0, ["conv_id", "nulls_first", "text", "row_id"]
    ).rows
    turns = numbered.selectExpr(
        "*", f"place DIV {part_turns} AS part", "unhex(sha2(text, 256)) AS digest"
    )
    keys = ["conv_id", "role", "digest"]
    first_parts = checkpoint(turns.groupBy(keys).agg(F.min("part").alias("first_part")))
    return null_safe_join(turns, first_parts, keys, "first_part").withColumn(
        "seen_before", F.expr("part > first_part")
    )


def _aggregate_parts(df: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with sorted `turns` (each with its `fault`), role `initials` and `symbols`.

    No additional shuffle is needed if `df` is already partitioned by part.
    """
    is_duplicate = "seen_before OR row_number() OVER (PARTITION BY conv_id, part, role, text ORDER BY turn) > 1"
    fault_sql = f"""CASE WHEN NOT {_HAS_CONTENT} THEN 'blank' WHEN repeats THEN 'duplicate'
                     WHEN NOT {_ENDS_A_SENTENCE} THEN 'truncated' END"""
    initial_sql = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    symbol_sql = f"IF(t.fault IS NULL, t.initial, IF(t.fault = 'truncated', upper(t.initial), '{FORCE_DELETE}'))"
    return (
        df.selectExpr("*", f"{is_duplicate} AS repeats")
        .selectExpr("*", f"{fault_sql} AS fault", f"{initial_sql} AS initial")
        .groupBy("conv_id", "part")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(turn, role, text, repeats, fault, initial))) AS turns"
            )
        )
        .withColumn("initials", F.expr("array_join(turns.initial, '')"))
        .withColumn(
            "symbols", F.expr(f"array_join(transform(turns, t -> {symbol_sql}), '')")
        )
    )


def _partition_by_conversation(parts: DataFrame) -> DataFrame:
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")


def _iter_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )


def _compute_transitions(batch: pa.RecordBatch) -> Columns:
    transitions = map(role_edits.transition, batch["text"].to_pylist())
    return {
        "routes": [
            [[route.start, route.end, route.cost] for route in routes]
            for routes in transitions
        ]
    }


def _compute_boundary_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for conv_id, parts in _iter_conversations(batches):
        part_ids, transitions = zip(
            *map(itemgetter("part", "routes"), parts), strict=True
        )
        states = role_edits.find_boundary_states(transitions)
        yield {
            "conv_id": [conv_id] * len(part_ids),
            "part": list(part_ids),
            "start": states[:-1],
            "end": states[1:],
        }


def _add_part_context(parts: DataFrame) -> DataFrame:
    """Renumber parts within each conversation, and add each part's start state, end state and preceding turn."""
    routes = apply_text_udf(
        _compute_transitions, "routes array<array<bigint>>", text=F.col("symbols")
    )["routes"]
    transitions = parts.select("conv_id", "part", routes.alias("routes"))
    schema = (
        f"{transitions.drop('routes').schema.toNullable().toDDL()}, start int, end int"
    )
    boundary_states = map_partitions(
        _partition_by_conversation(transitions), _compute_boundary_states, schema
    )

    join_keys = ["conv_id", "part"]
    window_sql = "OVER (PARTITION BY conv_id ORDER BY part)"
    last_turns = parts.selectExpr(
        *join_keys,
        "right(initials, 1) AS initial",
        "element_at(turns, -1).turn AS turn",
    )
    context = null_safe_join(
        last_turns, boundary_states, join_keys, "start", "end"
    ).selectExpr(
        *(*join_keys, "start", "end", f"row_number() {window_sql} - 1L AS number"),
        *(
            f"lag(initial) {window_sql} AS initial_before",
            f"lag(turn) {window_sql} AS turn_before",
        ),
    )
    enriched = null_safe_join(
        parts, checkpoint(context), join_keys, *context.drop(*join_keys).columns
    )
    return enriched.drop("part").withColumnRenamed("number", "part")


def _choose_edits(batch: pa.RecordBatch) -> Columns:
    """Compute the minimum-cost edit plan for each part.

    `layout` has one entry per repaired turn: its source index (null if inserted) and its new role, if any.
    """
    plans: Columns = {"cost": [], "audit": [], "layout": []}
    for symbols, start, end in zip(*batch.to_pydict().values(), strict=True):
        cost, edits = role_edits.cheapest_edits(symbols, start, end)
        source_indices = iter(range(len(symbols)))
        indexed_edits = [
            (edit, None if edit.letter == INSERT else next(source_indices))
            for edit in edits
        ]
        plans["cost"].append(cost)
        plans["audit"].append("".join(edit.letter for edit in edits))
        plans["layout"].append(
            [
                (index, edit.role)
                for edit, index in indexed_edits
                if edit.letter != DELETE
            ]
        )
    return plans


def _repair_parts(parts: DataFrame) -> DataFrame:
    schema = "cost bigint, audit string, layout array<struct<place: int, role: string>>"
    plan = apply_text_udf(
        _choose_edits,
        schema,
        text=F.col("symbols"),
        start=F.col("start"),
        end=F.col("end"),
    )
    repaired_sql = """transform(plan.layout, new -> struct(get(turns, new.place).turn AS turn,
        coalesce(new.role, get(turns, new.place).role) AS role, coalesce(get(turns, new.place).text, '') AS text))"""
    gap_count_sql = "CAST(array_max(numbers) AS DECIMAL(20)) - array_min(numbers) + 1 - size(numbers)"
    return (
        parts.withColumn("plan", plan)
        .withColumn(
            "numbers",
            F.expr(
                "array_distinct(array_compact(array_append(turns.turn, turn_before)))"
            ),
        )
        .selectExpr(
            *(
                "conv_id",
                "part",
                f"end = {CLOSED} AS is_last",
                f"{repaired_sql} AS turns",
            ),
            f"bigint(least(coalesce({gap_count_sql}, 0), {_MAX_GAPS})) AS gaps",
            *(
                f"bigint(size(filter(turns, t -> t.fault = '{name}'))) AS {name}"
                for name in FAULT_TYPES
            ),
            "bigint(regexp_count(concat_ws('', initial_before, initials), '(?!su|ua|au).(?=.)')) AS illegal",
            *("plan.cost", "plan.audit"),
        )
    )


def repair_conversations(turns: DataFrame, part_turns: int = 2048) -> DataFrame:
    """Repair each conversation in `turns` (`conv_id`, `turn`, `role`, `text`) using minimum-cost edits.

    Each turn gets the first fault that applies: `blank` if it is all whitespace, `duplicate` if an earlier turn has
    the same role and text, or `truncated` if it does not end in one of `.!?`. Blanks and duplicates are always deleted.
    Keeping a turn costs 0, changing its role to user or assistant 2, deleting it 3 and inserting an empty turn 2; a
    retained truncated turn costs 1 more. Roles are identified by their first letter. Ties are broken by the
    alphabetically first `audit`, the sequence of edit initials (Keep, Rerole, Delete, Insert).

    Returns `conv_id`, `part`, `is_last`, the repaired `turns`, counts of each fault type, of `gaps` in the turn
    numbers and of `illegal` role transitions, `cost` and `audit`. A conversation with more than `part_turns` turns
    spans several rows. Summing their counts and concatenating their turns and audits gives the same result for any
    value of `part_turns`.

    Turns are sorted by number, role and text, nulls first. Null text is treated as empty, a null role as unknown, and
    turns with a null `conv_id` as one conversation. Repeated rows count as duplicates. Text is never truncated,
    regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    role = sanitize_utf8("role").alias("role")
    text = F.coalesce(sanitize_utf8(), F.lit("")).alias("text")
    df = turns.select("conv_id", F.col("turn").cast("bigint"), role, text)
    turn_counts = df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids, long_count = checkpoint_and_count(
        turn_counts.where(F.col("count") > part_turns)
    )
    long_ids = broadcast_within_limit(long_ids, long_count)
    is_long = F.expr("conv_id <=> long_id")

    short_df = df.join(long_ids, is_long, "left_anti").selectExpr(
        "*", "0L AS part", "false AS seen_before"
    )
    defaults = {
        "start": OPENING,
        "end": CLOSED,
        "initial_before": "string(NULL)",
        "turn_before": "bigint(NULL)",
    }
    parts = _aggregate_parts(short_df.repartition("conv_id")).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in defaults.items())
    )
    if long_count:
        long_df = _split_long_conversations(
            df.join(long_ids, is_long, "left_semi"), part_turns
        )
        parts = parts.unionByName(
            _add_part_context(
                checkpoint(_aggregate_parts(long_df.repartition("conv_id", "part")))
            )
        )
    return _repair_parts(parts)


def _audit_conversation(parts: Iterator[dict]) -> dict:
    """Aggregate a conversation's parts into one audit record in a single streaming pass."""
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {
            name: min(total + part[name], _MAX_GAPS) for name, total in totals.items()
        }
        audits.append(part["audit"])
        if part["text"]:
            digest.update(separator + part["text"])
            separator = b"\n"
    audit_fields = {
        "audit": "".join(audits),
        "repaired_sha256": part["repaired_sha256"] or digest.hexdigest(),
    }
    return {"conv_id": part["conv_id"], **totals, **audit_fields}


def _audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for audits in batched(
        (_audit_conversation(parts) for _, parts in _iter_conversations(batches)),
        _AUDITS_PER_BATCH,
    ):
        yield {name: [audit[name] for audit in audits] for name in audits[0]}


def audit_repairs(repairs: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarize `repair_conversations` output per conversation: `conv_id`, counts, `audit` and `repaired_sha256`.

    The digest covers the repaired turns, serialized as one `role:text` line each. Partial digests cannot be merged, so
    the parts of a long conversation stream through one task; no other text is shuffled. A `conv_id` in `expected` with
    no turns gets zero counts, an empty audit and the digest of the empty string.
    """
    serialized_sql = "CAST(array_join(transform(turns, t -> t.role || ':' || t.text), '\\n') AS BINARY)"
    parts = repairs.selectExpr(
        "*", f"{serialized_sql} AS text", "part = 0 AND is_last AS is_whole"
    ).selectExpr(
        *(
            "conv_id",
            "part",
            "IF(is_whole, NULL, text) AS text",
            *COUNT_COLUMNS,
            "audit",
        ),
        "IF(is_whole, sha2(text, 256), NULL) AS repaired_sha256",
    )
    if expected is not None:
        defaults = [
            "conv_id",
            "-1L AS part",
            *(f"0L AS {name}" for name in COUNT_COLUMNS),
            "'' AS audit",
        ]
        parts = parts.unionByName(
            expected.select("conv_id").distinct().selectExpr(defaults),
            allowMissingColumns=True,
        )
    schema = parts.drop("part", "text").schema.toNullable().toDDL()
    return map_partitions(_partition_by_conversation(parts), _audit_partition, schema)
