"""DuckDB SQL fragments that resolve the outcomes of atomic calls, each of which depends on earlier calls.

SQL cannot replay calls sequentially, so this uses fixed-point iteration: assume all allowed calls succeed, then
revalidate each against the previous pass. The first call is always resolved correctly and every pass resolves at
least one more, so the iteration converges to the correct result. It shares no logic with the jobs it is used to test.
"""

from __future__ import annotations

from haulbook.queries.sql_parts import BAD_REFERENCE, REQUEST_TOO_BIG, is_write_allowed

EVENT_VALUES = "site_id, equip_id, crew_id, event_time, quantity_tonnes, material_type, recorded_by"

# Deduplicated changes with their statement's timestamp. `kind` is null for a no-op.
CHANGE_STEPS = f"""(
    SELECT *, IF(op IN ('INSERT', 'UPDATE', 'DELETE'), op, NULL) AS kind, {is_write_allowed("call_time")} AS allowed,
           {BAD_REFERENCE} OR {REQUEST_TOO_BIG} OR coalesce(quantity_tonnes < 0, false) AS invalid
    FROM (SELECT DISTINCT *, arg_min(op_time, change_id) OVER (PARTITION BY statement_id) AS call_time
          FROM event_change))"""


def resolve_changes_sql(steps: str) -> str:
    """Build a subquery adding `place`, `outcome` and `took_effect` to `steps` (`CHANGE_STEPS` with a `call_no`).

    `steps` may also contain assays, whose `kind` is ASSAY. An assay is refused if its event does not exist.
    """
    return f"""(
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY call_no, change_id) AS place,
               coalesce(event_id IN (SELECT event_id FROM extraction_event), false) AS was_stored,
               coalesce(event_id IN (SELECT event_id FROM lab_sample), false) AS was_assayed
        FROM {steps}),
    guesses AS (
        SELECT 0 AS pass, place, was_stored AS present, allowed AS stands, true AS has_turned FROM steps
        UNION ALL (
        WITH guessed AS (FROM steps JOIN guesses USING (place) QUALIFY bool_or(has_turned) OVER ()),
        met AS (
            SELECT c.* EXCLUDE (present), bool_or(c.was_assayed OR p.kind IS NOT DISTINCT FROM 'ASSAY') AS assayed,
                   arg_max(p.kind = 'INSERT', p.place) FILTER (p.kind IN ('INSERT', 'DELETE')) AS left_present
            FROM guessed c LEFT JOIN guessed p
              ON p.event_id = c.event_id AND p.place < c.place AND (p.stands OR p.call_no = c.call_no)
            GROUP BY ALL),
        judged AS (
            SELECT *, coalesce(left_present, was_stored) AS present,
                   CASE kind WHEN 'INSERT' THEN present OR invalid OR event_id IS NULL
                             WHEN 'UPDATE' THEN present AND invalid
                             WHEN 'DELETE' THEN present AND assayed
                             WHEN 'ASSAY' THEN NOT present ELSE false END AS fails
            FROM met)
        SELECT pass + 1, place, present, allowed AND NOT bool_or(fails) OVER (PARTITION BY call_no) AS stands_now,
               stands_now <> stands
        FROM judged))
    SELECT steps.*, CASE WHEN stands THEN 'applied' WHEN allowed THEN 'refused' ELSE 'denied' END AS outcome,
           stands AND kind IS NOT NULL AND (kind = 'INSERT' OR present) AS took_effect
    FROM steps JOIN guesses USING (place) QUALIFY pass = max(pass) OVER ())"""


def event_versions_sql(resolved_changes: str) -> str:
    """Build a subquery of event versions, stored or from `resolved_changes`, with the calls that open and close each."""
    return f"""(
    SELECT * REPLACE (nullif(material_type, '') AS material_type, nullif(recorded_by, '') AS recorded_by),
           lead(valid_from) OVER own AS valid_to, lead(call_no) OVER own AS ended_by,
           CAST(count_if(kind <> 'DELETE') OVER own AS INTEGER) AS version_no,
           arg_max(valid_from, place) FILTER (kind = 'INSERT') OVER own AS recorded_at
    FROM (SELECT event_id, {EVENT_VALUES}, op_time AS valid_from, kind, call_no, place
          FROM {resolved_changes} WHERE took_effect AND kind <> 'ASSAY'
          UNION ALL
          SELECT event_id, {EVENT_VALUES}, recorded_at, 'INSERT', NULL, 0 FROM extraction_event)
    WINDOW own AS (PARTITION BY event_id ORDER BY place)
    QUALIFY kind <> 'DELETE')"""


RESOLVED_CHANGES = resolve_changes_sql(
    f"(SELECT *, statement_id AS call_no FROM {CHANGE_STEPS})"
)
CHANGED_EVENTS = f"""(
    SELECT event_id, {EVENT_VALUES}, recorded_at FROM {event_versions_sql(RESOLVED_CHANGES)} WHERE ended_by IS NULL)"""
