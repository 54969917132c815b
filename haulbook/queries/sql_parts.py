"""SQL fragments shared by the DuckDB queries. They favour readability over performance."""

from __future__ import annotations


def divide_half_up(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build a division rounded half away from zero. Uses integers because DuckDB divides decimals as doubles."""
    scaled_numerator = f"CAST(({numerator}) * 10000 AS HUGEINT)"
    scaled_denominator = f"nullif(CAST(({denominator}) * 10000 AS HUGEINT), 0)"
    scaled_quotient = f"sign({scaled_numerator}) * ((2 * abs({scaled_numerator}) * {10**scale} + {scaled_denominator}) // (2 * {scaled_denominator}))"
    return f"CAST(CAST({scaled_quotient} AS DECIMAL(30, 0)) * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def is_write_allowed(time_expr: str) -> str:
    return f"(isodow({time_expr}) >= 6 AND CAST({time_expr} AS DATE) NOT IN (SELECT holiday_date FROM public_holidays))"


def daily_report(events: str = "extraction_event", samples: str = "lab_sample") -> str:
    """A subquery: `report_date, site_id, total_tonnes, avg_grade`."""
    return f"""(
    SELECT CAST(event_time AS DATE) AS report_date, site_id,
           CAST(coalesce(sum(quantity_tonnes), 0) AS DECIMAL(14, 3)) AS total_tonnes,
           {divide_half_up("coalesce(sum(assay_grade), 0)", "greatest(count(assay_grade), 1)", 6, 4)} AS avg_grade
    FROM {events} LEFT JOIN {samples} USING (event_id)
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2)"""


def weighed_totals(by: str = "site_id") -> str:
    """Build a subquery returning `report_date`, `by` and `total_tonnes`, counting each event once."""
    return f"""(
    SELECT CAST(event_time AS DATE) AS report_date, {by},
           CAST(coalesce(sum(quantity_tonnes), 0) AS DECIMAL(14, 3)) AS total_tonnes
    FROM extraction_event WHERE event_time IS NOT NULL GROUP BY 1, 2)"""


def weighted_mean(totals: str, by: str = "site_id", length: str = "14") -> str:
    """Build a subquery returning `by`, `predicted_tonnes`, `history_days` and `last_date` from the latest `totals`."""
    return f"""(
    SELECT {by}, {divide_half_up("sum(total_tonnes * weight)", "sum(weight)", 14, 3)} AS predicted_tonnes,
           CAST(count(*) AS INTEGER) AS history_days, max(report_date) AS last_date
    FROM (SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY report_date) AS weight
          FROM (SELECT * FROM {totals}
                QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY report_date DESC) <= {length}))
    GROUP BY {by})"""


def scored_on_arrival(
    clock: str = "recorded_at", events: str = "extraction_event"
) -> str:
    """Build a subquery returning each event with its baseline sum `s` and count `n` as of the `clock` column."""
    return f"""(
    SELECT e.*, sum(b.quantity_tonnes) AS s, count(b.quantity_tonnes) AS n
    FROM {events} e LEFT JOIN {events} b
      ON b.site_id = e.site_id AND b.{clock} <= e.{clock} AND (b.{clock} < e.{clock} OR b.event_id <= e.event_id)
     AND b.event_time >= CAST(e.{clock} AS DATE) - 7
    GROUP BY ALL)"""


IS_ANOMALOUS = "coalesce(s > 0 AND abs(quantity_tonnes * n - s) * 100 > 30 * s, false)"
DEVIATION_PCT = divide_half_up("abs(quantity_tonnes * n - s) * 100", "s", 24, 2)
DEVIATION_DETAILS = """'Deviation '
    || CASE WHEN deviation_pct >= 100 THEN '######' ELSE lpad(CAST(deviation_pct AS VARCHAR), 6, ' ') END
    || '% from 7-day avg'"""

MATERIAL = "nullif(lower(trim(material_type, ' ')), '')"
MONTH_START = "CAST(date_trunc('month', event_time) AS DATE)"
TONNES = "CAST(coalesce(sum(quantity_tonnes), 0) AS DECIMAL(20, 3))"

BAD_REFERENCE = """NOT coalesce(site_id IN (SELECT site_id FROM mine_site)
    AND equip_id IN (SELECT equip_id FROM equipment) AND crew_id IN (SELECT crew_id FROM crew), false)"""
REQUEST_TOO_BIG = """coalesce(abs(quantity_tonnes) >= 999999999.9995
    OR strlen(material_type) > 50 OR strlen(recorded_by) > 100, false)"""

LOGGED_ALERTS = """(
    SELECT alert_id, 8999 + row_number() OVER (ORDER BY raised_at, alert_id) AS log_id,
           CAST(NULL AS BIGINT) AS event_id, raised_at AS log_time, nullif(alert_type, '') AS anomaly_type, details
    FROM (SELECT DISTINCT *, concat('Site ', site_id, ': ', message) AS details FROM alert_request)
    WHERE coalesce(strlen(alert_type), 0) <= 50 AND strlen(details) <= 4000)"""

LOGGED_AUDIT_ENTRIES = """(
    SELECT entry_id, 3999 + row_number() OVER (ORDER BY audit_time, entry_id) AS audit_id, audit_time,
           nullif(username, '') AS username, nullif(operation, '') AS operation,
           nullif(table_name, '') AS table_name, nullif(row_id, '') AS row_id,
           nullif(status, '') AS status, nullif(details, '') AS details
    FROM (SELECT DISTINCT * FROM audit_entry)
    WHERE NOT coalesce(strlen(username) > 100 OR strlen(operation) > 20 OR strlen(table_name) > 100
                       OR strlen(row_id) > 200 OR strlen(status) > 20 OR strlen(details) > 4000, false))"""

VALIDATED_DELIVERIES = """(
    SELECT DISTINCT *, CASE
        WHEN event_id IS NULL THEN 'missing_event'
        WHEN abs(assay_grade) >= 99.99995 OR abs(moisture_pct) >= 999.995 OR strlen(lab_technician) > 100
            THEN 'too_big'
        WHEN assay_grade <= -0.00005 THEN 'out_of_range'
        WHEN event_id NOT IN (SELECT event_id FROM extraction_event) THEN 'unknown_event'
        ELSE 'accepted' END AS outcome
    FROM sample_delivery)"""

OLD_AND_NEW_SAMPLES = f"""(
    SELECT event_id, assay_grade FROM lab_sample
    UNION ALL
    SELECT event_id, round(assay_grade, 4) FROM {VALIDATED_DELIVERIES} WHERE outcome = 'accepted')"""

SCORED_REQUESTS = f"""(
    WITH judged AS (
        SELECT DISTINCT *, CASE
            WHEN quantity_tonnes < 0 THEN 'negative_quantity'
            WHEN NOT {is_write_allowed("submitted_at")} THEN 'closed_day'
            WHEN {BAD_REFERENCE} OR {REQUEST_TOO_BIG} THEN 'constraint'
            ELSE 'accepted' END AS outcome
        FROM extraction_request),
    accepted AS (
        SELECT request_id, submitted_at, site_id, event_time,
               CAST(round(quantity_tonnes, 3) AS DECIMAL(12, 3)) AS quantity_tonnes,
               (SELECT coalesce(max(event_id), 999) FROM extraction_event)
                   + row_number() OVER (ORDER BY submitted_at, request_id) AS event_id
        FROM judged WHERE outcome = 'accepted'),
    every_event AS (
        SELECT event_id, site_id, event_time, quantity_tonnes FROM extraction_event
        UNION ALL
        SELECT event_id, site_id, event_time, quantity_tonnes FROM accepted),
    scored AS (
        SELECT a.*, sum(b.quantity_tonnes) AS s, count(b.quantity_tonnes) AS n
        FROM accepted a LEFT JOIN every_event b
          ON b.site_id = a.site_id AND b.event_id <= a.event_id AND b.event_time >= CAST(a.submitted_at AS DATE) - 7
        GROUP BY ALL)
    SELECT request_id, outcome, event_id, site_id, event_time, quantity_tonnes,
           {DEVIATION_PCT} AS deviation_pct, {IS_ANOMALOUS} AS anomalous
    FROM (SELECT request_id, outcome FROM judged) LEFT JOIN scored USING (request_id))"""
