"""SQL statements of the case-matching stage, written independently of the
DataFrame code so tests can compare the two on the same tables."""

WINDOW = "DATE '2023-08-01' AND DATE '2024-10-30'"


def json_text(payload: str, path: str) -> str:
    """Text at a JSON path, NULL for unparsable payloads."""
    return f"(CASE WHEN json_valid({payload}) THEN json_extract_string({payload}, '$.{path}') END)"


CASES_IN_WINDOW = f"SELECT * FROM fraud_cases WHERE created_on BETWEEN {WINDOW}"

FIRST_EVENTS = f"""
SELECT * FROM (
  SELECT booking_ref, log_id, booking_ts, rq_booking, modification_flag, lead_time_days,
         row_number() OVER (PARTITION BY booking_ref ORDER BY booking_ts, log_id) AS rn
  FROM booking_log
  WHERE booking_ref IS NOT NULL AND CAST(booking_ts AS DATE) BETWEEN {WINDOW}
) WHERE rn = 1
"""

CONFIRMED_CASES_SQL = f"""
SELECT c.booking_ref, c.created_on, e.log_id, e.booking_ts,
       COALESCE({json_text('e.rq_booking', 'body.xapplication')}, 'evolution') AS application
FROM ({CASES_IN_WINDOW}) c
JOIN ({FIRST_EVENTS}) e ON c.booking_ref = e.booking_ref
"""

LEDGER_BEDBANK_REFS = (
    "SELECT DISTINCT replace(booking_id, '|', '-') AS booking_ref FROM sales_ledger "
    "WHERE gross_flag = 'Gross' AND business_unit = 'B'"
)

CASE_LOCATIONS = f"""
SELECT c.booking_ref, c.created_on,
       EXISTS (SELECT 1 FROM booking_log b WHERE b.booking_ref = c.booking_ref
               AND CAST(b.booking_ts AS DATE) BETWEEN {WINDOW}) AS in_log,
       EXISTS (SELECT 1 FROM ({LEDGER_BEDBANK_REFS}) l WHERE l.booking_ref = c.booking_ref) AS in_ledger
FROM ({CASES_IN_WINDOW}) c
"""

CASES_IN_LOG_OR_LEDGER_SQL = f"SELECT * FROM ({CASE_LOCATIONS}) WHERE in_log OR in_ledger"

UNMATCHED_CASE_RECONCILIATION_SQL = f"""
WITH loc AS (SELECT * FROM ({CASE_LOCATIONS}) WHERE NOT in_log),
st AS (SELECT * FROM (VALUES ('ledger_only'), ('nowhere')) t(status))
SELECT st.status,
       CAST((SELECT count(*) FROM loc WHERE CASE WHEN in_ledger THEN 'ledger_only' ELSE 'nowhere' END = st.status) AS BIGINT) AS case_rows,
       CAST((SELECT count(DISTINCT booking_ref) FROM loc WHERE CASE WHEN in_ledger THEN 'ledger_only' ELSE 'nowhere' END = st.status) AS BIGINT) AS bookings
FROM st
"""

LABEL_MATURITY_SQL = f"""
WITH b AS (
  SELECT date_trunc('month', f.booking_ts)::DATE AS booking_month,
         greatest(date_trunc('month', f.booking_ts)::DATE, date_trunc('month', r.reported)::DATE) AS month, r.reported
  FROM ({FIRST_EVENTS}) f
  LEFT JOIN (SELECT booking_ref, min(created_on) AS reported FROM fraud_cases GROUP BY 1) r ON f.booking_ref = r.booking_ref
),
grid AS (
  SELECT booking_month, unnest(generate_series(booking_month, (SELECT max(month) FROM b WHERE reported IS NOT NULL), INTERVAL 1 MONTH))::DATE AS report_month
  FROM (SELECT DISTINCT booking_month FROM b)
)
SELECT g.booking_month, g.report_month, count(*) AS bookings,
       count(*) FILTER (WHERE reported IS NOT NULL AND month = g.report_month) AS new_frauds,
       count(*) FILTER (WHERE reported IS NOT NULL AND month <= g.report_month) AS frauds_so_far,
       count(*) FILTER (WHERE reported IS NOT NULL AND month <= g.report_month) / NULLIF(count(*) FILTER (WHERE reported IS NOT NULL), 0) AS share_known
FROM grid g JOIN b ON b.booking_month = g.booking_month GROUP BY 1, 2
"""
