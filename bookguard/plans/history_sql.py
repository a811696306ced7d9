"""SQL statements of the history reports and the source checks, written with correlated subqueries."""

from bookguard.plans.cases_sql import CONFIRMED_CASES_SQL
from bookguard.plans.labelled_sql import LABELLED_BOOKINGS_SQL

CLIENT_LOGINS = "l.client_key = CAST(b.client_id AS VARCHAR)"

FAILURES_BEFORE_SUCCESS_SQL = f"""
WITH b AS MATERIALIZED (SELECT booking_ref, booking_ts, client_id FROM ({LABELLED_BOOKINGS_SQL})),
last AS MATERIALIZED (
  SELECT b.*, (SELECT max(event_ts) FROM logins l WHERE {CLIENT_LOGINS} AND l.error = '0' AND l.event_ts <= b.booking_ts) AS s FROM b
),
both_ AS MATERIALIZED (
  SELECT b.*, (SELECT max(event_ts) FROM logins l WHERE {CLIENT_LOGINS} AND l.error = '0' AND l.event_ts < b.s) AS p FROM last b
)
SELECT b.booking_ref, b.booking_ts, b.client_id, b.s AS last_success_ts,
       CASE WHEN b.s IS NOT NULL THEN
         CAST((SELECT count(*) FROM logins l WHERE {CLIENT_LOGINS} AND l.error = '1' AND l.event_ts <= b.s
               AND (b.p IS NULL OR l.event_ts > b.p)) AS BIGINT) END AS failures_before_success
FROM both_ b
"""


def _earlier(key: str, reported: str = "") -> str:
    return (
        f"CAST((SELECT count(*) FROM rows_ o WHERE o.{key} = b.{key} "
        f"AND CAST(o.booking_ts AS DATE) < CAST(b.booking_ts AS DATE) {reported}) AS BIGINT)"
    )


REPORTED = "AND o.reported < CAST(b.booking_ts AS DATE)"

FRAUD_HISTORY_SQL = f"""
WITH rows_ AS MATERIALIZED (
  SELECT f.booking_ref, f.booking_ts, f.client_id, f.client_ip, f.destination_code, c.reported
  FROM ({LABELLED_BOOKINGS_SQL}) f
  LEFT JOIN (SELECT booking_ref, min(created_on) AS reported FROM ({CONFIRMED_CASES_SQL}) GROUP BY 1) c ON f.booking_ref = c.booking_ref
)
SELECT b.booking_ref, b.booking_ts,
       {_earlier('client_id')} AS client_bookings, {_earlier('client_id', REPORTED)} AS client_frauds,
       {_earlier('client_ip')} AS ip_bookings, {_earlier('client_ip', REPORTED)} AS ip_frauds,
       {_earlier('destination_code')} AS destination_bookings, {_earlier('destination_code', REPORTED)} AS destination_frauds
FROM rows_ b
"""


def _other_form(col: str, value: str) -> str:
    return f"lower(trim({col}, ' ')) = '{value.lower()}' AND {col} <> '{value}'"


def _check(table: str, name: str, failing: str, source: str | None = None) -> str:
    return f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS total_rows, count(*) FILTER (WHERE {failing}) AS bad_rows FROM {source or table}"


OTHER_COLUMNS = """booking_ref, booking_ts, channel, api_key, client_ip, checkrate_ts, destination_code, hotel_code, checkin,
checkout, lead_time_days, length_of_stay, client_reference, rq_booking, rs_booking, rs_checkrate, rate_class, product_type,
client_ip_country, source_market, search_type, modification_flag, interface, confirmation_state"""

QUARANTINE_SQL = "\nUNION ALL\n".join(
    [
        _check("booking_log", "no_reference", "booking_ref IS NULL"),
        _check("booking_log", "resent_event", "n > 1", f"(SELECT row_number() OVER (PARTITION BY {OTHER_COLUMNS} ORDER BY log_id) AS n FROM booking_log)"),
        _check("booking_log", "broken_payload", "NOT json_valid(rq_booking) OR NOT json_valid(rs_booking) OR NOT json_valid(rs_checkrate)"),
        _check("fraud_cases", "unknown_booking", "booking_ref NOT IN (SELECT booking_ref FROM booking_log WHERE booking_ref IS NOT NULL)"),
        _check("logins", "client_key_form", "client_key IS NULL OR NOT regexp_full_match(client_key, '[1-9][0-9]*')"),
        _check("logins", "error_code", "error IS NULL OR error NOT IN ('0', '1')"),
        _check("payment_audit", "operation_form", _other_form("operation", "Booking")),
        _check("sales_ledger", "gross_flag_form", _other_form("gross_flag", "Gross")),
        _check("destinations", "company_form", _other_form("company", "HBD")),
    ]
)
