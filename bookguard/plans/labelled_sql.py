"""SQL statements of the labelled-booking stage.  Login history is written as
correlated subqueries, independent of the window form the DataFrame code uses."""

from bookguard.plans.cases_sql import CONFIRMED_CASES_SQL, WINDOW, json_text

EVENTS_WITH_LABEL = f"""
SELECT b.*,
       COALESCE({json_text('b.rq_booking', 'body.xapplication')}, b.channel) AS application,
       {json_text('b.rq_booking', 'body.creationUser')} AS creation_user,
       (cr.booking_ref IS NOT NULL) AS is_fraud
FROM booking_log b
LEFT JOIN (SELECT DISTINCT booking_ref FROM ({CONFIRMED_CASES_SQL})) cr ON b.booking_ref = cr.booking_ref
"""

ELIGIBLE = f"""
SELECT * FROM ({EVENTS_WITH_LABEL})
WHERE CAST(booking_ts AS DATE) BETWEEN {WINDOW} AND booking_ref IS NOT NULL
  AND lead_time_days <= 302 AND (application = 'evolution' OR is_fraud)
"""

BOOKING_PAYMENTS = (
    "SELECT DISTINCT booking_ref, operator_id, username, amount, currency, payment_type "
    "FROM payment_audit WHERE operation = 'Booking'"
)

RESOLVED_ACCOUNTS = (
    "SELECT DISTINCT lower(api_user) AS user_key, COALESCE(parent_client_id, client_id) AS client_id "
    "FROM api_accounts WHERE COALESCE(parent_client_id, client_id) IS NOT NULL"
)

FIRST_SEEN = f"""
SELECT creation_user, min(booking_ts) AS first_seen FROM ({EVENTS_WITH_LABEL})
WHERE booking_ref IS NOT NULL AND creation_user IS NOT NULL GROUP BY creation_user
"""

LABELLED_BASE = f"""
SELECT * FROM (
  SELECT e.*, p.payment_type, a.client_id,
         row_number() OVER (PARTITION BY e.booking_ref ORDER BY e.booking_ts, e.log_id,
                            p.payment_type NULLS LAST, a.client_id NULLS LAST) AS rn
  FROM ({ELIGIBLE}) e
  LEFT JOIN ({BOOKING_PAYMENTS}) p ON e.booking_ref = p.booking_ref
  LEFT JOIN ({RESOLVED_ACCOUNTS}) a ON lower(e.api_key) = a.user_key
) WHERE rn = 1
"""

LABELLED_BOOKINGS_SQL = f"""
SELECT f.booking_ref, f.log_id, f.booking_ts, f.application, f.client_id, f.client_ip, f.api_key,
       f.hotel_code, f.destination_code, CAST(month(f.checkin) AS INTEGER) AS checkin_month,
       f.lead_time_days, f.length_of_stay, f.client_reference, f.payment_type, f.is_fraud,
       CAST((SELECT count(*) FROM logins l
             WHERE l.error = '1' AND l.client_key = CAST(f.client_id AS VARCHAR)
               AND l.event_ts BETWEEN f.booking_ts - INTERVAL 24 HOUR AND f.booking_ts) AS BIGINT)
         AS failed_logins_24h,
       fs.first_seen AS user_first_seen,
       CAST((SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(DISTINCT CAST(l.event_ts AS DATE)) - 1 END
             FROM logins l
             WHERE l.error = '0' AND l.ip IS NOT NULL AND l.ip = f.client_ip
               AND l.client_key = CAST(f.client_id AS VARCHAR) AND l.event_ts <= f.booking_ts) AS BIGINT)
         AS active_days
FROM ({LABELLED_BASE}) f
LEFT JOIN ({FIRST_SEEN}) fs ON f.creation_user = fs.creation_user
"""

FAILED_LOGINS_24H_SQL = (
    f"SELECT booking_ref, booking_ts, client_id, failed_logins_24h FROM ({LABELLED_BOOKINGS_SQL})"
)

ACTIVE_DAYS_ASOF_SQL = (
    f"SELECT booking_ref, booking_ts, client_id, client_ip, active_days FROM ({LABELLED_BOOKINGS_SQL})"
)

ELIGIBLE_BOOKINGS_SQL = (
    f"SELECT log_id, booking_ref, booking_ts, application, lead_time_days, is_fraud FROM ({ELIGIBLE})"
)

BOOKING_FRAUD_FLAG_SQL = f"SELECT log_id, booking_ref, is_fraud FROM ({EVENTS_WITH_LABEL})"

CREATION_USER_FIRST_SEEN_SQL = FIRST_SEEN

FAILED_LOGINS_SQL = "SELECT client_key, ip, event_ts, error FROM logins WHERE error = '1' AND client_key IS NOT NULL"

LOGIN_ACTIVE_DAY_INDEX_SQL = """
SELECT client_key, ip, event_ts,
       CAST(dense_rank() OVER (PARTITION BY client_key, ip ORDER BY CAST(event_ts AS DATE)) - 1 AS BIGINT) AS day_index
FROM logins WHERE error = '0' AND ip IS NOT NULL
"""

BOOKING_CLIENT_ID_SQL = f"""
SELECT b.log_id, b.api_key, a.client_id
FROM booking_log b LEFT JOIN ({RESOLVED_ACCOUNTS}) a ON lower(b.api_key) = a.user_key
"""

BOOKINGS_IN_WINDOW_SQL = f"""
SELECT log_id, booking_ref, booking_ts FROM booking_log WHERE CAST(booking_ts AS DATE) BETWEEN {WINDOW}
"""

DISTINCT_BOOKING_PAYMENTS_SQL = BOOKING_PAYMENTS

BOOKING_PAYMENT_ENRICH_SQL = f"""
SELECT b.log_id, b.booking_ref, p.payment_type, p.amount, p.currency, p.username
FROM booking_log b LEFT JOIN ({BOOKING_PAYMENTS}) p ON b.booking_ref = p.booking_ref
WHERE CAST(b.booking_ts AS DATE) BETWEEN {WINDOW}
"""

FIRST_BOOKING_PER_REF_SQL = f"""
SELECT booking_ref, log_id, booking_ts, modification_flag, lead_time_days FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_ref ORDER BY booking_ts, log_id) AS rn
  FROM booking_log WHERE booking_ref IS NOT NULL AND CAST(booking_ts AS DATE) BETWEEN {WINDOW}
) WHERE rn = 1
"""

POPULATION_FUNNEL_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_WITH_LABEL})),
s2 AS (SELECT * FROM e WHERE CAST(booking_ts AS DATE) BETWEEN {WINDOW}),
s3 AS (SELECT * FROM s2 WHERE booking_ref IS NOT NULL),
s4 AS (SELECT * FROM s3 WHERE lead_time_days <= 302),
s5 AS (SELECT * FROM s4 WHERE application = 'evolution' OR is_fraud),
s6 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_ref ORDER BY booking_ts, log_id) rn FROM s5) WHERE rn = 1)
SELECT 1 AS step_no, 'all' AS step, count(*) AS rows, count(*) FILTER (WHERE is_fraud) AS fraud_rows FROM e
UNION ALL SELECT 2, 'in_window', count(*), count(*) FILTER (WHERE is_fraud) FROM s2
UNION ALL SELECT 3, 'has_ref', count(*), count(*) FILTER (WHERE is_fraud) FROM s3
UNION ALL SELECT 4, 'lead_cap', count(*), count(*) FILTER (WHERE is_fraud) FROM s4
UNION ALL SELECT 5, 'application', count(*), count(*) FILTER (WHERE is_fraud) FROM s5
UNION ALL SELECT 6, 'first_event', count(*), count(*) FILTER (WHERE is_fraud) FROM s6
"""

CANONICAL_CLIENT_KEY_SQL = """
WITH ids AS (SELECT client_id AS id FROM api_accounts WHERE client_id IS NOT NULL
             UNION SELECT parent_client_id FROM api_accounts WHERE parent_client_id IS NOT NULL),
keys AS (SELECT DISTINCT client_key FROM logins WHERE client_key IS NOT NULL)
SELECT k.client_key, i.id AS client_id FROM keys k LEFT JOIN ids i ON CAST(i.id AS VARCHAR) = k.client_key
"""

RELABEL_LATE_CASES_SQL = f"""
SELECT booking_ref, log_id, booking_ts, application, client_id, is_fraud, failed_logins_24h, user_first_seen, active_days
FROM ({LABELLED_BOOKINGS_SQL})
"""

STREAM_LABELLED_BOOKINGS_SQL = f"""
SELECT booking_ref, booking_ts, application, client_id, is_fraud, failed_logins_24h, user_first_seen, active_days
FROM ({LABELLED_BOOKINGS_SQL})
"""

STREAM_FIRST_BOOKING_SQL = FIRST_BOOKING_PER_REF_SQL

STREAM_FAILED_LOGINS_24H_SQL = f"""
WITH f AS ({FIRST_BOOKING_PER_REF_SQL}),
k AS (SELECT f.booking_ref, f.booking_ts, min(a.client_id) AS client_id
      FROM f JOIN booking_log b ON b.log_id = f.log_id
      LEFT JOIN ({RESOLVED_ACCOUNTS}) a ON lower(b.api_key) = a.user_key
      GROUP BY f.booking_ref, f.booking_ts)
SELECT k.booking_ref, k.booking_ts, k.client_id,
       CAST((SELECT count(*) FROM logins l WHERE l.error = '1' AND l.client_key = CAST(k.client_id AS VARCHAR)
             AND l.event_ts BETWEEN k.booking_ts - INTERVAL 24 HOUR AND k.booking_ts) AS BIGINT) AS failed_logins_24h
FROM k
"""
