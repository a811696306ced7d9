"""SQL statements of the feature stages, for comparison with the DataFrame code."""

from bookguard.plans.labelled_sql import LABELLED_BOOKINGS_SQL

AGENCY_FLAG_EXPR = (
    "COALESCE(starts_with(upper({c}), 'AGY') OR starts_with(upper({c}), 'BDT') "
    "OR starts_with(upper({c}), 'HOLIDAYS') OR starts_with(upper({c}), 'ARAS'), false)"
)

ADR = """
SELECT booking_id, gross_sales_sum, nights,
       CASE WHEN nights IS NULL OR nights = 0 THEN 0.0 ELSE CAST(gross_sales_sum AS DOUBLE) / nights END AS adr
FROM (
  SELECT replace(booking_id, '|', '-') AS booking_id,
         CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS gross_sales_sum,
         CAST(CASE WHEN sum(room_nights) = 0 THEN sum(room_nights_all) ELSE sum(room_nights) END AS BIGINT) AS nights
  FROM sales_ledger WHERE gross_flag = 'Gross' AND reference_date >= DATE '2023-01-01'
  GROUP BY 1
)
"""

AVERAGE_DAILY_RATE_SQL = ADR

PRIOR = f"""
SELECT lb.*,
       CAST(row_number() OVER (PARTITION BY client_id, client_ip ORDER BY booking_ts, booking_ref) - 1 AS BIGINT) AS prior_bookings,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY booking_ts, booking_ref) - 1 AS BIGINT) AS client_bookings
FROM ({LABELLED_BOOKINGS_SQL}) lb
"""

PRIOR_BOOKING_COUNTS_SQL = f"SELECT booking_ref, client_id, client_ip, booking_ts, prior_bookings, client_bookings FROM ({PRIOR})"

KEEP = "COALESCE(prior_bookings <= 20 OR active_days <= 20, false)"

WHITELIST_FILTER_SQL = (
    f"SELECT booking_ref, client_id, client_ip, prior_bookings, active_days, is_fraud FROM ({PRIOR}) WHERE {KEEP}"
)

WHITELIST_IMPACT_SQL = f"""
WITH p AS ({PRIOR}), c AS (SELECT * FROM (VALUES (false), (true)) t(is_fraud))
SELECT c.is_fraud,
  CAST((SELECT count(*) FROM p WHERE p.is_fraud = c.is_fraud AND {KEEP}) AS BIGINT) AS kept,
  CAST((SELECT count(*) FROM p WHERE p.is_fraud = c.is_fraud AND NOT {KEEP}) AS BIGINT) AS dropped,
  CAST((SELECT count(*) FROM p WHERE p.is_fraud = c.is_fraud AND NOT {KEEP} AND active_days IS NULL) AS BIGINT) AS dropped_null_days
FROM c
"""

BASELINES = "SELECT DISTINCT * FROM price_stats"

HBD = (
    "SELECT destination_id, country_code, COALESCE(country_code IN ('AE', 'ID', 'MY', 'TH'), false) AS flag "
    "FROM destinations WHERE company = 'HBD'"
)


def deviation(rate: str, base: str) -> str:
    return f"COALESCE(({rate} - {base}) / NULLIF({base}, 0), 0.0)"


BOOKING_FEATURES_SQL = f"""
SELECT k.booking_ref, k.booking_ts,
       CAST(COALESCE(k.lead_time_days, 0) AS INTEGER) AS lead_time_days,
       CAST(COALESCE(k.length_of_stay, 0) AS INTEGER) AS length_of_stay,
       COALESCE(k.payment_type, '0') AS payment_type,
       {AGENCY_FLAG_EXPR.format(c='k.client_reference')} AS agency_flag,
       CAST(COALESCE(k.failed_logins_24h, 0) AS BIGINT) AS failed_logins_24h,
       COALESCE(de.flag, false) AS destination_flag,
       COALESCE(a.adr, 0.0) AS adr,
       {deviation('a.adr', 'st.hotel_cost_avg')} AS deviation_month,
       {deviation('a.adr', 'st.hotel_cost_avg_year')} AS deviation_year,
       {deviation('a.adr', 'st.cluster_cost_avg')} AS deviation_cluster,
       k.is_fraud
FROM (SELECT * FROM ({PRIOR}) WHERE {KEEP}) k
LEFT JOIN ({ADR}) a ON k.booking_ref = a.booking_id
LEFT JOIN ({BASELINES}) st ON k.hotel_code = st.hotel_code AND k.checkin_month = st.arrival_month
LEFT JOIN ({HBD}) de ON k.destination_code = de.destination_id
"""

ENCODED_FEATURES_SQL = f"""
SELECT booking_ref, booking_ts, lead_time_days, length_of_stay, agency_flag, failed_logins_24h,
       destination_flag, adr, deviation_month, deviation_year, deviation_cluster, is_fraud,
       CAST(payment_type = '0' AS INTEGER) AS payment_type_0,
       CAST(payment_type = 'BookNowPayLater' AS INTEGER) AS payment_type_BookNowPayLater,
       CAST(payment_type = 'Credit' AS INTEGER) AS payment_type_Credit,
       CAST(payment_type = 'PayWithCreditCard' AS INTEGER) AS payment_type_PayWithCreditCard
FROM ({BOOKING_FEATURES_SQL})
"""

PAYMENT_TYPE_DOMAIN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY payment_type) AS INTEGER) AS position, payment_type
FROM (SELECT DISTINCT payment_type FROM ({BOOKING_FEATURES_SQL}))
"""

LABEL_ENCODED_FEATURES_SQL = f"""
WITH f AS ({BOOKING_FEATURES_SQL}),
d AS (SELECT payment_type, CAST(row_number() OVER (ORDER BY payment_type) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT payment_type FROM f))
SELECT f.booking_ref, f.booking_ts, f.lead_time_days, f.length_of_stay, d.code AS payment_type_code,
       f.agency_flag, f.failed_logins_24h, f.destination_flag, f.adr, f.deviation_month, f.deviation_year,
       f.deviation_cluster, f.is_fraud
FROM f JOIN d ON f.payment_type = d.payment_type
"""

CLASS_SUMMARY_SQL = f"""
SELECT is_fraud, CAST(count(*) AS BIGINT) AS rows, max(deviation_cluster) AS max_deviation_cluster, max(adr) AS max_adr
FROM ({BOOKING_FEATURES_SQL}) GROUP BY is_fraud
"""

PRICE_DEVIATION_SQL = f"""
SELECT lb.booking_ref, a.adr,
       {deviation('a.adr', 'st.hotel_cost_avg')} AS deviation_month,
       {deviation('a.adr', 'st.hotel_cost_avg_year')} AS deviation_year,
       {deviation('a.adr', 'st.cluster_cost_avg')} AS deviation_cluster
FROM ({LABELLED_BOOKINGS_SQL}) lb
LEFT JOIN ({ADR}) a ON lb.booking_ref = a.booking_id
LEFT JOIN ({BASELINES}) st ON lb.hotel_code = st.hotel_code AND lb.checkin_month = st.arrival_month
"""

SEASONAL_BASELINE_MATCH_SQL = f"""
SELECT b.log_id, b.hotel_code, CAST(month(b.checkin) AS INTEGER) AS checkin_month,
       st.hotel_cost_avg, st.hotel_cost_avg_year, st.cluster_cost_avg
FROM booking_log b
LEFT JOIN ({BASELINES}) st ON b.hotel_code = st.hotel_code AND month(b.checkin) = st.arrival_month
"""

LEDGER_KEY_MATCH_SQL = """
SELECT b.log_id, b.booking_ref,
       CAST(COALESCE(l.lines, 0) AS BIGINT) AS ledger_lines,
       CAST(COALESCE(l.gb, 0) AS BIGINT) AS gross_b_lines
FROM booking_log b
LEFT JOIN (SELECT replace(booking_id, '|', '-') AS ref, count(*) AS lines,
                  count(*) FILTER (WHERE gross_flag = 'Gross' AND business_unit = 'B') AS gb
           FROM sales_ledger GROUP BY 1) l ON b.booking_ref = l.ref
"""

AGENCY_FLAG_SQL = (
    f"SELECT log_id, client_reference, {AGENCY_FLAG_EXPR.format(c='client_reference')} AS agency_flag FROM booking_log"
)

CHECK_RATE_FLAG_SQL = (
    "SELECT log_id, CASE WHEN checkrate_ts IS NULL THEN 'No Check Rate' ELSE '' END AS no_check_rate_flag FROM booking_log"
)

DESTINATION_FLAG_SQL = f"""
SELECT b.log_id, b.destination_code, COALESCE(d.flag, false) AS destination_flag
FROM booking_log b LEFT JOIN ({HBD}) d ON b.destination_code = d.destination_id
"""

FRAUD_RATE_BY_DESTINATION_COUNTRY_SQL = f"""
SELECT country_code, CAST(count(*) AS BIGINT) AS bookings, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / count(*) AS fraud_rate
FROM (SELECT DISTINCT lb.booking_ref, d.country_code, lb.is_fraud
      FROM ({LABELLED_BOOKINGS_SQL}) lb LEFT JOIN ({HBD}) d ON lb.destination_code = d.destination_id)
GROUP BY country_code
"""

FRAUD_RATE_BY_AGENCY_PREFIX_SQL = f"""
SELECT prefix, CAST(count(*) AS BIGINT) AS bookings, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / count(*) AS fraud_rate
FROM (SELECT is_fraud,
        CASE WHEN starts_with(upper(client_reference), 'AGY') THEN 'AGY'
             WHEN starts_with(upper(client_reference), 'BDT') THEN 'BDT'
             WHEN starts_with(upper(client_reference), 'HOLIDAYS') THEN 'HOLIDAYS'
             WHEN starts_with(upper(client_reference), 'ARAS') THEN 'ARAS'
             ELSE 'none' END AS prefix
      FROM ({LABELLED_BOOKINGS_SQL}))
GROUP BY prefix
"""

EXTENDED_BOOKING_FEATURES_SQL = BOOKING_FEATURES_SQL.replace(
    "k.is_fraud\n",
    """k.previous_booking_ts, COALESCE(st.hotel_cost_max, 0.0) AS hotel_cost_max,
       COALESCE(st.hotel_cost_max_year, 0.0) AS hotel_cost_max_year, COALESCE(st.cluster_cost_max, 0.0) AS cluster_cost_max, k.is_fraud
""",
).replace(
    f"SELECT * FROM ({PRIOR}) WHERE",
    f"SELECT * FROM (SELECT *, lag(booking_ts) OVER (PARTITION BY client_id, client_ip ORDER BY booking_ts, booking_ref) AS previous_booking_ts FROM ({PRIOR})) WHERE",
)

FEATURE_DRIFT_SQL = f"""
WITH lb AS MATERIALIZED (SELECT *, CAST(date_trunc('month', booking_ts) AS DATE) AS month FROM ({LABELLED_BOOKINGS_SQL})),
flagged AS (
  SELECT lb.*, COALESCE(a.adr, 0) AS adr, {AGENCY_FLAG_EXPR.format(c='lb.client_reference')} AS agency,
         EXISTS (SELECT 1 FROM ({HBD}) d WHERE d.flag AND d.destination_id = lb.destination_code) AS destination
  FROM lb LEFT JOIN ({ADR}) a ON lb.booking_ref = a.booking_id
),
deviations AS (
  SELECT lb.month, avg(d.deviation_month) AS m, avg(d.deviation_year) AS y, avg(d.deviation_cluster) AS c
  FROM lb JOIN ({PRICE_DEVIATION_SQL}) d ON lb.booking_ref = d.booking_ref GROUP BY 1
)
SELECT f.month, count(*) AS bookings, count(*) FILTER (WHERE is_fraud) AS fraud, avg(CAST(is_fraud AS INTEGER)) AS fraud_rate,
       avg(COALESCE(lead_time_days, 0)) AS avg_lead_time_days, avg(COALESCE(length_of_stay, 0)) AS avg_length_of_stay,
       avg(COALESCE(failed_logins_24h, 0)) AS avg_failed_logins_24h, avg(adr) AS avg_adr,
       any_value(d.m) AS avg_deviation_month, any_value(d.y) AS avg_deviation_year, any_value(d.c) AS avg_deviation_cluster,
       avg(CAST(agency AS INTEGER)) AS agency_share, avg(CAST(destination AS INTEGER)) AS destination_share,
       avg(CAST(is_fraud AS INTEGER)) FILTER (WHERE agency) AS agency_fraud_rate,
       avg(CAST(is_fraud AS INTEGER)) FILTER (WHERE destination) AS destination_fraud_rate
FROM flagged f JOIN deviations d ON f.month = d.month GROUP BY f.month
"""
