"""Declared schemas of the raw sources.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BOOKING_LOG = _schema(
    ("log_id", _L), ("booking_ref", _S), ("booking_ts", _TS), ("channel", _S), ("api_key", _S),
    ("client_ip", _S), ("checkrate_ts", _TS), ("destination_code", _S), ("hotel_code", _S),
    ("checkin", _DATE), ("checkout", _DATE), ("lead_time_days", _I), ("length_of_stay", _I),
    ("client_reference", _S), ("rq_booking", _S), ("rs_booking", _S), ("rs_checkrate", _S),
    ("rate_class", _S), ("product_type", _S), ("client_ip_country", _S), ("source_market", _S),
    ("search_type", _S), ("modification_flag", _S), ("interface", _S), ("confirmation_state", _S),
)

LOGINS = _schema(("client_key", _S), ("ip", _S), ("event_ts", _TS), ("error", _S))

FRAUD_CASES = _schema(("booking_ref", _S), ("created_on", _DATE))

SALES_LEDGER = _schema(
    ("booking_id", _S), ("gross_flag", _S), ("business_unit", _S), ("reference_date", _DATE),
    ("gross_sales", _MONEY), ("room_nights", _L), ("room_nights_all", _L),
)

PAYMENT_AUDIT = _schema(
    ("booking_ref", _S), ("operator_id", _S), ("username", _S), ("amount", _MONEY),
    ("currency", _S), ("payment_type", _S), ("operation", _S),
)

API_ACCOUNTS = _schema(("api_user", _S), ("client_id", _L), ("parent_client_id", _L))

PRICE_STATS = _schema(
    ("hotel_code", _S), ("arrival_month", _I),
    ("hotel_cost_max", _D), ("hotel_cost_avg", _D), ("hotel_cost_dev", _D),
    ("hotel_cost_max_year", _D), ("hotel_cost_avg_year", _D), ("hotel_cost_dev_year", _D),
    ("cluster_cost_max", _D), ("cluster_cost_avg", _D), ("cluster_cost_dev", _D),
)

DESTINATIONS = _schema(("destination_id", _S), ("country_code", _S), ("company", _S))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "booking_log": BOOKING_LOG,
    "logins": LOGINS,
    "fraud_cases": FRAUD_CASES,
    "sales_ledger": SALES_LEDGER,
    "payment_audit": PAYMENT_AUDIT,
    "api_accounts": API_ACCOUNTS,
    "price_stats": PRICE_STATS,
    "destinations": DESTINATIONS,
}
