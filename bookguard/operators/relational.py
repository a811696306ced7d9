"""Filters, joins and aggregations over bookings and their dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookguard.config import FraudConfig
from bookguard.functions import divide_or_zero, json_string, normalize_key


def ntz(value: dt.date | dt.datetime) -> Column:
    """A zone-free timestamp literal, so comparisons with TIMESTAMP_NTZ columns push down."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def window_condition(col: str, start: dt.date, end: dt.date | None = None, is_timestamp: bool = True) -> Column:
    """Calendar dates of ``col`` in ``[start, end]`` as a predicate on the raw value."""
    c = F.col(col)
    if is_timestamp:
        cond = c >= ntz(start)
        if end is not None:
            cond = cond & (c < ntz(end + dt.timedelta(days=1)))
        return cond
    cond = c >= F.lit(start)
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def date_window(df: DataFrame, col: str, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Rows whose calendar date of ``col`` lies in ``[start, end]``, whole days included.

    A timestamp column is compared with ``[start, end + 1 day)`` on the raw
    value, so the bounds reach the Parquet scan; a date column directly.
    """
    dtype = df.schema[col].dataType.simpleString()
    return df.where(window_condition(col, start, end, dtype.startswith("timestamp")))


def in_window(df: DataFrame, col: str, cfg: FraudConfig) -> DataFrame:
    return date_window(df, col, cfg.window_start, cfg.window_end)


def with_application(df: DataFrame, cfg: FraudConfig, fallback: Column | None = None) -> DataFrame:
    """``application`` from the request payload, or ``fallback`` (the channel by default)."""
    fb = F.col("channel") if fallback is None else fallback
    return df.withColumn("application", F.coalesce(json_string("rq_booking", "body.xapplication"), fb))


def gross_ledger(ledger: DataFrame, cfg: FraudConfig, bedbank_only: bool) -> DataFrame:
    """Ledger lines flagged exactly 'Gross', optionally of the bed-bank unit only."""
    cond = F.col("gross_flag") == cfg.gross_flag
    if bedbank_only:
        cond = cond & (F.col("business_unit") == cfg.bedbank_unit)
    return ledger.where(cond)


def ledger_refs(ledger: DataFrame, cfg: FraudConfig) -> DataFrame:
    """Distinct booking references of bed-bank gross lines, with the id separator rewritten."""
    return (
        gross_ledger(ledger, cfg, bedbank_only=True)
        .select(normalize_key("booking_id").alias("booking_ref"))
        .distinct()
    )


def booking_payments(payments: DataFrame, cfg: FraudConfig) -> DataFrame:
    """Distinct payment records of booking operations (operation exactly 'Booking')."""
    return (
        payments.where(F.col("operation") == cfg.booking_operation)
        .select("booking_ref", "operator_id", "username", "amount", "currency", "payment_type")
        .distinct()
    )


def enrich(df: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Left equi-join to a dimension; each matching dimension row gives an output row."""
    return df.join(dim, on, how)


def attach_label(df: DataFrame, case_refs: DataFrame, key: str = "booking_ref", out: str = "is_fraud") -> DataFrame:
    """``out`` is true when ``key`` is among the case references; never NULL, no fan-out."""
    refs = case_refs.select(F.col(key).alias("_case_ref")).where(F.col("_case_ref").isNotNull()).distinct()
    joined = df.join(refs, df[key] == refs["_case_ref"], "left")
    return joined.withColumn(out, F.col("_case_ref").isNotNull()).drop("_case_ref")


def resolved_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct (lower-cased API user, account id) pairs; the id is the parent account when set."""
    return (
        accounts.select(
            F.lower("api_user").alias("_user_key"),
            F.coalesce("parent_client_id", "client_id").alias("client_id"),
        )
        .where(F.col("client_id").isNotNull())
        .distinct()
    )


def resolve_client(df: DataFrame, accounts: DataFrame, key: str = "api_key", smallest: bool = False) -> DataFrame:
    """Attach ``client_id`` by case-insensitive API user.

    With ``smallest`` each row keeps one id, the smallest matching one; otherwise
    each distinct matching id gives a row.  Unmatched rows get NULL.
    """
    acc = resolved_accounts(accounts)
    if smallest:
        acc = acc.groupBy("_user_key").agg(F.min("client_id").alias("client_id"))
    joined = df.join(acc, F.lower(df[key]) == acc["_user_key"], "left")
    return joined.drop("_user_key")


def average_daily_rate(ledger: DataFrame, cfg: FraudConfig) -> DataFrame:
    """Per booking: exact gross sales sum, nights and the average daily rate.

    Nights is the sum of ``room_nights``, or of ``room_nights_all`` when that
    sum is exactly 0; an all-NULL sum stays NULL.  The rate is 0 when nights is
    0 or NULL; negative rates are kept.
    """
    lines = gross_ledger(ledger, cfg, bedbank_only=False).where(F.col("reference_date") >= F.lit(cfg.ledger_since))
    agg = lines.groupBy(normalize_key("booking_id").alias("booking_id")).agg(
        F.sum("gross_sales").alias("gross_sales_sum"),
        F.sum("room_nights").alias("_rn"),
        F.sum("room_nights_all").alias("_rn_all"),
    )
    nights = F.when(F.col("_rn") == 0, F.col("_rn_all")).otherwise(F.col("_rn"))
    return agg.select(
        "booking_id",
        "gross_sales_sum",
        nights.cast("bigint").alias("nights"),
    ).withColumn("adr", divide_or_zero("gross_sales_sum", "nights"))


def seasonal_baselines(stats: DataFrame) -> DataFrame:
    """Distinct price-baseline rows; a hotel-month listed twice with equal figures counts once."""
    return stats.distinct()


def bedbank_destinations(destinations: DataFrame, cfg: FraudConfig) -> DataFrame:
    """Destination rows of the bed-bank company, compared exactly."""
    return destinations.where(F.col("company") == cfg.bedbank_company)


def class_summary(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Rows and maximum of ``cols`` per class."""
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(c).alias(f"max_{c}") for c in cols]
    )


def category_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` in code-point order with a 1-based position.

    The domain of a categorical column is small, so a single ordered window over
    the distinct values is cheap.
    """
    from pyspark.sql import Window

    vals = df.select(col).where(F.col(col).isNotNull()).distinct()
    w = Window.orderBy(F.col(col).cast("binary"))
    return vals.select(F.row_number().over(w).cast("int").alias("position"), F.col(col))
