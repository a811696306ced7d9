"""Stage 2: the labelled booking population with point-in-time login history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.config import DEFAULT, FraudConfig
from bookguard.functions import json_string, missing_flag, parse_json
from bookguard.operators.relational import (
    attach_label,
    booking_payments,
    in_window,
    resolve_client,
    resolved_accounts,
    window_condition,
    with_application,
)
from bookguard.operators.temporal import (
    active_day_index,
    asof_active_days,
    first_per_key,
    first_seen,
    trailing_event_count,
)
from bookguard.operators.reuse import reuse
from bookguard.plans.cases import confirmed_cases
from bookguard.sources.io import store_table
from bookguard.sources.tables import read_sources

LABELLED_COLUMNS = [
    "booking_ref", "log_id", "booking_ts", "application", "client_id", "client_ip", "api_key",
    "hotel_code", "destination_code", "checkin_month", "lead_time_days", "length_of_stay",
    "client_reference", "payment_type", "is_fraud", "failed_logins_24h", "user_first_seen", "active_days",
]


def failed_logins(logins: DataFrame) -> DataFrame:
    """Login attempts with error exactly '1' and a client key; repeats kept."""
    return logins.where((F.col("error") == "1") & F.col("client_key").isNotNull())


def successful_logins(logins: DataFrame) -> DataFrame:
    """Successful attempts (error exactly '0') from a known address."""
    return logins.where((F.col("error") == "0") & F.col("ip").isNotNull())


def read_requests(log: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Events with a booking reference, their request payload replaced by ``application`` and ``creation_user``.

    Stored, so that each payload is parsed once and none is shuffled, however often later steps filter or join on the two.
    """
    rows = with_application(log.where(F.col("booking_ref").isNotNull()), cfg)
    return reuse(rows.withColumn("creation_user", json_string("rq_booking", "body.creationUser")).drop("rq_booking"))


def creation_user_first_seen(log: DataFrame) -> DataFrame:
    """First booking time of each creating user over the whole log, no date filter."""
    requests = read_requests(log.select("booking_ref", "booking_ts", "channel", "rq_booking"))
    return first_seen(requests, "creation_user", "booking_ts")


def eligible_events(log: DataFrame, confirmed: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Booking events that enter the labelled population, with ``application`` and ``is_fraud``.

    In the window, with a reference, a lead time at most the cap (NULL dropped,
    negatives kept), and from the web application unless the booking is fraud.
    ``application`` is read from the payload unless ``log`` has it already.
    """
    ev = in_window(log, "booking_ts", cfg).where(F.col("booking_ref").isNotNull())
    ev = ev.where(F.col("lead_time_days").isNotNull() & (F.col("lead_time_days") <= cfg.max_lead_days))
    if cfg.exclude_modifications:
        ev = ev.where(~F.coalesce(F.col("modification_flag").isin(list(cfg.modification_flags)), F.lit(False)))
    if "application" not in ev.columns:
        ev = with_application(ev, cfg)
    ev = attach_label(ev, confirmed)
    return ev.where((F.col("application") == cfg.web_application) | F.col("is_fraud"))


def labelled_bookings(
    log: DataFrame,
    confirmed: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
    logins: DataFrame,
    cfg: FraudConfig = DEFAULT,
    first_seen_log: DataFrame | None = None,
) -> DataFrame:
    """One row per eligible booking: its first event, label, account and login history.

    The payment type is the smallest of the booking's payment records and the
    account the smallest resolved id of its API key, which is the pick a
    first-row rule over the joined rows makes when ties go to the smallest
    value.  Both are aggregated before joining, so no booking row fans out.
    """
    narrow = log.select(
        "booking_ref", "log_id", "booking_ts", "channel", "api_key", "client_ip", "hotel_code",
        "destination_code", "checkin", "lead_time_days", "length_of_stay", "client_reference",
        "modification_flag", "rq_booking",
    )
    requests = read_requests(narrow, cfg)
    ev = eligible_events(requests, confirmed, cfg)
    first = first_per_key(ev, ["booking_ref"], [F.col("booking_ts"), F.col("log_id")])

    pay = booking_payments(payments, cfg).groupBy("booking_ref").agg(F.min("payment_type").alias("payment_type"))
    first = first.join(pay, "booking_ref", "left")
    first = resolve_client(first, accounts, smallest=True)

    seen = first_seen(requests, "creation_user", "booking_ts") if first_seen_log is None else creation_user_first_seen(first_seen_log)
    seen = seen.withColumnRenamed("first_seen", "user_first_seen")
    first = first.join(seen, "creation_user", "left")
    first = first.withColumn("checkin_month", F.month("checkin"))
    base = reuse(first.select(*[c for c in LABELLED_COLUMNS if c not in ("failed_logins_24h", "active_days")]))

    with_days = asof_active_days(
        base, successful_logins(logins), booking_key="client_id", booking_addr="client_ip",
        booking_ts="booking_ts", event_key="client_key", event_addr="ip", event_ts="event_ts",
        out="active_days",
    )
    with_failures = trailing_event_count(
        with_days, failed_logins(logins), booking_key="client_id", booking_ts="booking_ts",
        event_key="client_key", event_ts="event_ts", out="failed_logins_24h",
        window_hours=cfg.login_window_hours,
    )
    return with_failures.select(*LABELLED_COLUMNS)


def booking_projection(
    log: DataFrame, confirmed: DataFrame, payments: DataFrame, accounts: DataFrame, cfg: FraudConfig = DEFAULT
) -> DataFrame:
    """The 38 booking columns of the labelled stage: event fields, payload fields,
    the booking payment record and the resolved account, one row per booking."""
    ev = eligible_events(log, confirmed, cfg)
    first = first_per_key(ev, ["booking_ref"], [F.col("booking_ts"), F.col("log_id")])
    rs, cr = parse_json("rs_booking"), parse_json("rs_checkrate")
    pay = booking_payments(payments, cfg).groupBy("booking_ref").agg(
        F.min(F.struct(
            F.col("payment_type").isNull().alias("n"), "payment_type", "amount", "currency", "username"
        )).alias("_p")
    )
    first = first.join(pay, "booking_ref", "left")
    first = resolve_client(first, accounts, smallest=True)
    return first.select(
        "booking_ref", "booking_ts", "rate_class", "product_type", "channel", "api_key", "application",
        json_string("rq_booking", "body.creationUser").alias("creation_user"), "client_ip",
        missing_flag("checkrate_ts").alias("no_check_rate_flag"), "client_ip_country", "source_market",
        "destination_code", "checkin", F.month("checkin").alias("checkin_month"), "checkout",
        "lead_time_days", "length_of_stay", "hotel_code", "search_type",
        json_string(rs, "body.holder.name", parsed=True).alias("holder_name"),
        json_string(rs, "body.holder.surname", parsed=True).alias("holder_surname"),
        json_string(rs, "body.status", parsed=True).alias("status"),
        json_string(rs, "booking.hotel.currency", parsed=True).alias("hotel_currency"),
        json_string(rs, "booking.totalSellingRate", parsed=True).alias("total_price"),
        json_string(cr, "hotel.paymentDataRequired", parsed=True).alias("payment_data_required"),
        json_string(cr, "hotel.rooms.rates.paymentType", parsed=True).alias("rate_payment_type"),
        json_string(cr, "hotel.rooms.rates.roomPrice", parsed=True).alias("room_price"),
        "client_reference", "modification_flag", "interface", "confirmation_state",
        F.col("_p.amount").alias("amount"), F.col("_p.currency").alias("payment_currency"),
        F.col("_p.payment_type").alias("payment_type"), F.col("_p.username").alias("username"),
        "client_id", "is_fraud",
    )


def _labelled_plan(spark: SparkSession, source_dir: str, cfg: FraudConfig = DEFAULT) -> DataFrame:
    s = read_sources(spark, source_dir)
    confirmed = confirmed_cases(s.fraud_cases, s.booking_log, cfg)
    return labelled_bookings(s.booking_log, confirmed, s.payment_audit, s.api_accounts, s.logins, cfg)


def labelled_bookings_from_sources(spark: SparkSession, source_dir: str, cfg: FraudConfig = DEFAULT) -> DataFrame:
    return reuse(_labelled_plan(spark, source_dir, cfg))


# ---------------------------------------------------------------- jobs


def labelled_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stage table ``labelled_bookings`` and return its rows."""
    return store_table(_labelled_plan(spark, source_dir), "labelled_bookings")


def failed_logins_24h_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_bookings_from_sources(spark, source_dir).select(
        "booking_ref", "booking_ts", "client_id", "failed_logins_24h"
    )


def active_days_asof_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_bookings_from_sources(spark, source_dir).select(
        "booking_ref", "booking_ts", "client_id", "client_ip", "active_days"
    )


def booking_projection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    confirmed = confirmed_cases(s.fraud_cases, s.booking_log)
    return booking_projection(s.booking_log, confirmed, s.payment_audit, s.api_accounts)


def eligible_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    confirmed = confirmed_cases(s.fraud_cases, s.booking_log)
    log = s.booking_log.select("log_id", "booking_ref", "booking_ts", "channel", "rq_booking", "lead_time_days")
    return eligible_events(log, confirmed).select(
        "log_id", "booking_ref", "booking_ts", "application", "lead_time_days", "is_fraud"
    )


def booking_fraud_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    confirmed = confirmed_cases(s.fraud_cases, s.booking_log)
    return attach_label(s.booking_log.select("log_id", "booking_ref"), confirmed)


def creation_user_first_seen_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return creation_user_first_seen(read_sources(spark, source_dir).booking_log)


def failed_logins_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return failed_logins(read_sources(spark, source_dir).logins).select("client_key", "ip", "event_ts", "error")


def login_active_day_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    logins = successful_logins(read_sources(spark, source_dir).logins).select("client_key", "ip", "event_ts")
    return active_day_index(logins, "client_key", "ip", "event_ts")


def booking_client_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return resolve_client(s.booking_log.select("log_id", "api_key"), s.api_accounts).select(
        "log_id", "api_key", "client_id"
    )


def population_funnel(log: DataFrame, confirmed: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Rows and fraud rows left after each cumulative filter of the population.

    Each row carries the number of steps it survives; one conditional
    aggregate gives the first five counts in a single pass, and the last step
    counts the first events of the survivors.
    """
    rows = attach_label(
        log.select("log_id", "booking_ref", "booking_ts", "channel", "rq_booking", "lead_time_days"), confirmed
    )
    rows = with_application(rows, cfg).drop("rq_booking")
    in_win = window_condition("booking_ts", cfg.window_start, cfg.window_end)
    has_ref = F.col("booking_ref").isNotNull()
    lead_ok = F.col("lead_time_days").isNotNull() & (F.col("lead_time_days") <= cfg.max_lead_days)
    app_ok = F.coalesce((F.col("application") == cfg.web_application) | F.col("is_fraud"), F.lit(False))
    in_win = F.coalesce(in_win, F.lit(False))
    survived = F.when(~in_win, 1).when(~has_ref, 2).when(~lead_ok, 3).when(~app_ok, 4).otherwise(5)
    rows = rows.withColumn("_steps", survived)
    names = ["all", "in_window", "has_ref", "lead_cap", "application"]
    aggs = []
    for k in range(1, 6):
        ok = F.col("_steps") >= k
        aggs.append(F.count(F.when(ok, 1)).alias(f"n{k}"))
        aggs.append(F.count(F.when(ok & F.col("is_fraud"), 1)).alias(f"f{k}"))
    wide = rows.agg(*aggs)
    stacked = wide.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("step_no"), F.lit(names[k - 1]).alias("step"),
                     F.col(f"n{k}").alias("rows"), F.col(f"f{k}").alias("fraud_rows"))
            for k in range(1, 6)
        ])).alias("s")
    ).select("s.*")
    eligible = rows.where(F.col("_steps") == 5)
    first = first_per_key(eligible, ["booking_ref"], [F.col("booking_ts"), F.col("log_id")])
    last = first.agg(
        F.lit(6).alias("step_no"), F.lit("first_event").alias("step"),
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_fraud"), 1)).alias("fraud_rows"),
    )
    return stacked.unionByName(last).select(
        F.col("step_no").cast("int"), "step", F.col("rows").cast("bigint"), F.col("fraud_rows").cast("bigint")
    )


def population_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return population_funnel(s.booking_log, confirmed_cases(s.fraud_cases, s.booking_log))


def bookings_in_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    log = read_sources(spark, source_dir).booking_log.select("log_id", "booking_ref", "booking_ts")
    return in_window(log, "booking_ts", DEFAULT)


def distinct_booking_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return booking_payments(read_sources(spark, source_dir).payment_audit, DEFAULT)


def booking_payment_enrich_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    ev = in_window(s.booking_log.select("log_id", "booking_ref", "booking_ts"), "booking_ts", DEFAULT)
    pay = booking_payments(s.payment_audit, DEFAULT).select(
        F.col("booking_ref").alias("_ref"), "payment_type", "amount", "currency", "username"
    )
    rows = ev.join(pay, ev["booking_ref"] == pay["_ref"], "left")
    return rows.select("log_id", "booking_ref", "payment_type", "amount", "currency", "username")


def first_booking_per_ref_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from bookguard.plans.cases import first_events

    log = read_sources(spark, source_dir).booking_log.select(
        "booking_ref", "log_id", "booking_ts", "modification_flag", "lead_time_days"
    )
    return first_events(log, DEFAULT)


def canonical_client_key(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct login client key with the account id whose plain integer text equals it."""
    ids = (
        accounts.select(F.col("client_id").alias("_id"))
        .unionByName(accounts.select(F.col("parent_client_id").alias("_id")))
        .where(F.col("_id").isNotNull())
        .distinct()
        .select(F.col("_id").cast("string").alias("_text"), F.col("_id").alias("client_id"))
    )
    keys = logins.select("client_key").where(F.col("client_key").isNotNull()).distinct()
    return keys.join(ids, keys["client_key"] == ids["_text"], "left").select("client_key", "client_id")


def canonical_client_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return canonical_client_key(s.logins, s.api_accounts)


def booking_payload_fields(log: DataFrame) -> DataFrame:
    """The ten JSON payload fields of each event as text; each payload is parsed once."""
    rq, rs, cr = parse_json("rq_booking"), parse_json("rs_booking"), parse_json("rs_checkrate")
    return log.select(
        "log_id",
        json_string(rq, "body.xapplication", parsed=True).alias("application"),
        json_string(rq, "body.creationUser", parsed=True).alias("creation_user"),
        json_string(rs, "body.holder.name", parsed=True).alias("holder_name"),
        json_string(rs, "body.holder.surname", parsed=True).alias("holder_surname"),
        json_string(rs, "body.status", parsed=True).alias("status"),
        json_string(rs, "booking.hotel.currency", parsed=True).alias("currency"),
        json_string(rs, "booking.totalSellingRate", parsed=True).alias("total_price"),
        json_string(cr, "hotel.paymentDataRequired", parsed=True).alias("payment_data_required"),
        json_string(cr, "hotel.rooms.rates.paymentType", parsed=True).alias("payment_type"),
        json_string(cr, "hotel.rooms.rates.roomPrice", parsed=True).alias("room_price"),
    )


def booking_payload_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return booking_payload_fields(read_sources(spark, source_dir).booking_log)


def join_fanout(payments: DataFrame, accounts: DataFrame, baselines: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per dimension join, how many keys match several rows and would multiply or arbitrarily pick bookings.

    The inputs are the distinct rows each join would read.  NULL keys match
    nothing and are not counted.  Columns: join_name, keys, multi_keys, max_rows.
    """
    sides = {
        "payments": (payments, ["booking_ref"]),
        "accounts": (accounts, ["_user_key"]),
        "baselines": (baselines, ["hotel_code", "arrival_month"]),
        "destinations": (destinations, ["destination_id"]),
    }
    out = None
    for name, (rows, keys) in sides.items():
        sizes = rows.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        row = sizes.agg(
            F.lit(name).alias("join_name"), F.count("n").alias("keys"), F.count_if(F.col("n") > 1).alias("multi_keys"),
            F.coalesce(F.max("n"), F.lit(0)).alias("max_rows"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def join_fanout_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    accounts = resolved_accounts(s.api_accounts).where("client_id is not null").distinct()
    hotel_beds = s.destinations.where(F.col("company") == "HBD")
    return join_fanout(booking_payments(s.payment_audit, DEFAULT), accounts, s.price_stats.distinct(), hotel_beds)
