"""Stages 3 and 4: the model feature table and its encoded form, plus the
feature-level reports built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.config import DEFAULT, FraudConfig
from bookguard.functions import membership_flag, missing_flag, normalize_key, prefix_flag, relative_deviation
from bookguard.operators.encoding import category_values, label_encode, one_hot
from bookguard.operators.relational import (
    average_daily_rate,
    bedbank_destinations,
    category_domain,
    class_summary,
    seasonal_baselines,
)
from bookguard.operators.reuse import reuse
from bookguard.operators.running import row_positions
from bookguard.plans.labelled import labelled_bookings_from_sources
from bookguard.sources.io import store_table
from bookguard.sources.tables import read_sources

FEATURE_COLUMNS = [
    "booking_ref", "booking_ts", "lead_time_days", "length_of_stay", "payment_type", "agency_flag",
    "failed_logins_24h", "destination_flag", "adr", "deviation_month", "deviation_year",
    "deviation_cluster", "is_fraud",
]

# The columns of the labelled bookings that the features are made of.
BOOKING_COLUMNS = [
    "booking_ref", "booking_ts", "client_id", "client_ip", "hotel_code", "destination_code", "checkin_month", "lead_time_days",
    "length_of_stay", "client_reference", "payment_type", "is_fraud", "failed_logins_24h", "active_days",
]


def prior_booking_counts(labelled: DataFrame) -> DataFrame:
    """Zero-based position of each booking among earlier ones of its client and IP, and of its client.

    Ordered by time, then reference.  NULL keys form their own group.  A busy
    client, or the bookings without one, span as many tasks as they need.
    """
    positions = {"client_bookings": [], "prior_bookings": ["client_ip"]}
    return row_positions(labelled, ["client_id"], ["booking_ts", "booking_ref"], positions)


def whitelist_keep(cfg: FraudConfig = DEFAULT):
    """Keep when prior bookings <= limit or active days <= limit; NULL days do not pass."""
    return F.coalesce(
        (F.col("prior_bookings") <= cfg.whitelist_max_prior) | (F.col("active_days") <= cfg.whitelist_max_days),
        F.lit(False),
    )


def whitelist_filter(with_prior: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    return with_prior.where(whitelist_keep(cfg))


def whitelist_impact(with_prior: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Kept and dropped rows per class; both classes always appear."""
    keep = whitelist_keep(cfg)
    agg = with_prior.groupBy("is_fraud").agg(
        F.count(F.when(keep, 1)).alias("kept"),
        F.count(F.when(~keep, 1)).alias("dropped"),
        F.count(F.when(~keep & F.col("active_days").isNull(), 1)).alias("dropped_null_days"),
    )
    classes = with_prior.sparkSession.createDataFrame([(False,), (True,)], "is_fraud boolean")
    return classes.join(agg, "is_fraud", "left").select(
        "is_fraud", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("kept", "dropped", "dropped_null_days")]
    )


OPTIONAL_BASELINES = ["hotel_cost_max", "hotel_cost_max_year", "cluster_cost_max"]


def previous_booking(with_prior: DataFrame) -> DataFrame:
    """Add ``previous_booking_ts`` of the same client and IP; NULL for their first booking.

    Positions are known already, so each row meets just the one before it, however busy the client.
    """
    keys = ["client_id", "client_ip"]
    before = with_prior.select(
        *[F.col(k).alias(f"_{k}") for k in keys], (F.col("prior_bookings") + 1).alias("_next"), F.col("booking_ts").alias("previous_booking_ts")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return with_prior.join(before, [*same, F.col("prior_bookings") == F.col("_next")], "left").drop("_client_id", "_client_ip", "_next")


def booking_features(
    labelled: DataFrame, ledger: DataFrame, stats: DataFrame, destinations: DataFrame, cfg: FraudConfig = DEFAULT, optional: bool = False
) -> DataFrame:
    """The 13-column feature table: whitelist, rates, price deviations and flags.

    Baseline and destination joins can match several rows; each match is its
    own row.  The rate used for deviations is NULL without ledger lines, which
    gives deviation 0; the ``adr`` column itself reads 0 then.  With ``optional``, the
    previous booking's time and the maximum costs of the matched baseline come before
    the label; the previous booking may be one that the whitelist drops.
    """
    counted = prior_booking_counts(labelled.select(*BOOKING_COLUMNS))
    kept = whitelist_filter(previous_booking(reuse(counted)) if optional else counted, cfg)
    adr = average_daily_rate(ledger, cfg).select(F.col("booking_id").alias("_adr_ref"), F.col("adr").alias("_adr"))
    base = seasonal_baselines(stats).select(
        F.col("hotel_code").alias("_s_hotel"), F.col("arrival_month").alias("_s_month"),
        "hotel_cost_avg", "hotel_cost_avg_year", "cluster_cost_avg", *OPTIONAL_BASELINES,
    )
    dest = bedbank_destinations(destinations, cfg).select(
        F.col("destination_id").alias("_d_id"),
        membership_flag("country_code", cfg.risky_countries).alias("_d_flag"),
    )
    rows = (
        kept.join(adr, kept["booking_ref"] == adr["_adr_ref"], "left")
        .join(base, (F.col("hotel_code") == F.col("_s_hotel")) & (F.col("checkin_month") == F.col("_s_month")), "left")
        .join(dest, F.col("destination_code") == F.col("_d_id"), "left")
    )
    return rows.select(
        "booking_ref",
        "booking_ts",
        F.coalesce("lead_time_days", F.lit(0)).cast("int").alias("lead_time_days"),
        F.coalesce("length_of_stay", F.lit(0)).cast("int").alias("length_of_stay"),
        F.coalesce("payment_type", F.lit("0")).alias("payment_type"),
        prefix_flag("client_reference", cfg.agency_prefixes).alias("agency_flag"),
        F.coalesce("failed_logins_24h", F.lit(0)).cast("bigint").alias("failed_logins_24h"),
        F.coalesce("_d_flag", F.lit(False)).alias("destination_flag"),
        F.coalesce("_adr", F.lit(0.0)).alias("adr"),
        relative_deviation("_adr", "hotel_cost_avg").alias("deviation_month"),
        relative_deviation("_adr", "hotel_cost_avg_year").alias("deviation_year"),
        relative_deviation("_adr", "cluster_cost_avg").alias("deviation_cluster"),
        *(["previous_booking_ts", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in OPTIONAL_BASELINES]] if optional else []),
        "is_fraud",
    )


def encoded_features(features: DataFrame, categories=None) -> DataFrame:
    """One 0/1 column per payment type, named ``payment_type_<value>``."""
    return one_hot(features, "payment_type", categories)


def _features_plan(spark: SparkSession, source_dir: str, cfg: FraudConfig = DEFAULT) -> DataFrame:
    s = read_sources(spark, source_dir)
    labelled = labelled_bookings_from_sources(spark, source_dir, cfg)
    return booking_features(labelled, s.sales_ledger, s.price_stats, s.destinations, cfg)


def booking_features_from_sources(spark: SparkSession, source_dir: str, cfg: FraudConfig = DEFAULT) -> DataFrame:
    return reuse(_features_plan(spark, source_dir, cfg))


def encoded_features_from_sources(spark: SparkSession, source_dir: str, cfg: FraudConfig = DEFAULT) -> DataFrame:
    return encoded_features(booking_features_from_sources(spark, source_dir, cfg))


# ---------------------------------------------------------------- jobs


def booking_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stage table ``booking_features`` and return its rows."""
    return store_table(_features_plan(spark, source_dir), "booking_features")


def encoded_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stage table ``encoded_features`` and return its rows."""
    return store_table(encoded_features_from_sources(spark, source_dir), "encoded_features")


def prior_booking_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prior_booking_counts(labelled_bookings_from_sources(spark, source_dir)).select(
        "booking_ref", "client_id", "client_ip", "booking_ts", "prior_bookings", "client_bookings"
    )


def whitelist_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prior = prior_booking_counts(labelled_bookings_from_sources(spark, source_dir))
    return whitelist_filter(prior).select("booking_ref", "client_id", "client_ip", "prior_bookings", "active_days", "is_fraud")


def whitelist_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return whitelist_impact(prior_booking_counts(labelled_bookings_from_sources(spark, source_dir)))


def average_daily_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_daily_rate(read_sources(spark, source_dir).sales_ledger, DEFAULT)


def extended_booking_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    labelled = labelled_bookings_from_sources(spark, source_dir)
    return booking_features(labelled, s.sales_ledger, s.price_stats, s.destinations, optional=True)


def price_deviation(labelled: DataFrame, ledger: DataFrame, stats: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Each booking's rate against each baseline row that matches its hotel and month."""
    adr = average_daily_rate(ledger, cfg).select(F.col("booking_id").alias("_ref"), "adr")
    base = seasonal_baselines(stats).select(
        F.col("hotel_code").alias("_h"), F.col("arrival_month").alias("_m"),
        "hotel_cost_avg", "hotel_cost_avg_year", "cluster_cost_avg",
    )
    rows = labelled.join(adr, labelled["booking_ref"] == adr["_ref"], "left").join(
        base, (F.col("hotel_code") == F.col("_h")) & (F.col("checkin_month") == F.col("_m")), "left"
    )
    return rows.select(
        "booking_ref", "booking_ts", "adr",
        relative_deviation("adr", "hotel_cost_avg").alias("deviation_month"),
        relative_deviation("adr", "hotel_cost_avg_year").alias("deviation_year"),
        relative_deviation("adr", "cluster_cost_avg").alias("deviation_cluster"),
    )


def price_deviation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return price_deviation(labelled_bookings_from_sources(spark, source_dir), s.sales_ledger, s.price_stats).drop("booking_ts")


def feature_drift(labelled: DataFrame, ledger: DataFrame, stats: DataFrame, destinations: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Monthly means of the features, and how often the rule features hit and are right.

    Missing figures count as 0, as in the feature table.  Deviations are averaged over
    the baseline rows that match.  A month without flagged bookings has no fraud rate of these.
    """
    month = F.trunc(F.to_date("booking_ts"), "month").alias("month")
    adr = average_daily_rate(ledger, cfg).select(F.col("booking_id").alias("_ref"), F.col("adr").alias("_adr"))
    risky = bedbank_destinations(destinations, cfg).where(F.col("country_code").isin(*cfg.risky_countries)).select(F.col("destination_id").alias("_d")).distinct()
    rows = labelled.join(adr, F.col("booking_ref") == F.col("_ref"), "left").join(risky, F.col("destination_code") == F.col("_d"), "left")
    rows = rows.withColumn("_agency", prefix_flag("client_reference", cfg.agency_prefixes)).withColumn("_destination", F.col("_d").isNotNull())
    fraud = F.col("is_fraud").cast("int")

    def mean(column: str, name: str) -> F.Column:
        return F.avg(F.coalesce(F.col(column).cast("double"), F.lit(0.0))).alias(name)

    monthly = rows.groupBy(month).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if("is_fraud").alias("fraud"), F.avg(fraud).alias("fraud_rate"),
        mean("lead_time_days", "avg_lead_time_days"), mean("length_of_stay", "avg_length_of_stay"),
        mean("failed_logins_24h", "avg_failed_logins_24h"), mean("_adr", "avg_adr"),
        mean("_agency", "agency_share"), mean("_destination", "destination_share"),
        F.avg(F.when(F.col("_agency"), fraud)).alias("agency_fraud_rate"), F.avg(F.when(F.col("_destination"), fraud)).alias("destination_fraud_rate"),
    )
    kinds = ("month", "year", "cluster")
    deviations = price_deviation(labelled, ledger, stats, cfg).groupBy(month).agg(*[F.avg(f"deviation_{k}").alias(f"avg_deviation_{k}") for k in kinds])
    return monthly.join(deviations, "month").select(
        "month", "bookings", "fraud", "fraud_rate", "avg_lead_time_days", "avg_length_of_stay", "avg_failed_logins_24h", "avg_adr",
        *[f"avg_deviation_{k}" for k in kinds], "agency_share", "destination_share", "agency_fraud_rate", "destination_fraud_rate",
    )


def feature_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return feature_drift(labelled_bookings_from_sources(spark, source_dir), s.sales_ledger, s.price_stats, s.destinations)


def seasonal_baseline_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    ev = s.booking_log.select("log_id", "hotel_code", F.month("checkin").alias("checkin_month"))
    base = seasonal_baselines(s.price_stats).select(
        F.col("hotel_code").alias("_h"), F.col("arrival_month").alias("_m"),
        "hotel_cost_avg", "hotel_cost_avg_year", "cluster_cost_avg",
    )
    rows = ev.join(base, (F.col("hotel_code") == F.col("_h")) & (F.col("checkin_month") == F.col("_m")), "left")
    return rows.select("log_id", "hotel_code", "checkin_month", "hotel_cost_avg", "hotel_cost_avg_year", "cluster_cost_avg")


def ledger_key_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    cfg = DEFAULT
    gross_b = (F.col("gross_flag") == cfg.gross_flag) & (F.col("business_unit") == cfg.bedbank_unit)
    per_ref = s.sales_ledger.groupBy(normalize_key("booking_id").alias("_ref")).agg(
        F.count(F.lit(1)).alias("_lines"), F.count(F.when(gross_b, 1)).alias("_gb")
    )
    ev = s.booking_log.select("log_id", "booking_ref")
    rows = ev.join(per_ref, ev["booking_ref"] == per_ref["_ref"], "left")
    return rows.select(
        "log_id", "booking_ref",
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("ledger_lines"),
        F.coalesce("_gb", F.lit(0)).cast("bigint").alias("gross_b_lines"),
    )


def agency_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    log = read_sources(spark, source_dir).booking_log
    return log.select("log_id", "client_reference", prefix_flag("client_reference", DEFAULT.agency_prefixes).alias("agency_flag"))


def check_rate_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    log = read_sources(spark, source_dir).booking_log
    return log.select("log_id", missing_flag("checkrate_ts").alias("no_check_rate_flag"))


def destination_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    dest = bedbank_destinations(s.destinations, DEFAULT).select(
        F.col("destination_id").alias("_d"), membership_flag("country_code", DEFAULT.risky_countries).alias("_f")
    )
    ev = s.booking_log.select("log_id", "destination_code")
    rows = ev.join(dest, ev["destination_code"] == dest["_d"], "left")
    return rows.select("log_id", "destination_code", F.coalesce("_f", F.lit(False)).alias("destination_flag"))


def fraud_rate_by_destination_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    labelled = labelled_bookings_from_sources(spark, source_dir).select("booking_ref", "destination_code", "is_fraud")
    dest = bedbank_destinations(s.destinations, DEFAULT).select(F.col("destination_id").alias("_d"), "country_code")
    rows = labelled.join(dest, labelled["destination_code"] == dest["_d"], "left")
    per_booking = rows.select("booking_ref", "country_code", "is_fraud").distinct()
    return fraud_rate(per_booking, "country_code")


def fraud_rate(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("bookings"), F.count(F.when(F.col("is_fraud"), 1)).alias("fraud")
    ).select(
        key, F.col("bookings").cast("bigint"), F.col("fraud").cast("bigint"),
        (F.col("fraud") / F.col("bookings")).cast("double").alias("fraud_rate"),
    )


def agency_prefix(col: str, prefixes) -> F.Column:
    upper = F.upper(F.col(col))
    expr = None
    for p in prefixes:
        expr = F.when(upper.startswith(p), F.lit(p)) if expr is None else expr.when(upper.startswith(p), F.lit(p))
    return F.coalesce(expr.otherwise(F.lit("none")), F.lit("none"))


def fraud_rate_by_agency_prefix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = labelled_bookings_from_sources(spark, source_dir)
    rows = labelled.select(agency_prefix("client_reference", DEFAULT.agency_prefixes).alias("prefix"), "is_fraud")
    return fraud_rate(rows, "prefix")


def payment_type_domain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_domain(booking_features_from_sources(spark, source_dir), "payment_type")


def class_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feats = booking_features_from_sources(spark, source_dir)
    return class_summary(feats, "is_fraud", ["deviation_cluster", "adr"]).select(
        "is_fraud", F.col("rows").cast("bigint"), "max_deviation_cluster", "max_adr"
    )


def label_encoded_features(features: DataFrame) -> DataFrame:
    cats = category_values(features, "payment_type")
    return label_encode(features, "payment_type", cats, out="payment_type_code")


def label_encoded_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_encoded_features(booking_features_from_sources(spark, source_dir))
