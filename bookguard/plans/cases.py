"""Stage 1: confirmed fraud cases matched to the booking log, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookguard.config import DEFAULT, FraudConfig
from bookguard.operators.relational import in_window, ledger_refs, with_application
from bookguard.operators.temporal import first_per_key
from bookguard.sources.io import store_table
from bookguard.sources.tables import read_sources


def cases_in_window(cases: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    return in_window(cases, "created_on", cfg)


def first_events(log: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """First event (earliest time, then smallest log id) of each booking inside the window."""
    rows = in_window(log, "booking_ts", cfg).where(F.col("booking_ref").isNotNull())
    return first_per_key(rows, ["booking_ref"], [F.col("booking_ts"), F.col("log_id")])


def confirmed_cases(cases: DataFrame, log: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Case rows in the window joined to the first logged event of their booking.

    Cases whose booking is not in the log are dropped (a case known only to the
    ledger has no event to label).  A case listed twice gives two rows.  The
    log is narrowed to case references before the first event is picked, which
    gives the same first event and keeps the window small.
    """
    c = cases_in_window(cases, cfg)
    refs = c.select("booking_ref").where(F.col("booking_ref").isNotNull()).distinct()
    candidates = log.select("booking_ref", "log_id", "booking_ts", "rq_booking").join(refs, "booking_ref", "left_semi")
    first = first_events(candidates, cfg)
    first = with_application(first, cfg, F.lit(cfg.default_application))
    return c.join(first, "booking_ref", "inner").select(
        "booking_ref", "created_on", "log_id", "booking_ts", "application"
    )


def case_locations(cases: DataFrame, log: DataFrame, ledger: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Each case row in the window with ``in_log`` and ``in_ledger`` flags."""
    c = cases_in_window(cases, cfg)
    log_refs = (
        in_window(log.select("booking_ref", "booking_ts"), "booking_ts", cfg)
        .select(F.col("booking_ref").alias("_log_ref"))
        .where(F.col("_log_ref").isNotNull())
        .distinct()
    )
    led = ledger_refs(ledger, cfg).withColumnRenamed("booking_ref", "_led_ref")
    out = c.join(log_refs, c["booking_ref"] == log_refs["_log_ref"], "left").join(
        led, c["booking_ref"] == led["_led_ref"], "left"
    )
    return out.select(
        "booking_ref",
        "created_on",
        F.col("_log_ref").isNotNull().alias("in_log"),
        F.col("_led_ref").isNotNull().alias("in_ledger"),
    )


def cases_in_log_or_ledger(cases: DataFrame, log: DataFrame, ledger: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    return case_locations(cases, log, ledger, cfg).where(F.col("in_log") | F.col("in_ledger"))


def unmatched_case_reconciliation(cases: DataFrame, log: DataFrame, ledger: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Case rows with no logged event: 'ledger_only' when the bed-bank ledger knows them, else 'nowhere'."""
    loc = case_locations(cases, log, ledger, cfg).where(~F.col("in_log"))
    status = F.when(F.col("in_ledger"), F.lit("ledger_only")).otherwise(F.lit("nowhere"))
    agg = loc.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("case_rows"), F.countDistinct("booking_ref").alias("bookings")
    )
    spark = cases.sparkSession
    statuses = spark.createDataFrame([("ledger_only",), ("nowhere",)], "status string")
    return statuses.join(agg, "status", "left").select(
        "status",
        F.coalesce("case_rows", F.lit(0)).cast("bigint").alias("case_rows"),
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
    )


def label_maturity(log: DataFrame, cases: DataFrame, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """How many frauds of each booking month had been reported by the end of each later month.

    A booking counts as reported once, by its earliest report, and not before its own
    month.  Each booking month runs up to the latest report month of all, also where
    nothing was reported.  Columns: booking_month, report_month, bookings, new_frauds,
    frauds_so_far, share_known (of the frauds known at the end).
    """
    reports = cases.groupBy("booking_ref").agg(F.min("created_on").alias("_reported"))
    rows = first_events(log.select("booking_ref", "log_id", "booking_ts"), cfg).join(reports, "booking_ref", "left")
    booked = F.trunc(F.to_date("booking_ts"), "month")
    rows = rows.select(booked.alias("booking_month"), F.when(F.col("_reported").isNotNull(), F.greatest(booked, F.trunc("_reported", "month"))).alias("report_month"))
    counts = rows.groupBy("booking_month", "report_month").agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per pair of months.
    months = counts.groupBy("booking_month").agg(F.sum("n").alias("bookings"), F.sum(F.when(F.col("report_month").isNotNull(), F.col("n"))).alias("_all"), F.max("report_month").alias("_last"))
    months = months.withColumn("_last", F.max("_last").over(Window.partitionBy())).where("booking_month <= _last")
    grid = months.withColumn("report_month", F.explode(F.sequence("booking_month", "_last", F.expr("interval 1 month"))))
    so_far = Window.partitionBy("booking_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(counts, ["booking_month", "report_month"], "left").withColumn("new_frauds", F.coalesce("n", F.lit(0)).cast("long"))
    filled = filled.withColumn("frauds_so_far", F.sum("new_frauds").over(so_far))
    return filled.select("booking_month", "report_month", "bookings", "new_frauds", "frauds_so_far", (F.col("frauds_so_far") / F.col("_all")).alias("share_known"))


def label_maturity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return label_maturity(s.booking_log, s.fraud_cases)


def confirmed_cases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stage table ``confirmed_cases`` and return its rows."""
    s = read_sources(spark, source_dir)
    return store_table(confirmed_cases(s.fraud_cases, s.booking_log), "confirmed_cases")


def cases_in_log_or_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return cases_in_log_or_ledger(s.fraud_cases, s.booking_log, s.sales_ledger)


def unmatched_case_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return unmatched_case_reconciliation(s.fraud_cases, s.booking_log, s.sales_ledger)
