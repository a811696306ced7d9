"""What was known about a booking's client, address and destination when it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookguard.operators.reuse import reuse
from bookguard.operators.running import running_sum
from bookguard.plans.cases import confirmed_cases
from bookguard.plans.labelled import labelled_bookings_from_sources
from bookguard.sources.tables import read_sources

HISTORY_KEYS = {"client": "client_id", "ip": "client_ip", "destination": "destination_code"}


def failures_before_success(bookings: DataFrame, logins: DataFrame) -> DataFrame:
    """The last successful login before each booking, and the failed ones that led up to it.

    A run of failures ends with a success, so each login belongs to the run that is
    numbered by the successes before it.  Runs are summed by client and number; a
    booking reads the last run that had ended by then.  Logins at the instant of the
    booking count.  Both columns are NULL without a success or without a client.
    """
    error = F.col("error")
    events = logins.where(error.isin("0", "1") & F.col("client_key").isNotNull()).select(
        F.col("client_key").alias("client"), F.col("event_ts").alias("ts"),
        (error == "1").cast("long").alias("failures"), (error == "0").cast("long").alias("success"), F.lit(False).alias("booked"),
    )
    client = F.col("client_id").cast("string")
    booked = bookings.where("client_id is not null").select(
        client.alias("client"), F.col("booking_ts").alias("ts"), F.lit(0).alias("failures"), F.lit(0).alias("success"), F.lit(True).alias("booked")
    )
    moments = events.unionByName(booked).groupBy("client", "ts").agg(
        F.sum("failures").alias("failures"), F.max("success").alias("success"), F.bool_or("booked").alias("booked")
    )
    counted = reuse(running_sum(moments, ["client"], "ts", "success", "successes"))
    runs = counted.groupBy("client", (F.col("successes") - F.col("success")).alias("run")).agg(
        F.max(F.when(F.col("success") == 1, F.col("ts"))).alias("last_success_ts"), F.sum("failures").alias("failures_before_success")
    )
    runs = reuse(runs.where("last_success_ts is not null"))
    asked = counted.where("booked").select("client", "ts", (F.col("successes") - 1).alias("run")).join(runs, ["client", "run"])
    asked = reuse(asked.withColumnsRenamed({"client": "_client", "ts": "_ts"}))
    rows = bookings.select("booking_ref", "booking_ts", "client_id")
    return rows.join(asked, (client == F.col("_client")) & (F.col("booking_ts") == F.col("_ts")), "left").select(
        *rows.columns, "last_success_ts", "failures_before_success"
    )


def fraud_history(bookings: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Earlier bookings, and those of them already reported as fraud, that share a booking's client, address or destination.

    Both are counted by day.  A fraud counts from the day after it was both booked and
    first reported, so one date per fraud settles both conditions, and no booking is
    compared with another.  A NULL key has no history.
    """
    reports = confirmed.groupBy("booking_ref").agg(F.min("created_on").alias("_reported"))
    rows = bookings.select("booking_ref", "booking_ts", *HISTORY_KEYS.values()).join(reports, "booking_ref", "left")
    day = F.to_date("booking_ts")
    rows = reuse(rows.withColumn("_day", day).withColumn("_known", F.when(F.col("_reported").isNotNull(), F.greatest(day, "_reported"))))
    out = rows
    for name, key in HISTORY_KEYS.items():
        keyed = rows.where(F.col(key).isNotNull())
        days = keyed.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), F.lit(1).alias("b"), F.lit(0).alias("f")).unionByName(
            keyed.where("_known is not null").select(F.col(key).alias("_key"), F.col("_known").alias("_on"), F.lit(0).alias("b"), F.lit(1).alias("f"))
        )
        days = days.groupBy("_key", "_on").agg(F.sum("b").alias("b"), F.sum("f").alias("f"))
        before = Window.partitionBy("_key").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
        counts = reuse(days.select("_key", "_on", F.sum("b").over(before).alias(f"{name}_bookings"), F.sum("f").over(before).alias(f"{name}_frauds")))
        out = out.join(counts, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on")), "left").drop("_key", "_on")
    counts = [F.coalesce(f"{name}_{kind}", F.lit(0)).cast("long").alias(f"{name}_{kind}") for name in HISTORY_KEYS for kind in ("bookings", "frauds")]
    return out.select("booking_ref", "booking_ts", *counts)


def failures_before_success_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return failures_before_success(labelled_bookings_from_sources(spark, source_dir), read_sources(spark, source_dir).logins)


def fraud_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return fraud_history(labelled_bookings_from_sources(spark, source_dir), confirmed_cases(s.fraud_cases, s.booking_log))
