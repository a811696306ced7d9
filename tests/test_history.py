"""Histories as known at a booking, on made-up rows with hand-computed answers."""

import datetime as dt

from pyspark.sql import functions as F

from bookguard.operators import running
from bookguard.operators.reuse import reuse
from bookguard.operators.running import row_positions, running_sum
from bookguard.plans.history import failures_before_success, fraud_history

T = dt.datetime


def test_running_sum_of_one_busy_key_spans_tasks(spark):
    busy = spark.range(20_000).select(F.lit("busy").alias("k"), F.col("id").alias("at"), (F.col("id") % 7).alias("v"))
    rows = busy.unionByName(spark.createDataFrame([(None, 5, 1), (None, 9, 2), ("a", 1, 4)], "k string, at long, v long"))
    expected, total = {(None, 5): 1, (None, 9): 3, ("a", 1): 4}, 0
    for k in range(20_000):
        total += k % 7
        expected["busy", k] = total
    # Spark would put so few rows into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = rows.repartitionByRange("k", "at").where("k = 'busy'").select(F.spark_partition_id().alias("p")).distinct().count()
        got = {(r.k, r["at"]): r.total for r in running_sum(rows, ["k"], "at", "v", "total").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1 and got == expected


def test_positions_by_two_keys_come_from_rows_dealt_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(running, "reuse", lambda df: stored.append(reuse(df)) or stored[-1])
    rows = [(client, f"ip{k % 3}" if k % 5 else None, k) for client in ("busy", None) for k in range(3000)]
    expected, seen = {}, {}
    for client, ip, k in rows:
        expected[client, k] = (seen.get(client, 0), seen.get((client, ip), 0))
        seen[client], seen[client, ip] = seen.get(client, 0) + 1, seen.get((client, ip), 0) + 1
    df = spark.createDataFrame(rows, "client string, ip string, at long")
    # Spark would put so few rows into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.client, r["at"]): (r.all, r.same_ip) for r in row_positions(df, ["client"], ["at"], {"all": [], "same_ip": ["ip"]}).collect()}
        parts = stored[0].where("client = 'busy'").select("_part").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == expected and parts > 1 and len(stored) == 1


def test_failures_lead_up_to_the_last_success(spark):
    day = lambda h, m=0: T(2024, 1, 1, h, m)
    logins = [("7", day(8), "1"), ("7", day(9), "0"), ("7", day(10), "1"), ("7", day(10, 5), "1"), ("7", day(11), "0"), ("7", day(11), "0"), ("7", day(12), "1")]
    logins += [("7.0", day(8), "0"), (None, day(8), "0"), ("7", day(10), "2"), ("7", day(10), None), ("8", day(7), "1"), ("9", day(7), "0"), ("9", day(7), "1")]
    logins = spark.createDataFrame(logins, "client_key string, event_ts timestamp_ntz, error string")
    asked = [(7, day(8, 30)), (7, day(9)), (7, day(10, 30)), (7, day(12, 30)), (8, day(12)), (9, day(7)), (None, day(12)), (7, day(12, 30))]
    bookings = spark.createDataFrame([(str(k), t, c) for k, (c, t) in enumerate(asked)], "booking_ref string, booking_ts timestamp_ntz, client_id long")
    got = {int(r.booking_ref): (r.last_success_ts, r.failures_before_success) for r in failures_before_success(bookings, logins).collect()}
    assert got == {
        0: (None, None), 1: (day(9), 1), 2: (day(9), 1), 3: (day(11), 2), 4: (None, None), 5: (day(7), 1), 6: (None, None), 7: (day(11), 2),
    }


def test_frauds_count_once_reported(spark):
    rows = [("A", T(2024, 1, 1, 5), 1, "x", "P"), ("B", T(2024, 1, 5, 5), 1, None, "P"), ("C", T(2024, 1, 9, 5), 1, "x", None), ("D", T(2024, 1, 9, 6), None, "x", "P")]
    bookings = spark.createDataFrame(rows, "booking_ref string, booking_ts timestamp_ntz, client_id long, client_ip string, destination_code string")
    # B was reported before it was booked; A twice.
    reports = [("A", dt.date(2024, 1, 5)), ("A", dt.date(2024, 1, 7)), ("B", dt.date(2024, 1, 2)), ("D", dt.date(2024, 1, 1))]
    got = {r[0]: tuple(r)[2:] for r in fraud_history(bookings, spark.createDataFrame(reports, "booking_ref string, created_on date")).collect()}
    assert got == {"A": (0, 0, 0, 0, 0, 0), "B": (1, 0, 0, 0, 1, 0), "C": (2, 2, 1, 1, 0, 0), "D": (0, 0, 1, 1, 2, 2)}
