"""Operators on small hand-built rows with hand-computed answers.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookguard.config import DEFAULT
from bookguard.functions import json_string, prefix_flag, relative_deviation
from bookguard.operators import metrics
from bookguard.operators.profile import class_histogram
from bookguard.operators.ranking import downsample, largest_remainder, shuffle_rows, stratified_folds, stratified_split
from bookguard.operators.relational import average_daily_rate, date_window
from bookguard.operators.temporal import asof_active_days, trailing_event_count
from bookguard.plans.features import whitelist_filter

T = dt.datetime


def test_trailing_count_bounds(spark):
    t = T(2024, 1, 2, 12, 0, 0)
    us = dt.timedelta(microseconds=1)
    bookings = spark.createDataFrame([(1, 7, t), (2, None, t)], "id long, client long, ts timestamp_ntz")
    day = dt.timedelta(hours=24)
    events = spark.createDataFrame(
        [("7", t - day - us), ("7", t - day), ("7", t), ("7", t + us), ("8", t)], "key string, ts timestamp_ntz"
    )
    out = trailing_event_count(bookings, events, "client", "ts", "key", "ts", "n")
    got = {r["id"]: r["n"] for r in out.collect()}
    assert got == {1: 2, 2: 0}


def test_asof_active_days(spark):
    succ = spark.createDataFrame(
        [("5", "ip", T(2024, 1, 1, 8)), ("5", "ip", T(2024, 1, 1, 9)), ("5", "ip", T(2024, 1, 3, 12)), (None, "ip", T(2024, 1, 1, 1))],
        "key string, ip string, ts timestamp_ntz",
    )
    bookings = spark.createDataFrame(
        [(1, 5, "ip", T(2024, 1, 1, 7)), (2, 5, "ip", T(2024, 1, 1, 8)), (3, 5, "ip", T(2024, 1, 3, 11)),
         (4, 5, "ip", T(2024, 1, 3, 12)), (5, None, "ip", T(2024, 1, 3, 12))],
        "id long, client long, addr string, ts timestamp_ntz",
    )
    out = asof_active_days(bookings, succ, "client", "addr", "ts", "key", "ip", "ts", "days")
    got = {r["id"]: r["days"] for r in out.collect()}
    assert got == {1: None, 2: 0, 3: 0, 4: 1, 5: None}


def test_date_window_keeps_whole_last_day(spark):
    df = spark.createDataFrame(
        [(T(2024, 10, 30, 23, 59, 59, 999999),), (T(2024, 10, 31),), (T(2023, 8, 1),)], "ts timestamp_ntz"
    )
    assert date_window(df, "ts", DEFAULT.window_start, DEFAULT.window_end).count() == 2


def test_whitelist_rule(spark):
    df = spark.createDataFrame([(20, None), (21, 20), (21, 21), (21, None)], "prior_bookings long, active_days long")
    kept = [tuple(r) for r in whitelist_filter(df).collect()]
    assert sorted(kept, key=str) == sorted([(20, None), (21, 20)], key=str)


def test_average_daily_rate_rules(spark):
    rows = [("1|1", 300, 3, 5), ("1|2", 300, 0, 5), ("1|3", 300, 0, 0), ("1|4", 300, None, 5), ("1|5", -50, 1, 1)]
    ledger = spark.createDataFrame(
        [(b, "Gross", "B", dt.date(2024, 1, 1), s, n, a) for b, s, n, a in rows],
        "booking_id string, gross_flag string, business_unit string, reference_date date, gross_sales int, room_nights long, room_nights_all long",
    ).withColumn("gross_sales", F.col("gross_sales").cast("decimal(18,2)"))
    got = {r["booking_id"]: r["adr"] for r in average_daily_rate(ledger, DEFAULT).collect()}
    assert got == {"1-1": 100.0, "1-2": 60.0, "1-3": 0.0, "1-4": 0.0, "1-5": -50.0}


def test_prefix_and_deviation(spark):
    df = spark.createDataFrame([("agy-1",), ("xAGY",), (None,), (" AGY",)], "ref string")
    assert [r[0] for r in df.select(prefix_flag("ref", DEFAULT.agency_prefixes)).collect()] == [True, False, False, False]
    pairs = spark.createDataFrame([(150.0, 100.0), (150.0, 0.0), (150.0, None), (None, 100.0), (0.0, 100.0)], "x double, b double")
    assert [r[0] for r in pairs.select(relative_deviation("x", "b")).collect()] == [0.5, 0.0, 0.0, 0.0, -1.0]


def test_json_paths(spark):
    df = spark.createDataFrame(
        [('{"a":{"b":10.50,"c":[1],"d":null,"e":"x\\u00e9","f":true}}',), ("{bad",), (None,)], "p string"
    )
    row = df.select(*[json_string("p", f"a.{k}").alias(k) for k in "bcdef"], json_string("p", "a.c.z").alias("z")).first()
    assert tuple(row) == ("10.5", '[1]', None, "xé", "true", None)
    assert df.select(json_string("p", "a.b")).collect()[1][0] is None


def test_split_sizes_and_folds(spark):
    df = spark.createDataFrame([(i, i < 10) for i in range(100)], "id long, is_fraud boolean")
    split = stratified_split(df, "is_fraud", test=0.2, seed=42)
    counts = {(r[0], r[1]): r[2] for r in split.groupBy("is_fraud", "split").count().collect()}
    assert counts[(False, "test")] == 18 and counts[(True, "test")] == 2
    assert split.count() == 100
    again = stratified_split(df.repartition(7), "is_fraud", test=0.2, seed=42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    folds = stratified_folds(df, "is_fraud", k=10, seed=1)
    sizes = [r[0] for r in folds.where(~F.col("is_fraud")).groupBy("fold").count().select("count").collect()]
    assert max(sizes) - min(sizes) <= 1
    assert largest_remainder({"a": 90, "b": 10}, 0.2) == {"a": 18, "b": 2}


def test_downsample_and_shuffle(spark):
    # Copies of the same row still count separately.
    df = spark.createDataFrame([(i % 5, True) for i in range(3)] + [(7, False)] * 20, "v long, is_fraud boolean")
    out = downsample(df, "is_fraud", ratio=4, seed=42)
    assert out.count() == 15 and out.where("is_fraud").count() == 3
    with pytest.raises(ValueError):
        downsample(df.limit(3).unionByName(df.where("not is_fraud").limit(10)), "is_fraud", ratio=4)
    pos = shuffle_rows(df, seed=42)
    assert sorted(r[0] for r in pos.select("position").collect()) == list(range(1, 24))


def test_metrics_on_small_scores(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.45, 1), (0.45, 0), (0.1, 0)], "score double, label int")
    curve = {r["threshold"]: (r["precision"], r["recall"]) for r in metrics.pr_curve(df, "label", "score").collect()}
    assert curve == {0.9: (1.0, 0.5), 0.8: (0.5, 0.5), 0.45: (0.5, 1.0), 0.1: (0.4, 1.0)}
    assert metrics.roc_auc(df, "label", "score").first()["auc"] == pytest.approx(0.75)
    pred = metrics.apply_threshold(df, "score", 0.45)
    agree = metrics.agreement_metrics(pred, "label", "prediction").first()
    assert (agree["tp"], agree["fp"], agree["fn"], agree["tn"]) == (1, 1, 1, 2)
    assert agree["accuracy"] == pytest.approx(0.6)
    assert agree["kappa"] == pytest.approx(1 / 6) and agree["mcc"] == pytest.approx(1 / 6)
    rep = {r["class"]: r for r in metrics.classification_report(pred, "label", "prediction").collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["Fraud"]["support"] == 2


def test_class_histogram_bins(spark):
    rows = [(2.0, False), (0.0, False)] + [(v, True) for v in (-0.7, -0.5, 0.5, 2.0, 2.5, 99.0)]
    df = spark.createDataFrame(rows, "x double, is_fraud boolean")
    out = {r["bin"]: r["rows"] for r in class_histogram(df, "x", "is_fraud").where("is_fraud").collect()}
    assert out == {0: 1, 1: 1, 2: 2}
