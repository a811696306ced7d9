"""Stage tables follow their inputs, and payload numbers read as plain decimals."""

import os

import pytest

from bookguard.functions import json_string
from bookguard.plans import cases, features, labelled, rebuild, sampling
from bookguard.sources.io import read_table
from bookguard.sources.tables import read_source


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("confirmed_cases", cases.confirmed_cases_job),
        ("labelled_bookings", labelled.labelled_bookings_job),
        ("booking_features", features.booking_features_job),
        ("encoded_features", features.encoded_features_job),
        ("balanced_features", sampling.balanced_features_job),
    ],
)
def test_stage_job_replaces_its_table(spark, data_dir, name, job):
    rows = job(spark, os.path.join(data_dir, "sf0.001"))
    stored = read_table(spark, name)
    assert stored.columns == rows.columns
    assert rows.count() == stored.count() > 0
    assert rows.exceptAll(stored).isEmpty()


def test_rebuild_of_earlier_inputs_makes_them_current_again(spark, data_dir):
    small, large = (os.path.join(data_dir, d) for d in ("sf0.001", "sf0.01"))
    counts = []
    for source in (small, large, small):
        rebuilt = {r["stage"]: r["row_count"] for r in rebuild.rebuild_feature_tables(spark, source).collect()}
        assert {s: read_table(spark, s).count() for s in rebuild.STAGES} == rebuilt
        counts.append(rebuilt)
    assert counts[0] == counts[2] != counts[1]


def test_labelling_reads_payloads_once(spark, data_dir, monkeypatch):
    parsed, store = [], labelled.reuse

    def noted(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        parsed.append("rq_booking" in plan)
        return store(df)

    monkeypatch.setattr(labelled, "reuse", noted)
    log, accounts, payments, logins = (read_source(spark, os.path.join(data_dir, "sf0.001"), n) for n in ("booking_log", "api_accounts", "payment_audit", "logins"))
    # No confirmed case, so that only the labelled stage itself reads payloads.
    confirmed = spark.createDataFrame([], "booking_ref string")
    assert labelled.labelled_bookings(log, confirmed, payments, accounts, logins).where("user_first_seen is not null").count() > 0
    assert parsed == [True, False]


@pytest.mark.parametrize(
    ("value", "text"),
    [
        ("1e3", "1000"), ("1E-7", "0.0000001"), ("-1.25e10", "-12500000000"), ("1.2345678912e9", "1234567891.2"),
        ("-2.5e-1", "-0.25"), ("0e0", "0"), ("10.50", "10.5"), ("7", "7"), ('"1.0E5"', "1.0E5"), ('"3.0"', "3.0"),
        ("true", "true"), ("null", None), ("[1e3]", "[1000.0]"),
    ],
)
def test_payload_numbers_are_plain_decimals(spark, value, text):
    df = spark.createDataFrame([(f'{{"a": {{"b": {value}}}}}',)], "payload string")
    assert df.select(json_string("payload", "a.b")).first()[0] == text
