"""Saved models, thresholds and replays, on a small made-up feature table and the smallest sample."""

import datetime as dt
import os
import uuid

import numpy as np
import pytest

from bookguard.config import ForestConfig
from bookguard.operators import models
from bookguard.operators.models import forest, score, stored_model, train_forest

SMALL = ForestConfig(num_trees=5, max_depth=4, min_instances_per_node=2)
FEATURES = ["adr", "lead_time_days"]


@pytest.fixture(scope="module")
def encoded(spark):
    rng = np.random.default_rng(1)
    rows = []
    for k in range(600):
        fraud = bool(k % 10 == 0)
        rows.append((f"r{k}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * k), fraud, float(rng.normal(3 * fraud)), int(rng.integers(9))))
    return spark.createDataFrame(rows, "booking_ref string, booking_ts timestamp_ntz, is_fraud boolean, adr double, lead_time_days int").cache()


def test_a_stored_model_is_trained_once(spark, encoded):
    calls = []

    def train():
        calls.append(1)
        return train_forest(encoded, FEATURES, SMALL), FEATURES

    first, features = stored_model(spark, "tested", "inputs-1", train)
    again, same = stored_model(spark, "tested", "inputs-1", train)
    assert len(calls) == 1 and features == same == FEATURES
    assert score(first, encoded, FEATURES).exceptAll(score(again, encoded, FEATURES)).count() == 0
    stored_model(spark, "tested", "inputs-2", train)
    assert len(calls) == 2


def test_forests_are_grown_on_equal_parts(spark, encoded, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    uneven = encoded.repartitionByRange(cores + 1, "adr").where("adr > 0")
    fitted, fit = [], models.fit_pipeline
    monkeypatch.setattr(models, "fit_pipeline", lambda rows, *a: fitted.append(rows.rdd.glom().map(len).collect()) or fit(rows, *a))
    train_forest(uneven.localCheckpoint(), FEATURES, SMALL)
    train_forest(encoded.coalesce(1), FEATURES, SMALL)
    assert len(fitted[0]) == 2 * cores and max(fitted[0]) <= 2 * sum(fitted[0]) / len(fitted[0])
    assert fitted[1] == [600]


def test_forests_keep_each_rows_place_between_levels(spark):
    assert forest().getCacheNodeIds()
