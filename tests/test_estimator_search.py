"""A search over estimators reports every trial and repeats none, on made-up bookings."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

from bookguard.plans import search


def small_grid():
    forests = [RandomForestClassifier(numTrees=n, maxDepth=3, seed=1, weightCol="weight") for n in (3, 5)]
    return [search.Trial("random_forest", {"trees": f.getNumTrees()}, f) for f in forests] + [
        search.Trial("logistic_regression", {"l2": 0.01}, LogisticRegression(regParam=0.01, weightCol="weight"))
    ]


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(2)
    rows = [(f"r{k}", dt.datetime(2024, 1, 1), k % 8 == 0, float(rng.normal(4 * (k % 8 == 0)))) for k in range(800)]
    return spark.createDataFrame(rows, "booking_ref string, booking_ts timestamp_ntz, is_fraud boolean, adr double")


def test_default_grid(spark):
    trials = search.default_trials()
    assert len({t.digest("x") for t in trials}) == len(trials) == 8
    assert [t.digest("x") for t in trials] == [t.digest("x") for t in search.default_trials()]


def test_a_stopped_search_repeats_no_finished_fit(spark, train, monkeypatch):
    fits, fit = [], search.fit_pipeline

    def counted(rows, features, estimator):
        if len(fits) == 4:
            raise RuntimeError("stopped")
        fits.append(type(estimator).__name__)
        return fit(rows, features, estimator)

    def run(inputs="a"):
        return search.estimator_search(train, ["adr"], inputs, small_grid(), sample_sizes=(0.5, 1.0), parallelism=1).collect()

    monkeypatch.setattr(search, "fit_pipeline", counted)
    with pytest.raises(RuntimeError):
        run()
    fits.append("end of the first run")
    report = run()
    assert len(fits) == 7
    again = run()
    assert len(fits) == 7 and {tuple(r)[1:] for r in again} == {tuple(r)[1:] for r in report}
    assert len(report) == 2 * 3 * 5 and len({r.run_ts for r in report}) == 1
    fraud = [r for r in report if r["class"] == "Fraud"]
    assert {(r.sample_size, r.support) for r in fraud} == {(0.5, 10), (1.0, 20)} and min(r.recall for r in fraud) > 0.5
    run("b")
    assert len(fits) == 13
