"""Curves over skewed, tied, constant and missing scores agree with plain counting."""

import random

import pytest

from bookguard.operators.metrics import pr_curve, roc_auc

_rng = random.Random(5)
SCORES = {
    "skewed": [10.0 ** -_rng.randint(0, 12) * _rng.random() for _ in range(3000)] + [1e9],
    "tied": [_rng.randint(0, 3) / 4 for _ in range(500)],
    "constant": [0.5] * 20,
}


@pytest.mark.parametrize("kind", SCORES)
def test_curves_match_plain_counts(spark, kind):
    scores = SCORES[kind]
    rows = [(s, int(_rng.random() < 0.3)) for s in scores]
    df = spark.createDataFrame([*rows, (None, 1)], "score double, y int")
    pos = sorted(s for s, y in rows if y)
    neg = sorted(s for s, y in rows if not y)

    curve = {r["threshold"]: (r["tp"], r["fp"]) for r in pr_curve(df, "y", "score").collect()}
    assert set(curve) == set(scores)
    for t in random.Random(1).sample(sorted(curve), min(50, len(curve))):
        assert curve[t] == (sum(s >= t for s in pos), sum(s >= t for s in neg))

    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert roc_auc(df, "y", "score").first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_curves_of_empty_tables(spark):
    df = spark.createDataFrame([], "score double, y int")
    assert pr_curve(df, "y", "score").isEmpty()
    assert roc_auc(df, "y", "score").first()["auc"] is None
