"""Quantiles found by narrowing equal those of a full sort."""

import pytest
from pyspark.sql import functions as F

from bookguard.operators import quantiles
from bookguard.operators.profile import profile_numeric

SHARES = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]


@pytest.mark.parametrize("accuracy", [5, 5000])
def test_equal_to_percentile(spark, monkeypatch, accuracy):
    """A coarse sketch needs many rounds and must end at the same values."""
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    n = 3000
    rows = spark.range(n).select(
        F.exp(F.rand(3) * 40).alias("skewed"),
        F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).cast("int").alias("frequent"),
        F.when(F.col("id") % 5 > 0, F.randn(4)).alias("gaps"),
        F.lit(None).cast("double").alias("empty"),
        F.when(F.col("id") == 9, -0.5).alias("single"),
        F.when(F.col("id") < 400, float("inf")).when(F.col("id") < 800, float("-inf")).otherwise(F.rand(5)).alias("endless"),
        F.when(F.col("id") < 500, float("nan")).otherwise(F.rand(6)).alias("broken"),
    ).cache()
    found = quantiles.exact_quantiles(rows, {c: F.col(c) for c in rows.columns}, SHARES)
    wanted = rows.agg(*[F.percentile(c, SHARES).alias(c) for c in rows.columns]).first().asDict()
    for c in rows.columns:
        if c == "empty":
            assert found[c] == [None] * len(SHARES)
        else:
            assert found[c] == pytest.approx(wanted[c], rel=1e-12, nan_ok=True), c


def test_profile_of_a_small_table(spark):
    rows = spark.createDataFrame([(1, 2.0, None), (2, 2.0, None), (4, None, None), (9, 5.0, None)], "a int, b double, c double")
    a, b, c = profile_numeric(rows).collect()
    assert (a.p25, a.p50, a.p75, a.iqr, a.mad) == (1.75, 3.0, 5.25, 3.5, 1.5)
    assert (b.p50, b.mad, b.zeros) == (2.0, 0.0, 0) and c.p50 is None and c.mad is None
