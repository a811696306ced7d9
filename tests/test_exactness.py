"""Cases in which a cap, rounding or an old result would give a wrong answer."""

from pyspark.sql import functions as F

from bookguard.operators import encoding, profile
from bookguard.operators.ranking import largest_remainder
from bookguard.operators.reuse import reuse
from bookguard.plans.labelled import join_fanout


def test_places_left_over_go_to_the_larger_class_on_ties():
    # 0.2 * 1281 and 0.2 * 6 have the same fraction, 0.2.
    assert largest_remainder({"no": 1281, "yes": 6}, 0.2) == {"no": 257, "yes": 1}


def test_any_number_of_categories_is_encoded(spark):
    rows = spark.range(1200).select(F.format_string("c%04d", "id").alias("kind"), "id")
    out = encoding.label_encode(rows.union(spark.createDataFrame([(None, -1)], "kind string, id long")), "kind")
    assert out.columns == ["kind_code", "id"]
    assert out.where("id >= 0 and kind_code <> id").count() == 0
    assert out.where("id = -1").first().kind_code is None


def test_constant_columns_correlate_with_nothing(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None), (4.0, 5.0, 9.0)], "a double, b double, c double")
    for matrix in (profile.correlation_matrix, profile.spearman_matrix):
        r = {(x.x, x.y): x.r for x in matrix(rows, ["a", "b", "c"]).collect()}
        assert r["b", "b"] is None and r["a", "b"] is None and r["b", "c"] is None
        assert r["a", "a"] == 1.0 and r["a", "c"] > 0.9


def test_changed_inputs_change_reused_results(spark, tmp_path):
    path = str(tmp_path / "t")
    for n in (3, 2):
        spark.range(n).write.mode("overwrite").parquet(path)
        assert reuse(spark.read.parquet(path)).count() == n


def test_fanout_counts_keys_with_several_rows(spark):
    payments = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "booking_ref string")
    accounts = spark.createDataFrame([], "_user_key string, client_id long")
    baselines = spark.createDataFrame([("h", 1), ("h", 2)], "hotel_code string, arrival_month int")
    destinations = spark.createDataFrame([("PMI",)] * 3, "destination_id string")
    got = {tuple(r) for r in join_fanout(payments, accounts, baselines, destinations).collect()}
    assert got == {("payments", 2, 1, 2), ("accounts", 0, 0, 0), ("baselines", 2, 0, 1), ("destinations", 1, 1, 3)}


def test_gaps_get_the_mean_or_mode_of_the_training_rows(spark):
    rows = spark.createDataFrame(
        [("a", "train", 1, True, "x"), ("b", "train", 2, None, "y"), ("c", "train", None, False, None), ("d", "test", 90, True, "y"), ("e", "test", None, None, None)],
        "ref string, split string, n int, flag boolean, kind string",
    )
    filled = encoding.impute(rows, ["n", "flag", "kind"], fit_on=rows.where("split = 'train'")).orderBy("ref").collect()
    assert [tuple(r)[2:] for r in filled] == [(1.0, True, "x"), (2.0, False, "y"), (1.5, False, "x"), (90.0, True, "y"), (1.5, False, "x")]
