"""Exploratory profiles of the feature tables: the numbers behind each chart and
report section, as small DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.operators import profile
from bookguard.operators.models import feature_columns
from bookguard.plans.features import booking_features_from_sources, encoded_features_from_sources
from bookguard.plans.labelled import labelled_bookings_from_sources

INTERACTION_COLUMNS = [
    "lead_time_days", "length_of_stay", "failed_logins_24h", "adr", "deviation_month", "deviation_year", "deviation_cluster",
]
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
LOG_KEYS = ["booking_ref", "api_key", "client_ip", "hotel_code", "destination_code", "client_reference"]


def model_columns(encoded: DataFrame) -> list[str]:
    """The 13 features and the label, as the correlation heat map shows them."""
    return feature_columns(encoded) + ["is_fraud"]


def profile_alerts(encoded: DataFrame, high_correlation: float = 0.9, imbalance: float = 0.95) -> DataFrame:
    """Warnings per column: constant, unique, missing, zeros, skewed, imbalanced, correlated."""
    spark = encoded.sparkSession
    cols = profile.profile_columns(encoded).collect()
    nums = {r["column_name"]: r for r in profile.profile_numeric(encoded).collect()}
    n = encoded.count()
    alerts = []
    for r in cols:
        c = r["column_name"]
        if r["distinct"] is not None and r["distinct"] <= 1:
            alerts.append((c, "constant", float(r["distinct"] or 0)))
        if n and r["distinct"] == n and r["missing"] == 0:
            alerts.append((c, "unique", 1.0))
        if n and r["missing"]:
            alerts.append((c, "missing", r["missing"] / n))
        s = nums.get(c)
        if s is not None and n:
            if s["zeros"] and s["zeros"] / n > 0.5:
                alerts.append((c, "zeros", s["zeros"] / n))
            if s["skewness"] is not None and abs(s["skewness"]) > 20:
                alerts.append((c, "skewed", s["skewness"]))
    feats = model_columns(encoded)
    flags = [c for c in feats if encoded.schema[c].dataType.simpleString() in ("boolean", "int") and c != "lead_time_days" and c != "length_of_stay"]
    if flags:
        shares = encoded.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in flags]).first().asDict()
        for c, p in shares.items():
            if p is not None and max(p, 1 - p) > imbalance:
                alerts.append((c, "imbalanced", float(max(p, 1 - p))))
    for r in profile.correlation_matrix(encoded, feats).collect():
        if r["x"] < r["y"] and r["r"] is not None and abs(r["r"]) >= high_correlation:
            alerts.append((r["x"], f"high_correlation:{r['y']}", float(r["r"])))
    return spark.createDataFrame(alerts, "column_name string, alert string, value double")


def feature_profile_report(encoded: DataFrame) -> DataFrame:
    """All profile sections in one long table: section, column, statistic, value."""
    spark = encoded.sparkSession
    rows = []
    ov = profile.profile_overview(encoded).first().asDict()
    rows += [("overview", None, k, float(v)) for k, v in ov.items()]
    for r in profile.profile_columns(encoded).collect():
        for k in ("missing", "distinct", "min_value", "max_value", "min_length", "max_length"):
            if r[k] is not None:
                rows.append(("columns", r["column_name"], k, float(r[k])))
    for r in profile.profile_numeric(encoded).collect():
        for k, v in r.asDict().items():
            if k != "column_name" and v is not None:
                rows.append(("numeric", r["column_name"], k, float(v)))
    tops = profile.profile_top_values(encoded, feature_columns(encoded) + ["is_fraud"]).collect()
    rows += [("top_values", r["column_name"], f"{r['rank']}:{r['value']}", float(r["count"])) for r in tops]
    for r in profile.profile_interactions(encoded, INTERACTION_COLUMNS).collect():
        rows.append(("interactions", f"{r['x_column']}x{r['y_column']}", f"{r['x_bin']},{r['y_bin']}", float(r["rows"])))
    for r in profile.correlation_matrix(encoded, model_columns(encoded)).collect():
        rows.append(("correlation", r["x"], r["y"], r["r"]))
    for r in profile_alerts(encoded).collect():
        rows.append(("alerts", r["column_name"], r["alert"], r["value"]))
    return spark.createDataFrame(rows, "section string, column_name string, statistic string, value double")


def profile_overview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_overview(encoded_features_from_sources(spark, source_dir))


def profile_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_columns(encoded_features_from_sources(spark, source_dir))


def profile_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_numeric(encoded_features_from_sources(spark, source_dir))


def profile_top_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = encoded_features_from_sources(spark, source_dir)
    return profile.profile_top_values(enc, [c for c in enc.columns if c not in ("booking_ref", "booking_ts")])


def profile_interactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_interactions(encoded_features_from_sources(spark, source_dir), INTERACTION_COLUMNS)


def profile_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_alerts(encoded_features_from_sources(spark, source_dir))


def feature_profile_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_profile_report(encoded_features_from_sources(spark, source_dir))


def correlation_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = encoded_features_from_sources(spark, source_dir)
    return profile.correlation_matrix(enc, model_columns(enc))


def spearman_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = encoded_features_from_sources(spark, source_dir)
    return profile.spearman_matrix(enc, model_columns(enc))


def class_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.class_histogram(booking_features_from_sources(spark, source_dir), "deviation_cluster", "is_fraud")


def class_density_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.class_histogram(booking_features_from_sources(spark, source_dir), "deviation_cluster", "is_fraud", own_max=True)


def flag_frequencies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.flag_frequencies(booking_features_from_sources(spark, source_dir), ["agency_flag", "destination_flag"], "is_fraud")


def category_frequencies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = labelled_bookings_from_sources(spark, source_dir)
    feats = booking_features_from_sources(spark, source_dir)
    return profile.category_frequencies(labelled, "application", "is_fraud").unionByName(
        profile.category_frequencies(feats, "payment_type", "is_fraud")
    )


def approx_numeric_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = encoded_features_from_sources(spark, source_dir)
    return profile.approx_quantiles(enc, profile.numeric_columns(enc), QUANTILES)


def approx_distinct_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from bookguard.sources.tables import read_source

    return profile.approx_distinct(read_source(spark, source_dir, "booking_log"), LOG_KEYS)
