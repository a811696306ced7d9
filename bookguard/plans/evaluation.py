"""Evaluation reports over a rule score of the feature table.

The rule score ``min(1, (2 f + 3 a + 3 d) / 10)`` combines failed logins ``f``
with the agency and destination flags.  It needs no model, so it serves as a
transparent baseline and lets every metric be checked against plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.operators import metrics
from bookguard.plans.features import booking_features_from_sources

RULE_THRESHOLD = 0.45
SWEEP = [k / 20 for k in range(1, 20)]


def rule_score(features: DataFrame) -> F.Column:
    f = F.col("failed_logins_24h").cast("double")
    a, d = F.col("agency_flag").cast("double"), F.col("destination_flag").cast("double")
    return F.least(F.lit(1.0), (2 * f + 3 * a + 3 * d) / 10.0)


def rule_predictions(features: DataFrame, threshold: float = RULE_THRESHOLD) -> DataFrame:
    scored = features.select(
        "booking_ref", F.col("is_fraud").cast("int").alias("label"), rule_score(features).alias("score")
    )
    return metrics.apply_threshold(scored, "score", threshold)


def _scored(spark: SparkSession, source_dir: str, threshold: float = RULE_THRESHOLD) -> DataFrame:
    return rule_predictions(booking_features_from_sources(spark, source_dir), threshold)


def threshold_predictions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scored(spark, source_dir)


def classification_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_report(_scored(spark, source_dir), "label", "prediction")


def pr_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.pr_curve(_scored(spark, source_dir), "label", "score")


def threshold_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.threshold_candidates(metrics.pr_curve(_scored(spark, source_dir), "label", "score"))


def roc_auc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, source_dir), "label", "score")


def agreement_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.agreement_metrics(_scored(spark, source_dir), "label", "prediction")


def threshold_sweep_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.threshold_sweep(_scored(spark, source_dir), "label", "score", SWEEP)


def run_log_append(spark: SparkSession, features: DataFrame, log_path: str) -> DataFrame:
    """Append the rule-score report at 0.45, then at 0.40, to a run log; return the log."""
    import datetime as dt

    from bookguard.sources.io import append_rows, read_log

    for t, params in ((0.45, "threshold=0.45"), (0.40, "threshold=0.40")):
        rep = metrics.classification_report(rule_predictions(features, t), "label", "prediction")
        stamped = rep.select(
            F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("run_ts"), F.lit(1.0).alias("sample_size"),
            F.lit(params).alias("params"), "*",
        )
        append_rows(spark, stamped, "rule_reports", path=log_path)
    return read_log(spark, log_path)


def run_log_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    import uuid

    from bookguard.session import state_root

    path = f"{state_root(spark)}/run_logs/rule_reports-{uuid.uuid4().hex}"
    return run_log_append(spark, booking_features_from_sources(spark, source_dir), path)
