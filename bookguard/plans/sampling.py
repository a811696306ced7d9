"""Splits, samples and shuffles of the feature tables used for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.operators.ranking import downsample, shuffle_rows, stratified_folds, stratified_sample, stratified_split
from bookguard.plans.features import booking_features_from_sources, encoded_features_from_sources, label_encoded_features
from bookguard.sources.io import store_table

TEST_SHARE = 0.2
SPLIT_SEED = 42


def split_encoded(encoded: DataFrame, test: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """The encoded table with a 'train'/'test' ``split`` column."""
    return stratified_split(encoded, "is_fraud", test=test, seed=seed)


def balanced_features(features: DataFrame, ratio: int = 4, seed: int = 42) -> DataFrame:
    """Label-encoded payment type, all fraud rows and ``ratio`` non-fraud rows each, shuffled."""
    encoded = label_encoded_features(features)
    return shuffle_rows(downsample(encoded, "is_fraud", ratio=ratio, seed=seed), seed=seed)


def train_test_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_encoded(encoded_features_from_sources(spark, source_dir)).select(
        "booking_ref", "booking_ts", "is_fraud", "split"
    )


def stratified_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    train = split_encoded(encoded_features_from_sources(spark, source_dir)).where(F.col("split") == "train")
    return stratified_sample(train.drop("split"), "is_fraud", discard=0.7, seed=42).select(
        "booking_ref", "booking_ts", "is_fraud"
    )


def stratified_folds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stratified_folds(encoded_features_from_sources(spark, source_dir), "is_fraud", k=10, seed=1).select(
        "booking_ref", "booking_ts", "is_fraud", "fold"
    )


def downsample_negatives_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return downsample(booking_features_from_sources(spark, source_dir), "is_fraud", ratio=4, seed=42).select(
        "booking_ref", "booking_ts", "is_fraud", "adr", "failed_logins_24h"
    )


def balanced_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stage table ``balanced_features`` and return its rows."""
    return store_table(balanced_features(booking_features_from_sources(spark, source_dir)), "balanced_features")


def shuffled_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shuffle_rows(booking_features_from_sources(spark, source_dir), seed=42).select(
        "position", "booking_ref", "booking_ts", "is_fraud"
    )


SMOTE_FEATURES = [
    "lead_time_days", "length_of_stay", "failed_logins_24h", "adr", "deviation_month", "deviation_year",
    "deviation_cluster", "agency_flag", "destination_flag", "payment_type_0", "payment_type_BookNowPayLater",
    "payment_type_Credit", "payment_type_PayWithCreditCard",
]


def smote_oversample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from bookguard.operators.smote import smote

    train = split_encoded(encoded_features_from_sources(spark, source_dir)).where(F.col("split") == "train")
    return smote(train, "is_fraud", SMOTE_FEATURES, k=5, seed=1)


def impute_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from bookguard.operators.encoding import impute
    from bookguard.operators.models import feature_columns

    table = split_encoded(encoded_features_from_sources(spark, source_dir))
    feats = feature_columns(table, extra=("split",))
    filled = impute(table, feats, fit_on=table.where(F.col("split") == "train"))
    return filled.select("booking_ref", "split", F.col("lead_time_days").cast("int").alias("lead_time_days"), "adr", "deviation_month", "agency_flag", "is_fraud")
