"""Rebuilding the stored stage tables, and merging late fraud reports into them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.config import DEFAULT, FraudConfig
from bookguard.plans.cases import confirmed_cases
from bookguard.plans.features import booking_features, encoded_features
from bookguard.plans.labelled import labelled_bookings
from bookguard.sources.io import find_version, make_current, materialize
from bookguard.sources.tables import read_sources, source_path

STAGES = ["confirmed_cases", "labelled_bookings", "booking_features", "encoded_features"]


def input_fingerprint(spark: SparkSession, source_dir: str, cfg: FraudConfig = DEFAULT) -> str:
    """A digest of the source files (path, size, modification time) and the settings."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [repr(cfg)]
    for name in ("booking_log", "fraud_cases", "sales_ledger", "payment_audit", "api_accounts", "logins", "price_stats", "destinations"):
        p = jvm.org.apache.hadoop.fs.Path(source_path(source_dir, name))
        fs = p.getFileSystem(conf)
        for st in fs.listStatus(p):
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def rebuild_feature_tables(spark: SparkSession, source_dir: str, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Write the four stage tables in order, each read back from its stored version.

    A stage whose complete version for the same inputs already exists is
    made current again instead of written, so a run stopped at any point resumes without duplicating rows;
    every write is a new version that becomes visible only when committed.
    """
    s = read_sources(spark, source_dir)
    fp = input_fingerprint(spark, source_dir, cfg)
    builders = {
        "confirmed_cases": lambda prev: confirmed_cases(s.fraud_cases, s.booking_log, cfg),
        "labelled_bookings": lambda prev: labelled_bookings(s.booking_log, prev, s.payment_audit, s.api_accounts, s.logins, cfg),
        "booking_features": lambda prev: booking_features(prev, s.sales_ledger, s.price_stats, s.destinations, cfg),
        "encoded_features": lambda prev: encoded_features(prev),
    }
    prev, counts = None, []
    for stage in STAGES:
        path = find_version(spark, stage, fp)
        if path is None:
            path = materialize(builders[stage](prev), stage, fp)
        else:
            make_current(spark, stage, path)
        prev = spark.read.parquet(path)
        counts.append((stage, prev.count()))
    return spark.createDataFrame(counts, "stage string, row_count bigint")


def relabel_late_cases(
    spark: SparkSession, source_dir: str, cutoff: str = "2024-06-30", cfg: FraudConfig = DEFAULT
) -> DataFrame:
    """Build the labelled table from reports up to ``cutoff``, then merge later reports.

    The merge recomputes only the bookings a new report touches: their events
    are labelled and picked again and replace or add rows by ``booking_ref``;
    every other row is kept as stored.  Merging the same reports twice gives
    the same table.
    """
    s = read_sources(spark, source_dir)
    early_cases = s.fraud_cases.where(F.col("created_on") <= F.lit(cutoff).cast("date"))
    late_cases = s.fraud_cases.where(F.col("created_on") > F.lit(cutoff).cast("date"))
    early_confirmed = confirmed_cases(early_cases, s.booking_log, cfg)
    stored_path = materialize(
        labelled_bookings(s.booking_log, early_confirmed, s.payment_audit, s.api_accounts, s.logins, cfg),
        "labelled_bookings_incremental",
    )
    stored = spark.read.parquet(stored_path)
    merged = merge_late_cases(spark, stored, early_cases, late_cases, s, cfg)
    path = materialize(merged, "labelled_bookings_incremental")
    return spark.read.parquet(path).select(
        "booking_ref", "log_id", "booking_ts", "application", "client_id", "is_fraud", "failed_logins_24h",
        "user_first_seen", "active_days",
    )


def merge_late_cases(spark, stored: DataFrame, known_cases: DataFrame, new_cases: DataFrame, s, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Upsert the bookings touched by ``new_cases`` into ``stored``.

    Touched bookings are labelled again from all their events (a new label can
    admit an earlier event from another application); first-seen times still
    come from the whole log.  Other rows are kept unchanged.
    """
    confirmed_all = confirmed_cases(known_cases.unionByName(new_cases), s.booking_log, cfg)
    new_refs = confirmed_cases(new_cases, s.booking_log, cfg).select("booking_ref").distinct()
    touched_log = s.booking_log.join(new_refs, "booking_ref", "left_semi")
    redone = labelled_bookings(
        touched_log, confirmed_all, s.payment_audit, s.api_accounts, s.logins, cfg, first_seen_log=s.booking_log
    )
    kept = stored.join(new_refs, "booking_ref", "left_anti")
    return kept.unionByName(redone.select(*stored.columns))


def rebuild_feature_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild_feature_tables(spark, source_dir)


def relabel_late_cases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return relabel_late_cases(spark, source_dir)
