"""Streaming jobs: the first booking event, login counts, the labelled table and
scores kept current as their inputs arrive.

Each job lands its inputs through exactly-once file sinks, keeps its result
as an upserted table, and can be stopped and restarted from its checkpoints.
Row order and batch boundaries do not change the final result, because every
upsert takes the earliest event or recomputes from all landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.config import DEFAULT
from bookguard.operators.metrics import apply_threshold
from bookguard.operators.relational import in_window, resolve_client
from bookguard.operators.temporal import first_per_key, trailing_event_count
from bookguard.plans.cases import confirmed_cases
from bookguard.plans.labelled import failed_logins, labelled_bookings
from bookguard.plans.modeling import TEST_THRESHOLD, ForestRun
from bookguard.sources.io import committed_versions, find_version, materialize
from bookguard.sources.tables import read_source
from bookguard.streaming.landing import land_sources, read_stream, stream_root

FIRST_COLUMNS = ["booking_ref", "log_id", "booking_ts", "modification_flag", "lead_time_days"]


def _earliest(df: DataFrame) -> DataFrame:
    return first_per_key(df, ["booking_ref"], [F.col("booking_ts"), F.col("log_id")]).select(*FIRST_COLUMNS)


def stream_first_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the earliest in-window event per booking as events stream in.

    Each micro-batch reduces its rows to one candidate per booking and merges
    them with the stored table (upsert by ``booking_ref``: the earlier event
    wins).  Re-applying a batch after a restart changes nothing.
    """
    root = stream_root(spark, "first_booking", source_dir)
    table = f"first_booking-{root.rsplit('-', 1)[-1]}"

    def upsert(batch: DataFrame, epoch: int) -> None:
        cand = in_window(batch.where(F.col("booking_ref").isNotNull()), "booking_ts", DEFAULT).select(*FIRST_COLUMNS)
        current = committed_versions(spark, table)
        merged = cand if not current else spark.read.parquet(current[-1]).unionByName(cand)
        materialize(_earliest(merged), table, fingerprint=f"e{epoch}")

    stream = read_stream(spark, source_dir, "booking_log")
    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_checkpoints/upsert")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = committed_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], read_source(spark, source_dir, "booking_log").select(*FIRST_COLUMNS).schema)
    return spark.read.parquet(versions[-1])


def stream_failed_logins_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed bookings and logins, with each first booking's failed logins in the
    24 hours up to it, counted from every login landed so far."""
    landed = land_sources(spark, source_dir, "failed_logins_24h", ["booking_log", "logins"])
    accounts = read_source(spark, source_dir, "api_accounts")
    first = _earliest(in_window(landed["booking_log"].where(F.col("booking_ref").isNotNull()), "booking_ts", DEFAULT))
    keyed = first.join(landed["booking_log"].select("log_id", "api_key"), "log_id", "left")
    keyed = resolve_client(keyed, accounts, smallest=True).select("booking_ref", "booking_ts", "client_id")
    return trailing_event_count(
        keyed, failed_logins(landed["logins"]), booking_key="client_id", booking_ts="booking_ts",
        event_key="client_key", event_ts="event_ts", out="failed_logins_24h",
    )


def stream_labelled_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled table over all rows landed so far, upserted after each landing.

    Late fraud reports relabel bookings and can add bookings that only enter
    the population as fraud, because the table is derived again from all
    landed rows and replaces the stored version.
    """
    names = ["booking_log", "fraud_cases", "sales_ledger", "payment_audit", "api_accounts", "logins"]
    landed = land_sources(spark, source_dir, "labelled_bookings", names)
    confirmed = confirmed_cases(landed["fraud_cases"], landed["booking_log"])
    labelled = labelled_bookings(
        landed["booking_log"], confirmed, landed["payment_audit"], landed["api_accounts"], landed["logins"]
    )
    root = stream_root(spark, "labelled_bookings", source_dir)
    table = f"labelled_bookings-{root.rsplit('-', 1)[-1]}"
    path = materialize(labelled, table)
    return spark.read.parquet(path).select(
        "booking_ref", "booking_ts", "application", "client_id", "is_fraud", "failed_logins_24h",
        "user_first_seen", "active_days",
    )


def stream_booking_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score feature rows with the saved forest as they stream in.

    Feature rows are stored once for unchanged sources.  A streaming query scores
    them with the saved model and appends through an exactly-once file sink; a
    later run goes on where the last one stopped.
    """
    run = ForestRun(spark, source_dir)
    arriving = f"arriving_features-{run.inputs}"
    path = find_version(spark, arriving, run.inputs) or materialize(run.table.drop("split"), arriving, run.inputs)
    root = f"{stream_root(spark, 'booking_scores', source_dir)}-{run.inputs}"
    stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    scored = apply_threshold(run.scored(stream).drop("prediction"), "score", TEST_THRESHOLD, "flagged")
    query = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/scores")
        .trigger(availableNow=True)
        .start(f"{root}/scores")
    )
    query.awaitTermination()
    return spark.read.schema(scored.schema).parquet(f"{root}/scores")


def stream_first_booking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_first_booking(spark, source_dir)


def stream_failed_logins_24h_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_failed_logins_24h(spark, source_dir)


def stream_labelled_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_labelled_bookings(spark, source_dir)


def stream_booking_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_booking_scores(spark, source_dir)
