"""Source rows that the stages would drop or misread, set aside before a rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.config import DEFAULT, FraudConfig
from bookguard.sources.io import store_table
from bookguard.sources.tables import Sources, read_sources

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _other_form(col: str, value: str) -> Column:
    """``value`` in other letter case or with spaces around it."""
    plain = F.trim(F.translate(col, CAPITALS, CAPITALS.lower()))
    return (plain == value.lower()) & (F.col(col) != value)


def _broken(payload: str) -> Column:
    """A text that is no JSON, or repeats a name in an object, which the stages cannot read either."""
    # The parser stops after the first value; within brackets it also meets what follows.
    bracketed = F.concat(F.lit("["), payload, F.lit("]"))
    return F.col(payload).isNotNull() & (F.try_parse_json(payload).isNull() | F.try_parse_json(bracketed).isNull())


def _resent(log: DataFrame) -> DataFrame:
    """Add ``_resent``: a row with a smaller ``log_id`` equals this one in all other columns."""
    # As text between quotes, so that neither NULLs nor neighbouring values can be mistaken.
    others = F.to_json(F.struct(*[F.col(c).cast("string") for c in log.columns if c != "log_id"]), {"ignoreNullFields": "false"})
    marked = log.withColumn("_content", F.sha2(others, 256))
    first = marked.groupBy("_content").agg(F.min("log_id").alias("_first"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    return marked.join(first, "_content", "left").withColumn("_resent", F.coalesce(F.col("log_id") > F.col("_first"), F.lit(False))).drop(
        "_content", "_first", "_copies"
    )


def source_checks(s: Sources, cfg: FraudConfig = DEFAULT) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """By source: its rows, with any helper columns, and what fails each check."""
    refs = s.booking_log.select(F.col("booking_ref").alias("_logged")).where("_logged is not null").distinct()
    return {
        "booking_log": (
            _resent(s.booking_log),
            {
                "no_reference": F.col("booking_ref").isNull(),
                "resent_event": F.col("_resent"),
                "broken_payload": _broken("rq_booking") | _broken("rs_booking") | _broken("rs_checkrate"),
            },
        ),
        "fraud_cases": (s.fraud_cases.join(refs, F.col("booking_ref") == F.col("_logged"), "left"), {"unknown_booking": F.col("_logged").isNull()}),
        "logins": (
            s.logins,
            {
                "client_key_form": ~F.coalesce(F.col("client_key").rlike(r"\A[1-9][0-9]*\z"), F.lit(False)),
                "error_code": ~F.coalesce(F.col("error").isin("0", "1"), F.lit(False)),
            },
        ),
        "payment_audit": (s.payment_audit, {"operation_form": _other_form("operation", cfg.booking_operation)}),
        "sales_ledger": (s.sales_ledger, {"gross_flag_form": _other_form("gross_flag", cfg.gross_flag)}),
        "destinations": (s.destinations, {"company_form": _other_form("company", cfg.bedbank_company)}),
    }


def quarantine_sources(spark: SparkSession, source_dir: str, cfg: FraudConfig = DEFAULT) -> DataFrame:
    """Store each failing source row with its check, and count them.

    The stage table ``quarantine_<source>`` holds the rows as they are, once for each
    check they fail, and ``check_name``.  Sources stay unchanged.  Returns one row per
    check: table_name, check_name, total_rows, bad_rows.
    """
    s = read_sources(spark, source_dir)
    out = []
    for table, (rows, checks) in source_checks(s, cfg).items():
        failed = F.filter(F.array(*[F.when(bad, name) for name, bad in checks.items()]), lambda c: c.isNotNull())
        bad = rows.select(F.explode(failed).alias("check_name"), *s.table(table).columns)
        counts = {r[0]: r[1] for r in store_table(bad, f"quarantine_{table}").groupBy("check_name").count().collect()}
        total = s.table(table).count()
        out += [(table, name, total, counts.get(name, 0)) for name in checks]
    return spark.createDataFrame(out, "table_name string, check_name string, total_rows long, bad_rows long")


def quarantine_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_sources(spark, source_dir)
