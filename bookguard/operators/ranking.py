"""Seeded, exact-size sampling, splitting and ordering.

Every row gets a pair of 64-bit seeded hashes of its content and its copy
number, so the same seed and rows give the same order however the input is
split or ordered, and exact copies still get distinct places.  Exact ranks
within a class come from hash buckets: rows are counted per class and bucket
(a table of at most ``classes * 2**bits`` rows, collected and turned into
offsets), ranked inside their bucket, and shifted by the offset.  No window
holds a whole class.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookguard.operators.reuse import reuse

RANK_BITS = 12


def with_row_keys(df: DataFrame, seed: int, salt: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``_h1``, ``_h2``: seeded hashes of the row and its copy number.

    Exact copies are counted with a partial aggregate and expanded again, each
    copy numbered, so copies get their own keys.
    """
    cols = list(cols or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    content = [F.col(c) for c in cols] + [F.col("_copy")]
    return rows.select(
        *cols,
        F.xxhash64(F.lit(int(seed)), F.lit(salt), *content).alias("_h1"),
        F.xxhash64(F.lit(int(seed) + 1), F.lit(salt), *content).alias("_h2"),
    )


def _bucket(bits: int) -> Column:
    return F.shiftrightunsigned(F.col("_h1"), 64 - bits).cast("int")


def class_bucket_counts(df: DataFrame, by: Sequence[str], bits: int = RANK_BITS) -> list[tuple]:
    """Rows per class and hash bucket, collected (bounded by classes * 2**bits)."""
    rows = df.groupBy(*by, _bucket(bits).alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect()
    return [tuple(r) for r in rows]


def exact_rank(df: DataFrame, by: Sequence[str], bits: int = RANK_BITS, out: str = "_rank"):
    """Add ``out``: 1-based rank of each row within its class ``by`` in seeded order.

    Returns ``(ranked, class_counts)`` where ``class_counts`` maps each class
    tuple to its row count.
    """
    by = list(by)
    df = reuse(df)
    counts = class_bucket_counts(df, by, bits)
    per_class: dict[tuple, list[tuple[int, int]]] = {}
    for row in counts:
        cls, b, n = tuple(row[: len(by)]), row[len(by)], row[len(by) + 1]
        per_class.setdefault(cls, []).append((b, n))
    offsets, totals = [], {}
    for cls, items in per_class.items():
        acc = 0
        for b, n in sorted(items):
            offsets.append((*cls, b, acc))
            acc += n
        totals[cls] = acc
    spark = df.sparkSession
    schema = ", ".join(
        [f"`_o_{c}` {df.schema[c].dataType.simpleString()}" for c in by] + ["_o_b int", "_offset bigint"]
    )
    off = spark.createDataFrame(offsets, schema)
    keyed = df.withColumn("_b", _bucket(bits))
    w = Window.partitionBy(*by, "_b").orderBy("_h1", "_h2")
    keyed = keyed.withColumn("_in_bucket", F.row_number().over(w))
    cond = [keyed[c].eqNullSafe(off[f"_o_{c}"]) for c in by] + [keyed["_b"] == off["_o_b"]]
    ranked = keyed.join(F.broadcast(off), cond, "inner").select(
        *[keyed[c] for c in df.columns], (keyed["_in_bucket"] + off["_offset"]).alias(out)
    )
    return ranked, totals


def largest_remainder(counts: dict, share: float) -> dict:
    """Places per class for a share of all rows: ``ceil(share * n)`` in total,
    ``floor(share * n_c)`` each, remaining places to the largest fractional
    parts, ties to the larger class."""
    share = Fraction(str(share))
    n = sum(counts.values())
    total = math.ceil(share * n)
    base = {c: math.floor(share * k) for c, k in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(share * counts[c] - base[c]), -counts[c], str(c)))
    for c in order[: max(rest, 0)]:
        base[c] += 1
    return base


def _class_predicate(by: Sequence[str], cls: tuple) -> Column:
    cond = None
    for c, v in zip(by, cls):
        term = F.col(c).eqNullSafe(F.lit(v))
        cond = term if cond is None else cond & term
    return cond


def _per_class_limit(by: Sequence[str], limits: dict) -> Column:
    expr = None
    for cls, k in limits.items():
        pred = _class_predicate(by, cls)
        expr = F.when(pred, F.lit(int(k))) if expr is None else expr.when(pred, F.lit(int(k)))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def stratified_split(
    df: DataFrame, label: str, test: float = 0.2, seed: int = 42, salt: str = "split", out: str = "split"
) -> DataFrame:
    """Label every row 'train' or 'test'; test sizes follow ``largest_remainder``."""
    keyed = with_row_keys(df, seed, salt)
    ranked, totals = exact_rank(keyed, [label])
    sizes = largest_remainder(totals, test)
    limit = _per_class_limit([label], sizes)
    return ranked.withColumn(out, F.when(F.col("_rank") <= limit, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_h1", "_h2", "_rank"
    )


def stratified_sample(
    df: DataFrame, label: str, discard: float, seed: int = 42, salt: str = "sample"
) -> DataFrame:
    """Keep each class minus its discarded places (the share the caller throws away)."""
    keyed = with_row_keys(df, seed, salt)
    ranked, totals = exact_rank(keyed, [label])
    dropped = largest_remainder(totals, discard)
    keep = {c: totals[c] - dropped[c] for c in totals}
    return ranked.where(F.col("_rank") <= _per_class_limit([label], keep)).drop("_h1", "_h2", "_rank")


def stratified_folds(df: DataFrame, label: str, k: int = 10, seed: int = 1, salt: str = "folds", out: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row; within a class fold sizes differ by at most one."""
    keyed = with_row_keys(df, seed, salt)
    ranked, _ = exact_rank(keyed, [label])
    return ranked.withColumn(out, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_h1", "_h2", "_rank")


def downsample(df: DataFrame, label: str, ratio: int = 4, seed: int = 42, salt: str = "downsample") -> DataFrame:
    """All positive rows plus exactly ``ratio`` times as many negatives, without replacement.

    Raises ``ValueError`` when there are too few negatives.
    """
    keyed = with_row_keys(df, seed, salt)
    ranked, totals = exact_rank(keyed, [label])
    pos = totals.get((True,), 0)
    neg = totals.get((False,), 0)
    need = ratio * pos
    if neg < need:
        raise ValueError(f"{neg} negative rows cannot give {need} ({ratio} per positive)")
    keep = F.col(label) | (F.col("_rank") <= F.lit(need))
    return ranked.where(keep).drop("_h1", "_h2", "_rank")


def shuffle_rows(df: DataFrame, seed: int = 42, salt: str = "shuffle", out: str = "position") -> DataFrame:
    """Every row once with a 1-based ``position`` in a seeded random order."""
    keyed = with_row_keys(df, seed, salt).withColumn("_all", F.lit(0))
    ranked, _ = exact_rank(keyed, ["_all"])
    return ranked.select(F.col("_rank").cast("bigint").alias(out), *df.columns)
