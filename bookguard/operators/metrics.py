"""Evaluation of scored rows: thresholds, confusion counts, reports and curves.

Inputs are any table with a 0/1 label and a score or prediction, so the same
operators evaluate a model, a rule or a formula score.  Counts come from one
aggregate; curves come from per-distinct-score counts and prefix sums that are
computed inside score bins and shifted by the totals of earlier bins, so no
window holds all scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURVE_BINS = 1024


def apply_threshold(df: DataFrame, score: str, t: float, out: str = "prediction") -> DataFrame:
    """1 when ``score > t`` strictly, else 0."""
    return df.withColumn(out, (F.col(score) > F.lit(float(t))).cast("int"))


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: tp, fp, fn, tn of the positive class 1."""
    y, p = F.col(label).cast("int"), F.col(pred).cast("int")
    return df.agg(
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def report_from_counts(
    counts: DataFrame, names: Sequence[str] = ("No Fraud", "Fraud"), keep: Sequence[str] = ()
) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("class"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row(names[0], p0, r0, f1_0, s0),
        row(names[1], p1, r1, f1_1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n), _ratio(f1_0 * s0 + f1_1 * s1, n), n),
    )
    return counts.select(*keep, F.explode(rows).alias("r")).select(*keep, "r.*")


def classification_report(df: DataFrame, label: str, pred: str, names: Sequence[str] = ("No Fraud", "Fraud")) -> DataFrame:
    return report_from_counts(confusion_counts(df, label, pred), names)


def agreement_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Confusion counts, accuracy, Cohen's kappa and Matthews correlation."""
    c = confusion_counts(df, label, pred)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    po = F.when(n == 0, F.lit(0.0)).otherwise((tp + tn) / n)
    pe = F.when(n == 0, F.lit(0.0)).otherwise(((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n))
    kappa = F.when(pe == 1, F.lit(0.0)).otherwise((po - pe) / (1 - pe))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(den == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / den)
    return c.select(
        *[F.col(x).cast("bigint").alias(x) for x in ("tp", "fp", "fn", "tn")],
        po.alias("accuracy"), kappa.alias("kappa"), mcc.alias("mcc"),
    )


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score (a partial aggregate)."""
    y = F.col(label).cast("int")
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count(F.when(y == 1, 1)).alias("pos"), F.count(F.when(y != 1, 1)).alias("neg")
    )


def binned_prefix(counts: DataFrame, cols: Sequence[str], descending: bool, bins: int = CURVE_BINS) -> DataFrame:
    """Add ``cum_<c>``: sums of ``cols`` over rows with score at or beyond each row's
    score in the given direction (inclusive).

    Approximate quantiles of the distinct scores cut them into bins of about
    equal size, however skewed they are; bin totals (at most ``bins`` rows) are
    collected into offsets and the running sums run inside bins.  NULL scores
    are left out.
    """
    counts = counts.where(F.col("score").isNotNull())
    cuts = counts.approxQuantile("score", [k / bins for k in range(1, bins)], 0.25 / bins)
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)} or {0.0}), math.inf]
    cutter = Bucketizer(splits=splits, inputCol="score", outputCol="_bin", handleInvalid="keep")
    b = F.col("_bin").cast("int")
    keyed = cutter.transform(counts).withColumn("_bin", -b if descending else b)
    totals = keyed.groupBy("_bin").agg(*[F.sum(c).alias(c) for c in cols]).collect()
    acc = {c: 0 for c in cols}
    offsets = []
    for r in sorted(totals, key=lambda r: r["_bin"]):
        offsets.append((r["_bin"], *[acc[c] for c in cols]))
        for c in cols:
            acc[c] += r[c]
    spark = counts.sparkSession
    off = spark.createDataFrame(offsets, "_ob int, " + ", ".join(f"_o_{c} bigint" for c in cols))
    order = F.col("score").desc() if descending else F.col("score").asc()
    w = Window.partitionBy("_bin").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = keyed.select("*", *[F.sum(c).over(w).alias(f"_r_{c}") for c in cols])
    joined = run.join(F.broadcast(off), run["_bin"] == off["_ob"], "inner")
    return joined.select(
        *[run[c] for c in counts.columns],
        *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).cast("bigint").alias(f"cum_{c}") for c in cols],
    )


def pr_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Precision and recall at every distinct score used as threshold (``score >= t``)."""
    counts = score_counts(df, label, score)
    total_pos = counts.agg(F.coalesce(F.sum("pos"), F.lit(0))).first()[0]
    cum = binned_prefix(counts, ["pos", "neg"], descending=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return cum.select(
        F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        _ratio(tp, tp + fp).alias("precision"),
        (F.lit(0.0) if total_pos == 0 else tp.cast("double") / F.lit(float(total_pos))).alias("recall"),
    )


def threshold_candidates(curve: DataFrame, min_recall: float = 0.8, min_precision: float = 0.01) -> DataFrame:
    return curve.where((F.col("recall") > min_recall) & (F.col("precision") >= min_precision)).select(
        "threshold", "precision", "recall"
    )


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact ROC area, ties counted half: for each positive, the negatives below it
    plus half those at its score, over all pairs."""
    counts = score_counts(df, label, score)
    cum = binned_prefix(counts, ["neg"], descending=False)
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.agg(
        F.sum(F.col("pos").cast("double") * (below.cast("double") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
    )
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return agg.select(
        F.when((p == 0) | (n == 0), F.lit(None).cast("double")).otherwise(F.col("_u") / (p.cast("double") * n.cast("double"))).alias("auc"),
        p.cast("bigint").alias("positives"), n.cast("bigint").alias("negatives"),
    )


def binned_roc_auc(df: DataFrame, label: str, score: str, bins: int = 4096) -> DataFrame:
    """ROC area from a histogram of scores in ``bins`` equal-width bins over [0, 1].

    Pairs in the same bin count half, so the error is at most the share of
    positive-negative pairs that share a bin; with 4096 bins that is far below
    0.01 unless scores pile up in one narrow bin.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("double")
    return roc_auc(df.withColumn("_binned", b), label, "_binned")


def threshold_sweep(df: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Fraud-class confusion counts and metrics at each threshold, from one aggregate."""
    y, s = F.col(label).cast("int"), F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        p = s > F.lit(float(t))
        aggs += [
            F.count(F.when((y == 1) & p, 1)).alias(f"tp{i}"), F.count(F.when((y == 0) & p, 1)).alias(f"fp{i}"),
            F.count(F.when((y == 1) & ~p, 1)).alias(f"fn{i}"), F.count(F.when((y == 0) & ~p, 1)).alias(f"tn{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn"))
        for i, t in enumerate(thresholds)
    ])
    out = wide.select(F.explode(rows).alias("r")).select("r.*")
    prec, rec = _ratio(F.col("tp"), F.col("tp") + F.col("fp")), _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return out.select(
        "threshold", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        prec.alias("precision"), rec.alias("recall"), _f1(prec, rec).alias("f1"),
    )
