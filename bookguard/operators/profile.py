"""Profiling of a feature table: every statistic is an aggregate over the rows.

Wide statistics are computed in one ``agg`` with one expression per column and
then unpivoted; exact quantiles narrow value ranges in a few passes, and
``approx_quantiles`` gives the bounded-error sketch in one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookguard.operators.quantiles import exact_quantiles
from bookguard.operators.reuse import reuse

NUMERIC = ("int", "bigint", "double", "float", "smallint", "tinyint")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in NUMERIC]


def _as_double(df: DataFrame, c: str) -> Column:
    return F.col(c).cast("double")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def profile_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows (NULL equal to NULL)."""
    cols = df.columns
    missing = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    base = df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(missing).alias("missing_cells"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    k = len(cols)
    b, d = base.first(), distinct.first()
    n, m = b["n_rows"], b["missing_cells"] or 0
    return df.sparkSession.createDataFrame(
        [(n, k, m, (m / (n * k)) if n and k else 0.0, n - d["n_distinct"])],
        "n_rows bigint, n_columns int, missing_cells bigint, missing_share double, duplicate_rows bigint",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, missing, distinct, numeric range, text lengths (one aggregate)."""
    aggs = []
    for f in df.schema.fields:
        c, t = f.name, f.dataType.simpleString()
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__missing"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
        if t in NUMERIC or t == "boolean":
            v = F.col(c).cast("double")
            aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
        if t == "string":
            aggs += [F.min(F.length(c)).alias(f"{c}__minlen"), F.max(F.length(c)).alias(f"{c}__maxlen")]
    row = df.agg(*aggs).first().asDict()
    out = []
    for f in df.schema.fields:
        c, t = f.name, f.dataType.simpleString()
        out.append((
            c, t, row[f"{c}__missing"], row[f"{c}__distinct"], row.get(f"{c}__min"), row.get(f"{c}__max"),
            row.get(f"{c}__minlen"), row.get(f"{c}__maxlen"),
        ))
    return df.sparkSession.createDataFrame(
        out,
        "column_name string, data_type string, missing bigint, distinct bigint, min_value double, "
        "max_value double, min_length int, max_length int",
    )


def profile_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Moments, exact quantiles, IQR, MAD, bias-corrected skewness and kurtosis, counts."""
    cols = list(cols or numeric_columns(df))
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.sum(v).alias(f"{c}__sum"),
            F.var_samp(v).alias(f"{c}__var"), F.stddev_samp(v).alias(f"{c}__std"),
            F.skewness(v).alias(f"{c}__g1"), F.kurtosis(v).alias(f"{c}__g2"),
            F.count(F.when(v == 0, 1)).alias(f"{c}__zeros"), F.count(F.when(v < 0, 1)).alias(f"{c}__neg"),
            F.count(F.when(F.abs(v) == float("inf"), 1)).alias(f"{c}__inf"),
        ]
    df = reuse(df.select(*cols))
    row = df.agg(*aggs).first().asDict()
    quantiles = exact_quantiles(df, {c: F.col(c) for c in cols}, qs)
    distances = {c: F.abs(F.col(c).cast("double") - F.lit(q[2])) for c, q in quantiles.items() if q[2] is not None}
    mads = exact_quantiles(df, distances, [0.5]) if distances else {}
    out = []
    for c in cols:
        n = row[f"{c}__n"]
        q = quantiles[c]
        g1, g2, var = row[f"{c}__g1"], row[f"{c}__g2"], row[f"{c}__var"]
        skew = kurt = None
        if var is not None and var > 0 and g1 is not None and n >= 3:
            skew = g1 * math.sqrt(n * (n - 1)) / (n - 2)
        if var is not None and var > 0 and g2 is not None and n >= 4:
            kurt = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
        iqr = (q[3] - q[1]) if q[3] is not None else None
        out.append((
            c, row[f"{c}__mean"], row[f"{c}__sum"], var, row[f"{c}__std"], *q, iqr, mads.get(c, [None])[0], skew, kurt,
            row[f"{c}__zeros"], row[f"{c}__neg"], row[f"{c}__inf"],
        ))
    return df.sparkSession.createDataFrame(
        out,
        "column_name string, mean double, sum double, variance double, stddev double, p05 double, p25 double, "
        "p50 double, p75 double, p95 double, iqr double, mad double, skewness double, kurtosis double, "
        "zeros bigint, negatives bigint, infinite bigint",
    )


def _value_text(df: DataFrame, c: str) -> Column:
    t = df.schema[c].dataType.simpleString()
    if t == "boolean":
        return F.when(F.col(c), F.lit("true")).otherwise(F.lit("false"))
    return F.col(c).cast("string")


def profile_top_values(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values per column; ties to the smaller value.

    All columns are unpivoted into (column, value) pairs and counted in one
    aggregate; the top ``k`` per column use a ranked window filtered on the
    bare rank, which Spark limits per partition before the shuffle.
    """
    n = df.count()
    entries = []
    for c in cols:
        t = df.schema[c].dataType.simpleString()
        num = F.col(c).cast("double") if (t in NUMERIC or t == "boolean") else F.lit(None).cast("double")
        txt = F.lit(None).cast("string") if (t in NUMERIC or t == "boolean") else F.col(c).cast("string")
        entries.append(F.struct(
            F.lit(c).alias("column_name"), _value_text(df, c).alias("value"), num.alias("_num"), txt.alias("_txt")
        ))
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("value").isNotNull())
    counted = long.groupBy("column_name", "value", "_num", "_txt").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("_num").asc(), F.col("_txt").asc())
    top = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(
        "column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
        (F.col("count") / F.lit(float(n) if n else 1.0)).alias("share"),
    )


def profile_interactions(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts in a ``bins`` x ``bins`` grid of equal-width bins for each pair of columns.

    One aggregate finds every pair's extremes over its complete rows; one
    grouped count over all pairs gives the cells.
    """
    cols = sorted(cols)
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i + 1:]]
    vals = {c: F.col(c).cast("double") for c in cols}
    aggs = []
    for i, (x, y) in enumerate(pairs):
        ok = _finite(vals[x]) & _finite(vals[y])
        aggs += [F.min(F.when(ok, vals[x])).alias(f"a{i}"), F.max(F.when(ok, vals[x])).alias(f"b{i}"),
                 F.min(F.when(ok, vals[y])).alias(f"c{i}"), F.max(F.when(ok, vals[y])).alias(f"d{i}")]
    ext = df.agg(*aggs).first()

    def bin_of(v, lo, hi):
        if hi == lo:
            return F.lit(0)
        return F.least(F.floor((v - F.lit(lo)) * bins / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")

    cells = []
    for i, (x, y) in enumerate(pairs):
        if ext[f"a{i}"] is None:
            continue
        ok = _finite(vals[x]) & _finite(vals[y])
        cells.append(F.when(ok, F.struct(
            F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
            bin_of(vals[x], ext[f"a{i}"], ext[f"b{i}"]).alias("x_bin"),
            bin_of(vals[y], ext[f"c{i}"], ext[f"d{i}"]).alias("y_bin"),
        )))
    if not cells:
        return df.sparkSession.createDataFrame([], "x_column string, y_column string, x_bin int, y_bin int, rows bigint")
    long = df.select(F.explode(F.array(*cells)).alias("c")).where(F.col("c").isNotNull()).select("c.*")
    return long.groupBy("x_column", "y_column", "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def _complete_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    bad = df.agg(*[F.count(F.when(~_finite(F.col(c).cast("double")), 1)).alias(c) for c in cols]).first().asDict()
    return [c for c in cols if bad[c] == 0]


def _pairwise_pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> dict:
    """Pearson r over pairwise-complete finite rows, one aggregate for all pairs."""
    vals = {}
    aggs = []
    for i, (x, y) in enumerate(pairs):
        vx, vy = F.col(x).cast("double"), F.col(y).cast("double")
        ok = _finite(vx) & _finite(vy)
        xv, yv = F.when(ok, vx), F.when(ok, vy)
        aggs += [F.count(xv).alias(f"n{i}"), F.covar_samp(xv, yv).alias(f"c{i}"),
                 F.stddev_samp(xv).alias(f"sx{i}"), F.stddev_samp(yv).alias(f"sy{i}")]
    if not aggs:
        return vals
    row = df.agg(*aggs).first()
    for i, (x, y) in enumerate(pairs):
        n, cov, sx, sy = row[f"n{i}"], row[f"c{i}"], row[f"sx{i}"], row[f"sy{i}"]
        r = None
        if n is not None and n >= 2 and sx and sy and cov is not None:
            r = 1.0 if x == y else max(-1.0, min(1.0, cov / (sx * sy)))
        vals[(x, y)] = vals[(y, x)] = r
    return vals


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete finite rows; NULL when undefined."""
    cols = list(cols)
    values = _pairwise_pearson(df, [(x, y) for i, x in enumerate(cols) for y in cols[i:]])
    rows = [(x, y, values.get((x, y))) for x in cols for y in cols]
    return df.sparkSession.createDataFrame(rows, "x string, y string, r double")


def average_ranks(df: DataFrame, cols: Sequence[str], bins: int = 1024) -> DataFrame:
    """Each column replaced by its average rank among its finite values (ties share
    the mean rank); other values become NULL.

    All columns are unpivoted and counted per distinct value in one aggregate.
    Ranks are prefix sums over the distinct values, run inside (column, value
    bin) partitions and shifted by the totals of earlier bins (a small table of
    at most ``columns * bins`` rows), then joined back on the value.
    """
    cols = list(cols)
    base = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    ext = base.agg(*[F.min(F.when(_finite(F.col(c)), F.col(c))).alias(f"lo_{c}") for c in cols],
                   *[F.max(F.when(_finite(F.col(c)), F.col(c))).alias(f"hi_{c}") for c in cols]).first()
    entries = []
    for c in cols:
        lo, hi = ext[f"lo_{c}"], ext[f"hi_{c}"]
        if lo is None:
            continue
        width = (hi - lo) or 1.0
        b = F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width) * bins), F.lit(bins - 1)).cast("int")
        entries.append(F.when(_finite(F.col(c)), F.struct(F.lit(c).alias("_c"), F.col(c).alias("_v"), b.alias("_b"))))
    out = base
    if not entries:
        return out.select(*[F.lit(None).cast("double").alias(c) for c in cols])
    long = base.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    counts = long.groupBy("_c", "_b", "_v").agg(F.count(F.lit(1)).alias("_n"))
    counts = reuse(counts)
    totals = counts.groupBy("_c", "_b").agg(F.sum("_n").alias("_t")).collect()
    acc, offsets = {}, []
    for r in sorted(totals, key=lambda r: (r["_c"], r["_b"])):
        offsets.append((r["_c"], r["_b"], acc.get(r["_c"], 0)))
        acc[r["_c"]] = acc.get(r["_c"], 0) + r["_t"]
    off = df.sparkSession.createDataFrame(offsets, "_oc string, _ob int, _off bigint")
    w = Window.partitionBy("_c", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    ranks = ranks.join(F.broadcast(off), (ranks["_c"] == off["_oc"]) & (ranks["_b"] == off["_ob"]), "inner").select(
        "_c", "_v", (F.col("_off") + F.col("_before") + (F.col("_n") + 1) / 2.0).alias("_rank")
    )
    for c in cols:
        rc = ranks.where(F.col("_c") == c).select(F.col("_v").alias(f"_v_{c}"), F.col("_rank").alias(f"_rank_{c}"))
        out = out.join(rc, F.col(c) == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
    return out.select(*[F.col(f"_rank_{c}").alias(c) for c in cols])


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of average ranks for every ordered pair.

    Complete columns are ranked once; a pair involving a column with missing or
    infinite values is ranked again over the rows where both are finite.
    """
    cols = list(cols)
    complete = _complete_columns(df, cols)
    ranked = average_ranks(df, complete) if complete else df
    values = _pairwise_pearson(ranked, [(x, y) for i, x in enumerate(complete) for y in complete[i:]])
    for i, x in enumerate(cols):
        for y in cols[i:]:
            if (x, y) in values:
                continue
            both = df.where(_finite(F.col(x).cast("double")) & _finite(F.col(y).cast("double")))
            pair = [x] if x == y else [x, y]
            values.update(_pairwise_pearson(average_ranks(both, pair), [(x, y)] if x != y else [(x, x)]))
    rows = [(x, y, values.get((x, y), values.get((y, x)))) for x in cols for y in cols]
    return df.sparkSession.createDataFrame(rows, "x string, y string, r double")


def class_histogram(df: DataFrame, col: str, label: str, own_max: bool = False) -> DataFrame:
    """Counts per class in unit bins ``[i - 0.5, i + 0.5)`` from -0.5 up to ``ceil(M) + 0.5``.

    ``M`` is the negative class's maximum for both classes, or with ``own_max``
    each class's own maximum; the last bin is closed and values outside the
    edges are not counted.  Empty bins appear with 0; with ``own_max`` a
    ``density`` column divides by the class's rows inside the edges.
    """
    spark = df.sparkSession
    maxes = {r[0]: r[1] for r in df.groupBy(label).agg(F.max(F.col(col).cast("double"))).collect()}
    grid, classes = [], [False, True]
    top = {}
    for cls in classes:
        m = maxes.get(cls) if own_max else maxes.get(False)
        if m is None or math.isnan(m):
            continue
        last = int(math.ceil(m))
        top[cls] = last
        grid += [(cls, i, i - 0.5, i + 0.5) for i in range(0, last + 1)]
    if not grid:
        return spark.createDataFrame([], "is_fraud boolean, bin int, lower double, upper double, rows bigint" + (", density double" if own_max else ""))
    edges = spark.createDataFrame(grid, f"{label} boolean, bin int, lower double, upper double")
    v = F.col(col).cast("double")
    last_expr = None
    for cls, last in top.items():
        last_expr = F.when(F.col(label) == F.lit(cls), F.lit(last)) if last_expr is None else last_expr.when(F.col(label) == F.lit(cls), F.lit(last))
    binned = df.select(F.col(label), v.alias("_v"), last_expr.alias("_last")).where(F.col("_last").isNotNull())
    binned = binned.withColumn(
        "bin", F.when(F.col("_v") == F.col("_last") + 0.5, F.col("_last")).otherwise(F.floor(F.col("_v") + 0.5).cast("int"))
    ).where((F.col("_v") >= -0.5) & (F.col("_v") <= F.col("_last") + 0.5) & (F.col("bin") <= F.col("_last")))
    counts = binned.groupBy(label, "bin").agg(F.count(F.lit(1)).alias("_n"))
    out = edges.join(counts, [label, "bin"], "left").select(
        label, "bin", "lower", "upper", F.coalesce("_n", F.lit(0)).cast("bigint").alias("rows")
    )
    if own_max:
        w = Window.partitionBy(label)
        total = F.sum("rows").over(w)
        out = out.withColumn("density", F.when(total == 0, F.lit(0.0)).otherwise(F.col("rows") / total))
    return out


def flag_frequencies(df: DataFrame, flags: Sequence[str], label: str) -> DataFrame:
    """Rows and share of false and true per flag and class; absent values give 0."""
    spark = df.sparkSession
    parts = []
    for f in flags:
        counts = df.groupBy(F.col(label).alias("is_fraud"), F.col(f).alias("value")).agg(F.count(F.lit(1)).alias("_n"))
        grid = spark.createDataFrame([(c, v) for c in (False, True) for v in (False, True)], "is_fraud boolean, value boolean")
        joined = grid.join(counts, ["is_fraud", "value"], "left").withColumn("rows", F.coalesce("_n", F.lit(0)).cast("bigint"))
        w = Window.partitionBy("is_fraud")
        total = F.sum("rows").over(w)
        parts.append(joined.select(
            F.lit(f).alias("flag"), "is_fraud", "value", "rows",
            F.when(total == 0, F.lit(0.0)).otherwise(F.col("rows") / total).alias("share"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_frequencies(df: DataFrame, col: str, label: str, name: str | None = None) -> DataFrame:
    """Rows and share per class and category over the categories of both classes; NULLs not counted."""
    spark = df.sparkSession
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(label).alias("is_fraud"), F.col(col).alias("category")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    cats = counts.select("category").distinct()
    cat_rows = [r[0] for r in cats.collect()]
    grid = spark.createDataFrame([(c, v) for c in (False, True) for v in cat_rows], "is_fraud boolean, category string")
    joined = grid.join(counts, ["is_fraud", "category"], "left").withColumn("rows", F.coalesce("_n", F.lit(0)).cast("bigint"))
    total = F.sum("rows").over(Window.partitionBy("is_fraud"))
    return joined.select(
        F.lit(name or col).alias("column_name"), "is_fraud", "category", "rows",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("rows") / total).alias("share"),
    )


def approx_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], rel_error: float = 0.001) -> DataFrame:
    """Quantiles from Spark's Greenwald-Khanna sketch with rank error ``rel_error * n``."""
    res = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).approxQuantile(list(cols), list(qs), rel_error)
    rows = [(c, float(q), v[i] if i < len(v) else None) for c, v in zip(cols, res) for i, q in enumerate(qs)]
    return df.sparkSession.createDataFrame(rows, "column_name string, q double, value double")


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-NULL values, one aggregate for all columns."""
    row = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols]).first()
    return df.sparkSession.createDataFrame([(c, float(row[c])) for c in cols], "column_name string, distinct_estimate double")
