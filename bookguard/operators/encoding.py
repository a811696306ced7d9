"""Categorical encodings with a vocabulary fixed at fit time.

The distinct values of the column are read once: indicator columns need their
names, and codes are joined to the rows by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_values(df: DataFrame, col: str) -> list:
    """Sorted distinct non-NULL values of ``col`` (code-point order for text)."""
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().collect()
    values = [r[0] for r in rows]
    if values and isinstance(values[0], str):
        return sorted(values, key=lambda v: v.encode("utf-8"))
    return sorted(values)


def one_hot(df: DataFrame, col: str, categories: Sequence | None = None, prefix: str | None = None) -> DataFrame:
    """Replace ``col`` with one 0/1 column per category, named ``<prefix>_<value>``.

    No category is dropped; a NULL or unseen value gives all zeros.  The new
    columns come after the others, in category order.
    """
    cats = list(categories) if categories is not None else category_values(df, col)
    pre = prefix or col
    others = [c for c in df.columns if c != col]
    return df.select(
        *others, *[F.col(col).eqNullSafe(F.lit(v)).cast("int").alias(f"{pre}_{v}") for v in cats]
    )


def label_encode(df: DataFrame, col: str, categories: Sequence | None = None, out: str | None = None) -> DataFrame:
    """Replace ``col`` by its 0-based position among the sorted categories, in place."""
    cats = list(categories) if categories is not None else category_values(df, col)
    kind = df.schema[col].dataType.simpleString()
    codes = df.sparkSession.createDataFrame(list(zip(cats, range(len(cats)))), f"_category {kind}, _code int")
    coded = df.join(codes, df[col] == codes["_category"], "left")
    name = out or f"{col}_code"
    return coded.select(*[F.col("_code").alias(name) if c == col else df[c] for c in df.columns])


def impute(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of ``cols``: numbers with the mean, other types with the most frequent value.

    Statistics come from ``fit_on`` (the training rows) when given; ties of the
    most frequent value go to the smallest value.  Filled numbers are doubles, so a
    column of integers keeps its exact mean.  One aggregate computes every
    mean; each mode is a grouped count over one column.
    """
    src = fit_on if fit_on is not None else df
    numeric = [c for c in cols if df.schema[c].dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")]
    other = [c for c in cols if c not in numeric]
    fills: dict = {}
    if numeric:
        means = src.agg(*[F.avg(c).alias(c) for c in numeric]).first()
        fills.update({c: means[c] for c in numeric if means[c] is not None})
    for c in other:
        top = (
            src.where(F.col(c).isNotNull()).groupBy(c).count()
            .orderBy(F.col("count").desc(), F.col(c).asc()).limit(1).collect()
        )
        if top:
            fills[c] = top[0][0]
    out = []
    for c in df.columns:
        if c in fills:
            dtype = "double" if c in numeric else df.schema[c].dataType
            out.append(F.coalesce(F.col(c).cast(dtype), F.lit(fills[c]).cast(dtype)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
