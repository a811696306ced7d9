"""Running sums over keys of any size.

Rows are dealt to tasks by ranges of key and order, so a busy key spans several
tasks.  Each part sums its own rows and is shifted by the totals of the parts
before it.  At most one key continues into each part, so there are no more such
totals than parts, and they travel to all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookguard.operators.reuse import reuse


def _dealt(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df``, stored in ranges of ``keys`` and ``order`` that ``_part`` numbers."""
    return reuse(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))


def _carry(rows: DataFrame, parts: DataFrame, group: Sequence[str], total: Column, out: str, few: bool) -> DataFrame:
    """Add to ``out`` the ``total`` of the same ``group`` in all parts before the row's own; ``few`` such totals travel to all tasks."""
    totals = parts.groupBy("_part", *group).agg(total.alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_carried", F.sum("_total").over(earlier)).where("_carried is not null")
    carried = carried.select(F.col("_part").alias("_in"), *[F.col(k).alias(f"_of_{k}") for k in group], "_carried")
    same = [F.col("_part") == F.col("_in"), *[F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in group]]
    joined = rows.join(F.broadcast(carried) if few else carried, same, "left")
    return joined.select(*[c for c in rows.columns if c != out], (F.col(out) + F.coalesce("_carried", F.lit(0))).alias(out))


def running_sum(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up to and including this one.

    Rows that agree in ``keys`` and ``order`` are added one after the other, in any order.  NULL keys are
    equal to each other.
    """
    order = [order] if isinstance(order, str) else list(order)
    parts = _dealt(df, keys, order)
    within = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parts.withColumn(out, F.sum(value).over(within))
    return _carry(summed, parts, keys, F.sum(value), out, few=True).select(*df.columns, out)


def row_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], outs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add each column of ``outs``: how many rows that agree in ``keys`` and in its further columns come before this one in ``order``.

    The rows are dealt by ``keys`` and ``order`` once for all columns.
    """
    parts = rows = _dealt(df, keys, order)
    for out, further in outs.items():
        within = Window.partitionBy("_part", *keys, *further).orderBy(*order)
        rows = rows.withColumn(out, F.row_number().over(within).cast("bigint") - 1)
    for out, further in outs.items():
        rows = _carry(rows, parts, [*keys, *further], F.count(F.lit(1)), out, few=not further)
    return rows.select(*df.columns, *outs)
