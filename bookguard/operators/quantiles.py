"""Exact quantiles of columns of any length.

A wanted rank is searched between two values.  Each round picks pivots near the rank
with a quantile sketch of the values between them, counts the rows below and at every
pivot, and moves the two values closer.  Rounds shrink the range by three orders of
magnitude, a frequent value ends its search as soon as it is a pivot, and tasks pass on
sketches and counts only.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 5000


@dataclass(frozen=True)
class _Range:
    """The values of a column above ``low`` and under ``high``; ``start`` values lie before them, ``end`` is the rank after them."""

    column: str
    low: float | None
    high: float | None
    start: int
    end: int

    def holds(self, value: Column) -> Column:
        inside = value.isNotNull()
        if self.low is not None:
            inside &= value > F.lit(self.low)
        return inside if self.high is None else inside & (value < F.lit(self.high))


def _pivots(rows: DataFrame, values: Mapping[str, Column], ranges: Mapping[_Range, set[int]]) -> dict[str, list[float]]:
    """Values of each column near the wanted ranks of its ranges, and a little to both sides."""
    sketches = []
    for r, ranks in ranges.items():
        size = r.end - r.start
        shares = {(k - r.start + 1) / size + side * 2 / SKETCH_ACCURACY for k in ranks for side in (-1, 0, 1)}
        shares = sorted({min(1.0, max(0.0, s)) for s in shares})
        sketches.append(F.percentile_approx(F.when(r.holds(values[r.column]), values[r.column]), shares, SKETCH_ACCURACY))
    found: dict[str, list[float]] = {}
    for r, pivots in zip(ranges, rows.agg(*[s.alias(f"_{i}") for i, s in enumerate(sketches)]).first()):
        found.setdefault(r.column, []).extend(pivots)
    # Not-a-number sorts last, as it does in Spark, and is kept once.
    return {c: sorted({("nan" if math.isnan(p) else p + 0.0): p for p in ps}.values(), key=lambda p: (math.isnan(p), p)) for c, ps in found.items()}


def _slot(value: Column, pivots: Sequence[float]) -> Column:
    points = F.array(*[F.lit(p) for p in pivots])
    return F.size(F.filter(points, lambda p: p < value)) + F.size(F.filter(points, lambda p: p <= value))


def _counts(rows: DataFrame, values: Mapping[str, Column], pivots: Mapping[str, list[float]]) -> dict[str, list[int]]:
    """Rows per slot of each column: slot ``2 i`` lies under pivot ``i`` and above the one before, slot ``2 i + 1`` equals it."""
    cells = []
    for c, ps in pivots.items():
        cells.append(F.struct(F.lit(c).alias("column"), F.when(values[c].isNotNull(), _slot(values[c], ps)).alias("slot")))
    counted = rows.select(F.explode(F.array(*cells)).alias("_c")).where("_c.slot is not null").groupBy("_c.column", "_c.slot").count()
    out = {c: [0] * (2 * len(ps) + 1) for c, ps in pivots.items()}
    for column, slot, n in counted.collect():
        out[column][slot] = n
    return out


def values_at_ranks(rows: DataFrame, values: Mapping[str, Column], ranks: Mapping[str, set[int]], sizes: Mapping[str, int]) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank of each column's sorted non-NULL values."""
    found: dict[tuple[str, int], float] = {}
    ranges = {_Range(c, None, None, 0, sizes[c]): set(ks) for c, ks in ranks.items() if ks}
    while ranges:
        pivots = _pivots(rows, values, ranges)
        counts = _counts(rows, values, pivots)
        narrower: dict[_Range, set[int]] = {}
        for old, wanted in ranges.items():
            points, before = pivots[old.column], 0
            for slot, n in enumerate(counts[old.column]):
                for k in (k for k in wanted if before <= k < before + n):
                    if slot % 2:
                        found[old.column, k] = points[slot // 2]
                        continue
                    # Pivots of the column's other ranges may lie outside this one.
                    low = (points[slot // 2 - 1], before) if slot else (None, 0)
                    high = (points[slot // 2], before + n) if slot // 2 < len(points) else (None, sizes[old.column])
                    low = low if low[1] > old.start or old.low is None else (old.low, old.start)
                    high = high if high[1] < old.end or old.high is None else (old.high, old.end)
                    narrower.setdefault(_Range(old.column, low[0], high[0], low[1], high[1]), set()).add(k)
                before += n
        ranges = narrower
    return found


def exact_quantiles(rows: DataFrame, values: Mapping[str, Column], shares: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of each named value at ``shares``, interpolated between the two nearest ranks; NULLs do not count.

    Results equal ``percentile``; a value without rows gives NULLs.  ``rows`` is read a few times, so store it first
    if it is costly to compute.
    """
    values = {c: v.cast("double") for c, v in values.items()}
    sizes = rows.agg(*[F.count(v).alias(f"_{i}") for i, v in enumerate(values.values())]).first()
    sizes = dict(zip(values, sizes))
    places = {c: [q * (n - 1) for q in shares] for c, n in sizes.items() if n}
    ranks = {c: {k for p in ps for k in (math.floor(p), math.ceil(p))} for c, ps in places.items()}
    at = values_at_ranks(rows, values, ranks, sizes)

    def quantile(c: str, place: float) -> float:
        k = math.floor(place)
        low, high = at[c, k], at[c, math.ceil(place)]
        return low if low == high else (k + 1 - place) * low + (place - k) * high

    return {c: [quantile(c, p) for p in places[c]] if c in places else [None] * len(shares) for c in values}
