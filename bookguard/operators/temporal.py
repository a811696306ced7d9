"""Point-in-time operators over event logs.

These answer "what did the log look like at the time of this booking?"
without a join that pairs every booking with every event:

* ``trailing_event_count`` (an interval join) counts events in ``[t - w, t]``.
* ``asof_active_days`` (an as-of join) counts distinct login days up to ``t``.

Both union the bookings with marker rows derived from the events and take one
running sum.  Events at exactly ``t`` count.  The interval count deals its rows
to tasks by ranges of key and time, and the as-of count sums over days, not events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookguard.functions import epoch_micros
from bookguard.operators.running import running_sum

HOUR_US = 3_600_000_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``; ``order`` must end in a unique tie-breaker.

    Filtering on the bare row number lets Spark apply a per-partition group
    limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_seen(df: DataFrame, key: str, ts: str, out: str = "first_seen") -> DataFrame:
    """Earliest ``ts`` per non-NULL ``key``; a partial aggregate, so hot keys combine map-side."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ts).alias(out))


def trailing_event_count(
    bookings: DataFrame,
    events: DataFrame,
    booking_key: str,
    booking_ts: str,
    event_key: str,
    event_ts: str,
    out: str,
    window_hours: int = 24,
) -> DataFrame:
    """Add ``out``: events of the same key with ``t - window <= ts <= t``, 0 if none.

    Every event becomes two markers, +1 at ``ts`` and -1 just after
    ``ts + window``; the running sum of markers up to ``t`` is the count.
    Markers of one instant are added up first, and a busy key's bookings and
    markers span several tasks.
    """
    window_us = int(window_hours) * HOUR_US
    cols = bookings.columns
    b = bookings.withColumn("_k", F.col(booking_key).cast("string"))
    b_none = b.where(F.col("_k").isNull()).select(*cols, F.lit(0).cast("bigint").alias(out))
    b = b.where(F.col("_k").isNotNull()).select("*", epoch_micros(booking_ts).alias("_t"), F.lit(True).alias("_asks"), F.lit(0).cast("bigint").alias("_delta"))
    at = epoch_micros(event_ts)
    markers = F.array(F.struct(at.alias("_t"), F.lit(1).alias("_d")), F.struct((at + window_us + 1).alias("_t"), F.lit(-1).alias("_d")))
    e = events.where(F.col(event_key).isNotNull()).select(F.col(event_key).cast("string").alias("_k"), F.explode(markers).alias("_m"))
    e = e.groupBy("_k", F.col("_m._t").alias("_t"), F.lit(False).alias("_asks")).agg(F.sum("_m._d").alias("_delta"))
    # At one instant the markers come before the bookings that count them.
    counted = running_sum(b.unionByName(e, allowMissingColumns=True), ["_k"], ["_t", "_asks"], "_delta", "_running")
    result = counted.where("_asks").select(*cols, F.col("_running").cast("bigint").alias(out))
    return result.unionByName(b_none)


def asof_active_days(
    bookings: DataFrame,
    successes: DataFrame,
    booking_key: str,
    booking_addr: str,
    booking_ts: str,
    event_key: str,
    event_addr: str,
    event_ts: str,
    out: str,
) -> DataFrame:
    """Add ``out``: distinct calendar days of events of the same key and address up
    to ``t``, minus 1; NULL when there is none or the key or address is NULL.

    Events and bookings are reduced to one row per key, address and day, with the
    day's first event.  For a booking on day ``d`` the answer is the number of event
    days before ``d`` plus one when day ``d``'s first event is at or before ``t``.
    No window or join holds a whole busy key.
    """
    cols = bookings.columns
    b = bookings.withColumn("_k", F.col(booking_key).cast("string")).withColumn("_a", F.col(booking_addr))
    missing = F.col("_k").isNull() | F.col("_a").isNull()
    b_none = b.where(missing).select(*cols, F.lit(None).cast("bigint").alias(out))
    b = b.where(~missing).withColumn("_date", F.to_date(F.col(booking_ts)))

    day = ["_k", "_a", "_date"]
    events = successes.where(F.col(event_key).isNotNull() & F.col(event_addr).isNotNull()).select(
        F.col(event_key).cast("string").alias("_k"), F.col(event_addr).alias("_a"), F.to_date(F.col(event_ts)).alias("_date"),
        F.col(event_ts).alias("_at"), F.lit(1).alias("_active"), F.lit(False).alias("_asks"),
    )
    asked = b.select(*day, F.lit(0).alias("_active"), F.lit(True).alias("_asks"))
    days = events.unionByName(asked, allowMissingColumns=True).groupBy(*day).agg(
        F.min("_at").alias("_first"), F.max("_active").alias("_active"), F.max("_asks").alias("_asks")
    )
    earlier = Window.partitionBy("_k", "_a").orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.withColumn("_before", F.sum("_active").over(earlier)).where("_asks").select(*day, "_before", "_first")
    total = F.coalesce(F.col("_before"), F.lit(0)) + F.when(F.col("_first") <= F.col(booking_ts), 1).otherwise(0)
    result = b.join(before, day, "left").select(*cols, F.when(total > 0, total - 1).cast("bigint").alias(out))
    return result.unionByName(b_none)


def active_day_index(
    logins: DataFrame, key: str, addr: str, ts: str, out: str = "day_index"
) -> DataFrame:
    """Zero-based dense rank of each row's calendar day within (key, addr).

    The distinct days are ranked on their own (at most one row per key,
    address and day), then joined back on the day, so no window holds all
    logins of a busy key.  NULL keys form one group.
    """
    rows = logins.withColumn("_date", F.to_date(F.col(ts)))
    days = rows.select(key, addr, "_date").distinct()
    w = Window.partitionBy(key, addr).orderBy("_date")
    ranked = days.select(
        F.col(key).alias("_rk"), F.col(addr).alias("_ra"), F.col("_date").alias("_rd"),
        (F.row_number().over(w) - 1).cast("bigint").alias(out),
    )
    cond = [rows[key].eqNullSafe(ranked["_rk"]), rows[addr].eqNullSafe(ranked["_ra"]), rows["_date"] == ranked["_rd"]]
    return rows.join(ranked, cond, "inner").select(*[rows[c] for c in logins.columns], ranked[out])
