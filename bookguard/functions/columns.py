"""Scalar expressions used by the stages.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(payload: ColumnOrName) -> Column:
    """Parse a JSON text into a variant; NULL when the text does not parse."""
    return F.try_parse_json(_col(payload))


def json_string(payload: ColumnOrName, path: str, parsed: bool = False) -> Column:
    """Read one JSON path as text.

    ``path`` is dotted (``body.holder.name``) and case-sensitive.  The result is
    NULL when the payload is NULL or unparsable, a key is missing, a step meets
    an array, or the value is JSON null.  Strings come back unescaped; booleans as
    ``true``/``false``; numbers in their shortest decimal form.
    """
    variant = _col(payload) if parsed else parse_json(payload)
    text = F.try_variant_get(variant, "$." + path, "string")
    # Numbers written with an exponent are read as doubles, whose text is like 1000.0 or 1.0E-7.
    value = F.try_variant_get(variant, "$." + path, "variant")
    is_double = text.rlike(r"^-?[0-9]+\.([0-9]+E-?[0-9]+|0)$") & (F.schema_of_variant(value) == "DOUBLE")
    return F.when(is_double, _plain_decimal(text)).otherwise(text)


def _plain_decimal(text: Column) -> Column:
    """The text of a double without exponent, trailing zeros or a bare decimal point."""
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "^-", ""), r"\.0$", "")
    exponent = F.when(text.contains("E"), F.substring_index(text, "E", -1).try_cast("int")).otherwise(F.lit(0))
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    places = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), places - F.length(digits)))
    split = F.concat(F.substring(digits, F.lit(1), places), F.lit("."), F.substring(digits, places + 1, F.length(digits)))
    plain = F.when(places <= 0, below_one).when(places >= F.length(digits), whole).otherwise(split)
    return F.concat(sign, plain)


def default_if_null(c: ColumnOrName, fallback) -> Column:
    """``c``, or ``fallback`` (a literal or a column) when ``c`` is NULL."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.coalesce(_col(c), fb)


def zero_if_null(c: ColumnOrName) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def missing_flag(c: ColumnOrName, text: str = "No Check Rate") -> Column:
    """``text`` when ``c`` is NULL, else the empty string; never NULL."""
    return F.when(_col(c).isNull(), F.lit(text)).otherwise(F.lit(""))


def normalize_key(c: ColumnOrName, old: str = "|", new: str = "-") -> Column:
    """Rewrite every literal ``old`` separator of an id as ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def prefix_flag(c: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """True when the upper-cased value starts with one of ``prefixes``; NULL is false."""
    upper = F.upper(_col(c))
    cond = None
    for p in prefixes:
        term = upper.startswith(p)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def membership_flag(c: ColumnOrName, values: Iterable[str]) -> Column:
    """True when the value is in ``values``; NULL is false."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def shift_hours(c: ColumnOrName, hours: int) -> Column:
    """Add a signed number of hours to a timestamp."""
    return _col(c) + F.make_dt_interval(hours=F.lit(hours))


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp, as bigint."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def canonical_id(c: ColumnOrName) -> Column:
    """The plain base-10 text of an integer id, so it can match text keys."""
    return _col(c).cast("bigint").cast("string")


def divide_or_zero(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` as double, 0 when ``b`` is 0 or NULL."""
    bb = _col(b)
    return F.when(bb.isNull() | (bb == 0), F.lit(0.0)).otherwise(
        F.try_divide(_col(a).cast("double"), bb.cast("double"))
    )


def relative_deviation(x: ColumnOrName, baseline: ColumnOrName) -> Column:
    """``(x - baseline) / baseline``; 0 when either is NULL or the baseline is 0."""
    xx, bb = _col(x).cast("double"), _col(baseline).cast("double")
    return F.coalesce(F.try_divide(xx - bb, F.nullif(bb, F.lit(0.0))), F.lit(0.0))
