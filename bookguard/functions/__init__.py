"""Column functions: each takes and returns a ``pyspark.sql.Column``."""

from bookguard.functions.columns import (
    canonical_id,
    default_if_null,
    divide_or_zero,
    epoch_micros,
    json_string,
    membership_flag,
    missing_flag,
    normalize_key,
    parse_json,
    prefix_flag,
    relative_deviation,
    shift_hours,
    zero_if_null,
)

__all__ = [
    "canonical_id",
    "default_if_null",
    "divide_or_zero",
    "epoch_micros",
    "json_string",
    "membership_flag",
    "missing_flag",
    "normalize_key",
    "parse_json",
    "prefix_flag",
    "relative_deviation",
    "shift_hours",
    "zero_if_null",
]
