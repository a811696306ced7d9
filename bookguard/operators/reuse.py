"""Keeping an intermediate result that several later steps read.

The result is written once to a new folder of the shared state folder and read
back, so a lost executor costs a re-read, and a later call with changed inputs
never meets an old result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bookguard.sources.io import stage_result


def reuse(df: DataFrame) -> DataFrame:
    """Store ``df`` for reuse by several actions."""
    return stage_result(df, "reused")
