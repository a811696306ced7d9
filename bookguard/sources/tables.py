"""Scanning source tables.

Each source is one Parquet dataset named ``<name>.parquet`` under a source
folder.  The declared schema is applied at read time, so a projection or a
filter placed later in the plan reaches the Parquet scan as ``ReadSchema`` and
``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookguard.sources.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw source with its declared schema."""
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(source_path(source_dir, name))


class Sources:
    """Lazy access to the raw sources of one folder: ``Sources(spark, d).booking_log``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)
