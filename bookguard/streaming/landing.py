"""Landing source streams into exactly-once Parquet tables.

Each stream is read with its declared schema and written by Spark's file sink,
whose commit log makes every micro-batch land exactly once, also after a
restart from the same checkpoint.  Stream folders are keyed by the query name
and the source location, so a restarted run resumes where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from bookguard.session import state_root
from bookguard.sources.schemas import SOURCE_SCHEMAS
from bookguard.sources.tables import source_path


def stream_root(spark: SparkSession, query: str, source_dir: str) -> str:
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_root(spark)}/streams/{query}-{key}"


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams as is; a single file is matched through a glob, as the
    file source watches folders."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.readStream.schema(SOURCE_SCHEMAS[name]).parquet(_stream_path(spark, source_path(source_dir, name)))


def land(spark: SparkSession, stream: DataFrame, root: str, name: str) -> DataFrame:
    """Run ``stream`` into ``root/name`` until the available input is consumed; return the landed rows."""
    path = f"{root}/{name}"
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)


def land_sources(spark: SparkSession, source_dir: str, query: str, names) -> dict[str, DataFrame]:
    root = stream_root(spark, query, source_dir)
    return {n: land(spark, read_stream(spark, source_dir, n), root, n) for n in names}
