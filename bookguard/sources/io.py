"""Durable outputs: stage tables replaced atomically, and append-only run logs.

Everything lives under the shared state folder (``spark.checkpoint.dir``).  A
stage table is a folder of versions; each write goes to a new version folder,
and a version counts only once Spark has committed it (``_SUCCESS`` present),
so a reader never sees a half-written table and a stopped write leaves the
previous version current.  Numbered marker files name the version that is
current, which need not be the newest one.  A run log is one Parquet folder that only ever gets
new files.
"""

from __future__ import annotations

import datetime as dt
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from bookguard.session import state_root


# Folders of intermediate results that this process has written.
_scratch: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def table_root(spark: SparkSession, name: str) -> str:
    return f"{state_root(spark)}/tables/{name}"


def committed_versions(spark: SparkSession, name: str) -> list[str]:
    """Committed version folders of a stage table, oldest first."""
    root = table_root(spark, name)
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory():
            v = st.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS")):
                out.append(v.toString())
    return sorted(out)


def find_version(spark: SparkSession, name: str, fingerprint: str) -> str | None:
    """The newest committed version written for ``fingerprint``, if any."""
    matches = [v for v in committed_versions(spark, name) if v.rsplit("/", 1)[-1].split("__")[-1].startswith(fingerprint)]
    return matches[-1] if matches else None


def _markers(spark: SparkSession, name: str) -> list[str]:
    """Names of the marker files of a stage table, ``<number>__<version folder>``, oldest first."""
    fs, p, _ = _fs(spark, f"{table_root(spark, name)}/_current")
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def current_version(spark: SparkSession, name: str) -> str | None:
    """The version folder that readers of a stage table get, if there is one."""
    markers = _markers(spark, name)
    return f"{table_root(spark, name)}/{markers[-1].split('__', 1)[1]}" if markers else None


def make_current(spark: SparkSession, name: str, path: str) -> None:
    """Let readers of stage table ``name`` get the committed version ``path`` from now on."""
    version = path.rsplit("/", 1)[-1]
    markers = _markers(spark, name)
    if markers and markers[-1].split("__", 1)[1] == version:
        return
    number = int(markers[-1].split("__", 1)[0]) + 1 if markers else 1
    fs, p, _ = _fs(spark, f"{table_root(spark, name)}/_current/{number:012d}__{version}")
    fs.create(p).close()


def materialize(df: DataFrame, name: str, fingerprint: str = "any") -> str:
    """Write ``df`` as the new current version of stage table ``name``; returns its path.

    The version folder is named by write time and the input fingerprint, so a
    restarted run can find a complete result for the same inputs.
    """
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table_root(spark, name)}/v{stamp}__{fingerprint}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    make_current(spark, name, path)
    return path


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Replace stage table ``name`` by ``df`` and return the stored rows."""
    return df.sparkSession.read.parquet(materialize(df, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a stage table."""
    path = current_version(spark, name)
    if path is None:
        raise FileNotFoundError(f"stage table {name} has no committed version")
    return spark.read.parquet(path)


def append_rows(spark: SparkSession, df: DataFrame, log_name: str, path: str | None = None) -> DataFrame:
    """Append ``df`` to a run log and return the rows this call appended.

    The appended rows are tagged with a batch id so they can be read back
    exactly; earlier rows are never rewritten.
    """
    from pyspark.sql import functions as F

    target = path or f"{state_root(spark)}/run_logs/{log_name}"
    batch = uuid.uuid4().hex
    df.withColumn("_batch", F.lit(batch)).write.mode("append").parquet(target)
    return spark.read.parquet(target).where(F.col("_batch") == batch).drop("_batch")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("_batch")


def stage_result(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder of the shared state folder and read it back.

    This cuts the lineage of results that many later jobs read (folds of a
    cross-validation), so their plans stay small and a lost executor costs a
    re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{state_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    _scratch[stored] = path
    return stored


def drop_result(stored: DataFrame) -> None:
    """Free the disk of a result of ``stage_result`` that no later query reads."""
    path = _scratch.pop(stored)
    fs, p, _ = _fs(stored.sparkSession, path)
    fs.delete(p, True)
