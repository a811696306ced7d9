"""Shards of bounded size by extendible hashing.

A shard is a prefix of hash bits.  Only a shard over the byte limit is split on
another bit, so a skewed key deepens the directory in its own place alone.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.session import state_root
from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source

SHARD_BYTES = 64 << 20
# Bits read at once below the expected depth; a leaf then holds a small part of a shard.
SPARE_BITS = 6


def _bits(hashed: Column, n: int) -> Column:
    return F.substring(F.lpad(F.bin(hashed), 64, "0"), 1, n)


def assign_shards(docs: DataFrame, key: str = "doc_id", limit: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``docs`` (key, text): doc (all its columns), n_bytes, shard, depth, shard_bytes, shard_rows.

    Rows of one key stay together until their shard is too large; then bits of a
    row's own hash split them.  A shard exceeds ``limit`` bytes of text only if it
    is a single row.  Null texts have no bytes; null keys are one key.

    ``docs`` is read several times and must give the same rows each time.  Only rows
    of keys that are too large for one shard are stored on the way.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    total = docs.agg(F.sum(size)).first()[0] or 0
    bits = min(48, max(0, math.ceil(math.log2(max(total / limit, 1)))) + SPARE_BITS)
    rows = docs.select(F.struct("*").alias("doc"), size.alias("n_bytes"), _bits(F.xxhash64(F.col(key)), bits).alias("leaf"))
    depth, level, done = 0, 0, None
    while True:
        leaves = stage_result(rows.groupBy("leaf").agg(F.sum("n_bytes").alias("b"), F.count(F.lit(1)).alias("n")), "leaves")
        directory = stage_result(_directory(leaves, depth, limit), "directory")
        now = rows.join(directory, "leaf").select("doc", "n_bytes", "shard", "depth", "shard_bytes", "shard_rows")
        done = now if done is None else done.unionByName(now)
        if leaves.join(directory, "leaf", "left_anti").isEmpty():
            return done
        rest = rows.join(directory, "leaf", "left_anti")
        if not level:
            # Stored, so that a row keeps its number.
            rest = stage_result(rest.withColumn("row", F.monotonically_increasing_id()), "rows-of-large-keys")
        depth, level = bits + 1, level + 1
        more = _bits(F.xxhash64(F.lit(level), "row"), 8)
        rows, bits = rest.withColumn("leaf", F.concat("leaf", more)), bits + 8


def _directory(leaves: DataFrame, depth: int, limit: int) -> DataFrame:
    """The shard of each leaf (leaf, bytes b, rows n): its shortest prefix of ``depth`` bits or more within the limit.

    Leaves that are too large themselves are left out.
    """
    prefixes = leaves.select("leaf", "b", "n", F.explode(F.sequence(F.lit(depth), F.length("leaf"))).alias("depth"))
    prefixes = prefixes.withColumn("shard", F.substring("leaf", F.lit(1), F.col("depth")))
    sizes = prefixes.groupBy("shard").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
    fitting = sizes.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    found = prefixes.join(fitting, "shard").groupBy("leaf").agg(F.min(F.struct("depth", "shard", "shard_bytes", "shard_rows")).alias("at"))
    return found.select("leaf", "at.*")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", limit: int = SHARD_BYTES) -> str:
    """Write ``docs`` to the new folder ``path``, one folder of Parquet files per shard; returns the name of the shard column.

    The column is called shard, with underscores added if ``docs`` has one of that name.
    """
    name, taken = "shard", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    # A lone shard has no bits, and a folder needs a name.
    placed = assign_shards(docs, key, limit).select("doc.*", F.concat(F.lit("s"), "shard").alias(name))
    placed.repartition(name).write.partitionBy(name).parquet(path)
    return name


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the table ``documents`` in shards and lists its rows as stored: doc_id, n_bytes, text_crc32, shard."""
    path = f"{state_root(spark)}/shards/{uuid.uuid4().hex}"
    docs = read_source(spark, source_dir, "documents")
    shard = write_shards(docs, path)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    # Without rows there are no files to read a schema from.
    stored = spark.read.schema(docs.schema.add(shard, "string")).parquet(path)
    return stored.select("doc_id", n_bytes, F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.col(shard).alias("shard"))
