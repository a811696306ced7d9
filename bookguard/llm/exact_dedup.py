"""Exact duplicates by composable polynomial fingerprints.

A text is hashed in chunks, side by side, and chunk hashes combine by
length-shifted arithmetic: hash(A + B) = hash(A) + base**len(A) * hash(B).  Texts
with equal fingerprints are then compared chunk by chunk, so a collision never
merges different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookguard.llm.text import blocks, doc_key
from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PRIME = (1 << 31) - 1
BASES = (1_220_703_125, 1_162_261_467)
CHUNK = 1 << 16
COMPARED_CHUNK = 1 << 16


@cache
def _powers(base: int) -> np.ndarray:
    out = np.ones(CHUNK, dtype=np.uint64)
    for k in range(1, CHUNK):
        out[k] = int(out[k - 1]) * base % PRIME
    return out


def chunk_hashes(data: bytes, base: int) -> np.ndarray:
    """The hash of each chunk of ``data``: sum of (byte + 1) * base**place, modulo the prime."""
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    whole = len(codes) // CHUNK * CHUNK
    rows = codes[:whole].reshape(-1, CHUNK) @ _powers(base)
    rest = codes[whole:] @ _powers(base)[: len(codes) - whole]
    return np.append(rows, rest) % np.uint64(PRIME)


def combine(hashes: np.ndarray, base: int) -> int:
    """The hash of the concatenation of whole chunks, the last of any length."""
    shift = pow(base, CHUNK, PRIME)
    out = 0
    for h in hashes[::-1]:
        out = (int(h) + shift * out) % PRIME
    return out


def fingerprint(data: bytes) -> int:
    """62 bits, from two bases."""
    a, b = (combine(chunk_hashes(data, base), base) for base in BASES)
    return a << 31 | b


def _with_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace column text by row_id, fp, size and text_sha256 of the normalised text."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for block in blocks(iter([batch]), "text"):
            plain = [(x or "").encode().translate(None, WHITE_SPACE) for x in block.column("text").to_pylist()]
            made = {
                "row_id": pa.array(range(row, row + len(plain)), pa.int64()),
                "fp": pa.array([fingerprint(x) for x in plain], pa.int64()),
                "size": pa.array([len(x) for x in plain], pa.int64()),
                "text_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in plain]),
            }
            row += len(plain)
            kept = {k: block.column(k) for k in block.schema.names if k != "text"}
            yield pa.RecordBatch.from_pydict(kept | made)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk of each normalised text: fp, size, place, chunk."""
    for block in blocks(batches, "text"):
        for text in block.column("text").to_pylist():
            data = (text or "").encode().translate(None, WHITE_SPACE)
            places = range(0, max(len(data), 1), COMPARED_CHUNK)
            n = len(places)
            yield pa.RecordBatch.from_pydict(
                {
                    "fp": pa.array([fingerprint(data)] * n, pa.int64()),
                    "size": pa.array([len(data)] * n, pa.int64()),
                    "place": pa.array(places, pa.int64()),
                    "chunk": pa.array([data[k : k + COMPARED_CHUNK] for k in places], pa.binary()),
                }
            )


PRINTS = "row_id long, fp long, size long, text_sha256 string"
CLASS = ["fp", "size", "split"]


def _prints(rows: DataFrame) -> DataFrame:
    kept = [f for f in rows.schema.fields if f.name != "text"]
    return rows.mapInArrow(_with_fingerprints, StructType(kept + StructType.fromDDL(PRINTS).fields))


def _repeated(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fingerprints of all rows; the keys of rows that share one; fingerprints that different texts share."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "text")
    prints = stage_result(_prints(rows), "fingerprints")
    shared = prints.groupBy("fp", "size").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = stage_result(shared, "shared-fingerprints")
    keys = stage_result(prints.join(shared, ["fp", "size"], "left_semi").select(doc_key().alias("key")).distinct(), "repeated-keys")
    # Copies agree in every chunk: the least and greatest value of each place are equal, whatever the group's size.
    texts = docs.select("doc_id", "text").join(keys, doc_key() == keys["key"], "left_semi").select("text")
    chunks = texts.mapInArrow(_chunks, "fp long, size long, place long, chunk binary").join(shared, ["fp", "size"], "left_semi")
    spans = chunks.groupBy("fp", "size", "place").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    collided = stage_result(spans.where("low <> high").select("fp", "size").distinct(), "collisions")
    return prints, keys, collided


def _with_classes(prints: DataFrame, collided: DataFrame) -> DataFrame:
    """Column split tells different texts of one fingerprint apart."""
    marked = prints.join(collided.withColumn("collided", F.lit(True)), ["fp", "size"], "left")
    return marked.withColumn("split", F.when(F.col("collided"), F.col("text_sha256")).otherwise("")).drop("collided")


def _preference() -> Column:
    return F.struct((-F.col("n_chars")).alias("n"), doc_key().alias("key"), "row_id")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without white space; null counts as
    empty, and all empty texts are equal.  Of equal texts the longest original
    stays, then the smallest doc_id (a null one comes last), then the first row,
    so exactly one row per group is kept even where whole rows repeat.
    Other columns are ignored.
    """
    prints, _, collided = _repeated(docs)
    rows = _with_classes(prints, collided)
    best = rows.groupBy(*CLASS).agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(_preference().alias("order"), "doc_id")).alias("best"))
    best = stage_result(best.where("group_size > 1"), "groups")
    joined = rows.join(best, CLASS, "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_id") == F.col("best.order.row_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns.

    Rows whose doc_id no copy bears pass through as they are; only the others are
    grouped, and equal texts merge before they are shuffled.
    """
    _, keys, collided = _repeated(docs)
    unique = docs.join(keys, doc_key() == keys["key"], "left_anti")
    repeated = docs.join(keys, doc_key() == keys["key"], "left_semi")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole")
    rows = repeated.select(whole, F.col("doc_id").cast("long"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "text")
    rows = _with_classes(_prints(rows), collided)
    kept = rows.groupBy(*CLASS).agg(F.min_by("whole", _preference()).alias("whole")).select("whole.*")
    return unique.unionByName(kept)


def find_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts in the table ``documents``."""
    return find_copies(read_source(spark, source_dir, "documents"))
