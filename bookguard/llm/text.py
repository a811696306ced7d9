"""Helpers that the text operators share inside Arrow tasks.

A word is a maximal run of characters outside ``[\\x20\\x09-\\x0D]``; lower-casing
touches A-Z only.  Nothing here holds more than one block of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a block's texts hold ``limit`` bytes at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    # A worker that waits for its next task gives back what Arrow keeps for reuse.
    batch = None
    pa.default_memory_pool().release_unused()


def doc_key() -> Column:
    """Column doc_id as a key that joins null ids too and puts them last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), np.uint64(0xD1342543DE82EF95), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task and session; 0 for empty strings."""
    strings = strings.cast(pa.large_binary())
    n = len(strings)
    ends = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset : strings.offset + n + 1]
    lengths = np.diff(ends)
    out = np.zeros(n, dtype=np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    data = np.frombuffer(strings.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]
    starts = ends[:-1][full] - ends[0]
    place = np.arange(len(data)) - np.repeat(starts, lengths[full])
    codes = _BYTE_CODES[data] * _powers(int(lengths.max()))[place]
    out[full] = mix(np.add.reduceat(codes, starts) + lengths[full].astype(np.uint64))
    return out


def words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts: their codes, each text's offsets in them, and the distinct words by code."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    full = pc.not_equal(pc.binary_length(flat), 0)
    counted = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = flat.filter(full).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), counted[offsets], coded.dictionary
