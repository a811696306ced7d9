"""Removal of passages that occur more than once, by prefix doubling over sampled positions.

A suffix array ranks the positions of all texts by ever longer prefixes.  Ranking
every position takes many times the size of the texts, so only some are ranked
here: of the positions in each window, the one whose first bytes have the least
hash.  The choice depends on the window's bytes alone, so equal passages have their
sampled positions in equal places, and each passage as long as the threshold has one.

1. A position's first rank is the fingerprint of the longest prefix that lies in
   every passage it can stand for.  A position whose rank is unique drops out: no
   passage that it belongs to can repeat.
2. The others are ranked again past the threshold, by the whole stretch that their
   passages cover.
3. Where such a stretch is unique although the first rank is not, a repeated passage
   begins or ends nearby, and its strings are ranked one by one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.llm.text import blocks, mix
from bookguard.sources.io import drop_result, stage_result
from bookguard.sources.tables import read_source

THRESHOLD = 200
# Sampled positions are at most this far apart.
WINDOW = 64
# Bytes whose hash decides between the positions of a window.
CHOICE = 32
DOC = ["doc_id", "check"]
# Bits of the sketches that tell most rows without a partner from the others: four megabytes each.
SKETCH_BITS = 1 << 25

_ODD = 0xD1342543DE82EF95
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_tables: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the fingerprints' base, and of its inverse; kept for later calls."""
    if not _tables or len(_tables[0]) < n:
        _tables[:] = [np.full(n, base, dtype=np.uint64) for base in (_ODD, pow(_ODD, -1, 2**64))]
        for t in _tables:
            t[0] = 1
            np.multiply.accumulate(t, out=t)
    return _tables[0], _tables[1]


class Fingerprints:
    """Fingerprints of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))

    def of_all(self, length: int) -> np.ndarray:
        """Of the ``length`` bytes at every position."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def sample(data: np.ndarray, ends: np.ndarray, prints: Fingerprints, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sampled positions of texts that lie end to end, none shorter than ``threshold``.

    Returns for each position the position, and the first and last start of a string
    of ``threshold`` bytes whose first window it is chosen from.
    """
    key = prints.of_all(CHOICE) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(data) - CHOICE + 1, dtype=np.uint64)
    step = 1
    while step < WINDOW:
        key[:-step] = np.minimum(key[:-step], key[step:])
        step *= 2
    sizes = np.diff(ends, prepend=0)
    starts = np.flatnonzero(np.arange(ends[-1]) + np.repeat(threshold - ends, sizes) <= 0)
    least = (key[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    runs = np.flatnonzero(np.diff(least, prepend=-1))
    return least[runs], starts[runs], np.append(starts[runs[1:] - 1], starts[-1])


def _texts(block: pa.RecordBatch, threshold: int) -> tuple[list[int], list[bytes]]:
    data = [(t or "").encode() for t in block.column("text").to_pylist()]
    rows = [k for k, d in enumerate(data) if len(d) >= threshold]
    return rows, [data[k] for k in rows]


def _sampler(threshold: int) -> Callable:
    """The sampled positions of each text, with their first ranks and the fingerprints of all that their strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows, texts = _texts(block, threshold)
            if not texts:
                continue
            data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
            prints = Fingerprints(data)
            place, first, last = sample(data, ends, prints, threshold)
            text = np.searchsorted(ends, place, "right")
            begin = (ends - np.diff(ends, prepend=0))[text]
            check = np.array([zlib.crc32(t) for t in texts])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": block.column("doc_id").take(pa.array(np.array(rows)[text])),
                    "check": pa.array(check[text]),
                    "place": pa.array((place - begin).astype(np.int32)),
                    "first": pa.array((place - first).astype(np.int16)),
                    "last": pa.array((place - last).astype(np.int16)),
                    "rank": pa.array(prints.of(place, place + threshold - WINDOW + 1).view(np.int64)),
                    "span": pa.array(prints.of(first, last + threshold).view(np.int64)),
                }
            )

    return run


def _comparer(threshold: int) -> Callable:
    """The fingerprint of each string that starts near the wanted positions of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            for k, text in enumerate(block.column("text").to_pylist()):
                near = block.column("near")[k].values
                place, first, last, alone = (near.field(c).to_numpy(zero_copy_only=False) for c in ("place", "first", "last", "alone"))
                sizes = (first - last + 1).astype(np.int64)
                starts = np.repeat(place - first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                prints = Fingerprints(np.frombuffer(text.encode(), np.uint8))
                names = prints.of(starts, starts + threshold)
                n = len(starts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": block.column("doc_id").take(pa.array(np.full(n, k))),
                        "check": block.column("check").take(pa.array(np.full(n, k))),
                        "start": pa.array(starts.astype(np.int32)),
                        "alone": pa.array(np.repeat(alone, sizes)),
                        "name": pa.array(names.view(np.int64)),
                    }
                )

    return run


def _sketched(rows: DataFrame, partners: DataFrame, by: list[str]) -> DataFrame:
    """Add ``named``: false only for rows without a partner.

    A sketch of bounded size names the keys of ``partners``, and some others.  It
    travels to all tasks, so that most rows without a partner need not be moved.
    """
    bit = F.pmod(F.xxhash64(*by), F.lit(SKETCH_BITS))
    word, mask = F.shiftright("bit", 6).cast("int").alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("mask")
    sketch = partners.select(bit.alias("bit")).select(word, mask).groupBy("word").agg(F.bit_or("mask").alias("marks"))
    marked = rows.withColumn("bit", bit).select(*rows.columns, word, mask).join(F.broadcast(sketch), "word", "left")
    return marked.select(*rows.columns, F.coalesce(F.col("marks").bitwiseAND(F.col("mask")) != 0, F.lit(False)).alias("named"))


def _join(docs: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts (doc_id, check, text) with the lists of their documents, and texts that have none."""
    marked = _sketched(docs, lists, DOC)
    named = marked.where("named").drop("named")
    renamed = lists.withColumnsRenamed({c: f"list_{c}" for c in DOC})
    joined = named.join(renamed, [named[c].eqNullSafe(renamed[f"list_{c}"]) for c in DOC], "left").drop(*[f"list_{c}" for c in DOC])
    return joined, marked.where("not named").drop("named")


def repeated_starts(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Where strings of ``threshold`` bytes in ``docs`` (doc_id, check, text) start that also start elsewhere.

    Columns: doc_id, check (of the text), first and last (of a run of starts).
    """
    if threshold < WINDOW + CHOICE:
        raise ValueError(f"passages of {threshold} bytes are too short to hold a sampled position")
    columns = "doc_id long, check long, place int, first short, last short, rank long, span long"
    samples = stage_result(docs.select("doc_id", "text").mapInArrow(_sampler(threshold), columns), "sampled-positions")
    repeated = samples.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Stored sides let Spark split the rows of a very frequent key.
    repeated = stage_result(repeated, "repeated-ranks")
    left = stage_result(_sketched(samples, repeated, ["rank"]).where("named").drop("named").join(repeated, "rank", "left_semi"), "repeated-positions")
    drop_result(samples)
    spans = left.groupBy("rank", "span", "first", "last").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*DOC, "place")).alias("bearer"))
    spans = stage_result(spans, "spans")
    whole = left.join(spans.where("n > 1"), ["rank", "span", "first", "last"], "left_semi")
    whole = whole.select(*DOC, (F.col("place") - F.col("first")).alias("first"), (F.col("place") - F.col("last")).alias("last"))
    # A lone span can share strings with the other spans of its rank; of each of these, one bearer is compared.
    mixed = spans.groupBy("rank").agg(F.count(F.lit(1)).alias("spans"), F.min("n").alias("least")).where("spans > 1 and least = 1")
    near = spans.join(mixed, "rank", "left_semi").select("bearer.*", "first", "last", (F.col("n") == 1).alias("alone"))
    near = stage_result(near.groupBy(*DOC).agg(F.collect_list(F.struct("place", "first", "last", "alone")).alias("near")), "edges")
    edges = _join(docs, near)[0].where("near is not null")
    strings = edges.select(*DOC, "text", "near").mapInArrow(_comparer(threshold), "doc_id long, check long, start int, alone boolean, name long")
    strings = stage_result(strings, "edge-strings")
    twice = strings.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.bool_or("alone").alias("alone")).where("n > 1 and alone").select("name")
    twice = stage_result(twice, "repeated-strings")
    single = strings.where("alone").join(twice, "name", "left_semi").select(*DOC, F.col("start").alias("first"), F.col("start").alias("last"))
    return whole.unionByName(single)


def _remover(threshold: int) -> Callable:
    """Cut the repeated passages out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            out = []
            for text, runs in zip(block.column("text").to_pylist(), block.column("runs"), strict=True):
                data, kept, end, spans = (text or "").encode(), [], 0, 0
                if runs.is_valid:
                    first, last = (runs.values.field(c).to_numpy() for c in ("first", "last"))
                    for start, stop in sorted(zip(first.tolist(), (last + threshold).tolist(), strict=True)):
                        if start > end or not spans:
                            kept.append(data[end:start])
                            spans += 1
                        end = max(end, stop)
                kept = b"".join([*kept, data[end:]])
                out.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            made = {c: pa.array(v) for c, v in zip(names, zip(*out, strict=True), strict=True)}
            yield pa.RecordBatch.from_pydict({"doc_id": block.column("doc_id")} | made)

    return run


def remove_repeats(docs: DataFrame, threshold: int = THRESHOLD, with_text: bool = True) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) without the bytes of its repeated passages.

    Every byte goes that lies in a string of ``threshold`` UTF-8 bytes which also
    starts anywhere else, in the same text or another; so all copies of a passage go.
    Columns: doc_id, n_bytes, n_removed, n_spans (removed stretches), kept_sha256, and
    kept (the bytes left, which may end within a letter) if wanted.  Null counts as
    empty.  Rows may repeat and are then copies of each other; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.crc32(F.coalesce("text", F.lit(""))).alias("check"), "text")
    runs = repeated_starts(docs, threshold)
    # Neighbouring runs are joined in the texts' own rows.
    runs = stage_result(runs.groupBy(*DOC).agg(F.collect_set(F.struct("first", "last")).alias("runs")), "repeated-starts")
    cut, others = _join(docs, runs)
    cut = cut.unionByName(others, allowMissingColumns=True).select("doc_id", "text", "runs")
    out = cut.mapInArrow(_remover(threshold), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out if with_text else out.drop("kept")


def remove_repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of the table ``documents`` without passages of 200 bytes that occur twice."""
    return remove_repeats(read_source(spark, source_dir, "documents"), with_text=False)
