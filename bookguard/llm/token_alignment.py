"""Alignment of two tokenizations of the same text, and how often their tokens meet.

Both tokenizers cut the same bytes, so a text is two sorted lists of token ends.
Merging them gives the alignment: each distinct end closes one overlap of an A
token with a B token, and an end that both lists hold closes a group.  The merge
is divided along its diagonals: a binary search finds where each diagonal crosses
the merge path, which leaves pieces of equal work that need nothing from each
other.  Pieces that meet in a shared end are stitched.

Neither tokenizer joins a word to the white space after it, so every word with the
white space before it is aligned once and serves all its occurrences in a task.  How
often two tokens meet in all texts is counted in Spark.  A bounded number of the most
frequent pairs travels to all tasks; all other pairs are joined.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookguard.llm.text import blocks
from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# White space as Unicode defines it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE_WORK = 1 << 15
CACHED_WORDS = 150_000
# Words encoded as one text.
RUN = 2048
FREQUENT_PAIRS = 1 << 16


def cross_diagonals(a: np.ndarray, b: np.ndarray, work: int) -> np.ndarray:
    """Where the merge path of two sorted lists crosses each ``work``-th diagonal: how many items of ``a`` lie before it."""
    diagonals = np.arange(0, len(a) + len(b) + work, work).clip(max=len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(low), bool)
        first[open_] = a[middle[open_]] <= b[(diagonals - middle - 1)[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low


def align(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps of two tokenizations with the sorted ends ``a`` and ``b``, which share their last end.

    Returns each overlap's token of ``a``, its token of ``b``, and whether a group ends with it.
    """
    in_a = cross_diagonals(a, b, work)
    in_b = np.arange(len(in_a)) * work
    in_b[-1] = len(a) + len(b)
    in_b -= in_a
    parts, last = [], -1
    for a0, a1, b0, b1 in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:], strict=True):
        ends = np.union1d(a[a0:a1], b[b0:b1])
        # A shared end may lie on both sides of a diagonal; the earlier piece has emitted it then.
        if len(ends) and ends[0] == last:
            ends = ends[1:]
        if len(ends):
            last = ends[-1]
            parts.append((a0 + np.searchsorted(a[a0:a1], ends), b0 + np.searchsorted(b[b0:b1], ends), ends))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    left, right, ends = (np.concatenate(p) for p in zip(*parts, strict=True))
    return left, right, (a[left] == ends) & (b[right] == ends)


def _byte_letters() -> dict[str, int]:
    """The letters in which a byte-level vocabulary writes the bytes 0 to 255."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordAligner:
    """Aligned words of one worker process, in tables that grow by word number."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.decimals = [str(i) for i in range(max(len(self.a_bytes), len(pieces)))]
        self.kind = pair_type(len(self.a_bytes), len(pieces))
        # White space that follows other letters within a piece forbids a cut before it.
        inner = "".join({c for p in pieces for c in re.findall(f"(?<=[^{WHITE}{SPACE}])[{WHITE}]", p)})
        joined = f"(?:[{re.escape(inner)}][{WHITE}]*[^{WHITE}]*)*" if inner else ""
        self.word = re.compile(f"[{WHITE}]*[^{WHITE}]+{joined}|[{WHITE}]+")
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.pairs: list[bytes] = []
        # Tokens of A, tokens of B, groups and links of each word.
        self.counts: list[tuple[int, int, int, int]] = []
        # Words that a tokenizer does not give back.
        self.lossy: set[int] = set()

    def _encode(self, run: list[str]) -> tuple[list[int], list[int]] | None:
        """The ids of words in a row, or None if a tokenizer does not give them back."""
        # A letter before them keeps the space that one tokenizer adds apart from the words' own.
        text = "x" + "".join(run)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids[1:]
        b = self.b.encode(text)[1:]
        data = text[1:].encode()
        good = b"".join([self.a_bytes[i] for i in a]) == data == b"".join([self.b_bytes[i] for i in b])
        return (a, b) if good else None

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.numbers]
        # A word that ends in white space must not meet the white space of the next one.
        alone = [w for w in new if w[-1].isspace()]
        rest = [w for w in new if not w[-1].isspace()]
        for run in [*([w] for w in alone), *(rest[k : k + RUN] for k in range(0, len(rest), RUN))]:
            self._learn(run)

    def _learn(self, run: list[str]) -> None:
        found = self._encode(run)
        if found is None and len(run) > 1:
            self._learn(run[: len(run) // 2])
            self._learn(run[len(run) // 2 :])
            return
        if found is None:
            self.lossy.add(len(self.groups))
        a, b = (np.array(ids, np.int64) for ids in found or ([], []))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        left, right, closed = align(a_ends, b_ends)
        pairs = (a[left] * len(self.b_bytes) + b[right]).astype(self.kind).tobytes()
        size = np.dtype(self.kind).itemsize
        closing = np.flatnonzero(closed)
        decimals = self.decimals
        a_text, b_text = ([decimals[i] for i in ids] for ids in found or ([], []))
        a_cuts, b_cuts = ([0, *(side[closing] + 1).tolist()] for side in (left, right))
        groups = [
            a_text[i] + "|" + b_text[j] if m - i == 1 == n - j else ",".join(a_text[i:m]) + "|" + ",".join(b_text[j:n])
            for i, m, j, n in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])
        ]
        # Each word ends a group, so its tokens, links and groups lie together.
        ends = np.cumsum([len(w.encode()) for w in run]) if found else np.zeros(1, np.int64)
        in_a, in_b = (np.searchsorted(side, ends, "right") for side in (a_ends, b_ends))
        in_groups = np.searchsorted(a_ends[left[closing]], ends, "right")
        in_links = np.concatenate([[0], closing + 1])[in_groups]
        cuts = np.stack([in_a, in_b, in_groups, in_links], axis=1)
        counts = np.diff(cuts, axis=0, prepend=0)
        first = len(self.groups)
        self.numbers.update(zip(run, range(first, first + len(run))))
        self.counts += map(tuple, counts.tolist())
        for (_, _, n_groups, n_links), (_, _, group, link) in zip(counts.tolist(), cuts.tolist(), strict=True):
            self.groups.append(";".join(groups[group - n_groups : group]))
            self.pairs.append(pairs[size * (link - n_links) : size * link])

    def align(self, texts: list[str | None]) -> list[list[int]]:
        """The word numbers of a space and each text; none where a tokenizer does not give back the text."""
        cut = [self.word.findall(" " + t) if t else [] for t in texts]
        self.learn(set().union(*cut))
        numbers = [[self.numbers[w] for w in words] for words in cut]
        return [n if self.lossy.isdisjoint(n) else [] for n in numbers]


def pair_type(a_size: int, b_size: int) -> type:
    """The narrowest integer that numbers all pairs of two vocabularies."""
    return np.int32 if a_size * b_size < 2**31 else np.int64


_aligners: dict[int, WordAligner] = {}


def _in_task(files: tuple[str, bytes]) -> WordAligner:
    """One aligner per worker process, so words learned once serve later tasks."""
    key = zlib.crc32(files[1], zlib.crc32(files[0].encode()))
    return _aligners.get(key) or _aligners.setdefault(key, WordAligner(*files))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), np.concatenate(parts))


def _document_aligner(files: tuple[str, bytes]) -> Callable:
    """Each text's counts, and its distinct pairs with how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _in_task(files)
        row = TaskContext.get().partitionId() << 33
        for block in blocks(batches, "text"):
            if len(aligner.groups) > CACHED_WORDS:
                aligner.clear()
            sums, digests, pairs, times = [], [], [], []
            for words in aligner.align(block.column("text").to_pylist()):
                sums.append(np.array([aligner.counts[i] for i in words], np.int64).reshape(-1, 4).sum(axis=0))
                digests.append(hashlib.sha256(";".join([aligner.groups[i] for i in words]).encode()).hexdigest() if words else "")
                found, n = np.unique(np.frombuffer(b"".join([aligner.pairs[i] for i in words]), aligner.kind), return_counts=True)
                pairs.append(found)
                times.append(n.astype(np.int32))
            out = {"row_id": pa.array(np.arange(row, row + len(sums))), "doc_id": block.column("doc_id")}
            out |= {c: pa.array(v) for c, v in zip(["n_a", "n_b", "n_groups", "n_links"], np.array(sums).T.copy(), strict=True)}
            yield pa.RecordBatch.from_pydict(out | {"groups_sha256": pa.array(digests), "pairs": _lists(pairs), "times": _lists(times)})
            row += len(sums)

    return run


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a list column, and the offsets of its rows in them."""
    return column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair occurs in a batch of texts: pair, n."""
    for batch in batches:
        pairs, places = np.unique(_values(batch.column("pairs"))[0], return_inverse=True)
        n = np.bincount(places, _values(batch.column("times"))[0], len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs.astype(np.int64)), "n": pa.array(n)})


def _sum_frequent(frequent: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Callable:
    """Replace each text's pairs by sums over the frequent ones and the list of all others."""
    known, counts, best = frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, offsets = _values(batch.column("pairs"))
            times = _values(batch.column("times"))[0].astype(np.int64)
            at = np.searchsorted(known, pairs).clip(max=len(known) - 1)
            hit = known[at] == pairs
            sums = [np.concatenate([[0], np.cumsum(np.where(hit, v[at] * times, 0))])[offsets] for v in (best, counts)]
            others = np.concatenate([[0], np.cumsum(~hit)])[offsets].astype(np.int32)
            kept = {c: batch.column(c) for c in batch.schema.names if c not in ("pairs", "times")}
            made = {"n_best": pa.array(np.diff(sums[0])), "count_sum": pa.array(np.diff(sums[1]))}
            made |= {c: pa.ListArray.from_arrays(others, v[~hit].astype(np.int64)) for c, v in (("pairs", pairs), ("times", times))}
            yield pa.RecordBatch.from_pydict(kept | made)

    return run


COUNTS = "row_id long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def count_pairs(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often the tokens of each pair overlap in all texts: pair, n, and best where no other A token meets the B token more often."""
    counted = aligned.select("pairs", "times").mapInArrow(_count_pairs, "pair long, n long")
    pairs = stage_result(counted.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b_id", F.col("pair") % b_size), "token-pairs")
    most = pairs.groupBy("b_id").agg(F.max("n").alias("most"))
    return pairs.join(most, "b_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """Alignment counts, one row per row of ``docs`` (doc_id, text).

    Tokenizer A reads a space and the text; B adds that space itself.  Columns:
    doc_id, n_a and n_b (tokens), n_groups (spans that both cut out), n_links
    (overlaps of an A token with a B token), n_best (links whose pair is the most
    frequent one of its B token in all texts, ties included), count_sum (how often
    the link's pair occurs in all texts, summed), groups_sha256 (of the groups'
    ids, ``a1,a2|b1;a3|b2,b3``).  Null and empty texts, and texts that a tokenizer
    does not give back byte for byte, have no tokens: zeros and an empty digest.
    Rows may repeat; other columns are ignored.
    """
    with open(byte_tokenizer_path, encoding="utf-8") as a, open(piece_model_path, "rb") as b:
        files = a.read(), b.read()
    a_size = Tokenizer.from_str(files[0]).get_vocab_size()
    b_size = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    kind = "int" if pair_type(a_size, b_size) is np.int32 else "long"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    aligned = stage_result(rows.mapInArrow(_document_aligner(files), f"{COUNTS}, pairs array<{kind}>, times array<int>"), "aligned-documents")
    pairs = stage_result(count_pairs(aligned, b_size), "counted-pairs")
    top = sorted(pairs.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).collect()) or [(-1, 0, False)]
    frequent = tuple(np.array([r[k] for r in top], np.int64) for k in range(3))
    summed = aligned.mapInArrow(_sum_frequent(frequent), f"{COUNTS}, n_best long, count_sum long, pairs array<long>, times array<long>")
    other = summed.select("row_id", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    other = other.select("row_id", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")).join(pairs, "pair")
    sums = other.groupBy("row_id").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum")
    )
    return summed.drop("pairs", "times").join(sums, "row_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def align_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment counts of the table ``documents``; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(read_source(spark, source_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL))
