"""Packing tokenized documents into training sequences of balanced cost.

A sequence costs its tokens plus the square of each piece's length, as attention
does.  Documents are assigned from the longest to the cheapest sequence that
still has room for them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookguard.llm.text import blocks, string_hashes, words
from bookguard.sources.tables import read_source

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 2_000_000
# Words encoded at once; the tokenizer's own results take far more memory than their ids.
ENCODED_WORDS = 4096


@dataclass(frozen=True)
class Packing:
    """``length``: tokens of a full sequence, a power of two.  ``end_id`` closes each document.
    ``group_tokens``: a task packs its documents in groups of about so many tokens.
    ``width``: the model's hidden size, which weighs attention against all other work."""

    length: int = 4096
    end_id: int = 2
    group_tokens: int = 1 << 21
    width: int = 1024

    def cost(self, n: np.ndarray | int) -> np.ndarray | float:
        return n + n * n / (6 * self.width)


class WordEncoder:
    """Token ids of whole texts for a tokenizer that drops white space, so each word has ids of its own.

    Words met before are kept as two unrelated 64-bit hashes and the place of their ids, a fraction of the memory of strings.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark = next((t.content for t in special.values() if t.special), "")
        self.mark_id = self.tokenizer.token_to_id(self.mark) if self.mark else None
        self.lower = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes with the word's number; by number, its second hash and where its ids start in the pool.
        self.hashes, self.number = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.second, self.starts, self.pool = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, "<u4")

    def _encode(self, plain: list[str], rest: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn, and how many each has; no word of ``plain`` can hold a special token."""
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for k in range(0, len(plain), ENCODED_WORDS):
            some = plain[k : k + ENCODED_WORDS]
            runs = [self.mark.join([*some[i : i + 64], ""]) for i in range(0, len(some), 64)]
            found = np.concatenate([np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)])
            marks = found == self.mark_id
            sizes.append(np.diff(np.flatnonzero(marks), prepend=-1) - 1)
            ids.append(found[~marks])
        for k in range(0, len(rest), ENCODED_WORDS):
            found = [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(rest[k : k + ENCODED_WORDS], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids += found
        return np.concatenate(ids), np.concatenate(sizes)

    def _numbers(self, distinct: pa.Array) -> np.ndarray:
        """The number of each word; those not met before are encoded first."""
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        strings = distinct.to_numpy(zero_copy_only=False).tolist()
        first, second = np.fromiter(map(hash, strings), np.int64, len(strings)), string_hashes(distinct)
        at = np.searchsorted(self.hashes, first)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == first[known]
        number = np.full(len(strings), -1, np.int64)
        number[known] = self.number[at[known]]
        number[known] = np.where(self.second[number[known]] == second[known], number[known], -1)
        risky = pc.match_substring(distinct, "<").to_numpy(zero_copy_only=False) if self.mark else np.ones(len(strings), bool)
        plain, rest = np.flatnonzero((number < 0) & ~risky), np.flatnonzero((number < 0) & risky)
        ids, sizes = self._encode([strings[i] for i in plain], [strings[i] for i in rest])
        new = np.concatenate([plain, rest])
        number[new] = len(self.second) + np.arange(len(new))
        self.second = np.concatenate([self.second, second[new]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.pool = np.concatenate([self.pool, ids])
        new = new[np.argsort(first[new])]
        at = at[new]
        self.hashes, self.number = np.insert(self.hashes, at, first[new]), np.insert(self.number, at, number[new])
        return number

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """The ids of each text followed by ``end_id``; a null text has ``end_id`` alone."""
        # The tokenizer lower-cases too, but reads its special tokens in the case they come in.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        codes, offsets, distinct = words(texts, lower=self.lower and not special)
        number = self._numbers(distinct)
        first, n = self.starts[number][codes], (self.starts[number + 1] - self.starts[number])[codes]
        ends = np.cumsum(n)
        ids = self.pool[np.repeat(first - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[offsets]
        return [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def pack(lengths: list[int], rules: Packing) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of every document once.

    The sequences have room for exactly the given tokens: full ones, and one for
    each power of two in what remains, which needs no padding either.  A document
    is cut at full sequences, and where no sequence has room for the whole rest.
    """
    total = sum(lengths)
    room = [rules.length] * (total // rules.length)
    pieces = []
    used = 0
    rests = []
    for doc, n in enumerate(lengths):
        for start in range(0, n - rules.length + 1, rules.length):
            pieces.append((doc, start, rules.length, used, 0))
            used += 1
        if n % rules.length:
            rests.append((n % rules.length, doc, n - n % rules.length))
    room = room[used:] + [1 << k for k in reversed(range(rules.length.bit_length() - 1)) if total % rules.length >> k & 1]
    size = np.array(room, dtype=np.int64)
    free, cost = size.copy(), np.zeros(len(size))
    for n, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        while n:
            fits = free >= n
            best = int(np.argmin(np.where(fits if fits.any() else free > 0, cost, np.inf)))
            part = min(n, int(free[best]))
            pieces.append((doc, start, part, used + best, int(size[best] - free[best])))
            free[best] -= part
            cost[best] += rules.cost(part)
            n, start = n - part, start + part
    return pieces


_encoders: dict[int, WordEncoder] = {}


def _packer(tokenizer_json: str, rules: Packing, with_ids: bool) -> Callable:
    key = zlib.crc32(tokenizer_json.encode())

    def rows(docs: list, ids: list[np.ndarray], first_sequence: int) -> pa.RecordBatch:
        pieces = pack([len(x) for x in ids], rules)
        doc, start, length, sequence, offset = (list(c) for c in zip(*pieces, strict=True))
        cut = [ids[d][s : s + n] for d, s, n in zip(doc, start, length, strict=True)]
        out = {
            "doc_id": pa.array([docs[d] for d in doc], pa.int64()),
            "start": pa.array(start, pa.int64()),
            "length": pa.array(length, pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in cut], pa.int64()),
            "doc_tokens": pa.array([len(ids[d]) for d in doc], pa.int64()),
            "sequence_id": pa.array([first_sequence + s for s in sequence], pa.int64()),
            "offset": pa.array(offset, pa.int64()),
        }
        if with_ids:
            out["ids"] = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), np.concatenate(cut).astype(np.int32))
        return pa.RecordBatch.from_pydict(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on each core, so threads of the tokenizer would only take time and memory from other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(tokenizer_json))
        sequence = TaskContext.get().partitionId() << 33
        docs, ids, held = [], [], 0
        for block in blocks(batches, "text"):
            for doc, found in zip(block.column("doc_id").to_pylist(), encoder.encode(block.column("text"), rules.end_id), strict=True):
                docs.append(doc)
                ids.append(found)
                held += len(found)
                if held >= rules.group_tokens:
                    yield (batch := rows(docs, ids, sequence))
                    sequence += len(batch)
                    docs, ids, held = [], [], 0
        if docs:
            yield rows(docs, ids, sequence)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, rules: Packing = Packing(), with_ids: bool = True) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) in sequences that need no padding.

    Columns: doc_id, start and length (the piece among the document's ids),
    ids_crc32, doc_tokens, sequence_id, offset (in the sequence), and ids if wanted.
    A null or empty text has its end id alone.  Rows with one doc_id are packed as
    documents of their own.  Each task packs the documents it reads, so nothing is
    shuffled and a lost task repeats the same sequences.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_packer(tokenizer_json, rules, with_ids), columns + ", ids array<int>" * with_ids)


def pack_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packed pieces of the table ``documents``; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return pack_documents(read_source(spark, source_dir, "documents"), path, with_ids=False)
