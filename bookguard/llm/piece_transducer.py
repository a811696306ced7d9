"""SentencePiece encoding and decoding as the shortest path of a weighted transducer.

States are the pieces that may end a prefix of the input.  An arc reads the text
of the next piece; its weight is 0 if the merges of the vocabulary would leave
these two neighbours apart and infinite otherwise.  A sequence of pieces is the
vocabulary's own encoding exactly if all its neighbours are such pairs, so one
path of weight 0 is left.  Characters outside the vocabulary take arcs that write
their bytes.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.llm.text import blocks
from bookguard.sources.tables import read_source

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_PARTS = 400_000
PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceTransducer:
    """Compiled from the pieces of a byte-pair vocabulary, by id; ``ranks``: a lower rank merges earlier."""

    def __init__(self, pieces: dict[str, int], ranks: dict[str, float], byte_ids: list[int], space_first: bool):
        self.pieces, self.ranks, self.byte_ids, self.space_first = pieces, ranks, byte_ids, space_first
        self.output = {i: p.replace(SPACE, " ").encode() for p, i in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.longest = max(map(len, pieces), default=1)
        self.arcs: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """Read a SentencePiece model with byte fallback; it must keep white space and letters as they are."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that span words are not supported")
        if model.normalize("A  \ufb01\t").lstrip(SPACE) != f"A{SPACE}{SPACE}\ufb01\t":
            raise ValueError("models that change letters or spaces are not supported")
        first = model.encode("a", out_type=str)[0].startswith(SPACE)
        return cls(pieces, {p: -model.get_score(i) for p, i in pieces.items()}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], first)

    def _apart(self, left: str, right: str) -> bool:
        """Whether the merges of ``left + right`` end in these two pieces."""
        symbols = [*left, *right]
        while len(symbols) > 1:
            rank, k = min((self.ranks.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if rank == np.inf:
                break
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
        return symbols == [left, right]

    def shortest_path(self, part: str) -> list[str]:
        """The pieces, and characters without one, of a text that starts no second word.

        Long arcs are tried first; states that lead nowhere are remembered, so each is entered once.
        """
        pieces, arcs, n = self.pieces, self.arcs, len(part)
        path, dead = [], set()
        before, start, size = "", 0, min(self.longest, n)
        while start < n:
            while size:
                piece = part[start : start + size]
                if piece in pieces:
                    ok = arcs.get((before, piece))
                    if ok is None:
                        ok = arcs[before, piece] = before not in pieces or self._apart(before, piece)
                    if ok and (not dead or (start + size, piece) not in dead):
                        break
                elif size == 1 and (start + 1, piece) not in dead:
                    break
                size -= 1
            if size:
                path.append(piece)
                before, start = piece, start + size
                size = min(self.longest, n - start)
            else:
                dead.add((start, path.pop()))
                size = len(before) - 1
                start -= len(before)
                before = path[-1] if path else ""
        return path

    def _part_ids(self, part: str) -> bytes:
        ids = []
        for piece in self.shortest_path(part):
            known = self.pieces.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; none for an empty one."""
        if not text:
            return np.zeros(0, "<u4")
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
            self.arcs.clear()
        known, out = self.parts, []
        for part in PART.findall(SPACE * self.space_first + text.replace(" ", SPACE)):
            ids = known.get(part)
            if ids is None:
                ids = known[part] = self._part_ids(part)
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.space_first and text else text


_compiled: dict[int, PieceTransducer] = {}


def _in_task(parts: tuple) -> PieceTransducer:
    """One transducer per worker process, so what it has compiled serves later tasks."""
    key = hash(tuple(parts[0].items()))
    return _compiled.get(key) or _compiled.setdefault(key, PieceTransducer(*parts))


def _encoder(parts: tuple, with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _in_task(parts)
        for block in blocks(batches, "text"):
            texts = [t or "" for t in block.column("text").to_pylist()]
            ids = [transducer.encode(t) for t in texts]
            out = {
                "doc_id": block.column("doc_id"),
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                "round_trip": pa.array([transducer.decode(x) == t for x, t in zip(ids, texts)], pa.bool_()),
            }
            if with_ids:
                out["ids"] = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(out)

    return run


def _decoder(parts: tuple) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _in_task(parts)
        for batch in batches:
            texts = [transducer.decode(np.asarray(x, np.int64)) if x is not None else None for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return run


def _parts(t: PieceTransducer) -> tuple:
    return t.pieces, t.ranks, t.byte_ids, t.space_first


def encode_documents(docs: DataFrame, model_path: str, with_ids: bool = True) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_tokens, ids_crc32 (of unsigned 32-bit ids), round_trip, and ids if wanted.

    round_trip tells whether decoding gives the text back; the space sign of the vocabulary comes back as a space.  Null and empty texts have no ids.  Other columns are ignored.
    """
    columns = "doc_id long, n_tokens long, ids_crc32 long, round_trip boolean" + ", ids array<int>" * with_ids
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_encoder(_parts(PieceTransducer.load(model_path)), with_ids), columns)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts (doc_id, text) of ``encoded`` (doc_id, ids); null ids give null."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(_parts(PieceTransducer.load(model_path))), "doc_id long, text string")


def encode_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ids of every text of the table ``documents``, with their counts and checksums; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_documents(read_source(spark, source_dir, "documents"), path)
