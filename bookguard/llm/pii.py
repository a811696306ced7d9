"""Personal data found by several weak labelers whose reliabilities are estimated from all documents.

Strict patterns give spans that always count.  Looser candidates (obfuscated
addresses, numbers without a country prefix, cards with a typing error) are
voted on by a pattern, a gazetteer, a context and a shape labeler.
Expectation-maximisation over the counts of all vote patterns estimates how far
each labeler can be trusted, and the resulting soft labels train the classifier
that decides about each candidate.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.llm.text import blocks
from bookguard.sources.tables import read_source

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HIDDEN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,8}", re.I)
NUMBER = re.compile(r"(?<![\w+.])(?:[0-9]{13,19}(?!\w)|[(0-9][0-9 ().-]{6,30}[0-9](?!\w))")

# Gazetteers: common top-level domains, and first digits of payment cards.
TOP_DOMAINS = frozenset("com net org edu gov info io de fr es uk eu it nl ch at be".split())
CARD_STARTS = ("34", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "65")
# Words before a span that speak for its kind, and words that speak against any.
CUES = {
    "email": ("mail", "contact", "write", "correo", "courriel"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "anruf", "appel", "llama"),
}
COUNTER_CUES = ("isbn", "version", "license", "order", "invoice", "serial", "build", "id")

Span = tuple[int, int, int]  # start, end, place of the kind in KINDS


def _digits(s: str) -> str:
    return "".join(c for c in s if c in "0123456789")


def luhn(digits: str) -> bool:
    total = 0
    for place, c in enumerate(reversed(digits)):
        d = int(c) * (1 + place % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            done = m.end()
            yield start, done, 0
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost and without overlap per kind, by start and kind."""
    out = list(_emails(text)) if "@" in text else []
    if re.search("[0-9]", text):
        out += [(*m.span(), 1) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
        out += [(*m.span(), 2) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        out += [(*m.span(), 3) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


def _context_vote(text: str, start: int, kind: str) -> int:
    before = re.findall("[a-z]+", text[max(0, start - 30) : start].lower())[-3:]
    if any(w.startswith(cue) for w in before for cue in CUES[kind]):
        return 2
    return 0 if any(w in COUNTER_CUES for w in before) else 1


def votes(text: str, span: Span) -> tuple[int, int, int, int]:
    """The labelers' votes on a span: 0 against, 1 none, 2 for. In order: pattern, gazetteer, context, shape."""
    kind, found = KINDS[span[2]], text[span[0] : span[1]]
    context = _context_vote(text, span[0], kind)
    if kind == "email":
        last = re.split(r"[^A-Za-z0-9-]+", found.rstrip("])"))[-1].lower()
        return 2 if "@" in found else 1, 2 if last in TOP_DOMAINS else 0, context, 2 if last.isalpha() and len(last) >= 2 else 0
    digits = _digits(found)
    if kind == "card":
        grouped = len({len(x) for x in re.split("[ -]", found)}) == 1
        return 2 if grouped else 0, 2 if digits.startswith(CARD_STARTS) else 0, context, 2 if luhn(digits) else 0
    grouped = re.fullmatch(r"(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}", found)
    return 2 if grouped else 0, 2 if found[0] == "+" else 1, context, 2 if re.search("[ ()-]", found) else 0


def candidates(text: str, strict: list[Span]) -> list[Span]:
    """Looser spans that overlap no strict one."""
    out: list[Span] = []
    if "at]" in (low := text.lower()) or "at)" in low:
        out += [(*m.span(), 0) for m in HIDDEN_EMAIL.finditer(text)]
    if re.search("[0-9]", text):
        for m in NUMBER.finditer(text):
            n = len(_digits(m[0]))
            if 10 <= n <= 19:
                out.append((*m.span(), 3 if n < 14 else 2))
    return [c for c in out if not any(c[0] < s[1] and s[0] < c[1] for s in strict)] if out else out


def pattern_code(kind: int, v: tuple[int, ...]) -> int:
    return kind * 81 + v[0] * 27 + v[1] * 9 + v[2] * 3 + v[3]


@dataclass
class SpanModel:
    """``probability`` by vote pattern, and each kind's labeler accuracies (kind, labeler)."""

    probability: np.ndarray
    accuracy: np.ndarray

    def accepts(self, text: str, span: Span, least: float) -> bool:
        return self.probability[pattern_code(span[2], votes(text, span))] >= least


def fit_span_model(counts: dict[int, int], rounds: int = 50) -> SpanModel:
    """Estimate labelers and classifier from the number of spans with each vote pattern.

    Votes of one labeler count as independent of the others given the truth.  The
    prior of a labeler that never votes is an accuracy of 0.75.
    """
    codes = np.arange(4 * 81)
    vote = np.stack([codes // 27 % 3, codes // 9 % 3, codes // 3 % 3, codes % 3], 1) - 1
    n = np.array([counts.get(int(c), 0) for c in codes], dtype=float)
    probability, accuracy = np.zeros(len(codes)), np.zeros((4, 4))
    for kind in range(4):
        rows = slice(kind * 81, kind * 81 + 81)
        v, m = vote[rows], n[rows]
        right, share = np.full(4, 0.75), 0.5
        for _ in range(rounds):
            logit = np.log(share / (1 - share)) + v @ np.log(right / (1 - right))
            truth = 1 / (1 + np.exp(-logit))
            # Ten imagined spans per labeler keep the estimates inside (0, 1) and the classes in place.
            agrees = m[:, None] * np.where(v > 0, truth[:, None], 1 - truth[:, None]) * (v != 0)
            right = np.clip((7.5 + agrees.sum(0)) / (10 + (m[:, None] * (v != 0)).sum(0)), 0.55, 0.99)
            share = (5 + m @ truth) / (10 + m.sum())
        # The classifier: logistic regression on the votes, with the soft labels, one span of each pattern added.
        x, w = np.column_stack([np.ones(81), v]), np.zeros(5)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            slope = x.T @ ((m + 1) * (truth - p)) - 0.01 * w
            curve = (x * ((m + 1) * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(5)
            w = w + np.linalg.solve(curve, slope)
        probability[rows], accuracy[kind] = 1 / (1 + np.exp(-x @ w)), right
    return SpanModel(probability, accuracy)


def _vote_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vote patterns of strict and loose spans, counted per block."""
    for block in blocks(batches, "text"):
        codes = []
        for text in block.column("text").to_pylist():
            if text:
                strict = strict_spans(text)
                codes += [pattern_code(s[2], votes(text, s)) for s in strict + candidates(text, strict) if s[2] != 1]
        code, n = np.unique(np.array(codes, dtype=np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"code": code, "n": n.astype(np.int64)})


def train_span_model(docs: DataFrame) -> SpanModel:
    """Vote on every span of every document; the driver receives at most 324 counts."""
    counts = docs.select("text").mapInArrow(_vote_codes, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return fit_span_model({r.code: r.n for r in counts.collect()})


def all_spans(text: str, model: SpanModel, least: float) -> tuple[list[Span], list[Span]]:
    """The strict spans, and these with the accepted candidates, by start and kind."""
    strict = strict_spans(text)
    more = [c for c in candidates(text, strict) if model.accepts(text, c, least)]
    return strict, sorted(strict + more, key=lambda s: (s[0], s[2]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, end, k in spans)


def _digest(model: SpanModel, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = [all_spans(t or "", model, least) for t in block.column("text").to_pylist()]
            counts = {f"n_{k}": pa.array([sum(s[2] == i for s in strict) for strict, _ in found], pa.int64()) for i, k in enumerate(KINDS)}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": block.column("doc_id")}
                | counts
                | {
                    "base_sha256": pa.array([hashlib.sha256(_joined(strict).encode()).hexdigest() for strict, _ in found], pa.string()),
                    "spans": pa.array([_joined(spans) for _, spans in found], pa.string()),
                }
            )

    return run


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the spans found in it.

    Columns: doc_id; n_email, n_ip, n_card, n_phone (strict spans); base_sha256
    (of the strict spans, written ``kind:start:end`` and joined by commas); spans
    (all spans, in the same form).  Null and empty texts have none.  ``least`` is
    the probability from which a candidate counts.  Other columns are ignored.
    """
    columns = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_digest(train_span_model(docs), least), columns)


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; of overlapping spans, by that of the first."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_documents(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """``docs`` with personal data in column text replaced by its kind; null texts stay null, all columns stay."""
    model = train_span_model(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = [t and redact(t, all_spans(t, model, least)[1]) for t in block.column("text").to_pylist()]
            place = block.schema.get_field_index("text")
            yield block.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def find_personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the table ``documents``."""
    return find_personal_data(read_source(spark, source_dir, "documents"))
