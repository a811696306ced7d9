"""Language-model scores from a hierarchical Pitman-Yor process.

Each word has a restaurant for the words that follow it.  A customer who opens a
new table there is a customer of one restaurant over the whole corpus, where new
tables draw their word from a letter model: one restaurant for each preceding byte
in a word, all sharing one parent.  Pairs of bytes are so few that all their counts
fit in every task, whatever the corpus.
Seating is sampled by Gibbs sweeps, and the predictive probabilities of several
sweeps are averaged.  Words never seen in training are one outcome together: it has
all probability that the letter model gives to other spellings than the known ones.

A text starts and ends with the empty word, so each of its words is predicted once
and precedes another once.  Its score is therefore a sum of one weight for each word
(its own probability, and the share its restaurant leaves to new tables) and one for
each pair of neighbours that training has seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.llm.text import blocks, string_hashes, words
from bookguard.sources.io import drop_result, stage_result
from bookguard.sources.tables import read_source

ORDER, SYMBOL_BITS, END = 2, 9, 257


@dataclass(frozen=True)
class Seating:
    """``sweeps`` over the corpus, the first ``burn`` of which are not averaged; ``strength`` of every restaurant.
    ``frequent``: words whose scores every task gets at once."""

    sweeps: int = 3
    burn: int = 1
    strength: float = 1.0
    frequent: int = 1 << 17
    seed: int = 7


def discount(ones: int, twos: int) -> float:
    """The usual estimate from how many dishes have one and two customers."""
    return float(np.clip(ones / max(ones + 2 * twos, 1), 0.1, 0.95))


def seat(customers: np.ndarray, weight: np.ndarray, d: float, rng: np.random.Generator) -> np.ndarray:
    """Sampled tables of each dish; ``weight`` is the mass of opening one.

    Customers sit down in parties that double in size, and the chance of a new
    table is constant within a party.
    """
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    while (left := customers - seated).any():
        party = np.minimum(seated, left)
        tables = tables + rng.binomial(party, weight / (weight + np.maximum(seated - d * tables, 1e-9)))
        seated = seated + party
    return tables


class LetterModel:
    """Nested letter restaurants with seats for the given sequences of ``ORDER`` symbols."""

    def __init__(self, grams: np.ndarray, customers: np.ndarray, strength: float, rng: np.random.Generator, sweeps: int = 3):
        self.strength = strength
        keys = [np.unique(grams & self._mask(k)) for k in range(1, ORDER + 1)]
        up = [np.searchsorted(keys[k - 1], keys[k] & self._mask(k)) if k else None for k in range(ORDER)]
        self.keys, self.contexts, self.of = keys, [], []
        for k in keys:
            contexts, of = np.unique(k >> SYMBOL_BITS, return_inverse=True)
            self.contexts.append(contexts)
            self.of.append(of)
        count = np.zeros(len(keys[-1]), np.int64)
        np.add.at(count, np.searchsorted(keys[-1], grams), customers)
        self.tables = [np.ones(len(k), np.int64) for k in keys]
        for _ in range(sweeps):
            self.customers = [np.zeros(0, np.int64)] * ORDER
            n = count
            for k in reversed(range(ORDER)):
                self.customers[k] = n
                if k:
                    n = np.bincount(up[k], self.tables[k], minlength=len(keys[k - 1])).astype(np.int64)
            self._sum()
            parent = np.full(len(keys[0]), 1 / (END + 1))
            for k in range(ORDER):
                weight = (strength + self.d[k] * self.open[k][self.of[k]]) * parent
                self.tables[k] = seat(self.customers[k], weight, self.d[k], rng)
                if k + 1 < ORDER:
                    parent = self._step(k, np.arange(len(keys[k])), self.of[k], parent)[up[k + 1]]
        for k in reversed(range(1, ORDER)):
            self.customers[k - 1] = np.bincount(up[k], self.tables[k], minlength=len(keys[k - 1])).astype(np.int64)
            self.tables[k - 1] = np.minimum(self.tables[k - 1], self.customers[k - 1])
        self._sum()
        self.known = self._probability(keys[-1]) if len(keys[-1]) else np.zeros(0)

    @staticmethod
    def _mask(symbols: int) -> int:
        return (1 << SYMBOL_BITS * symbols) - 1

    def _sum(self) -> None:
        self.d = [discount(int((c == 1).sum()), int((c == 2).sum())) for c in self.customers]
        self.seated, self.open = (
            [np.bincount(of, x, minlength=len(c)) for of, x, c in zip(self.of, xs, self.contexts, strict=True)] for xs in (self.customers, self.tables)
        )

    def _step(self, k: int, dish: np.ndarray, context: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Predictive probability from the parent's; -1 marks dishes or contexts without customers."""
        if not len(self.keys[k]):
            return parent
        own = np.where(dish >= 0, np.maximum(self.customers[k][dish] - self.d[k] * self.tables[k][dish], 0), 0)
        p = (own + (self.strength + self.d[k] * self.open[k][context]) * parent) / (self.strength + self.seated[k][context])
        return np.where(context >= 0, p, parent)

    def _probability(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1 / (END + 1))
        for k in range(ORDER):
            g = grams & self._mask(k + 1)
            p = self._step(k, _places(self.keys[k], g), _places(self.contexts[k], g >> SYMBOL_BITS), p)
        return p

    def log_words(self, distinct: pa.Array) -> np.ndarray:
        """The natural log of each word's probability, its end included."""
        grams, starts = word_grams(distinct)
        if not len(starts):
            return np.zeros(0)
        at = _places(self.keys[-1], grams)
        p = np.zeros(len(grams))
        p[at >= 0] = self.known[at[at >= 0]]
        p[at < 0] = self._probability(grams[at < 0])
        return np.add.reduceat(np.log(p), starts)


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted array, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


def word_grams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of each word with the one before it, packed into an integer; and where words start."""
    data = [w.encode() for w in distinct.to_pylist()]
    sizes = np.fromiter(map(len, data), np.int64, len(data)) + 1
    symbols = np.zeros(sizes.sum(), np.int64)
    starts = np.cumsum(sizes) - sizes
    last = np.zeros(len(symbols), bool)
    last[starts + sizes - 1] = True
    symbols[last], symbols[~last] = END, np.frombuffer(b"".join(data), np.uint8).astype(np.int64) + 1
    place = np.arange(len(symbols)) - np.repeat(starts, sizes)
    grams = symbols.copy()
    for k in range(1, ORDER):
        grams[k:] |= np.where(place[k:] >= k, symbols[:-k], 0) << SYMBOL_BITS * k
    return grams, starts


def _pair_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return after ^ (before << 1 | (before >> 63 & 1))


def _pairs(codes: np.ndarray, offsets: np.ndarray, empty: int) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word and each text's end, and these themselves; ``empty`` is the code of the empty word."""
    after = np.insert(codes, offsets[1:], empty)
    return np.append(empty, after[:-1])[: len(after)], after


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        codes, offsets, distinct = words(block.column("text"))
        h = np.append(string_hashes(distinct).view(np.int64), 0)
        before, after = _pairs(codes, offsets, len(distinct))
        found, n = np.unique(before * len(h) + after, return_counts=True)
        yield pa.RecordBatch.from_pydict({"before": h[found // len(h)], "after": h[found % len(h)], "n": n.astype(np.int64)})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each block with their number; the empty word stands for a text's end."""
    for block in blocks(batches, "text"):
        codes, _, distinct = words(block.column("text"))
        n = np.append(np.bincount(codes, minlength=len(distinct)), block.num_rows)
        yield pa.RecordBatch.from_pydict({"word": pa.concat_arrays([distinct.cast(pa.string()), pa.array([""])]), "n": n.astype(np.int64)})


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences of the words on all tables."""
    for batch in batches:
        for block in blocks(iter([batch]), "word"):
            grams, starts = word_grams(block.column("word"))
            tables = np.repeat(block.column("tables").to_numpy(), np.diff(np.append(starts, len(grams))))
            found, of = np.unique(grams, return_inverse=True)
            yield pa.RecordBatch.from_pydict({"gram": found, "n": np.bincount(of, tables, minlength=len(found)).astype(np.int64)})


@dataclass
class Sweep:
    """What one sweep adds: the letter model and the log of the mass that new tables have."""

    letters: LetterModel
    log_new: float


def _seated(sweep: Sweep, total: float, d: float, seed: int, kept: bool) -> Callable:
    """Each word's predictive probability p, also added to column mass if ``kept``, and its customers seated anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for block in blocks(batches, "word"):
            n, tables, mass = (block.column(c).to_numpy() for c in ("n", "tables", "mass"))
            new = np.exp(sweep.letters.log_words(block.column("word")) + sweep.log_new)
            p = n / total - d * tables / total + new
            made = {"tables": seat(n, new * total, d, rng), "mass": mass + p if kept else mass, "p": p}
            yield pa.RecordBatch.from_pydict({c: block.column(c) for c in ("word", "h", "count", "n", "open")} | made)

    return run


def _seated_pairs(d: float, seed: int) -> Callable:
    """Tables of each pair beyond the first; ``weight`` is the mass of opening one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            tables = seat(batch.column("n").to_numpy(), batch.column("weight").to_numpy(), d, rng)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("before", "after", "n")} | {"more": tables - 1})

    return run


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "word"):
        yield pa.RecordBatch.from_pydict({"word": block.column("word"), "count": block.column("n"), "h": string_hashes(block.column("word")).view(np.int64)})


def _join_words(pairs: DataFrame, known: DataFrame, rules: Seating) -> DataFrame:
    """Add to pairs the open tables behind their first word and the probability p of their second; ``known``: h, count, open, p.

    Frequent words are sent to all tasks, so no task gets all pairs of one word.
    """
    frequent = stage_result(known.orderBy(F.desc("count"), "h").limit(rules.frequent), "frequent-words")
    for side, column in (("before", "open"), ("after", "p")):
        near, far = (x.select(F.col("h").alias(side), column) for x in (frequent, known))
        pairs = pairs.join(F.broadcast(near), side).unionByName(pairs.join(F.broadcast(near), side, "left_anti").join(far, side))
    return pairs


def _by_word(pairs: DataFrame, tables: Column) -> DataFrame:
    """Tables of the pairs by word: ``opened`` where it comes first, ``sent`` where it comes second."""
    ends = F.explode(F.array(F.struct(F.col("before").alias("h"), tables.alias("opened"), F.lit(0).alias("sent")), F.struct(F.col("after").alias("h"), F.lit(0).alias("opened"), tables.alias("sent"))))
    return pairs.select(ends.alias("x")).groupBy("x.h").agg(F.sum("x.opened").alias("opened"), F.sum("x.sent").alias("sent"))


@dataclass
class LanguageModel:
    """``vocabulary``: h (hash), n and weight p of every training word; ``frequent``: the same of the most frequent ones.
    ``pairs``: h and weight p of every pair of neighbours.  ``unseen``: log10 probability that a word is no training word."""

    vocabulary: DataFrame
    pairs: DataFrame
    frequent: tuple[np.ndarray, np.ndarray, np.ndarray]
    unseen: float
    tokens: int
    types: int


def train_language_model(docs: DataFrame, rules: Seating = Seating()) -> LanguageModel:
    """Learn from column text of ``docs``; null texts count as empty, and no text at all leaves the letters uniform."""
    counts = docs.select("text").mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    pairs = docs.select("text").mapInArrow(_pair_counts, "before long, after long, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))
    counted_pairs = pairs = stage_result(pairs, "word-pairs")
    size = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    behind = discount(*size)
    # Every pair has one table at least, and only repeated pairs can have more.
    least = _by_word(pairs, F.lit(1).cast("long"))
    counted = counts.where("n > 0").mapInArrow(_hashed, "word string, count long, h long").join(least, "h")
    counted_words = vocabulary = stage_result(counted.withColumns({"tables": F.lit(1).cast("long"), "mass": F.lit(0.0)}), "vocabulary")
    least = vocabulary.select("h", F.col("opened").alias("least_open"), F.col("sent").alias("least_n"))
    vocabulary = vocabulary.withColumnsRenamed({"opened": "open", "sent": "n"})
    tokens, types = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("n")).first()
    repeated = pairs.where("n > 1").withColumn("more", F.lit(0).cast("long"))
    state = "word string, h long, count long, n long, open long, tables long, mass double, p double"
    for k in range(rules.sweeps):
        grams = vocabulary.mapInArrow(_gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
        size = vocabulary.agg(F.sum("n"), F.sum("tables"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
        total, d = (size[0] or 0) + rules.strength, discount(size[2], size[3])
        letters = LetterModel(grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.int64), rules.strength, np.random.default_rng([rules.seed, k]))
        sweep = Sweep(letters, float(np.log((rules.strength + d * (size[1] or 0)) / total)))
        # Results of the sweep before are dropped as soon as this one has its own.
        last_words, last_pairs = vocabulary, repeated
        seated = vocabulary = stage_result(vocabulary.mapInArrow(_seated(sweep, total, d, rules.seed + k, k >= rules.burn), state), "seated-words")
        if k:
            drop_result(last_words)
        weight = ((rules.strength + behind * F.col("open")) * F.col("p")).alias("weight")
        joined = _join_words(repeated.select("before", "after", "n"), vocabulary.select("h", "count", "open", "p"), rules)
        repeated = joined.select("before", "after", "n", weight).mapInArrow(_seated_pairs(behind, rules.seed + k), "before long, after long, n long, more long")
        repeated = stage_result(repeated, "seated-pairs")
        if k:
            drop_result(last_pairs)
        added = _by_word(repeated.where("more > 0"), F.col("more"))
        vocabulary = vocabulary.drop("n", "open", "p").join(least, "h").join(added, "h", "left")
        n = F.col("least_n") + F.coalesce("sent", F.lit(0))
        vocabulary = vocabulary.select("word", "h", "count", n.alias("n"), (F.col("least_open") + F.coalesce("opened", F.lit(0))).alias("open"), F.least("tables", n).alias("tables"), "mass")
        vocabulary = stage_result(vocabulary, "vocabulary")
        drop_result(seated)
    drop_result(counted_words)
    last_words = vocabulary
    vocabulary = vocabulary.select("h", "count", "open", (F.col("mass") / (rules.sweeps - rules.burn)).alias("p"))
    known = vocabulary.agg(F.sum("p")).first()[0] or 0.0
    unseen = float(np.log10(max(1 - known, 1 / (total + types))))
    seats = pairs.where("n = 1").withColumn("more", F.lit(0).cast("long")).unionByName(repeated)
    new = rules.strength + behind * F.col("open")
    own = F.log10(1 + (F.col("n") - behind * (F.col("more") + 1)) / (new * F.col("p")))
    before, after = F.col("before"), F.col("after")
    h = after.bitwiseXOR(F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)))
    pairs = stage_result(_join_words(seats, vocabulary, rules).select(h.alias("h"), own.alias("p")), "pair-weights")
    drop_result(counted_pairs)
    drop_result(repeated)
    vocabulary = vocabulary.select("h", F.col("count").alias("n"), (F.log10("p") + F.log10(new / (rules.strength + F.col("count")))).alias("p"))
    vocabulary = stage_result(vocabulary, "word-weights")
    drop_result(last_words)
    top = vocabulary.orderBy(F.desc("n"), "h").limit(rules.frequent).toPandas()
    h = top["h"].to_numpy(np.int64)
    order = np.argsort(h)
    return LanguageModel(vocabulary, pairs, (h[order], top["n"].to_numpy(np.int64)[order], top["p"].to_numpy(float)[order]), unseen, tokens, types)


OWN = pa.struct({"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()})


def _rows(row: np.ndarray, h: np.ndarray, n: np.ndarray, pair: bool, own: pa.Array | None = None) -> pa.RecordBatch:
    own = pa.nulls(len(row), OWN) if own is None else own
    return pa.RecordBatch.from_pydict({"row": row, "h": h, "n": n.astype(np.int64), "pair": np.full(len(row), pair), "own": own})


def _scored(frequent: tuple[np.ndarray, np.ndarray, np.ndarray], scale: float) -> Callable:
    """Per text a row with the sums over frequent words, and a row for each other word and each pair with its number there."""
    known, count, p = frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for block in blocks(batches, "text"):
            codes, offsets, distinct = words(block.column("text"))
            distinct = pa.concat_arrays([distinct.cast(pa.string()), pa.array([""])])
            before, codes = _pairs(codes, offsets, len(distinct) - 1)
            text = np.repeat(np.arange(block.num_rows), np.diff(offsets) + 1)
            h = string_hashes(distinct).view(np.int64)
            at = _places(known, h)
            seen = at >= 0
            base = np.where(seen, np.log10(count[at] + 1) - scale, 0) if len(known) else np.zeros(len(h))
            score = np.where(seen, p[at], 0) if len(known) else base
            sums = [np.bincount(text, x[codes], minlength=block.num_rows) for x in (np.ones(len(h)), seen.astype(float), base, score)]
            made = {"doc_id": block.column("doc_id"), "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64), "base_score": sums[2], "score": sums[3]}
            rows = first + np.arange(block.num_rows)
            # A text's own row joins no word: its key is that of no text and spreads over the partitions.
            yield _rows(rows, rows, np.zeros(len(rows), np.int64), False, pa.StructArray.from_arrays([pa.array(x) for x in made.values()], list(made)))
            rare = ~seen[codes]
            found, n = np.unique(text[rare] * len(h) + codes[rare], return_counts=True)
            yield _rows(first + found // len(h), h[found % len(h)], n, False)
            pairs = _pair_hashes(h[before], h[codes])
            yield _rows(first + text, pairs, np.ones(len(pairs), np.int64), True)
            first += block.num_rows

    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, base_score, score, perplexity.

    Both scores are log10 probabilities of the text's words and its end: score of
    each given the word before it, base_score by smoothed word frequencies.
    """
    scale = float(np.log10(model.tokens + model.types + 1))
    columns = "row long, h long, n long, pair boolean, own struct<doc_id: long, n_tokens: long, n_known: long, base_score: double, score: double>"
    rows = docs.select("doc_id", "text").mapInArrow(_scored(model.frequent, scale), columns)
    no = F.lit(False)
    weights = model.vocabulary.select("h", no.alias("pair"), F.col("n").alias("c"), "p")
    weights = weights.union(model.pairs.select("h", ~no, F.lit(None).cast("long"), "p"))
    # Pairs that training has not seen add nothing.
    rows = rows.join(weights, ["h", "pair"], "left").where("not pair or p is not null")
    zero = F.lit(0)
    base = F.when(~F.col("pair"), F.col("n") * (F.log10(F.coalesce("c", zero) + 1) - scale)).otherwise(0)
    p = F.coalesce("p", F.lit(model.unseen))
    sums = rows.groupBy("row").agg(
        F.max("own.doc_id").alias("doc_id"),
        F.sum("own.n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("own.n_known", zero) + F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.coalesce("own.base_score", zero) + base).alias("base_score"),
        F.sum(F.coalesce("own.score", zero) + F.col("n") * p).alias("score"),
    )
    return sums.drop("row").withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2, rules: Seating = Seating()) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) by a model of those outside one fold, with the columns of ``score_texts``
    behind doc_id and held_out, and train_tokens.

    Null texts count as empty, null doc_ids belong to no held-out fold, and other columns are ignored.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1)) == held_out
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    model = train_language_model(docs.where(~fold), rules)
    out = score_texts(docs, model).withColumn("held_out", fold).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return out.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def score_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of the table ``documents``."""
    return score_documents(read_source(spark, source_dir, "documents"))
