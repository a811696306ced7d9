"""Toxicity scores from confirmed toxic examples and unlabelled text alone.

The classifier minimises the non-negative positive-unlabelled risk: the share of
toxic texts (the class prior) corrects for those hidden among the unlabelled
ones, and the corrected risk of the negative class never goes below zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.llm.text import blocks, mix, string_hashes, words
from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source

# A word counts by itself and by its first letters, which inflected forms share.
STEMS = (4, 5, 6, 0)
PUNCTUATION = ".,;:!?()[]{}\"'«»|*$%&#<>-"


@dataclass(frozen=True)
class Training:
    """``positives`` and ``unlabelled``: most texts to learn from, taken in hash order.
    ``features``: most features of the classifier.  ``least``: toxic texts that must hold a feature."""

    positives: int = 10_000
    unlabelled: int = 30_000
    features: int = 1 << 14
    least: int = 3
    steps: int = 400
    rate: float = 0.05
    decay: float = 1e-3


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' places and feature hashes, with repetitions."""
    codes, offsets, distinct = words(texts)
    bare = pc.utf8_trim(distinct, PUNCTUATION)
    kinds = []
    for k in STEMS:
        h = string_hashes(pc.utf8_slice_codeunits(bare, 0, k) if k else bare)
        long_enough = pc.greater_equal(pc.utf8_length(bare), k + 1 if k else 2).to_numpy(zero_copy_only=False)
        kinds.append(np.where(long_enough, mix(h + np.uint64(k)), 0))
    place = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return np.tile(place, len(STEMS)), np.concatenate([h[codes] for h in kinds])


def _present(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features (of ``known``, then by place there)."""
    place, found = text_features(texts)
    if known is None:
        keep = found != 0
    else:
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        keep, found = known[at] == found, at.astype(np.uint64)
    both = np.unique(np.column_stack([place[keep].astype(np.uint64), found[keep]]), axis=0) if keep.any() else np.zeros((0, 2), np.uint64)
    return both[:, 0].astype(np.int64), both[:, 1]


def _feature_rows(known: np.ndarray | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 1 << 20):
            place, found = _present(block.column("text"), known)
            positive = block.column("positive").to_numpy(zero_copy_only=False)
            if known is None:
                yield pa.RecordBatch.from_pydict({"feature": found.view(np.int64), "positive": positive[place]})
                continue
            cuts = np.searchsorted(place, np.arange(len(positive) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"positive": positive, "features": pa.ListArray.from_arrays(cuts, found.astype(np.int32))})

    return run


def fit_nnpu(rows: list[np.ndarray], positive: np.ndarray, prior: float, n_features: int, rules: Training) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear classifier on present features, by Adam over all rows.

    Where the corrected negative risk falls below zero, the step goes back up
    that risk instead of further down.
    """
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    column = np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), sizes)
    w, m, v = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    share_p, share_u = positive / max(positive.sum(), 1), ~positive / max((~positive).sum(), 1)
    for step in range(1, rules.steps + 1):
        score = w[-1] + np.bincount(row, w[column], minlength=len(rows))
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_negative = -np.log(1 - p)
        negative_risk = share_u @ as_negative - prior * (share_p @ as_negative)
        slope_negative = (share_u - prior * share_p) * p
        slope = -slope_negative if negative_risk < 0 else prior * share_p * (p - 1) + slope_negative
        g = np.append(np.bincount(column, slope[row], minlength=n_features), slope.sum())
        g[:-1] += rules.decay * w[:-1] / max(n_features, 1)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rules.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, rules: Training = Training()) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text), of which ``confirmed`` (doc_id) are known to be toxic.

    Toxic ids beyond ``rules.positives`` and other ids beyond ``rules.unlabelled`` are left out of training.
    Of rows that share an id, the one whose text has the smallest hash is learned from.
    """
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    order = F.xxhash64("doc_id")
    some = ids.join(confirmed.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(order).limit(rules.positives)
    any_ = ids.orderBy(order).limit(rules.unlabelled)
    picked = some.withColumn("positive", F.lit(True)).union(any_.withColumn("positive", F.lit(False)))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id", "positive")
    texts = stage_result(texts.agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("text", "positive"), "training-texts")
    counts = texts.mapInArrow(_feature_rows(None), "feature long, positive boolean").groupBy("feature")
    counts = counts.agg(F.sum(F.col("positive").cast("int")).alias("p"), F.sum((~F.col("positive")).cast("int")).alias("u"))
    n_p, n_u = (texts.where(c).count() for c in ("positive", "not positive"))
    lift = F.log((F.col("p") + 0.1) / n_p) - F.log((F.col("u") + 1.0) / max(n_u, 1)) if n_p else F.lit(0)
    # Only what toxic texts hold far more often can speak for toxicity; the surest of it comes first.
    chosen = counts.where(F.col("p") >= rules.least).withColumn("lift", lift).where("lift > 1").orderBy(F.desc(F.col("lift") * F.sqrt("p")), "feature")
    known = np.sort(chosen.limit(rules.features).toPandas()["feature"].to_numpy(np.int64).view(np.uint64))
    if not len(known):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log(prior / (1 - prior))))
    rows = texts.mapInArrow(_feature_rows(known), "positive boolean, features array<int>").toPandas()
    weights, intercept = fit_nnpu(list(rows["features"]), rows["positive"].to_numpy(bool), prior, len(known), rules)
    return ToxicityModel(known, weights, intercept)


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` (doc_id, text, held_out) with score and predicted in place of text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            place, found = _present(block.column("text"), model.features)
            logit = model.intercept + np.bincount(place, model.weights[found.astype(np.int64)], minlength=block.num_rows)
            score = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
            kept = {c: block.column(c) for c in ("doc_id", "held_out")}
            yield pa.RecordBatch.from_pydict(kept | {"score": score, "predicted": (score >= threshold).astype(np.int32)})

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def _fold(folds: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, rules: Training = Training()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out, score, predicted.

    ``labels`` (doc_id, toxic) are read for documents outside the held-out fold
    only: toxic ones are the positive examples, and the toxic share is the class
    prior.  Without any toxic example every score is the prior.  Rows with a null
    doc_id are scored and never learned from.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("held_out", _fold(folds) == held_out)
    known = labels.where((_fold(folds) != held_out) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    prior = min(max(share or 0.0, 0.001), 0.5)
    model = train_toxicity(docs.where("not held_out"), known.where("toxic = 1"), prior, rules)
    return score_texts(docs, model)


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of the table ``documents``, learned from the table ``labels``."""
    return score_toxicity(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
