"""Whitening of embeddings by the eigenvectors of their covariance.

Spark computes the covariance over the distinct vectors.  Its eigenvectors are
found in single precision, which is cheap, and then corrected by the iteration of
Ogita and Aishima, which needs matrix products in higher precision alone.  Where
eigenvalues lie close together the iteration cannot tell their vectors apart, so
each such cluster is solved as a small problem of its own.

Entries are counted in steps of 1/256, so that equal vectors are found exactly and
sums are exact at any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source

STEPS = 256
HIGH = np.longdouble
ROUNDS = 12
BLOCK_ROWS = 8192
HALF = 32


def _steps(column: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Which rows hold a usable vector, and by length the row numbers and vectors in whole steps."""
    rows = column.to_pylist() if column.null_count or column.values.null_count else None
    sizes = np.diff(column.offsets.to_numpy()) if rows is None else np.array([len(r) if r is not None and None not in r else 0 for r in rows])
    found = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        if rows is None:
            first = column.offsets.to_numpy()[at]
            values = column.values.to_numpy(zero_copy_only=False)[first[:, None] + np.arange(size)]
        else:
            values = np.array([rows[k] for k in at])
        with np.errstate(over="ignore", invalid="ignore"):
            scaled = np.floor(STEPS * values.astype(np.float64))
        usable = (np.abs(scaled) < 2.0**62).all(axis=1)
        found[size] = at[usable], scaled[usable].astype(np.int64)
    return sizes, found


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each usable vector as bytes, in the narrowest integers that hold it: size, x."""
    for batch in batches:
        for size, (_, x) in _steps(batch.column(0))[1].items():
            largest = np.abs(x).max(axis=1, initial=0)
            width = np.where(largest < 2**7, 1, np.where(largest < 2**15, 2, np.where(largest < 2**31, 4, 8)))
            for w in np.unique(width).tolist():
                data = x[width == w].astype(f"<i{w}").tobytes()
                step = w * size
                yield pa.RecordBatch.from_pydict(
                    {"size": pa.array([size] * (len(data) // step), pa.int32()), "x": pa.array([data[k : k + step] for k in range(0, len(data), step)], pa.binary())}
                )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        sizes, rows = batch.column("size").to_numpy(), batch.column("x").to_pylist()
        widths = np.array([len(r) for r in rows]) // sizes
        for size, width in sorted(set(zip(sizes.tolist(), widths.tolist(), strict=True))):
            at = np.flatnonzero((sizes == size) & (widths == width)).tolist()
            yield np.frombuffer(b"".join([rows[k] for k in at]), f"<i{width}").reshape(-1, size).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and exact sums by length; sums in two halves, which cannot overflow: size, place, n, high, low."""
    for x in _unpacked(batches):
        size = x.shape[1]
        yield pa.RecordBatch.from_pydict(
            {
                "size": pa.array([size] * size, pa.int32()),
                "place": pa.array(range(size), pa.int32()),
                "n": pa.array([len(x)] * size, pa.int64()),
                "high": pa.array((x >> HALF).sum(axis=0)),
                "low": pa.array((x & (2**HALF - 1)).sum(axis=0)),
            }
        )


def _products(centre: np.ndarray, project: np.ndarray | None = None) -> Callable:
    """The products of the centred vectors, or of their projections, summed within a task: row, place, value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for x in _unpacked(batches):
            centred = x - centre
            centred = centred if project is None else centred @ project
            total = total + centred.T @ centred
        if np.ndim(total):
            row, place = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"row": pa.array(row, pa.int32()), "place": pa.array(place, pa.int32()), "value": pa.array(total.ravel())})

    return run


def _covariance(vectors: DataFrame, n: int, centre: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    size = len(centre) if project is None else project.shape[1]
    sums = vectors.mapInArrow(_products(centre, project), "row int, place int, value double").groupBy("row", "place").agg(F.sum("value").alias("value"))
    out = np.zeros((size, size))
    for r in sums.collect():
        out[r["row"], r["place"]] = r["value"]
    return (out + out.T) / (2 * n)


def _refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One step of the iteration: better eigenvectors, their eigenvalues, and the gap below which it cannot separate them."""
    r = np.eye(len(a), dtype=HIGH) - x.T @ x
    s = x.T @ a @ x
    s = (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    gap = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
    between = values[None, :] - values[:, None]
    apart = np.abs(between) > gap
    e = np.where(apart, (s + values[None, :] * r) / np.where(apart, between, 1), r / 2)
    return x + x @ e, values, float(gap)


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, gap: float) -> np.ndarray:
    """Turn the vectors of each cluster of eigenvalues by the eigenvectors of the matrix seen from their span."""
    order = np.argsort(-values)
    x, values = x[:, order].copy(), values[order]
    cuts = np.flatnonzero(values[:-1] - values[1:] > gap) + 1
    for at in np.split(np.arange(len(values)), cuts):
        if len(at) > 1:
            part = x[:, at]
            # Without their common size, small differences between the eigenvalues fill the double's digits.
            inner = part.T @ (a @ part - values[at].mean() * part)
            scale = np.abs(inner).max()
            if scale > 0:
                turned = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))[1]
                x[:, at] = part @ turned[:, ::-1].astype(HIGH)
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns, to double precision."""
    scale = np.abs(a).max() or 1.0
    high = (a / scale).astype(HIGH)
    x = np.linalg.eigh((a / scale).astype(np.float32))[1].astype(HIGH)
    for _ in range(ROUNDS):
        x, values, gap = _refine(high, x)
        if gap < 1e-17 * len(a):
            break
        x = _solve_clusters(high, x, values, gap)
    x /= np.sqrt((x * x).sum(axis=0))
    values = ((high @ x) * x).sum(axis=0)
    order = np.argsort(-values)
    return (values[order] * scale).astype(float), x[:, order].astype(float)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` distinct vectors with exact ``sums`` by place, in steps; one column of ``axes`` per component."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: tuple[float, ...]
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        return np.array([float(Fraction(s, self.n)) for s in self.sums])


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct vector of the only column of ``vectors`` once; None without any usable vector.

    Vectors that are null or empty, or hold null, non-finite or huge entries, are
    left out.  If lengths differ, the length of the most distinct vectors counts,
    then the longest.  A component along which nothing varies has a zero axis.
    """
    distinct = stage_result(vectors.mapInArrow(_packed, "size int, x binary").distinct(), "distinct-vectors")
    sums = distinct.mapInArrow(_sums, "size int, place int, n long, high long, low long").groupBy("size", "place")
    whole = {c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")}
    rows = sums.agg(*whole.values()).orderBy("size", "place").collect()
    if not rows:
        return None
    n, size = max((int(r["n"]), r["size"]) for r in rows)
    total = tuple((int(r["high"]) << HALF) + int(r["low"]) for r in rows if r["size"] == size)
    centre = np.array([float(Fraction(s, n)) for s in total])
    used = distinct.where(F.col("size") == size)
    covariance = _covariance(used, n, centre)
    values, axes = eigenvectors(covariance)
    values, axes = values[:components], axes[:, :components]
    varies = values > np.abs(covariance).max() * size * np.finfo(float).eps
    axes = np.where(varies, axes / np.sqrt(np.where(varies, values, 1)), 0)
    trace = np.trace(covariance)
    error = np.abs(_covariance(used, n, centre, axes) - np.diag(varies.astype(float))).max()
    return Whitening(n, total, axes, tuple((values / trace if trace else values * 0).tolist()), float(error))


def deviations(x: np.ndarray, n: int, sums: tuple[int, ...]) -> list[int]:
    """The exact sum of ``(n * x - sums)**2`` of each row."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if largest**2 * len(sums) < 2**63 else object
    apart = n * x.astype(kind) - np.array(sums, dtype=kind)
    return (apart * apart).sum(axis=1).tolist()


def _whitener(fit: Whitening) -> Callable:
    centre, size = fit.centre, len(fit.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                at, x = _steps(block.column("embedding"))[1].get(size, (np.zeros(0, np.int64), np.zeros((0, size), np.int64)))
                white = (x - centre) @ fit.axes
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": block.column("vec_id").take(pa.array(at)),
                        "deviation": pa.array(map(Decimal, deviations(x, fit.n, fit.sums)), pa.decimal128(38, 0)),
                        "whitened": pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * white.shape[1], white.ravel()),
                    }
                )

    return run


def whiten(embeddings: DataFrame, fit: Whitening) -> DataFrame:
    """Whitened ``embeddings`` (vec_id, embedding), one row per usable vector of the fitted length.

    Columns: vec_id, deviation (the exact squared distance from the mean, times the
    square of 256 times ``fit.n``) and whitened, one entry per component.  Rows may
    repeat, ids may be null; other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(_whitener(fit), "vec_id long, deviation decimal(38,0), whitened array<double>")


def whiten_embeddings(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Fit on ``embeddings`` and return one row per usable vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (distinct vectors),
    deviation, whitened, explained (the component's share of the variance) and
    identity_error (how far the whitened covariance is from the identity at most).
    Without usable vectors there are no rows.
    """
    fit = fit_whitening(embeddings.select(F.col("embedding").cast("array<double>")), components)
    if fit is None:
        fit = Whitening(1, (0,), np.zeros((1, 1)), (0.0,), 0.0)
    rows = whiten(embeddings, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.element_at(F.array(*map(F.lit, fit.explained)), F.col("place") + 1).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def whiten_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first four whitened components of the table ``embeddings``."""
    return whiten_embeddings(read_source(spark, source_dir, "embeddings"))
