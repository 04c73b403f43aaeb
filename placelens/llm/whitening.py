"""Whitens embeddings: projects them on their main directions, each scaled to variance one.

Vectors are first rounded down to whole steps, so that sums over them are exact
whatever the order.  The directions come from the different vectors, each
counted once: a vector with many copies weighs no more than others.

Golub-Kahan-Lanczos bidiagonalisation finds them.  For the centred vectors X,
each step multiplies X by a direction v and X' by the result u, in one pass over
the data, and makes both orthogonal to all earlier ones.  The singular values
of the small bidiagonal matrix are those of X.  A u has an entry per vector,
so it is never stored: u = X p for a short p, and the products of any two u
follow from their p and X'u, which the driver holds.

Vectors that are NULL or hold a NULL, NaN or infinity are left out, as are
those of another length than most.  Directions without variance give no rows,
so an empty table or one of equal vectors has none.  Repeated rows each keep
their own result.  Columns besides the key and the vector are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.session import run_folder

#: Steps to a unit when vectors are rounded.
STEPS = 256
_EXACT = 1 << 63


class Whitener(NamedTuple):
    """What whitens a vector ``x``: ``(x - sums / n) @ components / deviations``."""

    n: int
    sums: np.ndarray  # whole numbers, by dimension
    components: np.ndarray  # one unit vector per column, by falling variance
    deviations: np.ndarray
    explained: np.ndarray  # each component's share of all variance
    error: float  # how far the whitened vectors' covariance is from the identity, at most


def rounded(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per usable vector: ``key`` and ``x``, its entries in whole steps."""
    v = vectors[vector]
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    x = F.transform(v, lambda c: F.floor(c.cast("double") * STEPS))
    sized = vectors.where(usable).select(vectors[key].alias("key"), x.alias("x"))
    sizes = sized.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return sized.where(F.size("x") == (most["size"] if most else 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(fit: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over blocks of vectors of ``of(block)``, a short array of floats."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(b.column(0), width)) for b in batches if len(b))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"i": pa.array(np.arange(len(total), dtype=np.int32)), "value": pa.array(total)})

    rows = fit.mapInArrow(partial, "i int, value double").groupBy("i").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["i"])])


def _straightened(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``v`` without its parts along ``others``, taken out twice against rounding."""
    for _ in range(2 if others else 0):
        basis = np.array(others)
        v = v - basis.T @ (basis @ v)
    return v


def _bidiagonal(fit: DataFrame, mean: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """All directions with variance and their singular values, by falling value.

    One pass a step, and at most one step a dimension.  Where a step finds
    nothing new, the next starts from another direction, so equal singular
    values are found as often as they occur.
    """
    width, rng = len(mean), np.random.default_rng(0)
    rights: list[np.ndarray] = []  # v
    paths: list[np.ndarray] = []  # p, where u = X p
    backs: list[np.ndarray] = []  # X'u
    small = 1e-13 * np.sqrt(spread)
    v = rng.standard_normal(width)
    while len(rights) < width:
        v = _straightened(v, rights)
        v /= np.linalg.norm(v)
        p = v.copy()
        for _ in range(2 if paths else 0):  # u'(X p) = (X'u)'p, so this needs no pass
            p -= np.array(paths).T @ (np.array(backs) @ p)

        def products(x: np.ndarray, p: np.ndarray = p) -> np.ndarray:
            x = x - mean
            u = x @ p
            return np.append(u @ x, u @ u)

        *back, square = _summed(fit, width, products)
        alpha = np.sqrt(square)
        rights.append(v)
        if alpha <= small:
            v = rng.standard_normal(width)
            continue
        path, back = p / alpha, np.array(back) / alpha
        paths.append(path)
        backs.append(back)
        v = _straightened(back, rights)
        if np.linalg.norm(v) <= small:
            v = rng.standard_normal(width)
    upper = np.array(backs) @ np.array(rights).T  # bidiagonal but for rounding
    _, values, turned = np.linalg.svd(upper, full_matrices=False)
    return (turned @ np.array(rights)).T, values


def fit_whitener(x: DataFrame, most: int = 4) -> Whitener:
    """Learns from the different vectors in ``x``, a column of equally long arrays of whole numbers."""
    at = run_folder(x.sparkSession, "whitening")
    x.select("x").distinct().write.parquet(at)
    fit = x.sparkSession.read.parquet(at)
    entry = fit.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(
        F.sum("c").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("i").collect()
    sums, n = np.array([r["sum"] for r in entry], np.int64), entry[0]["n"] if entry else 0
    nothing = Whitener(n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0), 0.0)
    if n < 2:
        return nothing
    mean = sums / n
    spread = _summed(fit, len(sums), lambda block: np.array([np.square(block - mean).sum()]))[0]
    components, values = _bidiagonal(fit, mean, spread)
    keep = min(most, int((values > 1e-10 * values[0]).sum()))
    components, deviations = components[:, :keep], values[:keep] / np.sqrt(n)
    return Whitener(n, sums, components, deviations, values[:keep] ** 2 / spread,
                    _identity_error(fit, mean, n, components / deviations))


def _identity_error(fit: DataFrame, mean: np.ndarray, n: int, scaled: np.ndarray) -> float:
    def products(block: np.ndarray) -> np.ndarray:
        y = (block - mean) @ scaled
        return np.concatenate([y.sum(0), (y.T @ y).ravel()]) / n

    k = scaled.shape[1]
    found = _summed(fit, len(mean), products)
    return float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())


def whiten(x: DataFrame, w: Whitener, key: str = "vec_id") -> DataFrame:
    """Per row of ``x`` and component, counted from 1: ``whitened`` and ``deviation``.

    ``deviation`` is the row's squared distance from the mean times the square of ``n``, exact; NULL beyond a long.
    """
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(w.deviations)
        for batch in batches:
            block = _matrix(batch.column(1), len(w.sums))
            y = (block - w.sums / w.n) @ w.components / w.deviations
            with np.errstate(over="ignore"):  # whole numbers wrap round, and so come out right if the sum fits
                off = np.square(block * np.int64(w.n) - w.sums).sum(1)
            fits = np.square(block * float(w.n) - w.sums).sum(1) < _EXACT * (1 - 1e-9)
            yield pa.record_batch([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.repeat(off, k), mask=np.repeat(~fits, k)), pa.array(y.ravel())],
                [key, "component", "deviation", "whitened"])

    kind = x.schema["key"].dataType.simpleString()
    rows = x if len(w.deviations) else x.limit(0)
    return rows.select("key", "x").mapInArrow(
        projected, f"`{key}` {kind}, component int, deviation long, whitened double")
