"""Whiten embeddings with the leading eigenvectors of their covariance.

The covariance is never formed. A block of vectors is multiplied by it in a pass
over the rows, each task adding up its share. A Chebyshev recurrence over such
passes grows the wanted part of the block and holds down the rest; then QR and a
Rayleigh-Ritz step give the best eigenvectors within the block. This repeats
until the residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.workspace import materialize

SCALE, SHIFT = 64, 1_000_000
#: Passes over the rows between two Rayleigh-Ritz steps.
DEGREE = 10
#: Residual, as a share of the largest eigenvalue, below which eigenvectors are certified.
TOLERANCE = 1e-13
MOST_STEPS = 40


@dataclass(frozen=True)
class Whitening:
    """What a fit found. ``base`` is a whole number near each mean, ``rest`` the sum of what rows exceed it by."""
    n: int
    base: np.ndarray
    rest: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.rest / self.n


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Replace ``vector`` by ``x``, its entries as whole numbers: ``floor(64 * entry) + 1,000,000``.

    Rows go whose vector is null, empty, or holds a null or non-finite entry.
    Entries beyond about 1e9 count as that.
    """
    entry = F.transform(vector, lambda c: c.cast("double"))
    usable = F.size(vector) > 0
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    most = float(1 << 36)
    whole = F.transform(entry, lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(most)), F.lit(-most))) + SHIFT)
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in (vector, "x")]
    return rows.where(usable & finite).select(*kept, whole.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``x`` of a batch, whose lists all have one length, as a matrix."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _summed(fit: DataFrame, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``share`` of every block of rows.

    Tasks send their sums on in two steps, so that the driver gets few of them
    however many tasks there are. Rows are added in the same order each time.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = share(_matrix(batch.slice(at, 4096)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"sums": [total.tobytes()], "kind": [total.dtype.str], "shape": [list(total.shape)]})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = sorted((row["sums"], row["kind"], row["shape"]) for batch in batches for row in batch.to_pylist())
        if parts:
            total = sum(np.frombuffer(sums, kind) for sums, kind, _ in parts)
            yield pa.record_batch({"sums": [total.tobytes()], "kind": [parts[0][1]], "shape": [parts[0][2]]})

    schema = "sums binary, kind string, shape array<long>"
    sums = fit.mapInArrow(per_task, schema)
    tasks = fit.rdd.getNumPartitions()
    if tasks > 64:
        sums = sums.repartition(math.isqrt(tasks)).mapInArrow(together, schema)
    parts = sorted(tuple(row) for row in sums.collect())
    return sum(np.frombuffer(sums, kind).reshape(shape) for sums, kind, shape in parts)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Leading eigenvectors of the covariance of the distinct vectors ``x``.

    Each distinct vector counts once, by divisor ``n``. Components without
    variance are left out, so equal vectors have none. Returns None for an empty
    table. All vectors must have one length.
    """
    fit = materialize(vectors.select("x").distinct(), "distinct-vectors")
    lengths = fit.agg(F.count("*").alias("n"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    n, dims = lengths["n"], lengths["most"]
    if n == 0:
        return None
    if lengths["least"] != dims:
        raise ValueError(f"vectors have lengths from {lengths['least']} to {dims}; whiten one length at a time")
    # Python's whole numbers hold the sums of any number of rows.
    sums = _summed(fit, lambda x: x.sum(axis=0))
    base = np.round(sums / n).astype(np.int64)
    rest = np.array([int(s) - n * int(b) for s, b in zip(sums, base)], float)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest / n

    trace = float(_summed(fit, lambda x: np.square(centred(x)).sum(axis=0)).sum()) / n
    if trace == 0:
        return Whitening(n, base, rest, np.zeros((dims, 0)), np.zeros(0), 0.0, 0.0)

    def product(q: np.ndarray) -> np.ndarray:
        """Covariance times ``q``, in one pass over the rows."""
        def share(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ q)
        return _summed(fit, share) / n

    wanted = min(components, dims)
    width = min(dims, 3 * components)
    q = np.linalg.qr(np.random.default_rng(7).standard_normal((dims, width)))[0]
    best = math.inf
    for _ in range(MOST_STEPS):
        image = product(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * values, axis=0)[:wanted].max() / values[0]
        # Rounding sets a floor; there, further steps change nothing.
        if residual <= TOLERANCE or width == dims or (residual < 1e-11 and residual > best / 2):
            break
        best = min(best, residual)
        q = np.linalg.qr(_filtered(q, image, product, max(values[-1], 0.0)))[0]
    else:
        raise ArithmeticError(f"no certified eigenvectors after {MOST_STEPS} steps: residual {residual:.1e}")

    kept = values[:wanted] > values[0] * dims * np.finfo(float).eps
    vectors_, values = q[:, :wanted][:, kept], values[:wanted][kept]
    scaled = vectors_ / np.sqrt(values)

    def whitened_share(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ scaled
        return z.T @ z
    error = float(np.abs(_summed(fit, whitened_share) / n - np.eye(len(values))).max())
    return Whitening(n, base, rest, vectors_, values, trace, error)


def _filtered(q: np.ndarray, image: np.ndarray, product: Callable[[np.ndarray], np.ndarray], cut: float) -> np.ndarray:
    """Apply the Chebyshev polynomial that stays small for eigenvalues from 0 to ``cut`` and grows above."""
    half = cut / 2
    if half == 0:
        return image
    before, now = q, (image - half * q) / half
    for _ in range(DEGREE - 1):
        before, now = now, 2 * (product(now) - half * now) / half - before
        size = np.abs(now).max()
        before, now = before / size, now / size
    return now


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Replace ``x`` by ``deviation`` and, per component, ``whitened``.

    One row per input row and ``component`` (from 1). ``deviation`` is the sum of
    ``(n * x - S) ** 2`` over all dimensions, exact; null if it takes over 64 bits.
    """
    scaled = fitted.vectors / np.sqrt(fitted.values)
    n, base, rest = fitted.n, fitted.base, fitted.rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            near = (x - base).astype(float) * n - rest
            if np.square(near).sum(axis=1).max(initial=0) < 2.0 ** 62:
                exact = np.square((x - base) * n - rest.astype(np.int64)).sum(axis=1)
            else:
                whole = np.square((x - base).astype(object) * n - np.array([int(r) for r in rest], object)).sum(axis=1)
                exact = [d if d < 1 << 63 else None for d in whole]
            z = fitted.centred(x) @ scaled
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(exact, pa.int64()), pa.array(list(z), pa.list_(pa.float64()))],
                [*kept, "deviation", "whitened"])

    kept = [c for c in vectors.columns if c not in ("x", "deviation", "whitened", "component")]
    schema = ", ".join([*[f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept],
                        "deviation long", "whitened array<double>"])
    done = vectors.select(*[f"`{c}`" for c in kept], "x").mapInArrow(run, schema)
    return (done.select(*[f"`{c}`" for c in kept], "deviation", F.posexplode("whitened").alias("component", "whitened"))
            .withColumn("component", F.col("component") + 1))
