"""Whitening embeddings along their principal components, found by spectral divide and conquer.

1. Sums and, around the mean, products of all vectors are added up in tasks; only one number for
   each pair of dimensions reaches the driver.
2. There the covariance is split again and again. Shifted by its mean eigenvalue, its orthogonal
   polar factor has 1 for every larger eigenvalue and -1 for every smaller one, which gives the
   projectors on two invariant subspaces. Each is split in turn, down to single components;
   subspaces beyond the wanted components are left alone. The polar factor comes from QDWH, a
   QR-based iteration with dynamic weights that needs at most seven steps.
3. Mean and components go to all tasks, which centre, project and scale every vector.

Components are taken to whole steps of ``1 / SCALE``, so that sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are counted in steps of 1 / SCALE, from OFFSET on.
SCALE = 1024
OFFSET = 100_000
#: Larger steps are not exact as doubles: vectors with one take no part.
MOST_STEPS = 1 << 53
#: Components with less than this share of the largest variance are noise of rounding.
LEAST_VARIANCE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley steps."""
    n = len(a)
    x, low = a / np.linalg.norm(a), 1e-16  # no singular value of x is taken to be smaller
    while abs(1 - low) > 1e-15:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        one = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        two = (one - 1) ** 2 / 4
        three = one + two - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(three) * x, np.eye(n))))
        x = two / three * x + (one - two / three) / np.sqrt(three) * q[:n] @ q[n:].T
        low = min(1.0, low * (one + two * low**2) / (1 + three * low**2))
    return x


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors."""
    rng, size = np.random.default_rng(1), np.linalg.norm(a)
    found: list[np.ndarray] = []
    parts = [np.eye(len(a))]  # bases of invariant subspaces, largest eigenvalues last
    while parts and len(found) < k:
        basis = parts.pop()
        own = basis.T @ a @ basis
        own = (own + own.T) / 2
        n = len(own)
        shift = np.trace(own) / n
        apart = own - shift * np.eye(n)
        if n == 1 or np.linalg.norm(apart) <= 1e-15 * n * size:  # all eigenvalues are equal
            found += list(basis.T)
            continue
        upper = (polar_factor(apart) + np.eye(n)) / 2
        rank = int(np.clip(round(np.trace(upper)), 1, n - 1))
        q = rng.standard_normal((n, rank))
        for _ in range(2):
            q, _ = np.linalg.qr(upper @ q[:, :rank], mode="complete")
        parts += [basis @ q[:, rank:], basis @ q[:, :rank]]
    vectors = np.array(found[:k]).reshape(-1, len(a)).T
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _steps(column: pa.Array) -> np.ndarray:
    """Components as whole steps, one row for each vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * values)).astype(np.int64).reshape(len(column), -1) + OFFSET


def _add_up(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(length, object), 0
        for batch in batches:
            for a in range(0, len(batch), 512):  # so few exact steps add up in 64 bits
                total += _steps(batch.column("vector").slice(a, 512)).sum(axis=0)
            n += len(batch)
        sums = [Decimal(int(v)) for v in (*total, n)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length + 1)), pa.array(sums, pa.decimal128(38, 0))], ["i", "s"])

    return run


def _products(centre: np.ndarray, rest: np.ndarray, project: np.ndarray | None = None):
    """Sums of centred (and projected) vectors, and of the products of their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(centre) if project is None else project.shape[1]
        total = np.zeros((width + 1, width))
        for batch in batches:
            x = (_steps(batch.column("vector")) - centre).astype(np.float64)
            x = x if project is None else (x - rest) @ project
            total[:width] += x.T @ x
            total[width] += x.sum(axis=0)
        i, j = np.indices(total.shape)
        once = i >= j
        yield pa.RecordBatch.from_arrays([pa.array(i[once]), pa.array(j[once]), pa.array(total[once])], ["i", "j", "s"])

    return run


def _covariance(vectors: DataFrame, run, width: int, n: int) -> np.ndarray:
    rows = vectors.mapInArrow(run, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toArrow()
    total = np.zeros((width + 1, width))
    total[rows.column("i").to_numpy(), rows.column("j").to_numpy()] = rows.column("s").to_numpy()
    product, mean = np.tril(total[:width]), total[width] / n
    return (product + np.tril(product, -1).T) / n - np.outer(mean, mean)


def _whitened(centre: np.ndarray, rest: np.ndarray, sums: list[int], n: int, project: np.ndarray):
    short = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = project.shape[1]
        for batch in batches:
            x = _steps(batch.column("vector")) - centre
            white = (x - rest) @ project
            # Whole numbers wrap, so a sum that fits 64 bits is exact even if its parts do not fit.
            size = ((n * x.astype(np.float64) - short) ** 2).sum(axis=1)
            with np.errstate(over="ignore"):
                deviation = ((n * x - short) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.repeat(deviation, k), mask=np.repeat(size >= 2.0**63, k)), pa.array(white.ravel())],
                ["vec_id", "component", "deviation", "whitened"],
            )

    return run


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector along the ``components`` directions of largest variance, each scaled to variance 1.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Rows whose embedding is null,
    empty, holds a null or non-finite component or one beyond ``MOST_STEPS``, or has another length than
    most, take no part. Repeated rows count each for itself. Directions without variance are left out:
    equal vectors, or a single one, give no rows, nor does an empty table.

    Returns vec_id, component (from 1, by falling variance), n (vectors), deviation (squared distance
    from the mean in steps, times n squared; null if it passes 64 bits), whitened, explained (share of
    all variance) and identity_error (largest difference between the results' covariance and identity).
    """
    sound = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).filter(
        f"size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < {float(MOST_STEPS // SCALE - OFFSET)!r}D)"
    )
    lengths = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    sound = sound.filter(F.size("vector") == length)
    added = sound.mapInArrow(_add_up(length), "i long, s decimal(38,0)").groupBy("i").agg(F.sum("s").alias("s")).collect()
    sums = [int(s) for _, s in sorted((r.i, r.s) for r in added)] or [0]
    n = sums.pop()
    centre = np.array([s // max(n, 1) for s in sums], np.int64)
    rest = np.array([(s - n * int(c)) / max(n, 1) for s, c in zip(sums, centre, strict=True)])
    covariance = _covariance(sound, _products(centre, rest), length, n) if n else np.zeros((0, 0))
    values, directions = leading_components(covariance, min(components, length)) if covariance.any() else (np.zeros(0), np.zeros((length, 0)))
    real = values > LEAST_VARIANCE * values.max(initial=0)
    values, directions = values[real], directions[:, real]
    project = directions / np.sqrt(values)
    error = float(np.abs(_covariance(sound, _products(centre, rest, project), len(values), n) - np.eye(len(values))).max()) if len(values) else 0.0
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]) if len(values) else F.array().cast("array<double>")
    white = sound.mapInArrow(_whitened(centre, rest, sums, n, project), "vec_id long, component int, deviation long, whitened double")
    return white.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    )
