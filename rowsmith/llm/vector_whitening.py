"""Turn vectors to uncorrelated components of equal variance.

Entries are rounded down to a grid, so their sums are exact and don't depend on how rows are dealt.  Each task reduces
its centred rows to one triangular matrix by QR decompositions of blocks; triangles are stacked and reduced again until
one is left, whose singular values and right vectors are those of all rows.  Squaring the rows into a covariance matrix
would lose half of the digits.  The last triangle, as wide as the vectors are long, is brought to bidiagonal form;
shifted quotient-difference steps find its singular values and twisted factorisations their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rowsmith.llm.vectors import matrix
from rowsmith.sources.tables import read_table

EPS = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` vectors: their exact sums in grid units, and per component its direction, variance and share."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column per component
    variances: np.ndarray
    explained: np.ndarray
    grid: int

    def apply(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per row the sum of (n * entry - sum of all entries) squared, exactly."""
        middle = self.sums // self.n
        near, rest = x - middle, self.sums - self.n * middle
        squares, crossed = (near * near).sum(1).astype(object), (near.astype(object) @ rest.astype(object))
        return (self.n * self.n * squares - 2 * self.n * crossed + sum(r * r for r in rest.tolist())).tolist()


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n  # whole numbers until the division


def on_grid(batch: pa.RecordBatch, dims: int, grid: int) -> np.ndarray:
    return np.floor(grid * matrix(batch.column("embedding"), dims)).astype(np.int64)


def one_row(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([numbers.ravel()], pa.list_(pa.from_numpy_dtype(numbers.dtype)))], names=["found"])


def merged(rows: DataFrame, kind: str, first, merge) -> np.ndarray | None:
    """One array from all rows: ``first`` makes one of a task's batches, ``merge`` one of several, on the executors until one is left."""
    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            for row in batch.column("found"):
                found = row.values.to_numpy()
                state = found if state is None else merge(state, found)
        if state is not None:
            yield one_row(state)

    schema = f"found array<{kind}>"
    found = rows.mapInArrow(first, schema).repartition(32, F.monotonically_increasing_id()).mapInArrow(again, schema)
    last = found.repartition(1).mapInArrow(again, schema).toArrow().column("found")
    return last[0].values.to_numpy() if len(last) else None


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U' r V, and V, by reflections from both sides."""
    b, v = r.copy(), np.eye(len(r))
    for k in range(len(r)):
        for left in (True, False):
            x = (b[k:, k] if left else b[k, k + 1:]).copy()
            if len(x) < 2 or not (size := np.linalg.norm(x)):
                continue
            x[0] += np.copysign(size, x[0])
            x /= np.linalg.norm(x)
            if left:
                b[k:, k:] -= 2 * np.outer(x, x @ b[k:, k:])
            else:
                b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ x, x)
                v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ x, x)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def quotient_difference(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential step on the squared diagonals; None if ``shift`` exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for next_q, between in zip(q[1:], e, strict=True):
        if d < 0:
            return None
        new_q.append(d + between)
        ratio = next_q / new_q[-1] if new_q[-1] else 1.0
        new_e.append(between * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix with diagonal ``a`` and upper diagonal ``b``, falling."""
    found, blocks = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (moved + q[i + 1]) or not q[i] + e[i]), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
            if len(q) == 1:
                found.append(moved + q[0])
                break
            trace, product = q[-2] + e[-1] + q[-1], q[-2] * q[-1]
            least = 2 * product / (trace + max(trace * trace - 4 * product, 0.0) ** 0.5) if trace else 0.0
            for shift in (least * (1 - 1e-12), least * 0.9, least * 0.3, 0.0):
                step = quotient_difference(q, e, shift)
                if step:
                    (q, e), moved = step, moved + shift
                    break
    return np.sort(found)[::-1]


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector for a squared singular value.

    The shifted matrix is factored from the top and from the bottom; both meet where they fit best.
    """
    n, tiny = len(a), EPS * EPS * max(value, np.finfo(np.float64).tiny / EPS ** 3)
    d, low = (a * a).tolist(), (b / a[:-1]).tolist()
    down, top = [], [-value]
    for i in range(n - 1):
        pivot = top[i] + d[i] or tiny
        down.append(d[i] * low[i] / pivot)
        top.append(down[i] * low[i] * top[i] - value)
    up, bottom = [0.0] * (n - 1), [0.0] * (n - 1) + [d[-1] - value]
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + bottom[i + 1] or tiny
        up[i] = low[i] * d[i] / pivot
        bottom[i] = bottom[i + 1] * d[i] / pivot - value
    twist = int(np.argmin(np.abs(np.array(top) + bottom + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``most`` largest squared singular values of a triangle, their right vectors as columns, and the sum of all squares.

    Values that are zero up to rounding are left out.  Vectors of nearly equal values are made orthogonal; where that
    leaves little of one, it is found again by inverse iteration beside the others.
    """
    a, b, v = bidiagonal(r)
    total = float((r * r).sum())
    if not total:
        return np.zeros(0), np.zeros((len(r), 0)), 0.0
    a = np.where(np.abs(a) < EPS * EPS * total ** 0.5, EPS * EPS * total ** 0.5, a)
    values = squared_singular_values(a, b)[:most]
    values = values[values > (len(r) * EPS) ** 2 * total]
    vectors, square = np.zeros((len(a), len(values))), None
    for i, value in enumerate(values):
        near = vectors[:, :i][:, values[:i] - value <= 1e-3 * value]
        z = twisted_vector(a, b, value)
        z -= near @ (near.T @ z)
        if np.linalg.norm(z) < 0.5:
            if square is None:
                full = np.diag(a) + np.diag(b, 1)
                square = full.T @ full
            z = np.random.default_rng(i).normal(size=len(a))
            for _ in range(4):
                z -= near @ (near.T @ z)
                z = np.linalg.solve(square - (value * (1 + 4 * EPS) + 4 * EPS * values[0]) * np.eye(len(a)), z / np.linalg.norm(z))
            z -= near @ (near.T @ z)
        z /= np.linalg.norm(z)
        z -= near @ (near.T @ z)
        vectors[:, i] = z / np.linalg.norm(z)
    return values, v @ vectors, total


def finite_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose ``embedding`` has no null, infinite or undefined entry and the length that most have, and that length."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", v.alias("embedding")).where(v.isNotNull() & ~F.coalesce(bad, F.lit(True)) & (F.size(v) > 0))
    most = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (most["size"] if most else 0)), most["size"] if most else 0


def learn_whitening(rows: DataFrame, dims: int, components: int = 32, grid: int = 64) -> Whitening | None:
    """Fit on all ``rows`` of ``finite_vectors``; None without rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros(dims + 1, np.int64)
        for batch in batches:
            x = on_grid(batch, dims, grid)
            if len(x) and np.abs(x).max() >= 1 << 31:
                raise ValueError("entries are too large for exact sums: choose a coarser grid")
            state += np.append(x.sum(0), len(x))
        if state[-1]:
            yield one_row(state)

    found = merged(rows, "long", sums, np.add)
    if found is None:
        return None
    n, total = int(found[-1]), found[:-1]

    def triangle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros((dims, dims))
        for batch in batches:
            state = np.linalg.qr(np.concatenate([state, centred(on_grid(batch, dims, grid), n, total)]), "r")
        yield one_row(state)

    def stack(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.concatenate([a.reshape(dims, dims), b.reshape(dims, dims)]), "r").ravel()

    values, directions, whole = right_vectors(merged(rows, "double", triangle, stack).reshape(dims, dims), components)
    return Whitening(n, total, directions, values / n, values / (whole or 1.0), grid)


def identity_error(rows: DataFrame, dims: int, fit: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows, measured on all of them, and the identity."""
    k = len(fit.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros((k + 1, k))
        for batch in batches:
            white = fit.apply(on_grid(batch, dims, fit.grid))
            state += np.concatenate([white.T @ white, white.sum(0)[None]])
        yield one_row(state)

    found = merged(rows, "double", products, np.add).reshape(k + 1, k) / fit.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(k)).max(initial=0.0))


def whiten(rows: DataFrame, dims: int, fit: Whitening) -> DataFrame:
    """vec_id, whitened (one number per component) and deviation (the exact squared distance from the mean, times n squared, in grid units)."""
    def rows_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = on_grid(batch, dims, fit.grid)
            white = fit.apply(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists, pa.array(fit.deviations(x), pa.decimal128(38, 0))], names=["vec_id", "whitened", "deviation"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(rows_out, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def whiten_vectors(vectors: DataFrame, components: int = 32, grid: int = 64) -> DataFrame:
    """Every vector's whitened components, one row each, with figures of the fit.

    ``vectors`` has vec_id and embedding; other columns are not read.  Returns vec_id, component (from 1, by falling
    variance), n (vectors in the fit), deviation (see ``whiten``), whitened, explained (the component's share of all
    variance) and identity_error (how far the covariance of all whitened rows is from the identity).

    Null vectors and those with null, infinite or undefined entries are left out, as are vectors of another length than
    most have.  Zero vectors, repeated rows and null ids take part like any other.  Components without variance have
    no rows, so a single vector or none at all gives an empty result.  The sign of a component is arbitrary, but the
    same for all rows.
    """
    rows, dims = finite_vectors(vectors)
    fit = learn_whitening(rows, dims, components, grid)
    kinds = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], kinds)
    shares = F.array(*map(F.lit, fit.explained.tolist()))
    found = whiten(rows, dims, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(rows, dims, fit)).alias("identity_error"))


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """The 32 strongest uncorrelated components of all embeddings."""
    return whiten_vectors(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
