"""Whiten vectors with an eigendecomposition that grows one vector at a time.

Every partition keeps the eigenvectors and eigenvalues of its own scatter. A
vector changes the scatter by a centred update of rank one, whose eigenvalues
are the roots of a secular equation; directions that the vector does not touch,
and repeated eigenvalues, are deflated. Spectra of partitions are combined a
few at a time by the same updates. A last pass over all vectors measures their
covariance in the basis found and rotates it to the exact eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch

COMBINED = 16
EPSILON = float(np.finfo(float).eps)
SECULAR_STEPS = 60
# Components with less of the variance than this are rounding errors.
LEAST_SHARE = 1e-12
PARTIAL = "part long, n long, mean array<double>, factors array<double>"


class Spectrum(NamedTuple):
    """Scatter of ``n`` vectors around ``mean``: ascending eigenvalues and the eigenvectors in columns."""
    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances, root by pole, of the roots of 1 + sum(weights / (poles - root)) = 0 from the ascending ``poles``.

    There is one root above every pole. Each is measured from the nearer of
    the two poles around it. A step replaces all poles but that one by a
    single other pole with the same value and slope, and halves the interval
    where that leads out of it.
    """
    size = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    half = (above - poles) / 2
    left = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1) >= 0
    left[-1] = True
    origin = np.where(left, poles, above)
    distance = poles - origin[:, None]
    own = np.where(left, weights, np.append(weights[1:], 0))
    # The other pole; the last root has none above it and takes the one below.
    other = np.where(left, above, poles) - origin
    other[-1] = poles[max(size - 2, 0)] - poles[-1] - (size == 1)
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    high[-1] = 2 * half[-1]
    root = (low + high) / 2
    root[-1] = max(weights[-1], high[-1] / 2)
    turn = np.ones(size)
    turn[-1] = -1.0
    with np.errstate(all="ignore"):
        for _ in range(SECULAR_STEPS):
            terms = weights / (distance - root[:, None])
            value = 1 + terms.sum(axis=1)
            found = np.abs(value) <= 64 * EPSILON * (1 + np.abs(terms).sum(axis=1))
            if found.all():
                break
            slope = (terms * terms) @ (1 / weights)
            low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
            gap = other - root
            rest = (slope - own / root ** 2) * gap ** 2
            # The next root x solves c - own / x + rest / (other - x) = 0.
            c = value + own / root - rest / gap
            p, q = c * other + own + rest, own * other
            spread = turn * np.sqrt(np.maximum(p * p - 4 * c * q, 0))
            following = np.where(p * turn > 0, 2 * q / (p + spread), (p - spread) / (2 * c))
            following = np.where((following >= low) & (following <= high), following, (low + high) / 2)
            root = np.where(found, root, following)
    return root[:, None] - distance


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after adding the outer product of ``added`` with itself."""
    z = added @ vectors
    norm = float(z @ z)
    if norm <= 0:
        return values, vectors
    same = 8 * EPSILON * max(values[-1], norm)
    if (np.diff(values) <= same).any():
        # In the space of a repeated eigenvalue one vector can take the whole change: mirror z on it.
        vectors, starts = vectors.copy(), np.flatnonzero(np.diff(values, prepend=-np.inf) > same)
        ends = np.append(starts[1:], len(values))
        repeated = ends - starts > 1
        for start, end in zip(starts[repeated], ends[repeated], strict=True):
            length = np.linalg.norm(z[start:end])
            if length > 0:
                mirror = z[start:end].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                part = vectors[:, start:end]
                vectors[:, start:end] = part - 2 * np.outer(part @ mirror, mirror)
                z[start:end] -= 2 * (z[start:end] @ mirror) * mirror
                z[start:end - 1] = 0
    active = np.flatnonzero(np.abs(z) > EPSILON * np.sqrt(norm))
    poles, weights = values[active], z[active] ** 2
    away = secular_roots(poles, weights)
    # The weights for which the roots found are exact keep the eigenvectors orthogonal.
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs((away / between).prod(axis=0)))
    turned = np.copysign(exact, z[active])[:, None] / -away.T
    turned /= np.linalg.norm(turned, axis=0)
    if len(active) == len(values):
        return poles + away.diagonal(), vectors @ turned
    values, vectors = values.copy(), vectors.copy()
    values[active] = poles + away.diagonal()
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def joined(one: Spectrum, n: int, mean: np.ndarray, factors: np.ndarray) -> Spectrum:
    """``one`` with ``n`` more vectors around ``mean``, whose scatter is the sum of the ``factors``' outer products."""
    total = one.n + n
    apart = mean - one.mean
    values, vectors = one.values, one.vectors
    for added in (*factors, apart * np.sqrt(one.n * (n / total))):
        values, vectors = rank_one_update(values, vectors, added)
    return Spectrum(total, one.mean + apart * (n / total), values, vectors)


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        for vector in _matrix(batch.column("v"), len(batch)) if len(batch) else ():
            if found is None:
                found = Spectrum(0, vector, np.zeros(len(vector)), np.eye(len(vector)))
            found = joined(found, 1, vector, vector[:0])
    if found:
        yield pa.RecordBatch.from_pylist([_partial(TaskContext.get().partitionId(), found)], _schema())


def _schema() -> pa.Schema:
    return pa.schema([("part", pa.int64()), ("n", pa.int64()), ("mean", pa.list_(pa.float64())),
                      ("factors", pa.list_(pa.float64()))])


def _partial(part: int, found: Spectrum) -> dict:
    factors = found.vectors * np.sqrt(np.maximum(found.values, 0))
    return {"part": part, "n": found.n, "mean": found.mean, "factors": factors.T.ravel()}


def _merge_spectra(table: pa.Table) -> pa.Table:
    table = table.sort_by("part")
    means = _matrix(table.column("mean"), len(table))
    size = means.shape[1]
    factors = _matrix(table.column("factors"), len(table)).reshape(len(table), size, size)
    found = Spectrum(0, means[0], np.zeros(size), np.eye(size))
    for n, mean, added in zip(table.column("n").to_pylist(), means, factors, strict=True):
        found = joined(found, n, mean, added)
    return pa.Table.from_pylist([_partial(table.column("part")[0].as_py() // COMBINED, found)], _schema())


def _merge_sums(table: pa.Table) -> pa.Table:
    table = table.sort_by("part")
    sums = _matrix(table.column("factors"), len(table)).sum(axis=0)
    return pa.Table.from_pylist([{"part": table.column("part")[0].as_py() // COMBINED, "n": 0, "mean": [],
                                  "factors": sums}], _schema())


def _combined(scratch: Scratch, partials: DataFrame, merge: Callable, name: str) -> dict:
    """Merge the partitions' results, COMBINED at a time, until one is left."""
    turn = 0
    partials = scratch.save(partials, f"{name}-0")
    while partials.count() > 1:
        turn += 1
        partials = scratch.save(partials.groupBy(F.floor(F.col("part") / COMBINED)).applyInArrow(merge, PARTIAL),
                                f"{name}-{turn}")
    return partials.first().asDict()


class Whitening(NamedTuple):
    """Exact ``sums`` of the ``n`` vectors, their largest ``values`` of variance and the ``axes`` they lie on."""
    n: int
    sums: list[float]
    values: np.ndarray
    axes: np.ndarray
    variance: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``vectors``."""
        return (vectors - np.array(self.sums) / self.n) @ (self.axes / np.sqrt(self.values))

    def add(self, df: DataFrame, vector_column: str, out_column: str) -> DataFrame:
        """``df``, whose vectors are all usable, with their whitened components in ``out_column``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                size = len(self.values)
                flat = (self.project(_matrix(batch.column(vector_column), len(batch))).ravel()
                        if len(batch) else np.zeros(0))
                ends = pa.array(np.arange(len(batch) + 1) * size, pa.int32())
                yield batch.append_column(out_column, pa.ListArray.from_arrays(ends, pa.array(flat)))

        return df.mapInArrow(run, df.select("*", F.lit(None).cast("array<double>").alias(out_column)).schema)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _products(scratch: Scratch, vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray], name: str) -> np.ndarray:
    """Covariance of all projected ``vectors`` with the mean that they have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                found = project(_matrix(batch.column("v"), len(batch)))
                found = np.concatenate([found, np.ones((len(found), 1))], axis=1)
                total = total + found.T @ found
        if np.ndim(total):
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "n": 0, "mean": [],
                                               "factors": total.ravel()}], _schema())

    sums = np.array(_combined(scratch, vectors.mapInArrow(run, PARTIAL), _merge_sums, name)["factors"])
    sums = sums.reshape(round(len(sums) ** 0.5), -1)
    mean = sums[-1, :-1] / sums[-1, -1]
    return sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean)


def fit_whitening(vectors: DataFrame, components: int = 16, vector_column: str = "embedding") -> tuple[Whitening | None, float]:
    """Fit up to ``components`` whitened components on the distinct vectors; (None, 0.0) if they do not differ.

    The number is the identity error: the largest entry by which the
    covariance of the whitened distinct vectors, measured over all of them,
    differs from the identity. Vectors that are null, empty or hold null or
    non-finite components are left out; the others must have one length.
    Components with less than LEAST_SHARE of the variance are left out too.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    column = F.col(vector_column).cast("array<double>")
    distinct = scratch.save(vectors.where(usable(column) & (F.size(column) > 0)).select(column.alias("v")).distinct(), "distinct")
    sums = [r["s"] for r in distinct.select(F.posexplode("v").alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("s")).orderBy("at").collect()]
    n = distinct.count()
    if n < 2:
        return None, 0.0
    rough = _combined(scratch, distinct.mapInArrow(_spectra, PARTIAL), _merge_spectra, "spectra")
    factors = np.array(rough["factors"]).reshape(len(sums), -1)[::-1]
    basis = np.linalg.qr(factors.T)[0]  # unit vectors again, also where the scatter is zero
    mean = np.array(sums) / n
    values, turn = np.linalg.eigh(_products(scratch, distinct, lambda x: (x - mean) @ basis, "ritz"))
    values, axes, variance = values[::-1], (basis @ turn)[:, ::-1], float(values.sum())
    kept = min(components, int((values > LEAST_SHARE * variance).sum()))
    if not kept:
        return None, 0.0
    fitted = Whitening(n, sums, values[:kept], axes[:, :kept], variance)
    error = np.abs(_products(scratch, distinct, fitted.project, "check") - np.eye(kept)).max()
    return fitted, float(error)
