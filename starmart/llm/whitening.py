"""Whitening of embeddings: their principal components, each scaled to variance one.

The components come from an eigendecomposition that grows with the data.  A task keeps the
spectrum (eigenvalues and eigenvectors) of the scatter of its rows; a further row, taken
from the mean, changes it by a rank-one update, whose eigenvalues are the roots of a secular
equation.  Directions that a row does not touch, and all but one of equal eigenvalues, are
left as they are (deflation).  Two spectra are combined by updating one with the scaled
eigenvectors of the other.  A last pass over the rows measures their covariance in the basis
found and solves the small problem that remains (Rayleigh-Ritz), which brings the components
to double precision.

Each task works on its own rows, and spectra are combined in groups, level by level.  What
reaches the driver is one matrix of the embeddings' dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.reuse import written
from starmart.sources.erp import read_table

COMPONENTS = 8

# Embeddings are read in steps of 1/SCALE, counted from -OFFSET.
SCALE, OFFSET = 1024, 100_000
_FARTHEST = float(1 << 40)

_FAN_IN = 16
_EPS = np.finfo(np.float64).eps
_SPECTRUM = "n long, total array<long>, values array<double>, vectors array<double>"


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of ``vectors diag(values) vectors' + v v'``."""
    z = vectors.T @ v
    length = np.linalg.norm(z)
    if length == 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    near = _EPS * max(values[-1], length ** 2)
    # Turn the eigenvectors of equal values so that only the last of them meets v.
    runs = np.flatnonzero(np.diff(np.r_[False, np.diff(values) <= near, False].astype(np.int8))).reshape(-1, 2)
    for a, b in runs:
        mirror = z[a:b + 1].copy()
        size = np.linalg.norm(mirror)
        mirror[-1] += np.copysign(size, mirror[-1])
        square = mirror @ mirror
        if square > 0:
            vectors[:, a:b + 1] -= np.outer(vectors[:, a:b + 1] @ mirror, 2 / square * mirror)
            z[a:b], z[b] = 0, -np.copysign(size, z[b])
    moved = np.abs(z) * length > near
    if not moved.any():
        return values, vectors
    d, z = values[moved], z[moved]
    roots, apart = _secular_roots(d, z ** 2)
    # The z that has exactly these roots gives orthogonal eigenvectors (Gu and Eisenstat).
    between = np.abs(d[:, None] - d)
    np.fill_diagonal(between, 1)
    exact = np.exp(0.5 * (np.log(np.abs(apart)).sum(axis=0) - np.log(between).sum(axis=0)))
    turn = np.copysign(exact, z) / apart
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    vectors[:, moved] = vectors[:, moved] @ turn.T
    values[moved] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _secular_roots(d: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(squares / (d - x))``, one above each of ``d``, and the
    differences ``d[j] - root[i]``, free of cancellation as each root is sought from its nearer pole."""
    gap = np.diff(np.r_[d, d[-1] + squares.sum()])
    middle = 1 + (squares / (d - (d + gap / 2)[:, None])).sum(axis=1)
    upper = middle < 0
    upper[-1] = False
    pole = np.where(upper, np.r_[d[1:], d[-1]], d)
    from_pole = d - pole[:, None]
    low = np.where(upper, -gap / 2, 0)
    high = np.where(upper, 0, gap / 2)
    high[-1] = gap[-1]
    for _ in range(56):
        x = (low + high) / 2
        above = 1 + (squares / (from_pole - x[:, None])).sum(axis=1) > 0
        high = np.where(above, x, high)
        low = np.where(above, low, x)
    x = np.where(upper, low, high)  # never the pole itself
    return pole + x, from_pole - x[:, None]


class Spectrum:
    """Count, exact sum and scatter of some rows, the scatter by its eigenvalues and eigenvectors."""

    def __init__(self, n: int, total: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.total, self.values, self.vectors = n, total, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def _update(self, rows: np.ndarray) -> None:
        for v in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, v)

    def _take(self, n: int, total: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` rows of the sum ``total`` whose scatter is that of ``rows``."""
        self._update(rows)
        if self.n:
            apart = self.total / self.n - total / n
            self._update(apart[None] * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.total = self.n + n, self.total + total

    def add_rows(self, x: np.ndarray) -> None:
        """Add whole-number rows.  Many rows are first condensed to the triangular factor of
        their QR decomposition, which has as many rows as dimensions and the same scatter."""
        total = x.sum(axis=0)
        centred = x - total / len(x)
        self._take(len(x), total, centred if len(x) <= len(total) else np.linalg.qr(centred, mode="r"))

    def merge(self, other: Spectrum) -> None:
        self._take(other.n, other.total, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def packed(self) -> pa.RecordBatch:
        return _row({"n": self.n, "total": self.total, "values": self.values, "vectors": self.vectors.ravel()})

    @classmethod
    def unpacked(cls, row: dict) -> Spectrum:
        size = len(row["total"])
        return cls(row["n"], np.array(row["total"], dtype=np.int64), np.array(row["values"]),
                   np.array(row["vectors"]).reshape(size, size))


def _row(values: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in values.values()], names=list(values))


def _whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * entries), -_FARTHEST, _FARTHEST).astype(np.int64).reshape(-1, size) + OFFSET


def _combined(parts: DataFrame, combine: Callable[[Iterator[dict]], pa.RecordBatch | None]) -> dict | None:
    """All rows of ``parts``, at most one a partition, combined in groups until one is left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = combine(row for batch in batches for row in batch.to_pylist())
        if found is not None:
            yield found

    left = parts.rdd.getNumPartitions()
    while True:
        left = -(-left // _FAN_IN)
        parts = parts.repartition(left).mapInArrow(run, parts.schema)
        if left == 1:
            found = parts.first()
            return None if found is None else found.asDict()


def _merged_spectra(rows: Iterator[dict]) -> pa.RecordBatch | None:
    whole = None
    for row in rows:
        found = Spectrum.unpacked(row)
        if whole is None:
            whole = found
        else:
            whole.merge(found)
    return whole and whole.packed()


def _added(rows: Iterator[dict]) -> pa.RecordBatch | None:
    total = None
    for row in rows:
        total = np.array(row["products"]) + (0 if total is None else total)
    return None if total is None else _row({"products": total})


def _second_moments(rows: DataFrame, vector: str, size: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the products of each two columns of ``project(x)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = project(_whole_numbers(batch.column(vector), size))
                total = y.T @ y + (0 if total is None else total)
        if total is not None:
            yield _row({"products": total.ravel()})

    found = np.array(_combined(rows.select(vector).mapInArrow(run, "products array<double>"), _added)["products"])
    width = round(len(found) ** 0.5)
    return found.reshape(width, width)


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector is whole, and its dimension: the length that most of them have (of
    equally frequent ones the greatest).  Vectors that are null, of another length, or hold
    null or non-finite entries are left out."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad)
    most = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    return whole.where(F.size(vector) == size), size


def whitened_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance: ``vec_id``,
    ``component``, ``n`` (vectors in the fit), ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors are compared as whole numbers ``x = floor(1024 * entry) + 100000``.  ``deviation`` is the exact
    sum of ``(n * x - sum of x) ** 2`` over the dimensions, null where it exceeds a long; ``explained`` is the
    component's share of the variance; ``identity_error`` is the largest difference between the
    covariance of the whitened values, measured over all rows, and the identity matrix.

    Rows that repeat count each, and rows without an id count too.  Components without variance
    are left out, so equal vectors, or a single one, give no rows.  Memory grows with the square of the dimension.
    """
    kept, size = usable_vectors(rows, vector)
    schema = (f"vec_id {rows.schema[vec_id].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    nothing = rows.sparkSession.createDataFrame([], schema)
    if not size:
        return nothing
    # Columns get names of their own, whatever else the table holds.
    kept = written(kept.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")), "vectors")

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                own.add_rows(_whole_numbers(batch.column("vector"), size))
        if own.n:
            yield own.packed()

    fitted = Spectrum.unpacked(_combined(kept.select("vector").mapInArrow(spectra, _SPECTRUM), _merged_spectra))
    n, total = fitted.n, fitted.total
    basis = np.linalg.qr(fitted.vectors[:, ::-1])[0]
    small = _second_moments(kept, "vector", size, lambda x: (n * x - total) / n @ basis) / n
    variance, turn = np.linalg.eigh(small)
    variance, axes = variance[::-1], (basis @ turn)[:, ::-1]
    whole = variance.sum()
    count = int((variance[:components] > size * _EPS * whole).sum())
    if not count:
        return nothing
    explained, axes = variance[:count] / whole, axes[:, :count] / np.sqrt(variance[:count])
    measured = _second_moments(kept, "vector", size, lambda x: (n * x - total) / n @ axes) / n
    error = float(np.abs(measured - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _whole_numbers(batch.column("vector"), size) - total
            values, rows_here = apart / n @ axes, batch.num_rows
            repeated = np.repeat(np.arange(rows_here), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(repeated)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows_here)),
                 pa.array(np.full(len(repeated), n)), _square_sums(apart).take(pa.array(repeated)), pa.array(values.ravel()),
                 pa.array(np.tile(explained, rows_here)), pa.array(np.full(len(repeated), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(project, schema)


def _square_sums(x: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null beyond 64 bits."""
    about = (x.astype(np.float64) ** 2).sum(axis=1)
    exact = (x * x).sum(axis=1)
    for i in np.flatnonzero(about > float(1 << 62)):
        value = sum(int(v) ** 2 for v in x[i])
        about[i], exact[i] = (np.inf, 0) if value >= 1 << 63 else (0, value)
    return pa.array(exact, mask=np.isinf(about))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings' eight leading components, whitened."""
    return whitened_vectors(read_table(spark, folder, "embeddings"))
