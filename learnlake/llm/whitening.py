"""Whitens embeddings: uncorrelated components of unit variance, by falling variance.

Vectors are taken as whole numbers (``floor(SCALE * entry) + SHIFT``), so the
mean and each vector's distance from it are exact.  The covariance is summed in
the tasks from centred vectors; only matrices of the vectors' own width reach
the driver.

There it is split by spectral divide and conquer.  The orthogonal polar factor
of the shifted covariance is +1 on the directions of more variance than the
shift and -1 on the others, which gives the projector on either.  Both parts
are split again until each holds one component.  Polar factors come from the
dynamically weighted Halley iteration in its inverse-free (QR) form.  The
components are then broadcast and applied where the vectors are.

Defined cases: null vectors and those with null or non-finite entries are left
out, as are empty ones and those of another width than most (the smaller width,
if two are equally common).  Repeated rows count as often as they occur.
Components without variance have null ``whitened`` values; the identity is
checked on the others.  ``deviation`` is null where it exceeds 64 bits.  Entries
beyond ``LARGEST`` count as that.  Extra columns are ignored.  No vectors, no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SCALE, SHIFT = 64, 1_000_000
LARGEST = 1e9
COMPONENTS = 32
# Vectors multiplied at once.
_BLOCK = 1024
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with the signs of their eigenvalues."""
    x, least = a / np.linalg.norm(a), _EPS
    n = len(a)
    for _ in range(30):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        first = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(n)]))
        before, x = x, second / third * x + (first - second / third) / np.sqrt(third) * (q[:n] @ q[n:].T)
        x = (x + x.T) / 2
        least = min(least * (first + second * square) / (1 + third * square), 1 - _EPS)
        if least > 1 - 1e-12 and np.linalg.norm(x - before) < 1e-9 * np.sqrt(n):
            break
    return x


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the parts of more and of less variance; None if all variances are equal."""
    n = len(a)
    level = np.trace(a) / n
    rest = a - level * np.eye(n)
    if np.linalg.norm(rest) <= 8 * _EPS * n * np.linalg.norm(a):
        return None
    for nudge in (0, 0.37, -0.31, 0.11, -0.07):  # the shift may meet a variance
        projector = (polar_factor(rest - nudge * np.linalg.norm(rest) / n * np.eye(n)) + np.eye(n)) / 2
        size = int(round(np.trace(projector)))
        if 0 < size < n and np.linalg.norm(projector @ projector - projector) < 1e-8:
            basis = np.linalg.qr(projector @ rng.standard_normal((n, size)))[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :size], basis[:, size:]
    raise ArithmeticError("the covariance can't be split; is it symmetric and finite?")


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and the unit vectors (columns) that have them."""
    rng = np.random.default_rng(12)
    found: list[np.ndarray] = []
    open_parts = [np.eye(len(covariance))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ covariance @ basis
        halves = _split((part + part.T) / 2, rng) if basis.shape[1] > 1 else None
        if halves is None:
            found.append(basis)
        else:
            open_parts += [basis @ half for half in halves]
    vectors = np.linalg.qr(np.column_stack(found))[0]
    variances = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-variances, kind="stable")
    return np.maximum(variances[order], 0), vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * np.clip(flat, -LARGEST, LARGEST)) + SHIFT).astype(np.int64).reshape(len(column), -1)


def _totals(vectors: DataFrame, column: str, width: int, measure: Callable[[np.ndarray], np.ndarray], exact: bool) -> np.ndarray:
    """Sum over all vectors of what ``measure`` gives for a block of them: one row of numbers a task."""
    number = "long" if exact else "double"
    kind = pa.int64() if exact else pa.float64()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = _matrix(batch.column(0))
            for at in range(0, len(rows), _BLOCK):
                found = measure(rows[at : at + _BLOCK])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, kind)], ["at", "value"])

    parts = vectors.select(column).mapInArrow(run, f"at long, value {number}")
    out = np.zeros(width, np.int64 if exact else np.float64)
    for row in parts.groupBy("at").agg(F.sum("value").alias("value")).collect():  # as many as the matrix has entries
        out[row["at"]] = row["value"]
    return out


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Squared distance of each vector from the mean, times n squared; null from 2^63 on."""
    away = n * rows - sums
    about = (away.astype(float) ** 2).sum(1)
    # exact modulo 2^64, which tells all values below that apart
    squares = (away.astype(np.uint64) ** 2).sum(1, dtype=np.uint64)
    return pa.array(squares.astype(np.int64), mask=(about >= 1.5 * 2.0**63) | (squares >= 2**63))


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for every vector and component: ``key``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``n`` vectors were fitted.  ``deviation`` is the squared distance from the
    mean times n squared.  ``explained`` is the component's share of all
    variance, ``identity_error`` the largest entry by which the covariance of
    the whitened vectors differs from the identity.
    """
    spark = embeddings.sparkSession
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    sound = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(key).alias("key"), F.col(vector).alias("vector"))
    widths = sound.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    common = widths.orderBy(F.desc("n"), "width").first()
    kind = embeddings.schema[key].dataType
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"`{key}` {kind.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], schema)
    width, n = common["width"], common["n"]
    fitted = sound.where(F.size("vector") == width)

    sums = _totals(fitted, "vector", width, lambda rows: rows.sum(0), exact=True)
    # the nearest whole numbers to the mean, and what is left of it
    near = sums // n
    left = (sums - near * n) / n
    centred = lambda rows: (rows - near) - left
    covariance = _totals(fitted, "vector", width**2, lambda rows: (lambda c: c.T @ c)(centred(rows)).ravel(), exact=False).reshape(width, width) / n
    variances, vectors = principal_components(covariance)
    total = float(np.trace(covariance))
    count = min(components, width)
    live = int((variances[:count] > width * _EPS * max(variances[0], 0)).sum())
    weights = vectors[:, :live] / np.sqrt(variances[:live])

    def spread(rows: np.ndarray) -> np.ndarray:
        white = centred(rows) @ weights
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    error = 0.0
    if live:
        moments = _totals(fitted, "vector", live + live**2, spread, exact=False) / n
        mean = moments[:live]
        error = float(np.abs(moments[live:].reshape(live, live) - np.outer(mean, mean) - np.eye(live)).max())
    explained = variances[:count] / total if total else np.zeros(count)
    key_type = to_arrow_type(kind)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                part = batch.slice(at, _BLOCK)
                rows = _matrix(part.column(1))
                white = np.full((len(rows), count), np.nan)
                white[:, :live] = centred(rows) @ weights
                repeated = pa.array(np.repeat(np.arange(len(rows)), count))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(repeated).cast(key_type),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(repeated), n)),
                    _deviations(rows, n, sums).take(repeated),
                    pa.array(white.ravel(), mask=np.isnan(white.ravel())),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(repeated), error)),
                ], names)

    return fitted.mapInArrow(apply, schema)
