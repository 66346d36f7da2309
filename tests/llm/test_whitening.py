"""Whitened vectors agree with a plain eigendecomposition, and exact figures with whole-number arithmetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake.llm.whitening import polar_factor, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label string"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)], SCHEMA)


def gather(result, width):
    rows = result.orderBy("vec_id", "component").collect()
    assert [r.component for r in rows] == list(range(1, width + 1)) * (len(rows) // width)
    return rows, np.array([np.nan if r.whitened is None else r.whitened for r in rows]).reshape(-1, width)


def test_equals_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((700, 40)) @ rng.standard_normal((40, 40)) / 8).astype(np.float32)
    odd = [None, [None] * 40, [1.0] * 39 + [float("nan")], [1.0] * 39 + [float("inf")], [], [1.0]]
    docs = table(spark, [*vectors, *odd]).repartition(5)
    rows, white = gather(whiten(docs), 32)
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    assert {r.n for r in rows} == {n} and len(rows) == 32 * n
    assert [r.deviation for r in rows[::32]] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = x - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :32] / np.sqrt(variances[::-1][:32])
    signs = np.sign((white * want).sum(0))
    assert np.abs(white - want * signs).max() < 1e-7
    assert np.allclose([r.explained for r in rows[:32]], variances[::-1][:32] / variances.sum(), rtol=1e-9)
    assert len({r.identity_error for r in rows}) == 1 and 0 <= rows[0].identity_error < 1e-8


def test_flat_directions_ties_and_repeated_rows(spark):
    corners = [[a, b, 0.5, 0.5] for a in (-1, 1) for b in (-1, 1)] * 3  # two equal variances, two of none
    rows, white = gather(whiten(table(spark, corners)), 4)
    assert np.isnan(white[:, 2:]).all() and np.abs(white[:, :2].T @ white[:, :2] / 12 - np.eye(2)).max() < 1e-12
    assert rows[0].identity_error < 1e-12 and [r.explained for r in rows[:4]] == pytest.approx([0.5, 0.5, 0, 0])
    rows, white = gather(whiten(table(spark, [[1, 2]])), 2)
    assert np.isnan(white).all() and {r.deviation for r in rows} == {0} and {r.explained for r in rows} == {0.0}


def test_large_deviations_are_exact_or_null(spark):
    rows, _ = gather(whiten(table(spark, [[0.0], [2.0**24], [2.0**30]])), 1)
    x = [1_000_000, 2**30 + 1_000_000, 64 * 10**9 + 1_000_000]
    want = [(3 * v - sum(x)) ** 2 for v in x]
    assert [r.deviation for r in rows] == [v if v < 2**63 else None for v in want]


def test_no_vectors(spark):
    result = whiten(table(spark, [None, []]).withColumn("n", F.lit(1)))
    assert result.count() == 0 and result.columns[:3] == ["vec_id", "component", "n"]


@pytest.mark.parametrize("kind", ["plain", "decaying", "flat", "clusters"])
def test_components_of_hard_matrices(kind):
    rng = np.random.default_rng(2)
    spread = {"plain": np.ones(50), "decaying": np.geomspace(1, 1e-5, 50), "flat": np.repeat([1.0, 0.0], 25), "clusters": np.repeat([3.0, 2.0, 1.0, 1.0 + 1e-9, 0.5], 10)}[kind]
    turn = np.linalg.qr(rng.standard_normal((50, 50)))[0]
    matrix = turn @ np.diag(spread) @ turn.T
    variances, vectors = principal_components((matrix + matrix.T) / 2)
    assert np.abs(variances - np.sort(spread)[::-1]).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(50)).max() < 1e-13
    assert np.abs(vectors.T @ matrix @ vectors - np.diag(variances)).max() < 1e-13


def test_polar_factor_has_the_signs():
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    values = np.array([5, 1, 1e-9, -1e-12, -2, -7])
    factor = polar_factor(turn @ np.diag(values) @ turn.T)
    assert np.abs(factor @ factor - np.eye(6)).max() < 1e-8
    assert np.allclose(turn[:, [0, 5]].T @ factor @ turn[:, [0, 5]], np.diag([1, -1]))
