import math

import numpy as np
import pytest

from stratoflow.llm import bidiagonal, whitening


@pytest.mark.parametrize("kind", ["plain", "graded", "repeated", "split", "flat", "zero", "single"])
def test_axes_of_small_matrices(kind):
    draw = np.random.default_rng(3)
    matrix = draw.standard_normal((12, 12))
    u, _, v = np.linalg.svd(matrix)
    if kind == "graded":
        matrix = u * 10.0 ** -np.arange(12) @ v
    elif kind == "repeated":
        matrix = u * np.repeat([5, 5, 3, 1], 3) @ v
    elif kind == "split":
        matrix = np.diag([2.0, 7, 7, 1, 7, 3, 3, 0, 0, 5, 5, 5])
    elif kind == "flat":
        matrix[:, 4:] = 0
    elif kind == "single":
        matrix = matrix[:1, :1]
    elif kind == "zero":
        matrix = matrix * 0 + np.diag(np.arange(12.0) == 5)
    squares, axes = bidiagonal.principal_axes(matrix, min(6, len(matrix)))
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(np.sqrt(np.maximum(squares, 0)), expected, rtol=1e-9, atol=1e-14 * expected[0])
    assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=1e-12)
    for value, axis in zip(squares, axes.T):
        assert np.allclose(matrix.T @ (matrix @ axis), value * axis, atol=1e-12 * squares[0])


def test_small_singular_values_are_exact():
    # of this matrix the singular values are known to all digits: a product of a diagonal and a bidiagonal one
    diagonal, above = 10.0 ** -np.arange(0, 40, 4), 10.0 ** -np.arange(2, 38, 4)
    squares = bidiagonal.squared_singular_values(diagonal, above)
    assert math.isclose(math.prod(np.sqrt(squares) * 1e18), math.prod(diagonal * 1e18), rel_tol=1e-12)


def whitened_by_hand(rows, components):
    """The same results in plain numpy, from the covariance of exact deviations."""
    kept = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x.tolist()) for _, x in kept}), object)
    n, sums = len(fit), fit.sum(axis=0)
    away = n * fit - sums
    values, vectors = np.linalg.eigh((away.T @ away).astype(float) / n**3)
    found = {}
    for i, x in kept:
        for k in range(1, components + 1):
            white = float((n * x - sums).astype(float) / n @ vectors[:, -k] / math.sqrt(values[-k]))
            found.setdefault((i, k), []).append((n, int(((n * x - sums) ** 2).sum()), abs(white), values[-k] / values.sum()))
    return found


def test_matches_plain_numpy(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (draw.standard_normal(8) * [4, 3, 2, 1, 1, 1, 0.5, 0]).tolist()) for i in range(400)]
    rows += [(i + 400, v) for i, v in rows[:90]] + [(3, rows[3][1])]
    odd = [(900, None), (901, [None] * 8), (902, [math.nan] * 8), (903, [math.inf] * 8), (904, [0.0, -0.0] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, x string").repartition(40)
    found = {}
    for r in whitening.whiten_vectors(table).collect():
        found.setdefault((r.vec_id, r.component), []).append(r)
    expected = whitened_by_hand(rows + odd, 4)
    assert found.keys() == expected.keys()
    for key, wanted in expected.items():
        assert len(found[key]) == len(wanted)
        for r, (n, away, white, share) in zip(found[key], wanted):
            assert (r.n, r.deviation) == (n, away) and r.identity_error < 1e-9
            assert math.isclose(abs(r.whitened), white, rel_tol=1e-7, abs_tol=1e-9) and math.isclose(r.explained, share, rel_tol=1e-9)
    other = spark.createDataFrame([(950, [1.0]), (951, [])], "vec_id long, embedding array<double>")
    assert whitening.whiten_vectors(table.drop("x").union(other)).count() == sum(map(len, expected.values()))


def test_tables_without_directions(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)]
    assert whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    line = [(i, [i / 256, 2 * i / 256, 0.0]) for i in range(9)]
    found = whitening.whiten_vectors(spark.createDataFrame(line, "vec_id long, embedding array<float>")).collect()
    assert {r.component for r in found} == {1} and len(found) == 9 and math.isclose(found[0].explained, 1)


def test_deviations_beyond_a_long(spark):
    rows = [(i, [float(i) * 2**30, 1.0]) for i in range(4)]
    found = whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1).collect()
    assert {r.deviation for r in found} == {None}
