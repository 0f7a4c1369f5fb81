"""Whitening against numpy's own eigenvectors, and the contour solver on awkward matrices."""

from __future__ import annotations

import numpy as np
import pytest

from boxpulse.llm import eigen as E
from boxpulse.llm import whitening as W


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    m = q @ np.diag(values) @ q.T
    return (m + m.T) / 2


@pytest.mark.parametrize("values", [
    [3.0], np.arange(1.0, 41), [5.0] * 30, [9.0] * 20 + [1.0] * 10, [4.0, 2.0, 1.0] + [0.0] * 20, 10.0 ** -np.arange(20), [0.0] * 6,
    [-1.0, 1.0, 2.0, -3.0]])
def test_largest_eigenpairs(values):
    matrix = symmetric(np.array(values))
    found, vectors = E.largest_eigenpairs(matrix, 8)
    expected = np.sort(values)[::-1][:8]
    np.testing.assert_allclose(found, expected, atol=1e-13 * max(np.abs(values).max(), 1e-9))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-11)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(np.abs(values).max(), 1e-9))


def test_inertia_counts():
    matrix = symmetric(np.arange(1.0, 31))
    assert [E.count_above(matrix, s) for s in (-1, 0.5, 10.5, 29.5, 31)] == [30, 30, 20, 1, 0]
    # no diagonal entry can be a pivot here
    assert E.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitened_values(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 12)) * np.arange(1, 13) + 50).astype("f4")
    rows = [(2**60 + i, list(map(float, v)), "x") for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [(1, None, "x"), (2, [1.0] * 11 + [nan], "x"), (3, [inf] + [1.0] * 11, "x"), (4, [None] + [1.0] * 11, "x"), (5, [1.0], "x"), (6, [], "x")]
    repeated = [(None, rows[0][1], "y"), rows[1]]
    df = spark.createDataFrame(rows + odd + repeated, "vec_id long, embedding array<float>, whitened string").repartition(4)
    got = W.whitened_components(df, 8).toPandas()

    x = np.floor(1024 * np.array([r[1] for r in rows + repeated])).astype("i8") + 100000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9
    expected = np.abs((x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    # one id is null and one row repeated: compare them without their ids
    got["whitened"] = got["whitened"].abs()
    for component, part in got.groupby("component"):
        order = np.argsort(deviation, kind="stable")
        part = part.sort_values("deviation")
        assert (part["deviation"].to_numpy() == deviation[order]).all()
        np.testing.assert_allclose(part["whitened"], expected[order, component - 1], atol=1e-8)
        assert part["explained"].iloc[0] == pytest.approx(values[::-1][component - 1] / values.sum(), rel=1e-9)
    assert set(got["vec_id"].dropna().astype(int)) >= {2**60} and got["vec_id"].isna().sum() == 8


def test_too_few_vectors_or_directions(spark):
    schema = "vec_id long, embedding array<float>"
    assert W.whitened_components(spark.createDataFrame([], schema)).isEmpty()
    assert W.whitened_components(spark.createDataFrame([(1, None)], schema)).isEmpty()
    assert W.whitened_components(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).isEmpty()
    line = W.whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], schema)).collect()
    assert sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 9))) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]
