"""Whitened coordinates against an eigendecomposition of the covariance matrix, with odd vectors in the table."""

import numpy as np
import pytest

from dropline.llm.whitening import bidiagonalise, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, x string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 12)) * np.geomspace(3, 0.05, 12) + rng.normal(size=12)
    rows[:, 7] = 0.25                                            # a dimension that never varies
    return np.vstack([rows, rows[:40], np.tile(rows[0], (60, 1))]).astype(np.float32)


def test_coordinates_match_an_eigendecomposition(spark, vectors):
    odd = [(9001, None), (9002, []), (9003, [float("nan")] * 12), (9004, [None] * 12), (9005, [float("inf")] + [0.0] * 11)]
    rows = [(i, v.tolist(), "clash", "clash") for i, v in enumerate(vectors)] + [(i, v, None, None) for i, v in odd]
    got = whiten(spark.createDataFrame(rows, SCHEMA), k=16).toPandas()
    x = (np.floor(vectors.astype(float) * 64) + 1_000_000).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:11], directions[:, ::-1][:, :11]
    expected = (n * x - sums) / n @ directions / np.sqrt(values)

    assert set(got.component) == set(range(1, 12))               # eleven dimensions vary
    assert set(got.vec_id) == set(range(len(vectors)))
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-8)
    one = got[got.component == 1].set_index("vec_id").sort_index()
    assert [int(d) for d in one.deviation] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert set(got.n) == {n}
    shares = got[got.vec_id == 0].sort_values("component").explained
    assert np.allclose(shares, values / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])], [(1, None)]])
def test_without_variance_there_is_no_component(spark, rows):
    assert whiten(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect() == []


def test_far_values_keep_an_exact_deviation(spark):
    rows = [(i, [v, 1.0], "", "") for i, v in enumerate([0.0, 3e7, -3e7, 3e38])]
    got = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect() if r.component == 1}
    x = [1_000_000, 64 * 30_000_000 + 1_000_000, -64 * 30_000_000 + 1_000_000, 2_000_000_000]
    assert got == {i: (4 * v - sum(x)) ** 2 for i, v in enumerate(x)}


def test_equal_singular_values_are_all_found():
    y = np.zeros((9, 6))
    y[range(5), range(5)] = [4, 4, 4, 1, 1]

    def product(g):
        u = y @ g
        return u @ y, u @ u

    values, vectors = bidiagonalise(product, 6, 6)
    assert np.allclose(values, [4, 4, 4, 1, 1, 0], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)
    assert np.allclose(np.linalg.norm(y @ vectors, axis=0), values, atol=1e-12)
