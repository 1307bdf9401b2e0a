"""Whitening against numpy's eigenvectors, on made-up vectors that include odd ones."""

import math

import numpy as np
import pytest

from ledgerlift.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def _plain(vectors, components):
    """Distinct stepped vectors, their exact sums, and eigenvalues and -vectors of their covariance."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    return x, len(distinct), distinct.sum(axis=0), values[::-1], directions[:, ::-1][:, :components]


@pytest.mark.parametrize("size", [5, 12])
def test_components_equal_eigenvectors(spark, size):
    rng = np.random.default_rng(size)
    made = (rng.normal(size=(90, size)) * np.linspace(3, 0.2, size) + 5).tolist()
    made += made[:20] + [[-0.0] * size]
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [1e30] * size, [1.0] * (size - 1)]
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(made + odd)], SCHEMA).repartition(4)
    rows = whitening.whitened_components(docs).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(len(made)) for c in range(1, 5)]
    x, n, sums, values, directions = _plain(made, 4)
    white = (x - sums / n) @ directions / np.sqrt(values[:4])
    got = np.array([r.whitened for r in rows]).reshape(-1, 4)
    for k in range(4):
        assert min(np.abs(got[:, k] - white[:, k]).max(), np.abs(got[:, k] + white[:, k]).max()) < 1e-9
        assert rows[k].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    assert [r.deviation for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_equal_variances_give_each_direction_once(spark):
    # Every corner of a cube: all directions have the same variance, so one start finds only one.
    corners = [[float(i >> k & 1) for k in range(5)] for i in range(32)]
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(corners)], SCHEMA)
    fitted = whitening.fit_whitening(whitening.stepped(docs))
    assert len(fitted.variances) == 4 and fitted.identity_error < 1e-9
    assert fitted.explained == pytest.approx([0.2] * 4)


def test_vectors_on_a_line_have_one_component(spark):
    docs = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], 1) for i in range(6)], SCHEMA)
    rows = whitening.whitened_components(docs).collect()
    assert {r.component for r in rows} == {1} and rows[0].explained == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_no_variance_gives_no_rows(spark, vectors):
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], SCHEMA)
    got = whitening.whitened_components(docs)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.count() == 0
