"""Whitened embeddings against an eigendecomposition in numpy, and odd vectors."""

from __future__ import annotations

import numpy as np

from polylabel.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, vector string, n string"


def frame(spark, embeddings):
    return spark.createDataFrame([(i, e, "x", "y") for i, e in enumerate(embeddings)], SCHEMA)


def vectors_of(spark, embeddings):
    return whitening.usable_vectors(whitening.whole_vectors(frame(spark, embeddings)))


def test_components_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(400, 12)) * np.linspace(3, 0.2, 12) + 5).astype(np.float32).tolist()
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0], []]
    vectors = vectors_of(spark, made + made[:50] + [made[7]] * 100 + odd)
    model, fit = whitening.fit_whitening(vectors, 4)

    rows = np.unique(np.floor(256 * np.array(made, np.float64)).astype(np.int64), axis=0)
    covariance = np.cov(rows.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert model.count == len(rows) and model.sums.tolist() == rows.sum(axis=0).tolist()
    assert np.allclose(model.variances, values, rtol=1e-10)
    assert np.allclose(np.abs((axes * model.components).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values / np.trace(covariance), rtol=1e-10)
    assert whitening.identity_error(model, fit) < 1e-9

    found = whitening.whiten(vectors, model).collect()
    assert len(found) == 550
    for row in found:
        x = np.floor(256 * np.array((made + made[:50] + [made[7]] * 100)[row.vec_id], np.float64)).astype(int).tolist()
        assert row.deviation == sum((len(rows) * a - int(s)) ** 2 for a, s in zip(x, model.sums))
        plain = (np.array(x) - rows.mean(axis=0)) @ model.components / np.sqrt(values)
        assert np.allclose(row.whitened, plain, atol=1e-9)


def test_dependent_and_constant_dimensions_leave_fewer_components(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-9, 9, (2, 200)) / 2
    flat = np.stack([a, b, a + b, np.full(200, 3.0), a], axis=1).tolist()
    model, fit = whitening.fit_whitening(vectors_of(spark, flat), 4)
    assert model.components.shape == (5, 2) and abs(model.explained.sum() - 1) < 1e-12
    assert whitening.identity_error(model, fit) < 1e-9


def test_nothing_to_fit(spark):
    for embeddings in ([], [None], [[1.0, 2.0]] * 5):
        assert whitening.fit_whitening(vectors_of(spark, embeddings), 4) is None


def test_a_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(2 ** 20, np.array([0, 0]), np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[2 ** 10, 1], [2 ** 12, 0]])) == [2 ** 60 + 2 ** 40, None]
