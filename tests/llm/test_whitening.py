"""Whitened vectors, compared with the eigenvectors of their covariance."""

import math

import numpy as np

from amity.llm.whitening import orthogonal_factor, whiten


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(3)


def test_equals_the_eigenvectors_of_the_covariance(spark):
    random = np.random.default_rng(3)
    rows = (random.normal(size=(300, 9)) * np.arange(1, 10) + 40).astype(np.float32)
    rows[:, 8] = rows[:, 7]  # a direction without spread
    rows[250:] = rows[0]  # copies, which have no weight
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 8 + [None], 1), (903, [math.inf] * 9, 1), (904, [math.nan] * 9, 1), (905, [1.0] * 3, 1)]
    got = whiten(vectors_of(spark, [(i, r.tolist(), 1) for i, r in enumerate(rows)] + odd), components=9).toPandas().sort_values(["component", "vec_id"])

    x = np.floor(256 * rows.astype(float)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    want = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 300 * 8 and set(got["n"]) == {n}
    for i in range(8):
        own = got[got["component"] == i + 1]
        sign = np.sign(own["whitened"].iloc[0] * want[0, i])
        np.testing.assert_allclose(own["whitened"] * sign, want[:, i], atol=1e-9)
        np.testing.assert_allclose(own["explained"], values[i] / values.sum(), rtol=1e-9)
        assert (own["deviation"] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert got["identity_error"].max() < 1e-9


def test_vectors_without_any_spread_have_no_components(spark):
    assert whiten(vectors_of(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).count() == 0
    assert whiten(vectors_of(spark, [])).count() == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    got = whiten(vectors_of(spark, [(1, [1e30, 0.0], 0), (2, [0.0, 1.0], 0), (3, [0.0, 0.0], 0)])).collect()
    assert got and all(r.deviation is None for r in got)


def test_factor_of_columns_that_nearly_depend_on_each_other():
    random = np.random.default_rng(1)
    x = random.normal(size=(500, 6)) @ np.diag([1, 1e-2, 1e-3, 1e-4, 1e-5, 1e-6]) @ random.normal(size=(6, 6))

    def gram(r):
        q = np.linalg.solve(r.T, x.T).T
        return q.T @ q

    q = np.linalg.solve(orthogonal_factor(gram, 6).T, x.T).T
    np.testing.assert_allclose(q.T @ q, np.eye(6), atol=1e-9)
