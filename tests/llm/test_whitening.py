"""Whitening against plain floating-point and integer computations on made-up vectors."""

import numpy as np
import pytest

from reviewlens.llm.whitening import cross_products, whiten


@pytest.mark.parametrize("most", [1, 700, 1 << 40])
def test_cross_products_are_exact(most):
    x = np.random.default_rng(0).integers(-most, most + 1, (130, 5))
    exact = x.astype(object)
    assert (cross_products(x) == exact.T @ exact).all()


def frame(spark, vectors):
    rows = [(i, v, "clash", 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id int, embedding array<double>, component string, n int").repartition(3)


def test_whitened_vectors_match_plain_ones(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10))
    odd = [None, [], [None] * 10, [float("nan")] + [0.0] * 9, [float("inf")] + [0.0] * 9]
    found = whiten(frame(spark, [*values.tolist(), values[0].tolist(), *odd])).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.vstack([values, values[:1]])).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(variances))[:, :-9:-1]
    assert len(found) == n * 8 and set(found["n"]) == {n}
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(n, 8)), np.abs(expected))
    assert np.allclose(found["explained"].to_numpy()[:8], (variances / variances.sum())[:-9:-1])
    assert (found["deviation"].to_numpy()[::8] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert found["identity_error"].max() < 1e-9


def test_components_without_variance_and_huge_entries(spark):
    flat = whiten(frame(spark, [[1.0, 2.0, 3.0], [2.0, 2.0, 3.0], [2.0, 2.0, 3.0]])).collect()
    assert {r.component for r in flat if r.whitened is not None} == {1} and {r.explained for r in flat} == {0.0, 1.0}
    assert [r.whitened for r in whiten(frame(spark, [[5.0, 5.0]])).collect()] == [None, None]
    huge = whiten(frame(spark, [[1e300, 0.0], [0.0, 1.0]])).collect()
    assert all(r.deviation is None and r.n == 2 for r in huge)
    assert whiten(frame(spark, [[1.0]]).where("false")).count() == 0


def test_lengths_are_whitened_apart(spark):
    found = whiten(frame(spark, [[0.0], [2.0], [0.0, 1.0], [4.0, 1.0], [8.0, 7.0]])).collect()
    assert {(r.vec_id, r.n, r.component) for r in found} == {(0, 2, 1), (1, 2, 1)} | {(i, 3, c) for i in (2, 3, 4) for c in (1, 2)}
