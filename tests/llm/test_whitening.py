"""Whitening against a dense eigendecomposition, and odd tables."""

from __future__ import annotations

import numpy as np
import pytest

from tasktrail.llm.whitening import fit_whitening, whiten


def _table(spark, vectors, extra=()):
    rows = [(i, [int(x) for x in v], "x") for i, v in enumerate(vectors)] + list(extra)
    return spark.createDataFrame(rows, "id bigint, v array<bigint>, deviation string").repartition(3)


@pytest.mark.parametrize("spread", [1.0, 0.6])
def test_whitening_equals_dense_eigenvectors(spark, spread):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) * 1000 * spread ** np.arange(12)) + 100000
    x[40:60] = x[3]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, None] + [0] * 10, "x"), (903, [1, 2], "x")]
    table = _table(spark, x, odd)
    model = fit_whitening(table, "v", 5)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert model.n == 500 and model.sums == [int(s) for s in x.sum(0)]
    np.testing.assert_allclose(model.variances, values, rtol=1e-10)
    assert np.abs(np.abs((model.directions * vectors).sum(0)) - 1).max() < 1e-12
    assert model.total_variance == pytest.approx(np.trace(np.cov(x.T, bias=True)))
    assert model.identity_error < 1e-9
    found = {r.id: r for r in whiten(table, "v", model).collect()}
    assert set(found) == set(range(500))
    white = (x - x.mean(0)) @ vectors / np.sqrt(values)
    for i in (0, 45, 499):
        np.testing.assert_allclose(np.abs(found[i].whitened), np.abs(white[i]), atol=1e-8)
        assert int(found[i].deviation) == sum((500 * int(c) - int(s)) ** 2 for c, s in zip(x[i], x.sum(0)))


def test_repeated_variances_are_all_found(spark):
    corners = np.vstack([np.eye(6), -np.eye(6)]).astype(int) * 10  # six equal variances
    model = fit_whitening(_table(spark, corners), "v", 4)
    np.testing.assert_allclose(model.variances, 4 * [200 / 12])
    assert model.identity_error < 1e-12


def test_few_directions_and_large_numbers(spark):
    line = [[k * 10 ** 9, 2 * k * 10 ** 9, 7] for k in range(6)]  # varies along one direction only
    model = fit_whitening(_table(spark, line), "v", 3)
    assert model.directions.shape == (3, 1)
    first = next(r for r in whiten(_table(spark, line), "v", model).collect() if r.id == 0)
    assert int(first.deviation) == (15 * 10 ** 9) ** 2 + (30 * 10 ** 9) ** 2
    same = fit_whitening(_table(spark, [[1, 2]] * 3), "v", 2)
    assert same.directions.shape == (2, 0) and [r.whitened for r in whiten(_table(spark, [[1, 2]] * 3), "v", same).collect()] == [[]] * 3
    assert fit_whitening(_table(spark, []), "v", 2) is None
