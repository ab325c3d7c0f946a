"""Whitening against numpy's own eigenvalues, and spectra that are hard to tell apart."""

import math

import numpy as np
import pytest

from usagelens.llm.whitening import count_above, leading_components, whiten

SCHEMA = "label string, vec_id long, embedding array<float>"


def symmetric(values, seed=1):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (turned * values) @ turned.T


@pytest.mark.parametrize("values", [
    np.arange(30.0) - 11, np.repeat([5.0, 2.0, -1.0], 6), np.r_[1.0, 1 + 1e-9, 0.5, np.zeros(9)]])
def test_pivots_count_eigenvalues(values):
    matrix = symmetric(values)
    for shift in (-20.0, -0.5, 0.25, 1.5, 3.3, 40.0):
        assert count_above(matrix, shift) == (values > shift).sum()
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [
    np.geomspace(1e6, 1e-3, 40), np.r_[np.repeat(7.0, 5), np.repeat(3.0, 20)],
    np.r_[4.0, 4.0 - 1e-9, 4.0 - 2e-9, np.ones(10)], np.r_[9.0, 4.0, np.zeros(20)], np.ones(3)])
def test_leading_components(values):
    covariance = symmetric(values)
    found, vectors = leading_components(covariance, 16)
    expected = np.sort(values[values > 0])[::-1][:16]
    assert found == pytest.approx(expected, rel=1e-7)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(found)), abs=1e-12)
    assert vectors @ covariance == pytest.approx(found[:, None] * vectors, abs=1e-9 * values.max())


def test_no_variance():
    assert len(leading_components(np.zeros((4, 4)), 3)[0]) == 0
    assert len(leading_components(np.zeros((0, 0)), 3)[0]) == 0


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((200, 6)) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32)
    rows = [("x", 2 ** 53 + 1 + i, v.tolist()) for i, v in enumerate(made)]
    odd = [("x", 1, None), ("x", 2, [math.nan] * 6), ("x", 3, [1.0] * 5 + [math.inf]), ("x", 4, []),
           ("x", 5, [1.0] * 5 + [None]), ("x", 6, [1.0]), ("x", None, rows[0][2])]
    odd += [rows[1]] * 50
    result = whiten(spark.createDataFrame(rows + odd, SCHEMA), 4).collect()
    assert len(result) == (200 + 1 + 50) * 4
    x = np.floor(64 * made.astype(float)).astype(int) + 1_000_000
    assert len(np.unique(x, axis=0)) == 200
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    found = {(r.vec_id, r.component): r for r in result}
    for i, (_, vec_id, _) in enumerate(rows):
        exact = sum((200 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))
        for component in range(1, 5):
            row = found[vec_id, component]
            expected = (x[i] - x.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
            assert (row.n, int(row.deviation)) == (200, exact)
            assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-8)
            assert row.explained == pytest.approx(values[-component] / values.sum())
            assert row.identity_error < 1e-9
    assert found[None, 1].whitened == found[rows[0][1], 1].whitened


def test_exact_far_values_and_empty_tables(spark):
    rows = [("x", 1, [3e38, 0.0]), ("x", 2, [-3e38, 0.0]), ("x", 3, [0.0, 1.0])]
    result = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect() if r.component == 1}
    assert int(result[1].deviation) == (3 * 2 ** 45) ** 2 + 64 ** 2
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([("x", 1, [1.0, 2.0])], SCHEMA)).count() == 0
