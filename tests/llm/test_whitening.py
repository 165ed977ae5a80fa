"""Whitening against numpy's own eigenvalues and a plain computation."""

from __future__ import annotations

import numpy as np
import pytest

from tagstream.llm.jobs import in_steps, whitened_embeddings
from tagstream.llm.whitening import fit_whitening, leading_eigenpairs, positive_pivots, whiten
from tagstream.sources.tables import read_table


def _symmetric(values, seed=0):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (basis * np.asarray(values, float)) @ basis.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 40, 40), [5, 5, 5, 1, 1, 0.5], [7, 7 - 1e-6, 7 - 2e-6, 1], [3, 0, 0, 0], [1e6, 1, 1e-3], [2] * 6, [4]])
def test_eigenpairs_equal_numpy(values):
    matrix = _symmetric(values)
    matrix = (matrix + matrix.T) / 2
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    found, vectors = leading_eigenpairs(matrix, 8)
    n = min(8, int((expected > 1e-12 * expected.sum()).sum()))
    assert len(found) == n
    np.testing.assert_allclose(found, expected[:n], rtol=1e-9, atol=1e-12 * expected.sum())
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(n), atol=1e-7)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-9 * expected[0])


def test_pivots_count_eigenvalues_above_a_shift():
    matrix = _symmetric([1, 2, 3, 4, 5])
    assert [positive_pivots(matrix, s) for s in (0, 1.5, 2.5, 4.5, 6)] == [5, 4, 3, 1, 0]
    # The first pivot vanishes here although no eigenvalue is zero.
    assert positive_pivots(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_whitened_embeddings_equal_a_plain_computation(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    rows = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array([[int(np.floor(1024 * np.float64(c))) + 100_000 for c in v] for _, v in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums).astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    expected = sorted((i, int(((n * r - sums) ** 2).sum()), *np.abs(c @ vectors / np.sqrt(values)))
                      for (i, _), r, c in zip(rows, x, centred))
    found, got = whitened_embeddings(spark, folder).collect(), {}
    for r in found:
        got.setdefault((r.vec_id, r.deviation), {}).setdefault(r.component, []).append(abs(r.whitened))
        assert r.n == n and r.identity_error < 1e-9 and r.explained == pytest.approx(values[r.component - 1] / np.trace(
            centred.T @ centred / n), rel=1e-9)
    assert len(found) == 8 * n
    for vec_id, deviation, *parts in expected:
        for component, value in enumerate(parts, 1):
            assert min(abs(v - value) for v in got[vec_id, deviation][component]) < 1e-6


def test_odd_vectors_are_left_out_and_empty_tables_give_nothing(spark):
    """Made-up vectors: null, empty, with null, infinite or missing entries, repeated, and too large for a long."""
    schema = "key string, v array<double>, whitened int"
    rows = [("a", [1.0, 2.0], 1), ("b", None, 1), ("c", [], 1), ("d", [1.0, None], 1), ("e", [1.0, float("inf")], 1), ("f", [3.0], 1),
            (None, [4.0, 2.5], 1), ("a", [1.0, 2.0], 1), ("g", [2.0, float("nan")], 1), ("h", [5.0, 9.0], None)]
    df = spark.createDataFrame(rows, schema)
    model = fit_whitening(df, "v")
    found = whiten(df, "key", "v", model).collect()
    assert model.n == 4 and sorted(str(r.key) for r in found) == ["None", "a", "a", "h"]
    whole = np.array([r.whitened for r in found])
    np.testing.assert_allclose(np.cov(whole.T, bias=True), np.eye(2), atol=1e-9)
    assert fit_whitening(df.where("false"), "v") is None
    alike = spark.createDataFrame([("a", [1.0, 2.0], 1)] * 3, schema)
    assert [r.whitened for r in whiten(alike, "key", "v", fit_whitening(alike, "v")).collect()] == [[]] * 3
    huge = spark.createDataFrame([("a", [1e12, 0.0], 1), ("b", [0.0, 1.0], 1)], schema)
    assert [r.spread for r in whiten(huge, "key", "v", fit_whitening(huge, "v")).collect()] == [None, None]
    np.testing.assert_array_equal(in_steps(np.array([[-0.0001, 0.5]])), [[99_999, 100_512]])
