import math
from fractions import Fraction

import numpy as np

from caisse.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def test_clustered_eigenvectors_are_refined_to_double_precision():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(4):  # orthogonal to extended precision
        basis = basis @ (1.5 * np.eye(40) - basis.T @ basis / 2)
    values = np.concatenate([[9, 9 - 1e-7, 9 - 2e-7, 5, 5 - 1e-9], np.linspace(4, 1, 35)]).astype(np.longdouble)
    matrix = (basis * values) @ basis.T
    found, vectors = principal_components(matrix)
    assert np.abs(found - values).max() < 1e-16
    assert np.abs(np.abs((basis * vectors).sum(axis=0)) - 1).max() < 1e-15
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-16


def test_equal_eigenvalues_give_an_orthogonal_basis():
    found, vectors = principal_components(np.diag([3.0, 3.0, 3.0, 1.0]))
    assert np.allclose(found.astype(float), [3, 3, 3, 1], atol=1e-15)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-15


def test_whitened_rows_match_exact_sums(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(400, 6)) * [3, 2, 1, 1, 0.5, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(7, good[7].tolist(), None)]
    odd = [(900, None, None), (901, [], None), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (903, [math.nan] * 6, None),
           (904, [math.inf] * 6, None), (905, [1.0, 2.0], None)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4).collect()
    assert len(found) == 4 * 401 and {r.n for r in found} == {401}
    x = [[math.floor(1024 * float(c)) + 100000 for c in v] for _, v, _ in rows]
    total = [sum(c) for c in zip(*x)]
    deviation = {i: sum((401 * a - s) ** 2 for a, s in zip(v, total)) for (i, _, _), v in zip(rows, x)}
    assert all(r.deviation == deviation[r.vec_id] for r in found)
    centred = np.array([[float(Fraction(401 * a - s, 401)) for a, s in zip(v, total)] for v in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / 401)
    for k in range(4):
        expected = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        got = {r.vec_id: r.whitened for r in found if r.component == k + 1}
        sign = np.sign(got[0] * expected[0])
        assert all(abs(got[i] * sign - e) < 1e-9 for (i, _, _), e in zip(rows, expected))
        assert all(abs(r.explained - values[-1 - k] / values.sum()) < 1e-12 for r in found if r.component == k + 1)
    assert max(r.identity_error for r in found) < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None)], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], None), (None, [1.0, 2.0], None)], SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [0.0, 1.0], None), (2, [1e9, 1.0], None), (3, [2e9, 3.0], None)]
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA), components=1).collect()}
    assert found[1] is None and found[3] is None and found[2] is not None
