"""Exact polynomials, components and whitened vectors against direct computation."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from starlog.llm.exact_spectrum import characteristic_polynomial, eigenvectors, leading_roots, roots_above
from starlog.llm.whitening import exact_product, whiten_vectors, whitening_report
from tests.llm.vectors import clustered, odd_rows, table, with_clashing_names


def _polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix) by traces of powers, in fractions."""
    size = len(matrix)
    power = [[Fraction(i == j) for j in range(size)] for i in range(size)]
    coefficients = [Fraction(1)]
    for k in range(1, size + 1):
        power = [[sum(matrix[i][m] * power[m][j] for m in range(size)) for j in range(size)] for i in range(size)]
        coefficients.append(-sum(power[i][i] for i in range(size)) / k)
        for i in range(size):
            power[i][i] += coefficients[k]
    return [int(c) for c in coefficients]


def test_polynomial_equals_the_one_from_traces(spark):
    rng = np.random.default_rng(1)
    factor = rng.integers(-(10**6), 10**6, (9, 6)).astype(object)
    matrix = factor @ factor.T
    for case in (matrix, np.diag([3, 3, 0, 1]).astype(object), np.array([[5]], object)):
        assert characteristic_polynomial(spark, case) == _polynomial(case.tolist())


def test_repeated_and_missing_roots():
    # (x - 3)^2 (x - 1) x
    polynomial = [1, -7, 15, -9, 0]
    assert [roots_above(polynomial, x) for x in (-1, 0, 1, 2, 3)] == [4, 3, 2, 2, 0]
    assert [round(float(r), 12) for r in leading_roots(polynomial, 8)] == [3, 3, 1]


def test_components_of_a_repeated_root_are_at_right_angles():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)
    found = np.array(eigenvectors(matrix, leading_roots([1, -7, 15, -9], 3)), float)
    assert np.allclose(found @ found.T, np.eye(3), atol=1e-15)
    assert np.allclose(found @ matrix.astype(float) @ found.T, np.diag([3, 3, 1]), atol=1e-14)


def test_products_are_exact_beyond_doubles():
    a = np.floor(np.array([[2.0**90 + 2.0**40, -3.0], [7.0, 2.0**60]]))
    whole = np.array([[int(x) for x in row] for row in a], object)
    assert (exact_product(a, a) == whole @ whole).all()


def test_report_equals_numpy(spark):
    rows = clustered(5, groups=9, size=30, spread=0.5, width=12)
    # An offset common to all vectors must not matter.
    rows = [(i, [x + 40 for x in v], label) for i, v, label in rows]
    got = whitening_report(table(spark, rows).repartition(4)).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :8].T
    whitened = got["whitened"].to_numpy().reshape(8, n)
    signs = np.sign((want * whitened).sum(axis=1, keepdims=True))
    assert np.abs(want * signs - whitened).max() < 1e-9
    assert np.abs(whitened @ whitened.T / n - np.eye(8)).max() < 1e-9
    assert np.allclose(got["explained"].to_numpy()[::n], values[::-1][:8] / values.sum(), rtol=1e-12)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert got["deviation"].to_numpy().reshape(8, n).tolist() == [deviation.tolist()] * 8
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-12


def test_odd_rows(spark):
    rows = odd_rows()
    whitened, learned = whiten_vectors(with_clashing_names(table(spark, rows)))
    # Usable: the zero vector, five equal ones and a huge one, which alone gives a direction.
    got = sorted((r["vec_id"] or 0, len(r["whitened"])) for r in whitened.collect())
    assert got == [(0, 1), (904, 1), (906, 1), (907, 1), (907, 1), (910, 1)]
    assert learned.identity_error < 1e-12


def test_nothing_to_learn_from(spark):
    assert whitening_report(table(spark, [])).count() == 0
    assert whitening_report(table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).count() == 0
