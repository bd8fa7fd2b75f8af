"""The per-symbol solvers: a fit on weighted cells equals the fit on the rows.

Every check builds its own small inputs, including repeated rows, a class
seen once and points that coincide, and compares against a brute-force
form: the expanded rows, an exhaustive search or finite differences.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from frames import cluster_cost
from quantfold.functions import cell_solvers as cs
from quantfold.operators.clustering import two_means


def _cells(rows_x: np.ndarray, rows_y: np.ndarray):
    """Collapse rows to (cell, class) with counts."""
    keys: dict[tuple, int] = {}
    for xi, yi in zip(map(tuple, rows_x), rows_y):
        keys[(xi, int(yi))] = keys.get((xi, int(yi)), 0) + 1
    x = np.array([k[0] for k in keys], dtype=float)
    y = np.array([k[1] for k in keys])
    w = np.array(list(keys.values()), dtype=float)
    return x, y, w


def _binned_rows(seed: int, n: int = 300, lags: int = 3, levels: int = 4, classes=(-1, 0, 1)):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, levels, size=(n, lags)).astype(float)
    # The direction leans on the first lag, so the classes are learnable.
    score = x[:, 0] - (levels - 1) / 2 + rng.normal(0, 1.0, n)
    y = np.where(score > 0.4, classes[-1], classes[0])
    if len(classes) == 3:
        y[rng.random(n) < 0.05] = classes[1]
    return x, y


@pytest.mark.parametrize("classes", [(-1, 1), (-1, 0, 1)])
def test_logistic_cells_equal_rows(classes):
    rx, ry = _binned_rows(1, classes=classes)
    x, y, w = _cells(rx, ry)
    labels = np.unique(ry)
    coef_c, icpt_c = cs.logistic_fit(x, y, w, labels, 1.0)
    coef_r, icpt_r = cs.logistic_fit(rx, ry, np.ones(len(ry)), labels, 1.0)
    np.testing.assert_allclose(coef_c, coef_r, atol=1e-7)
    np.testing.assert_allclose(icpt_c, icpt_r, atol=1e-7)
    np.testing.assert_array_equal(cs.logistic_predict(coef_c, icpt_c, rx, labels),
                                  cs.logistic_predict(coef_r, icpt_r, rx, labels))


def test_logistic_binary_is_stationary():
    """The gradient of C * sum(w * log-loss) + 0.5 * ||coef||^2 vanishes at the fit."""
    rx, ry = _binned_rows(2, classes=(-1, 1))
    x, y, w = _cells(rx, ry)
    labels = np.unique(y)
    coef, icpt = cs.logistic_fit(x, y, w, labels, 1.0)
    s = np.where(y == labels[1], 1.0, -1.0)
    z = x @ coef[0] + icpt[0]
    g = -s * w / (1 + np.exp(s * z))
    grad_w = x.T @ g + coef[0]
    grad_b = g.sum()
    assert np.abs(grad_w).max() < 1e-6 and abs(grad_b) < 1e-6


def test_naive_bayes_cells_equal_rows():
    rx, ry = _binned_rows(3)
    # A class seen exactly once has zero variance; smoothing must carry it.
    rx = np.vstack([rx, [[3.0, 3.0, 3.0]]])
    ry = np.append(ry, 0)
    x, y, w = _cells(rx, ry)
    labels = np.unique(ry)
    grid = np.array(list(itertools.product(range(4), repeat=3)), dtype=float)
    np.testing.assert_array_equal(cs.gaussian_nb_predict(x, y, w, labels, grid),
                                  cs.gaussian_nb_predict(rx, ry, np.ones(len(ry)), labels, grid))


def _dual_objective(k, y, a):
    q = (y[:, None] * y[None, :]) * k
    return 0.5 * a @ q @ a - a.sum()


def test_svm_shared_dual_variable_is_exact():
    """Cells with bound C x count reach the same optimum as one variable per row."""
    rx, ry = _binned_rows(4, n=120, lags=2, classes=(-1, 1))
    x, y, w = _cells(rx, ry)
    yc = np.where(y == 1, 1.0, -1.0)
    yr = np.where(ry == 1, 1.0, -1.0)
    gamma = cs.rbf_gamma(x, w)
    assert gamma == pytest.approx(cs.rbf_gamma(rx, np.ones(len(rx))))
    a_c, rho_c = cs.svm_dual(cs.rbf_kernel(x, x, gamma), yc, 1.0 * w)
    a_r, rho_r = cs.svm_dual(cs.rbf_kernel(rx, rx, gamma), yr, np.ones(len(rx)))
    obj_c = _dual_objective(cs.rbf_kernel(x, x, gamma), yc, a_c)
    obj_r = _dual_objective(cs.rbf_kernel(rx, rx, gamma), yr, a_r)
    assert obj_c == pytest.approx(obj_r, rel=1e-7, abs=1e-7)
    grid = np.array(list(itertools.product(range(4), repeat=2)), dtype=float)
    dec_c = cs.rbf_kernel(grid, x, gamma) @ (a_c * yc) - rho_c
    dec_r = cs.rbf_kernel(grid, rx, gamma) @ (a_r * yr) - rho_r
    np.testing.assert_allclose(dec_c, dec_r, atol=1e-5)


def test_svm_kkt_conditions():
    rx, ry = _binned_rows(5, n=200, lags=3, classes=(-1, 1))
    x, y, w = _cells(rx, ry)
    ys = np.where(y == 1, 1.0, -1.0)
    k = cs.rbf_kernel(x, x, cs.rbf_gamma(x, w))
    a, rho = cs.svm_dual(k, ys, w)
    assert abs(a @ ys) < 1e-9
    assert (a >= -1e-12).all() and (a <= w + 1e-12).all()
    margin = ys * (k @ (a * ys) - rho)
    free = (a > 1e-8) & (a < w - 1e-8)
    assert np.abs(margin[free] - 1).max() < 1e-6
    assert (margin[a <= 1e-8] >= 1 - 1e-6).all()
    assert (margin[a >= w - 1e-8] <= 1 + 1e-6).all()


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_svm_newton_steps_keep_the_plain_smo_solution(seed):
    # Overlapping classes, one of them rare, leave many free variables:
    # the case where the Newton steps do the work.
    rx, ry = _binned_rows(seed, n=2000, lags=5)
    x, y, w = _cells(rx, ry)
    keep = (y == -1) | (y == 0)
    x, w = x[keep], w[keep]
    ys = np.where(y[keep] == -1, 1.0, -1.0)
    k = cs.rbf_kernel(x, x, cs.rbf_gamma(x, w))
    a_plain, rho_plain = cs.svm_dual(k, ys, w, polish_every=0)
    a_fast, rho_fast = cs.svm_dual(k, ys, w)
    dec_plain = k @ (a_plain * ys) - rho_plain
    dec_fast = k @ (a_fast * ys) - rho_fast
    np.testing.assert_allclose(dec_fast, dec_plain, atol=1e-6)
    assert abs(a_fast @ ys) < 1e-9
    assert (a_fast >= 0).all() and (a_fast <= w).all()


def test_svm_three_classes_vote_to_known_cells():
    x = np.array([[0.0, 0.0], [3.0, 3.0], [0.0, 3.0]])
    y = np.array([-1, 1, 0])
    w = np.array([5.0, 5.0, 5.0])
    pred = cs.svm_predict(x, y, w, np.array([-1, 0, 1]), x)
    np.testing.assert_array_equal(pred, y)


def test_single_row_groups_and_constant_points():
    p = np.array([[0.0, 0.0], [0.0, 0.0], [1.0, 1.0]])
    labels = two_means(p)
    assert labels.tolist() == [0, 0, 1]


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_two_means_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    p = rng.normal(size=(11, 2))
    p[3] = p[4]  # coinciding points
    best = min(cluster_cost(p, np.array([0] + list(bits)))
               for bits in itertools.product((0, 1), repeat=len(p) - 1)
               if 0 < sum(bits) < len(p))
    labels = two_means(p)
    assert cluster_cost(p, labels) == pytest.approx(best, rel=1e-12)
    # Cluster 1 has the larger mean first lag.
    assert p[labels == 1, 0].mean() >= p[labels == 0, 0].mean()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_svm_by_cell_finds_the_optimum_in_few_steps(seed):
    rx, ry = _binned_rows(seed, n=2500, lags=5, classes=(-1, 1))
    x, y, w = _cells(rx, ry)
    cells, cell = np.unique(x, axis=0, return_inverse=True)
    above, below = (np.bincount(cell.ravel(), w * (y == side), minlength=len(cells)) for side in (1, -1))
    k = cs.rbf_kernel(cells, cells, cs.rbf_gamma(x, w))
    coef, intercept = cs.svm_by_cell(k, above, below)
    ys = np.where(y == 1, 1.0, -1.0)
    alpha, rho = cs.svm_dual(cs.rbf_kernel(x, x, cs.rbf_gamma(x, w)), ys, w)
    dec = cs.rbf_kernel(cells, x, cs.rbf_gamma(x, w)) @ (alpha * ys) - rho
    np.testing.assert_allclose(k @ coef + intercept, dec, atol=1e-6)


def test_svm_without_a_coefficient_between_knots_takes_the_middle_intercept():
    # Two cells, each with one row of either class: nothing but the rule of the middle fixes the intercept.
    k = cs.rbf_kernel(np.array([[0.0], [1.0]]), np.array([[0.0], [1.0]]), 1.0)
    assert cs.svm_by_cell(k, np.array([1.0, 1.0]), np.array([1.0, 1.0])) is None
    x, y = np.array([[0.0], [0.0], [1.0], [1.0]]), np.array([-1, 1, -1, 1])
    assert list(cs.svm_predict(x, y, np.ones(4), np.array([-1, 1]), x)) == [1, 1, 1, 1]


def test_svm_computes_one_kernel_for_fit_and_scores(monkeypatch):
    calls, kernel = [], cs.rbf_kernel
    monkeypatch.setattr(cs, "rbf_kernel", lambda *args: calls.append(1) or kernel(*args))
    x = np.array([[0.0], [1.0], [2.0], [3.0]])
    pred = cs.svm_predict(x, np.array([-1, -1, 1, 1]), np.full(4, 5.0), np.array([-1, 1]), np.array([[3.0], [0.5], [0.0]]))
    assert list(pred) == [1, -1, -1] and len(calls) == 1
