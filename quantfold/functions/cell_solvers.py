"""Numeric fits on weighted cells, used inside grouped Spark tasks.

Binned features take few distinct values, so a symbol's training rows
collapse to cells (feature vector, class, count) without loss: every
objective below is a count-weighted sum over cells.  These helpers run on
one symbol's cells (at most a few thousand rows) inside ``applyInPandas``.

* logistic regression with an L2 penalty (C), unpenalized intercept,
  binary or multinomial, solved by Newton's method
* Gaussian naive Bayes with empirical priors and variance smoothing
* soft-margin SVM with an RBF kernel, one-vs-one, solved by an active-set
  method on distinct cells.  Identical (cell, class) rows share one dual
  variable bounded by C x count, which leaves the solution exact.  Where the
  active set does not settle, SMO with second-order working-set selection
  and periodic Newton steps on the free variables solves the same problem.

Every classifier breaks ties towards the lowest class.
"""

from __future__ import annotations

import numpy as np

# Variance smoothing of naive Bayes: this share of the largest feature variance.
NB_VAR_SMOOTHING = 1e-9
NB_TIE = 1e-6
# Stopping tolerance of the SVM's maximal KKT violation.
SVM_TOLERANCE = 1e-9
# Pair steps between two Newton steps on the SVM's free variables.
SVM_POLISH_EVERY = 200
# Stopping tolerance of Newton's method on the gradient norm.
NEWTON_TOLERANCE = 1e-11


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _log1pexp(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def logistic_fit(x: np.ndarray, y: np.ndarray, w: np.ndarray, classes: np.ndarray,
                 c: float = 1.0):
    """Minimizes C * sum(w * log-loss) + 0.5 * ||coef||^2; returns (coef, intercept).

    Two classes use one weight vector with a sigmoid (positive means the
    larger class); more classes use the symmetric multinomial form.
    """
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    k = len(classes)
    if k == 2:
        s = np.where(y == classes[1], 1.0, -1.0)
        beta = np.zeros(d + 1)
        pen = np.r_[np.ones(d), 0.0]

        def objective(b):
            return c * np.sum(w * _log1pexp(-s * (xa @ b))) + 0.5 * np.sum(pen * b * b)

        for _ in range(200):
            z = xa @ beta
            p = _sigmoid(-s * z)
            grad = -c * xa.T @ (w * s * p) + pen * beta
            if np.max(np.abs(grad)) < NEWTON_TOLERANCE:
                break
            h = c * (xa.T * (w * p * (1 - p))) @ xa + np.diag(pen)
            step = np.linalg.lstsq(h, grad, rcond=None)[0]
            t, f0 = 1.0, objective(beta)
            while t > 1e-12 and objective(beta - t * step) > f0 - 1e-4 * t * grad @ step:
                t *= 0.5
            moved = beta - t * step
            if objective(moved) >= f0:
                break  # no descent left at float precision: the optimum
            beta = moved
        return beta[:d].reshape(1, d), beta[d:]
    onehot = (y[:, None] == classes[None, :]).astype(float)
    theta = np.zeros((d + 1, k))
    pen = np.r_[np.ones(d), 0.0][:, None]

    def objective(t):
        z = xa @ t
        top = z.max(axis=1)
        lse = top + np.log(np.exp(z - top[:, None]).sum(axis=1))
        return c * np.sum(w * (lse - np.sum(onehot * z, axis=1))) + 0.5 * np.sum(pen * t * t)

    for _ in range(200):
        p = _softmax(xa @ theta)
        grad = c * xa.T @ (w[:, None] * (p - onehot)) + pen * theta
        g = grad.ravel(order="F")
        if np.max(np.abs(g)) < NEWTON_TOLERANCE:
            break
        size = (d + 1) * k
        h = np.zeros((size, size))
        for a in range(k):
            for b in range(k):
                coef = w * p[:, a] * ((a == b) - p[:, b])
                h[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = \
                    c * (xa.T * coef) @ xa
        h += np.diag(np.tile(pen.ravel(), k))
        step = np.linalg.lstsq(h, g, rcond=None)[0].reshape((d + 1, k), order="F")
        t, f0 = 1.0, objective(theta)
        while t > 1e-12 and objective(theta - t * step) > f0 - 1e-4 * t * np.sum(grad * step):
            t *= 0.5
        moved = theta - t * step
        if objective(moved) >= f0:
            break  # no descent left at float precision: the optimum
        theta = moved
    return theta[:d].T, theta[d]


def logistic_predict(coef, intercept, x, classes):
    if len(classes) == 2:
        z = x @ coef[0] + intercept[0]
        return np.where(z > 0, classes[1], classes[0])
    return classes[np.argmax(x @ coef.T + intercept, axis=1)]


def gaussian_nb_predict(x, y, w, classes, xs):
    """Fits Gaussian naive Bayes on weighted cells and predicts rows ``xs``."""
    total = w.sum()
    mean_all = (w[:, None] * x).sum(0) / total
    var_all = (w[:, None] * (x - mean_all) ** 2).sum(0) / total
    eps = max(NB_VAR_SMOOTHING * float(var_all.max()), 1e-300)
    jll = []
    for cl in classes:
        m = y == cl
        wc = w[m]
        nc = wc.sum()
        mu = (wc[:, None] * x[m]).sum(0) / nc
        var = (wc[:, None] * (x[m] - mu) ** 2).sum(0) / nc + eps
        ll = (np.log(nc / total) - 0.5 * np.sum(np.log(2 * np.pi * var))
              - 0.5 * np.sum((xs - mu) ** 2 / var, axis=1))
        jll.append(ll)
    scores = np.vstack(jll).T
    # Scores this close tie, and the lowest class wins.
    return classes[np.argmax(scores >= scores.max(axis=1, keepdims=True) - NB_TIE, axis=1)]


def rbf_gamma(x, w):
    """1 / (features x variance of all feature values), or 1 if that variance is 0."""
    total = w.sum() * x.shape[1]
    mean = (w[:, None] * x).sum() / total
    var = (w[:, None] * (x - mean) ** 2).sum() / total
    return 1.0 / (x.shape[1] * var) if var > 0 else 1.0


def rbf_kernel(a, b, gamma):
    d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


def _dual_objective(k: np.ndarray, y: np.ndarray, a: np.ndarray) -> float:
    ya = y * a
    return float(0.5 * ya @ (k @ ya) - a.sum())


def _newton_polish(k: np.ndarray, q: np.ndarray, y: np.ndarray, ub: np.ndarray,
                   a: np.ndarray) -> np.ndarray | None:
    """One step towards the exact optimum of the current free set.

    With the bounded variables held fixed, the free variables' optimum
    solves a linear system (stationarity plus y'a = 0).  The step moves
    towards it as far as the box allows; the objective is convex along the
    segment, so any feasible part of it descends.  Returns None when the
    step would not lower the objective.
    """
    free = (a > 0) & (a < ub)
    f = np.flatnonzero(free)
    if len(f) == 0:
        return None
    fixed = ~free
    size = len(f)
    system = np.zeros((size + 1, size + 1))
    system[:size, :size] = q[np.ix_(f, f)]
    system[:size, size] = y[f]
    system[size, :size] = y[f]
    rhs = np.empty(size + 1)
    rhs[:size] = 1.0 - q[f][:, fixed] @ a[fixed]
    rhs[size] = -(y[fixed] @ a[fixed])
    step = np.linalg.lstsq(system, rhs, rcond=None)[0][:size] - a[f]
    with np.errstate(divide="ignore", invalid="ignore"):
        room = np.where(step > 0, (ub[f] - a[f]) / step,
                        np.where(step < 0, -a[f] / step, np.inf))
    t = min(1.0, float(room.min()))
    if t <= 0:
        return None
    moved = a.copy()
    moved[f] = np.clip(a[f] + t * step, 0.0, ub[f])
    if _dual_objective(k, y, moved) >= _dual_objective(k, y, a):
        return None
    return moved


def svm_dual(k: np.ndarray, y: np.ndarray, ub: np.ndarray, tol: float = SVM_TOLERANCE,
             max_iter: int = 10_000_000, polish_every: int = SVM_POLISH_EVERY):
    """SMO for min 0.5 a'Qa - sum(a), 0 <= a <= ub, y'a = 0, Q = yy' * K.

    Working pairs are chosen by the second-order rule (maximal violating
    ``i``, then the ``j`` with the largest guaranteed decrease).  Every
    ``polish_every`` pair steps a Newton step on the free variables cuts
    SMO's slow linear tail; the stopping rule is unchanged (maximal KKT
    violation over all variables below ``tol``).  Returns (alpha, rho);
    the decision function is sum(y a K(., x)) - rho.
    """
    y = np.asarray(y, dtype=float)
    ub = np.asarray(ub, dtype=float)
    m = len(y)
    a = np.zeros(m)
    v = y.copy()                          # -y * gradient; the gradient starts at -1
    qd = np.diag(k).copy()
    tau = 1e-12
    inf = np.inf
    ypos = y > 0
    ky = y[:, None] * k                   # y_i y_t Q_it = y_i K_it, as y * y = 1
    q = ky * y[None, :]
    curv = qd[None, :] - 2.0 * k          # qd_t - 2 K_it, one row per i
    up = np.where(ypos, a < ub, a > 0)
    low = np.where(ypos, a > 0, a < ub)
    vu = np.empty(m)
    vl = np.empty(m)
    gain = np.empty(m)
    for it in range(1, max_iter + 1):
        if polish_every and it % polish_every == 0:
            moved = _newton_polish(k, q, y, ub, a)
            if moved is not None:
                a = moved
                v = y - k @ (y * a)
                up = np.where(ypos, a < ub, a > 0)
                low = np.where(ypos, a > 0, a < ub)
        np.copyto(vu, -inf)
        np.copyto(vu, v, where=up)
        i = int(np.argmax(vu))
        gmax = vu[i]
        np.copyto(vl, inf)
        np.copyto(vl, v, where=low)
        if gmax - vl.min() < tol:
            break
        np.subtract(gmax, v, out=gain)
        np.square(gain, out=gain)
        np.divide(gain, np.maximum(curv[i] + qd[i], tau), out=gain)
        np.copyto(gain, -inf, where=vl >= gmax)
        j = int(np.argmax(gain))
        if gain[j] == -inf:
            break
        yi, yj = y[i], y[j]
        ci, cj = ub[i], ub[j]
        ai, aj = a[i], a[j]
        gi, gj = -yi * v[i], -yj * v[j]
        qij = max(qd[i] + qd[j] - 2.0 * k[i, j], tau)
        if yi != yj:
            delta = (-gi - gj) / qij
            diff = ai - aj
            ai += delta
            aj += delta
            if diff > 0:
                if aj < 0:
                    aj, ai = 0.0, diff
            elif ai < 0:
                ai, aj = 0.0, -diff
            if diff > ci - cj:
                if ai > ci:
                    ai, aj = ci, ci - diff
            elif aj > cj:
                aj, ai = cj, cj + diff
        else:
            delta = (gi - gj) / qij
            total = ai + aj
            ai -= delta
            aj += delta
            if total > ci:
                if ai > ci:
                    ai, aj = ci, total - ci
            elif aj < 0:
                aj, ai = 0.0, total
            if total > cj:
                if aj > cj:
                    aj, ai = cj, total - cj
            elif ai < 0:
                ai, aj = 0.0, total
        dai, daj = ai - a[i], aj - a[j]
        a[i], a[j] = ai, aj
        v -= ky[i] * dai + ky[j] * daj
        for t in (i, j):
            if ypos[t]:
                up[t], low[t] = a[t] < ub[t], a[t] > 0
            else:
                up[t], low[t] = a[t] > 0, a[t] < ub[t]
    yg = -v
    at_ub = a >= ub
    at_lb = a <= 0
    free = ~at_ub & ~at_lb
    if free.any():
        rho = float(yg[free].mean())
    else:
        upper_set = (at_ub & (y < 0)) | (at_lb & (y > 0))
        lower_set = (at_ub & (y > 0)) | (at_lb & (y < 0))
        hi = yg[upper_set].min() if upper_set.any() else np.inf
        lo = yg[lower_set].max() if lower_set.any() else -np.inf
        rho = float((hi + lo) / 2)
    return a, rho


def svm_by_cell(k: np.ndarray, above: np.ndarray, below: np.ndarray,
                max_steps: int = 100) -> tuple[np.ndarray, float] | None:
    """The SVM on distinct cells: each cell's coefficient and the intercept.

    ``above`` and ``below`` bound the dual variables of a cell's rows of the
    positive and the negative class.  Their difference is the cell's
    coefficient, which rests at one of three knots, ``-below`` (decision at
    least 1), ``above - below`` (between -1 and 1) or ``above`` (at most -1),
    or lies between two of them with a decision of exactly 1 or -1.  Each step
    solves for all coefficients between knots at once and moves every cell
    that contradicts its place.  Returns None when the places do not settle,
    or when no coefficient between knots fixes the intercept.
    """
    lowest, middle, highest = -below, above - below, above
    # Places: 0, 2 and 4 are the knots, 1 and 3 the stretches between them.
    place = np.full(len(k), 2)
    if above.sum() > below.sum():
        place[above > below] = 1
    else:
        place[below > above] = 3
    for _ in range(max_steps):
        free = np.flatnonzero(place % 2)
        size = len(free)
        if size == 0:
            return None
        coef = np.choose(place, [lowest, 0.0, middle, 0.0, highest])
        held, rows = k @ coef, k[free]
        system = np.ones((size + 1, size + 1))
        system[:size, :size] = rows[:, free]
        system[size, size] = 0.0
        try:
            solved = np.linalg.solve(system, np.append(2.0 - place[free] - held[free], -coef.sum()))
        except np.linalg.LinAlgError:
            return None
        coef[free] = solved[:size]
        dec = held + solved[:size] @ rows + solved[size]
        moved = place.copy()
        moved[(place == 0) & (dec < 1 - SVM_TOLERANCE)] = 1
        moved[(place == 1) & (coef < lowest - SVM_TOLERANCE)] = 0
        moved[(place == 1) & (coef > middle + SVM_TOLERANCE)] = 2
        moved[(place == 2) & (above > 0) & (dec > 1 + SVM_TOLERANCE)] = 1
        moved[(place == 2) & (below > 0) & (dec < -1 - SVM_TOLERANCE)] = 3
        moved[(place == 3) & (coef < middle - SVM_TOLERANCE)] = 2
        moved[(place == 3) & (coef > highest + SVM_TOLERANCE)] = 4
        moved[(place == 4) & (dec > -1 + SVM_TOLERANCE)] = 3
        if np.array_equal(moved, place):
            room = np.minimum.reduce([np.abs(coef - knot)[free] for knot in (lowest, middle, highest)])
            return (coef, float(solved[size])) if room.max() > 1e-6 else None
        place = moved
    return None


def svm_predict(x, y, w, classes, xs, c: float = 1.0):
    """RBF SVM fitted on weighted cells, one-vs-one vote, ties to the lowest class."""
    gamma = rbf_gamma(x, w)
    # Cells to score are mostly those of the fit: one kernel serves both.
    cells, cell = np.unique(np.vstack([x, xs]), axis=0, return_inverse=True)
    cell, scored = np.split(cell.ravel(), [len(x)])
    weight = np.stack([np.bincount(cell, c * w * (y == cl), minlength=len(cells)) for cl in classes])
    kern = rbf_kernel(cells, cells, gamma)
    votes = np.zeros((len(cells), len(classes)), dtype=int)
    for p in range(len(classes)):
        for q in range(p + 1, len(classes)):
            used = np.flatnonzero(weight[p] + weight[q])
            k, above, below = kern[np.ix_(used, used)], weight[p, used], weight[q, used]
            fit = svm_by_cell(k, above, below)
            if fit is None:
                pos, neg = np.flatnonzero(above), np.flatnonzero(below)
                rows = np.concatenate([pos, neg])
                sign = np.repeat([1.0, -1.0], [len(pos), len(neg)])
                alpha, rho = svm_dual(k[np.ix_(rows, rows)], sign, np.concatenate([above[pos], below[neg]]))
                fit = np.bincount(rows, alpha * sign, minlength=len(used)), -rho
            coef = np.zeros(len(cells))
            coef[used] = fit[0]
            dec = kern @ coef + fit[1]
            votes[:, p] += dec > 0
            votes[:, q] += dec <= 0
    return classes[np.argmax(votes, axis=1)][scored]
