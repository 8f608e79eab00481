"""Minimising a function whose value and gradient come from a pass over the data."""

from __future__ import annotations

import warnings

import numpy as np


def minimise(fun, x0: np.ndarray, max_iter: int = 200, m: int = 10, tol: float = 1e-6) -> np.ndarray:
    """Minimise ``fun`` (returning value and gradient) by limited-memory BFGS with backtracking."""
    x = x0.copy()
    f, g = fun(x)
    s_hist, y_hist = [], []
    for _ in range(max_iter):
        if np.linalg.norm(g) <= tol * max(1.0, np.linalg.norm(x)):
            return x
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            a = s.dot(q) / y.dot(s)
            alphas.append(a)
            q -= a * y
        if y_hist:
            q *= s_hist[-1].dot(y_hist[-1]) / y_hist[-1].dot(y_hist[-1])
        for (s, y), a in zip(zip(s_hist, y_hist), reversed(alphas)):
            b = y.dot(q) / y.dot(s)
            q += s * (a - b)
        d = -q
        if g.dot(d) >= 0:
            d = -g
            s_hist, y_hist = [], []
        step = 1.0
        while True:
            x_new = x + step * d
            f_new, g_new = fun(x_new)
            if f_new <= f + 1e-4 * step * g.dot(d) or step < 1e-10:
                break
            step *= 0.5
        s, y = x_new - x, g_new - g
        if y.dot(s) > 1e-12:
            s_hist.append(s)
            y_hist.append(y)
            if len(s_hist) > m:
                s_hist.pop(0)
                y_hist.pop(0)
        converged = abs(f - f_new) <= 1e-10 * max(1.0, abs(f))
        x, f, g = x_new, f_new, g_new
        if converged:
            return x
    warnings.warn(f"stopped after {max_iter} steps before reaching a minimum", stacklevel=2)
    return x


def minimise_each(fun, x0: np.ndarray, max_iter: int = 200, m: int = 10, tol: float = 1e-3) -> np.ndarray:
    """Minimise many functions at once, one per row of ``x0``, by limited-memory BFGS with backtracking.

    ``fun(x, which)`` returns the values and gradients of the functions ``which`` at the rows of ``x``, all
    from one pass. A function takes part until its gradient has shrunk to ``tol`` times its first length.
    """
    x = x0.copy()
    f, g = fun(x, np.arange(len(x)))
    first = np.linalg.norm(g, axis=1)
    steps, bends, scale = np.zeros((m, *x.shape)), np.zeros((m, *x.shape)), np.zeros((m, len(x)))
    at = np.flatnonzero(first > 0)
    for _ in range(max_iter):
        if not len(at):
            return x
        d, shares = -g[at], []
        for s, y, r in zip(steps[:, at], bends[:, at], scale[:, at]):  # the latest first
            shares.append(r * (s * d).sum(axis=1))
            d -= shares[-1][:, None] * y
        width = scale[0, at] * (bends[0, at] ** 2).sum(axis=1)
        d /= np.where(width > 0, width, 1.0)[:, None]
        for s, y, r, share in reversed(list(zip(steps[:, at], bends[:, at], scale[:, at], shares))):
            d += (share - r * (y * d).sum(axis=1))[:, None] * s
        slope, size = (g[at] * d).sum(axis=1), np.ones(len(at))
        f_new, g_new, trying = f[at], g[at], np.arange(len(at))
        while len(trying):
            f_new[trying], g_new[trying] = fun(x[at[trying]] + size[trying, None] * d[trying], at[trying])
            # Values are sums over many rows and carry their rounding.
            most = f[at] + 1e-4 * size * slope + 1e-7 * np.abs(f[at])
            trying = trying[(f_new > most)[trying] & (size[trying] >= 1e-10)]
            size[trying] *= 0.5
        s, y = size[:, None] * d, g_new - g[at]
        bend = (s * y).sum(axis=1)
        for kept, new in ((steps, s), (bends, y), (scale, np.where(bend > 0, 1 / np.where(bend > 0, bend, 1.0), 0.0))):
            kept[1:, at] = kept[:-1, at]
            kept[0, at] = new
        x[at], f[at], g[at] = x[at] + s, f_new, g_new
        at = at[np.linalg.norm(g_new, axis=1) > tol * first[at]]
    if len(at):
        warnings.warn(f"{len(at)} functions stopped after {max_iter} steps before reaching a minimum", stacklevel=2)
    return x
