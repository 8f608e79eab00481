"""Least squares and logistic regression from aggregated normal equations.

The design is a list of Column expressions. One aggregate gathers X'X, X'y and
the sums needed for inference; its size is p x p for p terms, independent of
the number of rows, so only that small matrix reaches the driver where NumPy
solves it. Logistic regression runs Newton (IRLS) steps, each one aggregate of
X'WX and X'(y - mu). Standard errors come from the inverse of X'X scaled by the
residual variance, or from the inverse observed information.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import distributions as dist

INTERCEPT = "(Intercept)"


def _cross_products(df: DataFrame, xs: list[Column], y: Column | None,
                    weight: Column | None = None) -> tuple[np.ndarray, np.ndarray | None, dict]:
    p = len(xs)
    w = weight if weight is not None else F.lit(1.0)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        if y is not None:
            aggs.append(F.sum(w * xs[i] * y).alias(f"xy_{i}"))
    if y is not None:
        aggs += [F.sum(y).alias("_sy"), F.sum(y * y).alias("_syy")]
    row = df.agg(*aggs).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = None if y is None else np.array([row[f"xy_{i}"] or 0.0 for i in range(p)])
    extra = {"n": row["_n"]}
    if y is not None:
        extra.update(sy=row["_sy"] or 0.0, syy=row["_syy"] or 0.0)
    return xtx, xty, extra


@dataclass
class LinearFit:
    terms: list[str]
    coef: np.ndarray
    std_error: np.ndarray
    n: int
    rss: float
    tss: float
    extra: dict = field(default_factory=dict)

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def r_squared(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    def summary(self) -> dict[str, float]:
        n, p = self.n, self.p
        r2 = self.r_squared
        dof = n - p
        sigma = math.sqrt(self.rss / dof) if dof > 0 else float("nan")
        f_stat = ((self.tss - self.rss) / (p - 1)) / (self.rss / dof) if p > 1 and dof > 0 and self.rss > 0 \
            else float("nan")
        return {"n_used": n, "n_terms": p, "r_squared": r2,
                "adj_r_squared": 1 - (1 - r2) * (n - 1) / dof if dof > 0 else float("nan"),
                "sigma": sigma, "f_statistic": f_stat,
                "f_p_value": dist.f_upper(f_stat, p - 1, dof) if not math.isnan(f_stat) else float("nan")}

    def coefficient_rows(self) -> list[tuple]:
        dof = self.n - self.p
        rows = []
        for t, b, se in zip(self.terms, self.coef, self.std_error):
            tv = b / se if se > 0 else float("nan")
            rows.append((t, float(b), float(se), float(tv), float(dist.t_two_sided(tv, dof))))
        return rows

    def predict(self, design: dict[str, Column]) -> Column:
        expr = F.lit(0.0)
        for t, b in zip(self.terms, self.coef):
            expr = expr + (F.lit(float(b)) if t == INTERCEPT else design[t] * F.lit(float(b)))
        return expr


def fit_ols(df: DataFrame, design: dict[str, Column], y: Column, intercept: bool = True) -> LinearFit:
    """Ordinary least squares of ``y`` on the ``design`` columns; rows with nulls are left out."""
    terms = ([INTERCEPT] if intercept else []) + list(design)
    xs = ([F.lit(1.0)] if intercept else []) + [c.cast("double") for c in design.values()]
    complete = F.lit(True)
    for c in list(design.values()) + [y]:
        complete = complete & c.isNotNull()
    data = df.filter(complete)
    xtx, xty, extra = _cross_products(data, xs, y.cast("double"))
    coef = np.linalg.solve(xtx, xty)
    n = int(extra["n"])
    rss = float(extra["syy"] - 2 * coef @ xty + coef @ xtx @ coef)
    # A second pass gives the residual sum of squares without cancellation error.
    pred = F.lit(0.0)
    for x, b in zip(xs, coef):
        pred = pred + x * F.lit(float(b))
    rss = float(data.agg(F.sum((y.cast("double") - pred) ** 2)).first()[0] or 0.0)
    mean = extra["sy"] / n
    tss = float(data.agg(F.sum((y.cast("double") - F.lit(mean)) ** 2)).first()[0] or 0.0)
    dof = n - len(terms)
    sigma2 = rss / dof if dof > 0 else float("nan")
    cov = np.linalg.inv(xtx) * sigma2
    return LinearFit(terms, coef, np.sqrt(np.diag(cov)), n, rss, tss)


@dataclass
class LogisticFit:
    terms: list[str]
    coef: np.ndarray
    std_error: np.ndarray
    n: int
    deviance: float
    null_deviance: float

    @property
    def aic(self) -> float:
        return self.deviance + 2 * len(self.terms)

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for t, b, se in zip(self.terms, self.coef, self.std_error):
            z = b / se if se > 0 else float("nan")
            rows.append((t, float(b), float(se), float(z), 2 * dist.normal_upper(abs(z))))
        return rows

    def linear_predictor(self, design: dict[str, Column]) -> Column:
        expr = F.lit(0.0)
        for t, b in zip(self.terms, self.coef):
            expr = expr + (F.lit(float(b)) if t == INTERCEPT else design[t].cast("double") * F.lit(float(b)))
        return expr

    def probability(self, design: dict[str, Column]) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor(design)))


def fit_logistic_many(df: DataFrame, designs: list[dict[str, Column]], y: Column,
                      max_iter: int = 50, tol: float = 1e-9) -> list[LogisticFit]:
    """Fit several logistic regressions on the same rows at once.

    Every Newton iteration is one aggregate that carries X'WX and X'(y - mu) of
    all candidate models, so comparing m candidates costs one pass per
    iteration rather than m. Rows with a null in any used column are left out.
    """
    used: dict[str, Column] = {}
    for d in designs:
        used.update(d)
    complete = y.isNotNull()
    for c in used.values():
        complete = complete & c.isNotNull()
    names = list(used)
    data = df.filter(complete).select(*[used[n].cast("double").alias(f"_v{i}") for i, n in enumerate(names)],
                                      y.cast("double").alias("_y"))
    index = {n: i for i, n in enumerate(names)}
    cols_of = [[F.lit(1.0)] + [F.col(f"_v{index[n]}") for n in d] for d in designs]
    yc = F.col("_y")
    betas = [np.zeros(len(c)) for c in cols_of]
    active = [True] * len(designs)
    iterations = 0

    def eta_of(m: int) -> Column:
        expr = F.lit(0.0)
        for c, b in zip(cols_of[m], betas[m]):
            expr = expr + c * F.lit(float(b))
        return expr

    for _ in range(max_iter):
        todo = [m for m in range(len(designs)) if active[m]]
        if not todo:
            break
        aggs = []
        # Each model's mean and weight are computed once per row, then summed.
        staged = data.select(
            "*", *[(F.lit(1.0) / (F.lit(1.0) + F.exp(-eta_of(m)))).alias(f"_mu{m}") for m in todo])
        for m in todo:
            mu = F.col(f"_mu{m}")
            w = mu * (F.lit(1.0) - mu)
            cols = cols_of[m]
            for i in range(len(cols)):
                for j in range(i, len(cols)):
                    aggs.append(F.sum(w * cols[i] * cols[j]).alias(f"m{m}_xx_{i}_{j}"))
                aggs.append(F.sum(cols[i] * (yc - mu)).alias(f"m{m}_s_{i}"))
        row = staged.agg(*aggs).first()
        iterations += 1
        for m in todo:
            p = len(cols_of[m])
            info = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    info[i, j] = info[j, i] = row[f"m{m}_xx_{i}_{j}"] or 0.0
            score = np.array([row[f"m{m}_s_{i}"] or 0.0 for i in range(p)])
            step = np.linalg.solve(info, score)
            betas[m] = betas[m] + step
            if np.max(np.abs(step)) < tol * (1 + np.max(np.abs(betas[m]))):
                active[m] = False
    if any(active):
        warnings.warn(f"{sum(active)} logistic fits did not settle within {max_iter} steps", stacklevel=2)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(yc).alias("ybar")]
    staged = data.select("*", *[eta_of(m).alias(f"_eta{m}") for m in range(len(designs))])
    for m in range(len(designs)):
        eta = F.col(f"_eta{m}")
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = mu * (F.lit(1.0) - mu)
        cols = cols_of[m]
        for i in range(len(cols)):
            for j in range(i, len(cols)):
                aggs.append(F.sum(w * cols[i] * cols[j]).alias(f"m{m}_xx_{i}_{j}"))
        # Deviance from log(1 + exp(eta)) written to avoid overflow.
        softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
        aggs.append(F.sum(F.lit(2.0) * (softplus - yc * eta)).alias(f"m{m}_dev"))
    row = staged.agg(*aggs).first()
    n, ybar = int(row["n"]), row["ybar"]
    null_dev = 0.0
    if ybar is not None and 0 < ybar < 1:
        null_dev = -2 * n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar))
    fits = []
    for m, d in enumerate(designs):
        p = len(cols_of[m])
        info = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                info[i, j] = info[j, i] = row[f"m{m}_xx_{i}_{j}"] or 0.0
        cov = np.linalg.inv(info)
        fits.append(LogisticFit([INTERCEPT] + list(d), betas[m], np.sqrt(np.diag(cov)), n,
                                float(row[f"m{m}_dev"]), null_dev))
    return fits


def fit_logistic(df: DataFrame, design: dict[str, Column], y: Column, max_iter: int = 50,
                 tol: float = 1e-9) -> LogisticFit:
    """Maximum-likelihood logistic regression with an intercept, by Newton steps."""
    return fit_logistic_many(df, [design], y, max_iter, tol)[0]
