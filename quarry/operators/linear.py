"""Least squares from one distributed cross-product aggregate.

Every linear-model job here reads the data twice at most: one aggregate for the
column means and one for the centred cross-product matrix of all candidate
columns and the response.  Everything else (any sub-model, stepwise search,
sequential ANOVA, variance inflation, ridge and lasso paths, gradient-descent
epochs) is solved on that small matrix, so the driver only ever holds
p x p numbers.  Per-row quantities (fitted values, leverage, Cook's distance)
are column expressions with the fitted constants inlined, evaluated by the
executors inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Centred second moments of columns ``names`` and the response."""
    names: list[str]
    n: int
    xbar: np.ndarray
    ybar: float
    sxx: np.ndarray   # centred X'X
    sxy: np.ndarray   # centred X'y
    syy: float        # centred y'y

    def subset(self, cols: list[str]) -> "Moments":
        idx = [self.names.index(c) for c in cols]
        return Moments(cols, self.n, self.xbar[idx], self.ybar, self.sxx[np.ix_(idx, idx)], self.sxy[idx], self.syy)


def moments(df: DataFrame, y: Column, xs: dict[str, Column]) -> Moments:
    """Two aggregate passes: means, then centred cross-products (numerically stable at any n)."""
    names = list(xs)
    first = df.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("y"),
                   *[F.avg(c).alias(f"m{i}") for i, c in enumerate(xs.values())]).first()
    n = int(first["n"])
    xbar = np.array([first[f"m{i}"] for i in range(len(names))], dtype=float)
    ybar = float(first["y"])
    cx = [(c - F.lit(float(xbar[i]))) for i, c in enumerate(xs.values())]
    cy = y - F.lit(ybar)
    aggs = [F.sum(cy * cy).alias("yy")]
    aggs += [F.sum(cx[i] * cy).alias(f"xy{i}") for i in range(len(names))]
    aggs += [F.sum(cx[i] * cx[j]).alias(f"xx{i}_{j}") for i in range(len(names)) for j in range(i, len(names))]
    row = df.agg(*aggs).first()
    p = len(names)
    sxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            sxx[i, j] = sxx[j, i] = row[f"xx{i}_{j}"]
    sxy = np.array([row[f"xy{i}"] for i in range(p)], dtype=float)
    return Moments(names, n, xbar, ybar, sxx, sxy, float(row["yy"]))


@dataclass
class Fit:
    names: list[str]          # "(Intercept)" first
    beta: np.ndarray
    xtx_inv: np.ndarray       # inverse of the uncentred X'X, intercept first
    n: int
    p: int
    rss: float
    tss: float
    ybar: float

    @property
    def df_resid(self) -> int:
        return self.n - self.p

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.xtx_inv) * self.sigma2)

    def prediction(self, xs: dict[str, Column]) -> Column:
        expr = F.lit(float(self.beta[0]))
        for name, b in zip(self.names[1:], self.beta[1:]):
            expr = expr + F.lit(float(b)) * xs[name]
        return expr

    def leverage(self, xs: dict[str, Column]) -> Column:
        """x' (X'X)^-1 x as a column expression (the design includes the intercept)."""
        cols = [F.lit(1.0)] + [xs[nm] for nm in self.names[1:]]
        a = self.xtx_inv
        expr = None
        for i in range(self.p):
            for j in range(i, self.p):
                coef = a[i, j] if i == j else 2.0 * a[i, j]
                term = F.lit(float(coef)) * cols[i] * cols[j]
                expr = term if expr is None else expr + term
        return expr


def ols(m: Moments, cols: list[str] | None = None) -> Fit:
    """Least squares with an intercept on the chosen columns of ``m``."""
    sub = m.subset(cols) if cols is not None else m
    k = len(sub.names)
    if k:
        inv_c = np.linalg.inv(sub.sxx)
        slopes = inv_c @ sub.sxy
        rss = float(sub.syy - sub.sxy @ slopes)
    else:
        inv_c = np.zeros((0, 0))
        slopes = np.zeros(0)
        rss = float(sub.syy)
    b0 = sub.ybar - float(sub.xbar @ slopes) if k else sub.ybar
    p = k + 1
    full = np.zeros((p, p))
    full[0, 0] = 1.0 / sub.n + float(sub.xbar @ inv_c @ sub.xbar) if k else 1.0 / sub.n
    if k:
        cross = -(inv_c @ sub.xbar)
        full[0, 1:] = cross
        full[1:, 0] = cross
        full[1:, 1:] = inv_c
    return Fit(["(Intercept)", *sub.names], np.concatenate([[b0], slopes]), full, sub.n, p, max(rss, 0.0),
               float(sub.syy), sub.ybar)


def ridge(m: Moments, alpha: float) -> np.ndarray:
    """Minimizer of sum (y - b0 - x'w)^2 + alpha |w|^2, intercept unpenalized; returns [b0, w...]."""
    w = np.linalg.solve(m.sxx + alpha * np.eye(len(m.names)), m.sxy)
    return np.concatenate([[m.ybar - float(m.xbar @ w)], w])


def lasso(m: Moments, alpha: float, tol: float = 1e-13, max_iter: int = 100000) -> np.ndarray:
    """Minimizer of (1/(2n)) sum (y - b0 - x'w)^2 + alpha |w|_1 by coordinate descent on the Gram matrix."""
    n = m.n
    g = m.sxx / n
    c = m.sxy / n
    w = np.zeros(len(m.names))
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(len(w)):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = math.copysign(max(abs(rho) - alpha, 0.0), rho) / g[j, j]
            biggest = max(biggest, abs(new - w[j]) * math.sqrt(g[j, j]))
            w[j] = new
        if biggest < tol * max(1.0, math.sqrt(m.syy / n)):
            break
    return np.concatenate([[m.ybar - float(m.xbar @ w)], w])


def correlation_from_moments(m: Moments) -> np.ndarray:
    d = np.sqrt(np.diag(m.sxx))
    return m.sxx / np.outer(d, d)


def gvif(m: Moments, terms: dict[str, list[str]]) -> dict[str, float]:
    """Generalized variance inflation: det(R_TT) det(R_OO) / det(R) per term."""
    r = correlation_from_moments(m)
    names = m.names
    det_r = np.linalg.det(r)
    out = {}
    for term, cols in terms.items():
        t = [names.index(c) for c in cols]
        o = [i for i in range(len(names)) if i not in t]
        det_t = np.linalg.det(r[np.ix_(t, t)])
        det_o = np.linalg.det(r[np.ix_(o, o)]) if o else 1.0
        out[term] = float(det_t * det_o / det_r)
    return out
