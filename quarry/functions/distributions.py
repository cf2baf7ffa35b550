"""Distribution functions for test statistics, in NumPy and the standard library.

Spark SQL has no incomplete beta or gamma function, so p-values and quantiles are
computed here and applied to statistic rows inside Arrow-batched pandas UDFs
(``*_udf`` below).  Scalars use the standard continued fractions and series
(Numerical Recipes style); the studentized range integrates the range of k
normal means against the scaled chi distribution with Gauss-Legendre rules.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_FPMIN = 1e-300


def norm_cdf(x):
    x = np.asarray(x, dtype=float)
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(-x / math.sqrt(2.0))


def norm_sf(x):
    x = np.asarray(x, dtype=float)
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(x / math.sqrt(2.0))


def _norm_ppf_scalar(p: float) -> float:
    if not (0.0 < p < 1.0):
        if p == 0.0:
            return -math.inf
        if p == 1.0:
            return math.inf
        return math.nan
    # Acklam's rational approximation, then two Halley refinements
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
         -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
         -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
         4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p > 1 - lo:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    else:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
            (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    for _ in range(2):
        e = 0.5 * math.erfc(-x / math.sqrt(2)) - p
        u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
        x = x - u / (1 + x * u / 2)
    return x


def norm_ppf(p):
    return np.vectorize(_norm_ppf_scalar, otypes=[float])(np.asarray(p, dtype=float))


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _FPMIN else _FPMIN)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _FPMIN else _FPMIN)
        c = 1.0 + aa / c
        c = c if abs(c) > _FPMIN else _FPMIN
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _FPMIN else _FPMIN)
        c = 1.0 + aa / c
        c = c if abs(c) > _FPMIN else _FPMIN
        de = d * c
        h *= de
        if abs(de - 1.0) < 3e-16:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x is None or math.isnan(x) or a <= 0 or b <= 0:
        return math.nan
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x is None or math.isnan(x) or a <= 0:
        return math.nan
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, s = a, 1.0 / a
        delta = s
        for _ in range(10000):
            ap += 1.0
            delta *= x / ap
            s += delta
            if abs(delta) < abs(s) * 1e-16:
                break
        return max(0.0, 1.0 - s * math.exp(-x + a * math.log(x) - gln))
    b = x + 1.0 - a
    c = 1.0 / _FPMIN
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = d if abs(d) > _FPMIN else _FPMIN
        c = b + an / c
        c = c if abs(c) > _FPMIN else _FPMIN
        d = 1.0 / d
        de = d * c
        h *= de
        if abs(de - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def t_sf(t: float, df: float) -> float:
    """Upper tail P(T > t) of Student's t."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return math.nan
    if math.isinf(df):
        return float(norm_sf(t))
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t > 0 else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return math.nan
    if math.isinf(df):
        return float(2 * norm_sf(abs(t)))
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the upper tail."""
    if math.isinf(df):
        return _norm_ppf_scalar(p)
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if 1.0 - t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return math.nan
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, df: float) -> float:
    if x is None or math.isnan(x) or df <= 0:
        return math.nan
    return gammaincc(df / 2.0, x / 2.0)


_GL_X, _GL_W = np.polynomial.legendre.leggauss(96)


def _range_cdf_given_scale(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals < w), vectorized over w."""
    z = np.linspace(-8.5, 8.5, 681)
    dz = z[1] - z[0]
    phi = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    cz = norm_cdf(z)
    w = np.atleast_1d(np.asarray(w, dtype=float))
    shifted = norm_cdf(z[None, :] + np.maximum(w, 0.0)[:, None])
    inner = np.clip(shifted - cz[None, :], 0.0, 1.0) ** (k - 1)
    out = np.minimum(1.0, k * (inner * phi[None, :]).sum(axis=1) * dz)
    return np.where(w <= 0, 0.0, out)


@functools.lru_cache(maxsize=4096)
def ptukey(q: float, k: int, df: float) -> float:
    """CDF of the studentized range of k means with df degrees of freedom."""
    if q is None or math.isnan(q) or k < 2:
        return math.nan
    if q <= 0:
        return 0.0
    if df is None or math.isinf(df) or df > 50000:
        return float(_range_cdf_given_scale(np.array([q]), k)[0])
    # s = sqrt(chi2_df / df): integrate P(range < q s) against the density of s
    sd = 1.0 / math.sqrt(2.0 * df)
    lo, hi = max(1e-6, 1.0 - 12 * sd), 1.0 + 12 * sd
    if df < 30:
        lo, hi = 1e-6, 1.0 + 12 * max(sd, 0.2)
    s = 0.5 * (hi - lo) * _GL_X + 0.5 * (hi + lo)
    wts = 0.5 * (hi - lo) * _GL_W
    log_dens = (math.log(2.0) + (df / 2.0) * math.log(df / 2.0) - math.lgamma(df / 2.0)
                + (df - 1.0) * np.log(s) - df * s * s / 2.0)
    vals = _range_cdf_given_scale(q * s, k)
    return float(min(1.0, np.sum(wts * np.exp(log_dens) * vals)))


@functools.lru_cache(maxsize=1024)
def qtukey(p: float, k: int, df: float) -> float:
    lo, hi = 0.0, 60.0
    for _ in range(45):
        mid = 0.5 * (lo + hi)
        if ptukey(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _wrap(fn):
    def apply(*series: pd.Series) -> pd.Series:
        rows = zip(*[s.astype(float).tolist() for s in series])
        return pd.Series([fn(*r) for r in rows], dtype=float)
    return apply


# Arrow-batched column functions over statistic rows
t_two_sided_udf = F.pandas_udf(_wrap(t_two_sided), DoubleType())
t_ppf_udf = F.pandas_udf(_wrap(t_ppf), DoubleType())
f_sf_udf = F.pandas_udf(_wrap(f_sf), DoubleType())
chi2_sf_udf = F.pandas_udf(_wrap(chi2_sf), DoubleType())
norm_ppf_udf = F.pandas_udf(_wrap(_norm_ppf_scalar), DoubleType())
norm_cdf_udf = F.pandas_udf(_wrap(lambda x: float(norm_cdf(x))), DoubleType())
ptukey_sf_udf = F.pandas_udf(_wrap(lambda q, k, df: 1.0 - ptukey(q, int(k), df)), DoubleType())
qtukey_udf = F.pandas_udf(_wrap(lambda p, k, df: qtukey(p, int(k), df)), DoubleType())
