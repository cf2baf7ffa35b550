"""Distribution helpers against published values."""

import math

from quarry.functions import distributions as D
from quarry.operators import matrix as M


def test_tails_and_quantiles():
    assert math.isclose(D.t_two_sided(2.0, 10), 0.0733880348, rel_tol=1e-7)
    assert math.isclose(D.f_sf(3.0, 2, 20), 1.3 ** -10, rel_tol=1e-9)
    assert math.isclose(D.chi2_sf(10.0, 4), 0.0404276819945, rel_tol=1e-8)
    assert math.isclose(D.t_ppf(0.975, 10), 2.228138852, rel_tol=1e-8)
    assert math.isclose(float(D.norm_ppf([0.975])[0]), 1.959963985, rel_tol=1e-9)


def test_studentized_range():
    assert math.isclose(D.qtukey(0.95, 3, 20), 3.577935, rel_tol=1e-5)
    assert math.isclose(D.qtukey(0.95, 2, 1e9), 2.771808, rel_tol=1e-5)


def test_polygamma():
    assert math.isclose(M.digamma(1.0), -0.5772156649, rel_tol=1e-9)
    assert math.isclose(M.trigamma(1.0), math.pi ** 2 / 6, rel_tol=1e-9)
    assert math.isclose(M.trigamma(M.trigamma_inverse(0.3)), 0.3, rel_tol=1e-8)
