"""Distribution functions used on aggregated statistics (a few values each).

The normal distribution comes from the standard library; tails of Student's t
are integrated numerically.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_NORMAL = NormalDist()


def normal_cdf(x: float) -> float:
    return _NORMAL.cdf(x)


def normal_ppf(p: float) -> float:
    return _NORMAL.inv_cdf(p)


def t_two_sided_p(t: float | None, dof: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or (isinstance(t, float) and math.isnan(t)):
        return None
    if math.isinf(t):
        return 0.0
    # With t = sqrt(dof) / tan(angle) both tails together are the integral of sin(angle) ** (dof - 1) up to ``end``.
    end = math.atan2(math.sqrt(dof), abs(t))
    # Ever shorter pieces towards the end, where the integrand is steep for many degrees of freedom.
    cuts = np.append(end * (1 - 0.5 ** np.arange(40)), end)
    nodes, weights = np.polynomial.legendre.leggauss(16)
    half = np.diff(cuts)[:, None] / 2
    angle = cuts[:-1, None] + half * (1 + nodes)
    scale = math.log(2) + math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.lgamma(0.5)
    return min(1.0, float((weights * half * np.exp(scale + (dof - 1) * np.log(np.sin(angle)))).sum()))


def chi2_2dof_sf(k2: float) -> float:
    """Survival function of the chi-square distribution with 2 degrees of freedom."""
    return math.exp(-k2 / 2.0)
