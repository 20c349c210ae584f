"""Distribution tails for drift tests.

The Kolmogorov tail is a Spark SQL expression. Chi-square and normal tails use
the regularised upper incomplete gamma function, evaluated by a vectorised
pandas UDF over the per-column statistics (one row per tested column).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TERMS = 100


def kolmogorov_tail(t: Column) -> Column:
    """P(K > t) of the Kolmogorov distribution, clipped to [0, 1]; 1 at t = 0.

    For t >= 1 the alternating series 2 sum (-1)^(k-1) exp(-2 k^2 t^2) converges
    fast; below 1 the equivalent theta-function form is used.
    """
    ks = F.sequence(F.lit(1), F.lit(_TERMS))
    alt = 2 * F.aggregate(ks, F.lit(0.0),
                          lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * t * t))
    theta = 1 - F.sqrt(F.lit(2 * math.pi)) / t * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-F.pow(2.0 * k - 1, 2) * F.lit(math.pi ** 2) / (8.0 * t * t)))
    raw = F.when(t <= 0, F.lit(1.0)).when(t >= 1, alt).otherwise(theta)
    return F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw)))


def upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a) by series (x < a + 1) or continued fraction."""
    if x is None or a is None or math.isnan(x) or a <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, min(1.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln)))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return max(0.0, min(1.0, math.exp(-x + a * math.log(x) - gln) * h))


@F.pandas_udf(T.DoubleType())
def chi2_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """P(X > stat) for X chi-square with ``dof`` degrees of freedom."""
    out = []
    for s, k in zip(stat, dof):
        if pd.isna(s) or pd.isna(k) or k <= 0:
            out.append(None)
        else:
            out.append(upper_gamma_regularized(float(k) / 2.0, float(s) / 2.0))
    return pd.Series(out, dtype="float64")


def normal_two_sided(z: Column) -> Column:
    """erfc(|z| / sqrt 2), the two-sided normal tail, as the chi-square(1) tail of z^2."""
    return chi2_tail(z * z, F.lit(1.0))
