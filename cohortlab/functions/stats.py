"""Tail probabilities and two-sample statistics as column arithmetic.

Spark SQL has no Student t or F distribution, but it ships Apache Commons
Math, whose regularised incomplete beta function and complementary error
function are reachable with ``try_reflect``.  With ``I`` the regularised
incomplete beta:

* two-sided Student t tail:  ``I(df / (df + t^2); df / 2, 1 / 2)``
* upper F tail:              ``I(d2 / (d2 + d1 * F); d2 / 2, d1 / 2)``
* two-sided normal tail:     ``erfc(|z| / sqrt(2))``
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _reflect(_BETA, "regularizedBeta", x, a, b)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a Student t statistic; null when undefined."""
    df = df.cast("double")
    x = F.try_divide(df, df + t * t)
    return F.when(t.isNotNull() & (df > 0) & ~F.isnan(t), regularized_beta(x, df / 2.0, F.lit(0.5)))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail p-value of an F statistic on ``(d1, d2)`` degrees of freedom."""
    d1 = d1.cast("double")
    d2 = d2.cast("double")
    x = F.try_divide(d2, d2 + d1 * f)
    return F.when(f.isNotNull() & (f >= 0) & (d1 > 0) & (d2 > 0), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    return F.when(z.isNotNull() & ~F.isnan(z), _reflect(_ERF, "erfc", F.abs(z) / F.lit(math.sqrt(2.0))))


def safe_sqrt(x: Column) -> Column:
    """Square root that is null for a null or negative argument."""
    return F.when(x >= 0, F.sqrt(x))
