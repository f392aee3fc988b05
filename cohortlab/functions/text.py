"""Formatting of result tables for reports.

Rounding follows the scaled round-half-to-even of ``rint(x * 10^k) / 10^k``
(1.015 to 2 places is 1.01, because 1.015 is stored just below the half).
Fixed decimals use ``format_number``, which also rounds half to even
(63246.5 prints as 63,246).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_stat(value: str | Column, places: int = 3) -> Column:
    """Round half to even on the scaled binary value, as NumPy's ``round`` does."""
    scale = float(10 ** places)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)


def format_p_value(p: str | Column) -> Column:
    """``p < .001`` below 0.001, otherwise ``p = `` with three decimals; null stays null."""
    p = _col(p)
    return F.when(p.isNull(), F.lit(None).cast("string")).when(p < 0.001, F.lit("p < .001")).otherwise(
        F.concat(F.lit("p = "), F.format_number(p, 3))
    )


def significance_stars(p: str | Column) -> Column:
    """``***``, ``**``, ``*`` strictly below .001, .01, .05, otherwise ``(ns)``; null stays null."""
    p = _col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < 0.001, F.lit("***"))
        .when(p < 0.01, F.lit("**"))
        .when(p < 0.05, F.lit("*"))
        .otherwise(F.lit("(ns)"))
    )


def format_fixed(value: str | Column, places: int = 2) -> Column:
    """Fixed decimals with digit grouping, half to even."""
    return F.format_number(_col(value).cast("double"), places)


def format_currency(value: str | Column, places: int = 2) -> Column:
    """Dollar amount with digit grouping, e.g. ``$63,246``."""
    return F.concat(F.lit("$"), F.format_number(_col(value).cast("double"), places))


def format_percent(value: str | Column, places: int = 1) -> Column:
    """Share in [0, 1] printed as a percentage, e.g. ``95.0%``."""
    return F.concat(F.format_number(_col(value).cast("double") * 100.0, places), F.lit("%"))


def plain_number(value: str | Column) -> Column:
    """The shortest decimals of a double, with at least one and never an exponent, e.g. ``12500000.0``."""
    text = _col(value).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(F.contains(text, F.lit("E")), F.coalesce(digits, text)).otherwise(text)


def direction_label(estimate: str | Column, p: str | Column, alpha: float = 0.05) -> Column:
    """``higher`` / ``lower`` for a significant positive / negative effect, else ``no reliable difference``."""
    est, p = _col(estimate), _col(p)
    return (
        F.when(est.isNull() | p.isNull(), F.lit(None).cast("string"))
        .when((p < alpha) & (est > 0), F.lit("higher"))
        .when((p < alpha) & (est < 0), F.lit("lower"))
        .otherwise(F.lit("no reliable difference"))
    )
