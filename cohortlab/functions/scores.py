"""Row-level derived columns of the analysis frame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.columns import SCALE_MAX, SCALE_MIN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_score(cols: Iterable[str | Column]) -> Column:
    """Row mean of the non-null items; null when every item is null."""
    cols = [_col(c) for c in cols]
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def treatment_indicator(arm: str | Column, label: str) -> Column:
    """1 when the arm equals ``label`` exactly, else 0 (null included)."""
    return _col(arm).eqNullSafe(F.lit(label)).cast("int")


def bin_right_closed(value: str | Column, bins: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the right-closed bin ``(lo, hi]`` holding the value; null outside every bin."""
    v = _col(value)
    out = None
    for lo, hi, label in bins:
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def clamp_scale(value: str | Column, lo: int = SCALE_MIN, hi: int = SCALE_MAX) -> Column:
    """Truncate toward zero, then clamp to ``[lo, hi]``; null stays null.

    Clamping the double before the integer cast gives the same result as
    truncating first (the bounds are integers) and keeps huge values such as
    1e20 from overflowing the cast.
    """
    v = _col(value).cast("double")
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(float(lo))), F.lit(float(hi))).cast("int"))


def floor_amount(value: str | Column, floor: float = 0.0) -> Column:
    """Floor a money amount at ``floor`` with no upper bound; null stays null."""
    v = _col(value).cast("double")
    return F.when(v.isNotNull(), F.greatest(v, F.lit(float(floor))))


def null_if_nan(value: str | Column) -> Column:
    """NaN becomes null, so averages skip it the way missing values are skipped."""
    v = _col(value)
    return F.when(~F.isnan(v), v)
