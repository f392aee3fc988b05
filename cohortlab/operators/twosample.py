"""Two-sample comparisons of a treatment arm against a control arm.

Every test in the library shares one kernel: per group, the count, mean and
sample variance of the outcome in each arm, computed as conditional
aggregates in a single pass (partial aggregation before the shuffle, so the
shuffle carries a few numbers per group and map task).  The statistics are
column arithmetic on those moments:

    df = n1 + n0 - 2
    t  = (m1 - m0) / sqrt(((n1-1) v1 + (n0-1) v0) / df * (1/n1 + 1/n0))   pooled
    d  = (m1 - m0) / sqrt((v1 + v0) / 2)                                  Cohen's d
    CI = (m1 - m0) -/+ 1.96 sqrt(v1/n1 + v0/n0)                           unpooled

An undefined value (zero variance, fewer than two values) is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.columns import ARM, CONTROL, TREATMENT
from cohortlab.functions.stats import safe_sqrt, t_two_sided_p

TEST_COLUMNS = ("n_treat", "n_control", "mean_treat", "mean_control", "sd_treat", "sd_control", "t", "df", "p", "d")


def arm_moment_aggs(y: str | Column, arm: str = ARM, treatment: str = TREATMENT, control: str = CONTROL) -> list[Column]:
    """Aggregates giving n, mean and sample variance of ``y`` in each arm."""
    y = F.col(y) if isinstance(y, str) else y
    y = y.cast("double")
    yt = F.when(F.col(arm) == F.lit(treatment), y)
    yc = F.when(F.col(arm) == F.lit(control), y)
    return [
        F.count(yt).alias("n_treat"),
        F.count(yc).alias("n_control"),
        F.avg(yt).alias("mean_treat"),
        F.avg(yc).alias("mean_control"),
        F.var_samp(yt).alias("var_treat"),
        F.var_samp(yc).alias("var_control"),
    ]


def arm_moments(
    df: DataFrame,
    y: str | Column,
    by: Sequence[str] = (),
    arm: str = ARM,
    treatment: str = TREATMENT,
    control: str = CONTROL,
) -> DataFrame:
    """Per group of ``by`` (or one global row), the moments of ``y`` in each arm."""
    aggs = arm_moment_aggs(y, arm, treatment, control)
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def with_tests(moments: DataFrame, ci: bool = False, z_ci: float = 1.96) -> DataFrame:
    """Add sd, pooled t, df, two-sided p and Cohen's d (and the unpooled interval) to arm moments."""
    n1, n0 = F.col("n_treat"), F.col("n_control")
    m1, m0 = F.col("mean_treat"), F.col("mean_control")
    v1, v0 = F.col("var_treat"), F.col("var_control")
    dof = (n1 + n0 - 2).cast("long")
    diff = m1 - m0
    pooled = F.try_divide((n1 - 1) * v1 + (n0 - 1) * v0, dof.cast("double")) * (
        F.try_divide(F.lit(1.0), n1.cast("double")) + F.try_divide(F.lit(1.0), n0.cast("double"))
    )
    t = F.try_divide(diff, safe_sqrt(pooled))
    d = F.try_divide(diff, safe_sqrt((v1 + v0) / 2.0))
    out = (
        moments.withColumn("sd_treat", safe_sqrt(v1))
        .withColumn("sd_control", safe_sqrt(v0))
        .withColumn("df", dof)
        .withColumn("t", t)
        .withColumn("d", d)
        .withColumn("p", t_two_sided_p(F.col("t"), F.col("df")))
    )
    if ci:
        half = F.lit(z_ci) * safe_sqrt(F.try_divide(v1, n1.cast("double")) + F.try_divide(v0, n0.cast("double")))
        out = out.withColumn("ci_low", diff - half).withColumn("ci_high", diff + half)
    return out


def min_per_arm(moments: DataFrame, k: int = 2) -> DataFrame:
    """Keep groups with at least ``k`` non-null values in each arm."""
    return moments.where((F.col("n_treat") >= k) & (F.col("n_control") >= k))
