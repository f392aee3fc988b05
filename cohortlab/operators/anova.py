"""Type II two-way ANOVA interaction test for two arms crossed with items.

With two arms, the interaction sum of squares of the arm x item model has a
closed form in the per-cell moments, even for unequal cells (rows treated as
independent):

    d_j = m1j - m0j,  w_j = n1j n0j / (n1j + n0j),  dbar = sum(w d) / sum(w)
    SS_int = sum_j w_j (d_j - dbar)^2          on J - 1 degrees of freedom
    SS_res = sum over cells of (n - 1) v       on N - 2J degrees of freedom

so the test is one grouped aggregate per item and one global aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.columns import ARM, CONTROL, ITEM, TREATMENT
from cohortlab.functions.stats import f_upper_p
from cohortlab.operators.twosample import arm_moments


def interaction_test(frame: DataFrame, y: str = "wtp", item: str = ITEM, arm: str = ARM,
                     treatment: str = TREATMENT, control: str = CONTROL) -> DataFrame:
    cells = arm_moments(frame.where(F.col(y).isNotNull()), y, by=[item], arm=arm, treatment=treatment, control=control)
    return interaction_from_cells(cells)


def interaction_from_cells(cells: DataFrame) -> DataFrame:
    """The interaction test from per-item arm moments (n, mean, variance per arm)."""
    cells = cells.where((F.col("n_treat") >= 1) & (F.col("n_control") >= 1))
    n1, n0 = F.col("n_treat").cast("double"), F.col("n_control").cast("double")
    cells = cells.select(
        (F.col("mean_treat") - F.col("mean_control")).alias("d"),
        (n1 * n0 / (n1 + n0)).alias("w"),
        (F.coalesce(F.col("var_treat"), F.lit(0.0)) * (n1 - 1) + F.coalesce(F.col("var_control"), F.lit(0.0)) * (n0 - 1)).alias("ss"),
        (F.col("n_treat") + F.col("n_control")).alias("n"),
    )
    # sum w (d - dbar)^2 = sum w d^2 - (sum w d)^2 / sum w
    tot = cells.agg(
        F.sum(F.col("w") * F.col("d") * F.col("d")).alias("swdd"),
        F.sum(F.col("w") * F.col("d")).alias("swd"),
        F.sum("w").alias("sw"),
        F.sum("ss").alias("ss_resid"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("j"),
    )
    ss_int = F.col("swdd") - F.try_divide(F.col("swd") * F.col("swd"), F.col("sw"))
    out = tot.select(
        F.greatest(ss_int, F.lit(0.0)).alias("ss_interaction"),
        (F.col("j") - 1).cast("long").alias("df_num"),
        (F.col("n") - 2 * F.col("j")).cast("long").alias("df_den"),
        "ss_resid",
    )
    f = F.try_divide(
        F.try_divide(F.col("ss_interaction"), F.col("df_num").cast("double")),
        F.try_divide(F.col("ss_resid"), F.col("df_den").cast("double")),
    )
    out = out.withColumn("f", f)
    return out.withColumn("p", f_upper_p(F.col("f"), F.col("df_num"), F.col("df_den"))).select(
        "ss_interaction", "df_num", "df_den", "f", "p"
    )
