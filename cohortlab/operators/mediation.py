"""Baron-Kenny mediation paths on unit means, one mediator at a time.

Path a regresses the mediator on the treatment code; path b regresses the
outcome on the treatment code and the mediator.  Both two-regressor fits
have closed forms in centred sums of products, so every mediator's paths
come from one grouped aggregate after unpivoting the mediators:

    a = Sxm / Sxx                       Var(a) = (Smm - a Sxm) / (n - 2) / Sxx
    D = Sxx Smm - Sxm^2
    b = (Sxx Smy - Sxm Sxy) / D         direct = (Smm Sxy - Sxm Smy) / D
    s2 = (Syy - b Smy - direct Sxy) / (n - 3)      Var(b) = s2 Sxx / D
    indirect = a b

Each fit uses its own complete units, so path a may use more units than b.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.columns import ARM, CONTROL, TREATMENT, UNIT
from cohortlab.operators.bootstrap import release_after
from cohortlab.functions.stats import safe_sqrt, t_two_sided_p


def direct_effects(unit_table: DataFrame, y: str, mediators: dict[str, str], arm: str = ARM,
                   treatment: str = TREATMENT, control: str = CONTROL) -> DataFrame:
    """The treatment effect on ``y`` split into a direct and a mediated part, one row per mediator.

    With two arms, the fit of ``y`` on treatment and mediator has the pooled within-arm slope of ``y`` on the
    mediator, so means, variances and covariances of each arm are enough.  A mediator that is constant within both
    arms has a within-arm variance of exactly 0 and leaves the direct part null.
    """
    both = lambda m: F.col(m).isNotNull() & F.col(y).isNotNull()
    rows = []
    for name, m in mediators.items():
        sides = []
        for side in (treatment, control):
            use = both(m) & (F.col(arm) == side)
            u, v = F.when(use, F.col(m).cast("double")), F.when(use, F.col(y).cast("double"))
            n = F.count(v)
            sides.append(F.struct(
                n.alias("n"), F.avg(u).alias("m"), F.avg(v).alias("y"), (F.var_pop(u) * n).alias("mm"),
                (F.covar_pop(u, v) * n).alias("my"), (F.var_pop(v) * n).alias("yy"),
            ))
        rows.append(F.struct(F.lit(name).alias("mediator"), sides[0].alias("t"), sides[1].alias("c")))
    arms = unit_table.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    n, shift = F.col("t.n") + F.col("c.n"), F.col("t.m") - F.col("c.m")
    within = {k: F.col(f"t.{k}") + F.col(f"c.{k}") for k in ("mm", "my", "yy")}
    out = arms.select(
        "mediator", n.alias("n"), (F.col("t.y") - F.col("c.y")).alias("total"), shift.alias("shift"), within["mm"].alias("mm"),
        F.when(n >= 4, F.try_divide(within["my"], within["mm"])).alias("slope"), within["my"].alias("my"), within["yy"].alias("yy"),
        (F.try_divide(F.lit(1.0), F.col("t.n")) + F.try_divide(F.lit(1.0), F.col("c.n"))).alias("per_unit"),
    )
    error = F.greatest(F.col("yy") - F.col("slope") * F.col("my"), F.lit(0.0)) / (F.col("n") - 3)
    spread = F.col("per_unit") + F.try_divide(F.col("shift") * F.col("shift"), F.col("mm"))
    out = out.withColumn("direct", F.col("total") - F.col("slope") * F.col("shift")).withColumn(
        "direct_se", F.when(F.col("direct").isNotNull(), F.sqrt(error * spread))
    )
    return out.select(
        "mediator", "n", "total", "direct", "direct_se",
        t_two_sided_p(F.try_divide("direct", "direct_se"), F.col("n") - 3).alias("direct_p"),
        (F.col("total") - F.col("direct")).alias("mediated"),
    )


def _centred(u, v, n):
    return F.covar_pop(u, v) * n


def mediation_paths(unit_table: DataFrame, y: str, mediators: dict[str, str], arm: str = ARM,
                    treatment: str = TREATMENT, control: str = CONTROL) -> DataFrame:
    units = unit_table.where(F.col(arm).isin(treatment, control)).withColumn(
        "_x", (F.col(arm) == F.lit(treatment)).cast("double")
    )
    long = units.select(
        "_x", F.col(y).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(name).alias("mediator"), F.col(col).cast("double").alias("m"))
                            for name, col in mediators.items()])).alias("_m"),
    ).select("_x", "_y", "_m.mediator", "_m.m")
    has_m = F.col("m").isNotNull()
    both = has_m & F.col("_y").isNotNull()
    xa, ma = F.when(has_m, F.col("_x")), F.col("m")
    xb, mb, yb = F.when(both, F.col("_x")), F.when(both, F.col("m")), F.when(both, F.col("_y"))
    na, nb = F.count(ma), F.count(yb)
    moments = long.groupBy("mediator").agg(
        na.alias("na"),
        _centred(xa, xa, na).alias("sxx_a"), _centred(xa, ma, na).alias("sxm_a"), _centred(ma, ma, na).alias("smm_a"),
        nb.alias("nb"),
        _centred(xb, xb, nb).alias("sxx"), _centred(xb, mb, nb).alias("sxm"), _centred(mb, mb, nb).alias("smm"),
        _centred(xb, yb, nb).alias("sxy"), _centred(mb, yb, nb).alias("smy"), _centred(yb, yb, nb).alias("syy"),
    )
    c = F.col
    a = F.try_divide(c("sxm_a"), c("sxx_a"))
    det = c("sxx") * c("smm") - c("sxm") * c("sxm")
    b = F.try_divide(c("sxx") * c("smy") - c("sxm") * c("sxy"), det)
    direct = F.try_divide(c("smm") * c("sxy") - c("sxm") * c("smy"), det)
    out = moments.select("*", a.alias("a"), b.alias("b"), direct.alias("direct"))
    var_a = F.try_divide(F.try_divide(c("smm_a") - c("a") * c("sxm_a"), (c("na") - 2).cast("double")), c("sxx_a"))
    s2 = F.try_divide(c("syy") - c("b") * c("smy") - c("direct") * c("sxy"), (c("nb") - 3).cast("double"))
    var_b = F.try_divide(s2 * c("sxx"), det)
    out = out.withColumn("_ta", F.try_divide(c("a"), safe_sqrt(var_a))).withColumn(
        "_tb", F.try_divide(c("b"), safe_sqrt(var_b))
    )
    return out.select(
        "mediator", "a",
        t_two_sided_p(c("_ta"), c("na") - 2).alias("a_p"),
        "b",
        t_two_sided_p(c("_tb"), c("nb") - 3).alias("b_p"),
        "direct",
        (c("a") * c("b")).alias("indirect"),
    )


_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
# Cumulative Poisson(1) probabilities P(K <= k) for k = 0..19.
_POISSON1_CDF = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1, dtype=float)) for k in range(20)])


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = x + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
        return z ^ (z >> np.uint64(31))


def _uniforms(keys: np.ndarray, replicates: int) -> np.ndarray:
    """Uniform (0, 1) draws, one per (key, replicate), from a keyed counter hash."""
    with np.errstate(over="ignore"):
        counter = keys[:, None].astype(np.uint64) + np.arange(replicates, dtype=np.uint64)[None, :] * _GOLDEN
    bits = _splitmix(_splitmix(counter)) >> np.uint64(11)
    return (bits.astype(np.float64) + 0.5) / float(2 ** 53)


def _poisson_weights(keys: np.ndarray, replicates: int) -> np.ndarray:
    """Poisson(1) weights per (unit, replicate), deterministic in the unit keys."""
    return np.searchsorted(_POISSON1_CDF, _uniforms(keys, replicates)).astype(np.float64)


# Weighted moment sums per replicate: path a needs units with m; path b needs units with m and y.
_A_SUMS = ("a_w", "a_x", "a_m", "a_xx", "a_xm", "a_mm")
_B_SUMS = ("b_w", "b_x", "b_m", "b_y", "b_xx", "b_xm", "b_mm", "b_xy", "b_my", "b_yy")
# Units per NumPy block inside a partition, so a block's weight matrix stays near 16 MB at B = 1000.
_BLOCK_UNITS = 2048


def _weighted_centred(s, w: str, u: str, v: str, uv: str) -> Column:
    """Centred weighted sum of products: sum w u v - (sum w u)(sum w v) / sum w."""
    return s(uv) - F.try_divide(s(u) * s(v), s(w))


def bootstrap_indirect_ci(unit_table: DataFrame, y: str, mediators: dict[str, str], replicates: int = 1000,
                          seed: int = 42, level: float = 0.95, arm: str = ARM, unit: str = UNIT,
                          treatment: str = TREATMENT, control: str = CONTROL) -> DataFrame:
    """Percentile bootstrap interval of each mediator's indirect effect a*b, resampling units.

    The product of paths has no normal-theory test, so its interval comes from
    refitting both paths on B resamples of the units.  Resampling is the
    Poisson bootstrap: each unit gets an independent Poisson(1) weight per
    replicate, keyed by (seed, unit, arm), and one unit carries the same
    weight for every mediator, so the mediators share each resample.  Both
    paths are closed forms in weighted centred sums, so each partition
    reduces its units to (mediator, replicate) moment sums with NumPy and
    Spark adds them up; only B rows per mediator are shuffled, whatever the
    number of units.  Values are centred on their overall means first, which
    keeps the one-pass sums of squares accurate for large amounts.  One extra
    weight column of ones gives the full-sample fit in the same pass, so the
    reported estimate equals ``mediation_paths`` without a second scan.
    """
    names = list(mediators)
    units = unit_table.where(F.col(arm).isin(treatment, control)).select(
        F.xxhash64(F.lit(int(seed)), F.col(unit), F.col(arm)).alias("_key"),
        (F.col(arm) == F.lit(treatment)).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
        *[F.col(col).cast("double").alias(f"_m{i}") for i, col in enumerate(mediators.values())],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    centre = units.agg(*[F.avg(c).alias(c) for c in ["_x", "_y", *[f"_m{i}" for i in range(len(names))]]]).first()
    shifted = units.select("_key", *[(F.col(c) - F.lit(centre[c] or 0.0)).alias(c) for c in centre.asDict()])

    def partial(batches):
        acc_a = np.zeros((len(names), replicates + 1, len(_A_SUMS)))
        acc_b = np.zeros((len(names), replicates + 1, len(_B_SUMS)))
        seen = False
        for pdf in batches:
            seen = seen or len(pdf) > 0
            for start in range(0, len(pdf), _BLOCK_UNITS):
                block = pdf.iloc[start:start + _BLOCK_UNITS]
                keys = block["_key"].to_numpy().astype(np.int64).view(np.uint64)
                # Column 0 weighs every unit once: the full-sample fit, reported as the estimate.
                w = np.column_stack([np.ones(len(block)), _poisson_weights(keys, replicates)])
                x = block["_x"].to_numpy(dtype=float)
                yv = block["_y"].to_numpy(dtype=float)
                for j in range(len(names)):
                    m = block[f"_m{j}"].to_numpy(dtype=float)
                    has_a = ~np.isnan(m) & ~np.isnan(x)
                    xa, ma = x[has_a], m[has_a]
                    acc_a[j] += w[has_a].T @ np.column_stack([np.ones(len(xa)), xa, ma, xa * xa, xa * ma, ma * ma])
                    has_b = has_a & ~np.isnan(yv)
                    xb, mb, yb = x[has_b], m[has_b], yv[has_b]
                    acc_b[j] += w[has_b].T @ np.column_stack(
                        [np.ones(len(xb)), xb, mb, yb, xb * xb, xb * mb, mb * mb, xb * yb, mb * yb, yb * yb])
        if not seen:
            return
        out = pd.DataFrame({
            "mediator": np.repeat(np.array(names, dtype=object), replicates + 1),
            "_b": np.tile(np.arange(-1, replicates, dtype=np.int32), len(names)),
        })
        for i, s in enumerate(_A_SUMS):
            out[s] = acc_a[:, :, i].ravel()
        for i, s in enumerate(_B_SUMS):
            out[s] = acc_b[:, :, i].ravel()
        yield out

    schema = "mediator string, _b int, " + ", ".join(f"{s} double" for s in _A_SUMS + _B_SUMS)
    sums = shifted.mapInPandas(partial, schema).groupBy("mediator", "_b").agg(
        *[F.sum(s).alias(s) for s in _A_SUMS + _B_SUMS]
    )
    c = F.col
    sxx_a = _weighted_centred(c, "a_w", "a_x", "a_x", "a_xx")
    sxm_a = _weighted_centred(c, "a_w", "a_x", "a_m", "a_xm")
    sxx = _weighted_centred(c, "b_w", "b_x", "b_x", "b_xx")
    sxm = _weighted_centred(c, "b_w", "b_x", "b_m", "b_xm")
    smm = _weighted_centred(c, "b_w", "b_m", "b_m", "b_mm")
    sxy = _weighted_centred(c, "b_w", "b_x", "b_y", "b_xy")
    smy = _weighted_centred(c, "b_w", "b_m", "b_y", "b_my")
    a = F.try_divide(sxm_a, sxx_a)
    b = F.try_divide(sxx * smy - sxm * sxy, sxx * smm - sxm * sxm)
    fits = sums.select("mediator", "_b", (a * b).alias("_ab"), F.col("b_w").cast("long").alias("_n"))
    # Replicate -1 is the full-sample fit; the others are bootstrap draws (a degenerate draw is skipped).
    draw = F.when((F.col("_b") >= 0) & ~F.isnan("_ab"), F.col("_ab"))
    full = F.col("_b") == -1
    alpha = (1 - level) / 2
    result = fits.groupBy("mediator").agg(
        F.max(F.when(full, F.col("_n"))).alias("n_units"),
        F.max(F.when(full, F.col("_ab"))).alias("indirect"),
        F.percentile(draw, F.array(F.lit(alpha), F.lit(1 - alpha))).alias("_q"),
        F.stddev_samp(draw).alias("boot_se"),
        # Two-sided share of draws on the other side of zero, a bootstrap p for a*b.
        F.least(F.lit(1.0), 2 * F.least(F.avg((draw <= 0).cast("double")), F.avg((draw >= 0).cast("double")))).alias("boot_p"),
        F.count(draw).alias("replicates"),
    ).select(
        "mediator", "n_units", "indirect", F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"),
        "boot_se", "boot_p", "replicates",
    )
    return release_after(result, units)
