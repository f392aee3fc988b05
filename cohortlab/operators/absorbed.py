"""Least squares with a factor of very many levels, which is absorbed instead of coded.

A factor with a column per level (say, hundreds of thousands of products) makes X'X too large to sum and invert.  Centring
the outcome and the other columns within each level leaves their coefficients and covariance as they are, so only the other
columns meet in a matrix.  The level's own coefficients then follow from its means:

    a_l = mean(y)_l - mean(x)_l' b

and, with B the inverse of the centred cross products, s a cluster's sum of x * e and u its sum of e within a level, a
cluster adds u_l / n_l - mean(x)_l' B s to the error of a_l.  Their squares are summed per level by grouped aggregates.
Levels never reach the driver: they stay rows of a DataFrame, as many as there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.columns import ARM, ITEM, TREATMENT, UNIT
from cohortlab.operators import linear as L
from cohortlab.session import checkpoint_dir

#: A column whose squares within the levels are a smaller part of its squares than this does not vary within them.
CONSTANT = 1e-20


@dataclass
class AbsorbedFit:
    """``terms``: term, coef, se (classical) and robust_se (by cluster), a row per column of the full design."""

    terms: DataFrame
    n: int
    rank: int
    clusters: int


def widest_factor(rows: DataFrame, factors=L.MODEL_FACTORS) -> str:
    """The factor with the most levels (their number is estimated)."""
    sizes = rows.agg(*(F.approx_count_distinct(f).alias(f) for f in factors)).first()
    return max(factors, key=lambda f: sizes[f])


def fit_absorbed(frame: DataFrame, absorb: str = ITEM, y: str = "wtp", treatment: str = TREATMENT,
                 numeric=L.MODEL_NUMERIC, factors=L.MODEL_FACTORS, cluster: str = UNIT) -> AbsorbedFit:
    """The fit of ``linear.fit_ols`` with the levels of ``absorb`` in any number; the other factors are coded.

    A column that the levels of ``absorb`` determine gets the coefficient 0.
    """
    checkpoint_dir(frame.sparkSession)
    coded = [f for f in factors if f != absorb]
    used = {cluster, absorb, ARM, y, *numeric, *factors}
    rows = L.model_rows(frame, y, numeric, factors).select(*(c for c in frame.columns if c in used)).persist(StorageLevel.MEMORY_AND_DISK)
    design = L.build_design(L.observed_levels(rows, coded), treatment, numeric=numeric)
    names, k = design.terms[1:], design.k - 1
    xs, means = [f"_x{i}" for i in range(k)], [f"_m{i}" for i in range(k)]
    wide = rows.select(
        F.col(cluster).alias("_cluster"), F.col(absorb).alias("_level"), F.col(y).cast("double").alias("_y"),
        *(c.alias(x) for c, x in zip(design.columns[1:], xs)),
    )
    levels = wide.groupBy("_level").agg(
        F.count("*").alias("_n"), F.avg("_y").alias("_my"), *(F.avg(x).alias(m) for x, m in zip(xs, means))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    centred = wide.join(levels, "_level").select(
        "_cluster", "_level", (F.col("_y") - F.col("_my")).alias("_y"), *((F.col(x) - F.col(m)).alias(x) for x, m in zip(xs, means))
    ).persist(StorageLevel.MEMORY_AND_DISK)

    m = L.cross_products(centred.withColumn("_one", F.lit(1.0)), [*xs, "_y", "_one"])
    between = levels.agg(F.count("*"), F.min("_level"), *(F.sum(F.col("_n") * F.col(c) ** 2) for c in means)).first()
    n, many, baseline = int(round(m[-1, -1])), between[0], between[1]
    inner = m[:k, :k]
    varies = np.diag(inner) > CONSTANT * np.array([v or 0.0 for v in between[2:]])
    inner = np.where(np.outer(varies, varies), inner, 0.0)
    bread, rank = L.scaled_inverse(inner)
    beta = bread @ np.where(varies, m[:k, k], 0.0)
    rank += many

    fitted = sum((F.lit(float(b)) * F.col(x) for b, x in zip(beta, xs)), F.lit(0.0))
    errors = centred.select("_cluster", "_level", *xs, (F.col("_y") - fitted).alias("_e"))
    scores = errors.groupBy("_cluster").agg(*(F.sum(F.col(x) * F.col("_e")).alias(x) for x in xs), F.sum(F.col("_e") ** 2).alias("_sse"))
    scores = scores.persist(StorageLevel.MEMORY_AND_DISK)
    meat = L.cross_products(scores.select(*xs, F.lit(1.0).alias("_one")), [*xs, "_one"])
    clusters = int(round(meat[-1, -1]))
    sse = scores.agg(F.sum("_sse")).first()[0] or 0.0
    columns = k + many
    factor = clusters / (clusters - 1) * (n - 1) / (n - columns) if clusters > 1 and n > columns else float("nan")
    variance = sse / (n - rank) if n > rank else float("nan")
    robust = bread @ meat[:k, :k] @ bread

    # Per level: sums over clusters of u^2, of u times the baseline's u, and of u times the cluster's scores.
    within = errors.groupBy("_cluster", "_level").agg(F.sum("_e").alias("_u"))
    first = within.where(F.col("_level") == F.lit(baseline)).select("_cluster", F.col("_u").alias("_u0"))
    joined = within.join(scores, "_cluster").join(first, "_cluster", "left").fillna(0.0, ["_u0"])
    spread = joined.groupBy("_level").agg(
        F.sum(F.col("_u") ** 2).alias("uu"), F.sum(F.col("_u") * F.col("_u0")).alias("u0"),
        F.array(*(F.sum(F.col("_u") * F.col(x)) for x in xs)).alias("us"),
    )
    table = levels.join(spread, "_level").select(
        F.concat(F.lit(f"{absorb}["), F.col("_level").cast("string"), F.lit("]")).alias("term"),
        (F.col("_level") == F.lit(baseline)).alias("baseline"), F.col("_n").alias("n"), F.col("_my").alias("y"),
        F.array(*means).alias("x"), "uu", "u0", "us",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    base = table.where("baseline").first()

    def errors_of(n_l, x, uu, us):
        """Classical and robust variance of the levels' own effects, from arrays with a row per level."""
        return variance * (1 / n_l + np.einsum("ij,jk,ik->i", x, bread, x)), factor * (
            uu / n_l ** 2 - 2 / n_l * np.einsum("ij,jk,ik->i", x, bread, us) + np.einsum("ij,jk,ik->i", x, robust, x)
        )

    def effects(batches):
        x0, us0 = np.array(base["x"]), np.array(base["us"])
        for pdf in batches:
            if pdf.empty:
                continue
            n_l, x, us = pdf["n"].to_numpy(float), np.stack(pdf["x"]) - x0, np.stack(pdf["us"])
            plain, clustered = errors_of(n_l, x, pdf["uu"].to_numpy(float), us)
            plain += variance / base["n"]
            clustered += factor * (base["uu"] / base["n"] ** 2 - 2 * pdf["u0"].to_numpy(float) / n_l / base["n"] + 2 / base["n"] * x @ bread @ us0)
            yield pd.DataFrame({"term": pdf["term"], "coef": pdf["y"] - base["y"] - x @ beta,
                                "se": np.sqrt(np.clip(plain, 0, None)), "robust_se": np.sqrt(np.clip(clustered, 0, None))})

    schema = "term string, coef double, se double, robust_se double"
    small = [(t, float(b), float(np.sqrt(variance * v)), float(np.sqrt(factor * r)))
             for t, b, v, r in zip(names, beta, np.clip(np.diag(bread), 0, None), np.clip(np.diag(robust), 0, None))]
    if base is not None:
        x0 = np.array([base["x"]])
        plain, clustered = errors_of(np.array([base["n"]], float), x0, np.array([base["uu"]]), np.array([base["us"]]))
        small.insert(0, ("Intercept", float(base["y"] - x0[0] @ beta), float(np.sqrt(max(plain[0], 0))), float(np.sqrt(max(clustered[0], 0)))))
    terms = frame.sparkSession.createDataFrame(small, schema).unionByName(
        table.where("not baseline").drop("baseline").mapInPandas(effects, schema)
    ).checkpoint()
    for cached in (table, scores, centred, levels, rows):
        cached.unpersist()
    return AbsorbedFit(terms, n, rank, clusters)
