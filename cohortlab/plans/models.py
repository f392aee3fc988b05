"""Regression, ANOVA and mediation jobs on the adjusted willingness-to-pay model.

The model regresses wtp on an intercept, the treatment code, age, income and
treatment-coded dummies of gender, education, employment, relationship
status and product (observed levels; the first in ascending order is the
baseline).  Results are small tables of k rows built from k x k aggregates.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.columns import ARM, ITEM, MEDIATORS, TREATMENT, UNIT
from cohortlab.functions import sql
from cohortlab.functions.stats import f_upper_p, normal_two_sided_p, t_two_sided_p
from cohortlab.operators import linear as L
from cohortlab.operators.absorbed import fit_absorbed, widest_factor
from cohortlab.operators.anova import interaction_test
from cohortlab.operators.frame import derive_columns, join_profiles, pair_means, unit_means
from cohortlab.operators.mediation import bootstrap_indirect_ci, direct_effects
from cohortlab.operators.mediation import mediation_paths as mediation
from cohortlab.sources import tables

Z_975 = 1.959964


def _model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_profiles(tables.responses(spark, data_dir), tables.participants(spark, data_dir))


def fit_adjusted_model(spark: SparkSession, data_dir: str) -> L.OLSFit:
    """The adjusted wtp regression over the answers of known units."""
    return L.fit_ols(_model_frame(spark, data_dir))


def table_from_fit(spark: SparkSession, fit: L.OLSFit, build) -> DataFrame:
    """Build a result table from the fit's driver-side numbers, then release the cached model rows.

    Every table below is made from k x k numbers already on the driver, so it
    no longer reads the rows; releasing them keeps a long-lived session from
    holding one cached copy of the model rows per query.
    """
    try:
        return build(spark, fit)
    finally:
        fit.release()


def classical_terms(spark: SparkSession, fit: L.OLSFit) -> DataFrame:
    rows = [(t, b, se, tv) for t, b, se, tv in L.classical_table(fit)]
    schema = "term string, coef double, se double, t double"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("p", t_two_sided_p(F.col("t"), F.lit(fit.df_resid)))


def _dense_or_absorbed(spark: SparkSession, data_dir: str, dense, absorbed) -> DataFrame:
    """A table of the adjusted model; with more levels than a design can code, the largest factor is absorbed."""
    frame = _model_frame(spark, data_dir)
    try:
        fit = L.fit_ols(frame)
    except L.DesignTooWide:
        return absorbed(fit_absorbed(frame, widest_factor(L.model_rows(frame))))
    return table_from_fit(spark, fit, dense)


def ols_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients with classical standard errors, t and p on N - rank degrees of freedom."""
    return _dense_or_absorbed(spark, data_dir, classical_terms, lambda fit: fit.terms.select(
        "term", "coef", "se", F.try_divide("coef", "se").alias("t")
    ).withColumn("p", t_two_sided_p(F.col("t"), F.lit(fit.n - fit.rank))))


def _robust_columns(terms: DataFrame, n: int, clusters: int) -> DataFrame:
    """z, p and the 95% interval of each (term, coef, se)."""
    coef, se = F.col("coef"), F.col("se")
    return terms.withColumn("z", F.try_divide(coef, se)).select(
        "term", "coef", "se", "z", normal_two_sided_p(F.col("z")).alias("p"), (coef - Z_975 * se).alias("ci_low"),
        (coef + Z_975 * se).alias("ci_high"), F.lit(n).cast("long").alias("n_obs"), F.lit(clusters).cast("long").alias("n_clusters"),
    )


def robust_table(spark: SparkSession, fit: L.OLSFit, clustered=None) -> DataFrame:
    cov, g = clustered or L.cluster_covariance(fit)
    rows = [(t, float(b), float(v) ** 0.5 if v >= 0 else None) for t, b, v in zip(fit.design.terms, fit.beta, cov.diagonal())]
    return _robust_columns(spark.createDataFrame(rows, "term string, coef double, se double"), fit.n, g)


def ols_cluster_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients with standard errors clustered by participant (normal-law z and p)."""
    return _dense_or_absorbed(spark, data_dir, robust_table, lambda fit: _robust_columns(
        fit.terms.select("term", "coef", F.col("robust_se").alias("se")), fit.n, fit.clusters
    ))


def fit_stats_table(spark: SparkSession, fit: L.OLSFit) -> DataFrame:
    n, r, sse, sst = fit.n, fit.rank, fit.sse, fit.sst
    r2 = 1 - sse / sst if sst else None
    r2_adj = 1 - (1 - r2) * (n - 1) / (n - r) if r2 is not None and n > r else None
    ll = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    row = (n, r, n - r, r2, r2_adj, ll, 2 * r - 2 * ll, r * math.log(n) - 2 * ll)
    schema = "n long, rank int, df_resid long, r2 double, r2_adj double, loglik double, aic double, bic double"
    return spark.createDataFrame([row], schema)


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, rank, residual df, R-squared, adjusted R-squared, log-likelihood, AIC and BIC."""
    return table_from_fit(spark, fit_adjusted_model(spark, data_dir), fit_stats_table)


def wald_table(spark: SparkSession, fit: L.OLSFit, clustered=None) -> DataFrame:
    cov, g = clustered or L.cluster_covariance(fit)
    f, q = L.wald_all_slopes(fit.beta, cov)
    df = spark.createDataFrame([(f, q, g - 1)], "f double, df_num int, df_den long")
    return df.withColumn("p", f_upper_p(F.col("f"), F.col("df_num"), F.col("df_den")))


def ols_wald_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint cluster-robust F test that every slope is zero, on (rank of the slope block, G - 1) df."""
    return table_from_fit(spark, fit_adjusted_model(spark, data_dir), wald_table)


def enough_of_both_arms(rows: DataFrame, factor: str, least: int) -> DataFrame:
    """``rows`` without the levels of ``factor`` that fewer than ``least`` participants of either arm have."""
    treated = F.col(ARM).eqNullSafe(F.lit(TREATMENT))
    units = rows.select(factor, UNIT, treated.alias("_treated")).distinct()
    sizes = units.groupBy(factor).agg(F.count_if("_treated").alias("_with"), F.count_if(~F.col("_treated")).alias("_without"))
    return rows.join(sizes.where((F.col("_with") >= least) & (F.col("_without") >= least)).select(factor), factor, "left_semi")


def moderation_tests(spark: SparkSession, data_dir: str, least: int = 10) -> DataFrame:
    """Whether the treatment effect on wtp differs with each covariate and factor of the adjusted model.

    Each moderator has a fit of its own, in which the treatment also multiplies the moderator's columns; a cluster-robust
    F test asks whether all these products are zero.  Levels with fewer than ``least`` participants in an arm are left out.
    """
    rows = L.model_rows(_model_frame(spark, data_dir)).select(UNIT, ARM, "wtp", *L.MODEL_NUMERIC, *L.MODEL_FACTORS).persist()
    tests = []
    for moderator in (*L.MODEL_NUMERIC, *L.MODEL_FACTORS):
        kept = enough_of_both_arms(rows, moderator, least) if moderator in L.MODEL_FACTORS else rows
        fit = L.fit_ols(kept, moderator=moderator)
        added = [i for i, term in enumerate(fit.design.terms) if term.startswith("treatment:")]
        cov, clusters = L.cluster_covariance(fit)
        f, q = L.wald(fit.beta[added], cov[np.ix_(added, added)])
        tests.append((moderator, fit.n, None if math.isnan(f) else f, q, clusters - 1))
        fit.release()
    rows.unpersist()
    table = spark.createDataFrame(tests, "moderator string, n long, f double, df_num int, df_den long")
    return table.withColumn("p", f_upper_p(F.col("f"), F.col("df_num"), F.col("df_den")))


def normality_table(spark: SparkSession, fit: L.OLSFit) -> DataFrame:
    s = L.normality(fit)
    schema = "skew double, kurtosis double, jb double, jb_p double, omnibus double, omnibus_p double"
    return spark.createDataFrame([tuple(s[k] for k in ("skew", "kurtosis", "jb", "jb_p", "omnibus", "omnibus_p"))], schema)


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera and omnibus normality tests of the residuals."""
    return table_from_fit(spark, fit_adjusted_model(spark, data_dir), normality_table)


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durbin-Watson statistic of the residuals in participant, product order."""
    return table_from_fit(spark, fit_adjusted_model(spark, data_dir),
                          lambda s, fit: s.createDataFrame([(L.durbin_watson(fit),)], "dw double"))


def condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition number of the unscaled design (income in dollars)."""
    return table_from_fit(spark, fit_adjusted_model(spark, data_dir),
                          lambda s, fit: s.createDataFrame([(L.condition_number(fit),)], "cond double"))


def levels_table(spark: SparkSession, levels: dict[str, list[str]]) -> DataFrame:
    rows = [(f, lv, i + 1, i == 0) for f, vals in levels.items() for i, lv in enumerate(vals)]
    schema = T.StructType([
        T.StructField("factor", T.StringType()), T.StructField("level", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("baseline", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def model_factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed levels of each model factor, their sort position and the baseline flag, for any number of levels."""
    rows = L.model_rows(_model_frame(spark, data_dir))
    number = {ITEM: F.col(ITEM).cast("long")}
    every = F.array(*(F.struct(
        F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"), number.get(f, F.lit(0).cast("long")).alias("number")
    ) for f in L.MODEL_FACTORS))
    levels = rows.select(F.explode(every).alias("l")).select("l.*").distinct()
    position = F.row_number().over(Window.partitionBy("factor").orderBy("number", "level"))
    return levels.select("factor", "level", position.alias("position")).withColumn("baseline", F.col("position") == 1)


def anova_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type II arm x product interaction F test on wtp (rows treated as independent)."""
    frame = join_profiles(tables.responses(spark, data_dir), tables.participants(spark, data_dir), ())
    return interaction_test(frame)


def mediation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths a and b, direct and indirect effect on wtp through each mediator, on unit means."""
    frame = derive_columns(join_profiles(tables.responses(spark, data_dir), tables.participants(spark, data_dir), ()))
    means = unit_means(frame, ["wtp", *MEDIATORS.values()])
    return mediation(means, "wtp", MEDIATORS)


def mediation_direct_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The treatment effect on wtp split into a mediated and a direct part, with a test of the direct part."""
    frame = join_profiles(tables.responses(spark, data_dir), tables.participants(spark, data_dir), ())
    return direct_effects(unit_means(frame, ["wtp", *MEDIATORS.values()]), "wtp", MEDIATORS)


def mediation_indirect_ci(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Bootstrap interval of each mediator's indirect effect a*b on wtp, resampling units (on unit means)."""
    frame = derive_columns(join_profiles(tables.responses(spark, data_dir), tables.participants(spark, data_dir), ()))
    means = unit_means(frame, ["wtp", *MEDIATORS.values()])
    return bootstrap_indirect_ci(means, "wtp", MEDIATORS, replicates=replicates, seed=seed)


def fit_pair_level_model(spark: SparkSession, data_dir: str) -> L.OLSFit:
    """The adjusted wtp regression on participant x product means, so repeated answers of a pair weigh once."""
    pairs = pair_means(tables.responses(spark, data_dir), ["wtp"])
    return L.fit_ols(join_profiles(pairs, tables.participants(spark, data_dir)))


def ols_unit_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted wtp regression on participant x product means, standard errors clustered by participant."""
    return table_from_fit(spark, fit_pair_level_model(spark, data_dir), robust_table)


# Reference SQL (DuckDB, over views named after the study tables) stating each job's result.

MODEL_FACTOR_LEVELS_SQL = f"""
WITH {sql.FRAME_CTE},
kept AS (SELECT * FROM frame WHERE wtp IS NOT NULL AND age IS NOT NULL AND income IS NOT NULL AND gender IS NOT NULL
         AND education IS NOT NULL AND employment IS NOT NULL AND relationship_status IS NOT NULL AND product_id IS NOT NULL),
lv AS (SELECT DISTINCT 'gender' AS factor, gender AS level, 0 AS num FROM kept
       UNION SELECT DISTINCT 'education', education, 0 FROM kept
       UNION SELECT DISTINCT 'employment', employment, 0 FROM kept
       UNION SELECT DISTINCT 'relationship_status', relationship_status, 0 FROM kept
       UNION SELECT DISTINCT 'product_id', product_id::VARCHAR, product_id FROM kept)
SELECT factor, level, position, position = 1 AS baseline FROM (
  SELECT factor, level, (row_number() OVER (PARTITION BY factor ORDER BY num, level))::INTEGER AS position FROM lv)
"""

ANOVA_INTERACTION_SQL = f"""
WITH {sql.FRAME_CTE},
cells AS ({sql.moments('(SELECT * FROM frame WHERE wtp IS NOT NULL)', 'wtp', ('product_id',))}),
c2 AS (SELECT mean_treat - mean_control AS d, n_treat * n_control::DOUBLE / (n_treat + n_control) AS w,
              coalesce(var_treat, 0) * (n_treat - 1) + coalesce(var_control, 0) * (n_control - 1) AS ss,
              n_treat + n_control AS n
       FROM cells WHERE n_treat >= 1 AND n_control >= 1),
tot AS (SELECT sum(w * d * d) - sum(w * d) * sum(w * d) / sum(w) AS ssi, (count(*) - 1)::BIGINT AS df_num,
               (sum(n) - 2 * count(*))::BIGINT AS df_den, sum(ss) AS ss_resid FROM c2),
fs AS (SELECT 1 AS _k, greatest(ssi, 0) AS ss_interaction, df_num, df_den,
              (greatest(ssi, 0) / NULLIF(df_num, 0)) / NULLIF(ss_resid / NULLIF(df_den, 0), 0) AS f FROM tot),
pv AS ({sql.f_tail('fs', ('_k',), 'f', 'df_num', 'df_den')})
SELECT ss_interaction, df_num, df_den, f, pv.p FROM fs LEFT JOIN pv ON pv._k = fs._k
"""

MEDIATION_PATHS_SQL = f"""
WITH {sql.FRAME_CTE},
um AS (SELECT participant_id, condition, avg(wtp) AS y, avg(med_nostalgia) AS nostalgia, avg(med_comfort) AS comfort,
              avg(med_surrogate) AS surrogate
       FROM frame WHERE condition IN ('loneliness', 'control') GROUP BY participant_id, condition),
long AS (SELECT (condition = 'loneliness')::DOUBLE AS x, y, 'nostalgia' AS mediator, nostalgia AS m FROM um
         UNION ALL SELECT (condition = 'loneliness')::DOUBLE, y, 'comfort', comfort FROM um
         UNION ALL SELECT (condition = 'loneliness')::DOUBLE, y, 'surrogate', surrogate FROM um),
mo AS (SELECT mediator, count(m) AS na,
              var_pop(x) FILTER (WHERE m IS NOT NULL) * count(m) AS sxx_a, covar_pop(x, m) * count(m) AS sxm_a,
              var_pop(m) * count(m) AS smm_a,
              count(*) FILTER (WHERE m IS NOT NULL AND y IS NOT NULL) AS nb,
              var_pop(x) FILTER (WHERE m IS NOT NULL AND y IS NOT NULL) AS vxx, covar_pop(x, m) FILTER (WHERE y IS NOT NULL) AS vxm,
              var_pop(m) FILTER (WHERE y IS NOT NULL) AS vmm, covar_pop(x, y) FILTER (WHERE m IS NOT NULL) AS vxy,
              covar_pop(m, y) AS vmy, var_pop(y) FILTER (WHERE m IS NOT NULL) AS vyy
       FROM long GROUP BY mediator),
s AS (SELECT mediator, na, sxx_a, sxm_a, smm_a, nb, vxx * nb AS sxx, vxm * nb AS sxm, vmm * nb AS smm, vxy * nb AS sxy,
             vmy * nb AS smy, vyy * nb AS syy FROM mo),
e AS (SELECT *, sxm_a / NULLIF(sxx_a, 0) AS a, sxx * smm - sxm * sxm AS det FROM s),
e2 AS (SELECT *, (sxx * smy - sxm * sxy) / NULLIF(det, 0) AS b, (smm * sxy - sxm * smy) / NULLIF(det, 0) AS direct FROM e),
e3 AS (SELECT *, a / NULLIF(sqrt(((smm_a - a * sxm_a) / NULLIF(na - 2, 0)) / NULLIF(sxx_a, 0)), 0) AS ta,
              (na - 2) AS dfa,
              b / NULLIF(sqrt(((syy - b * smy - direct * sxy) / NULLIF(nb - 3, 0)) * sxx / NULLIF(det, 0)), 0) AS tb,
              (nb - 3) AS dfb FROM e2),
pa AS ({sql.t_tail('e3', ('mediator',), 'ta', 'dfa')}),
pb AS ({sql.t_tail('e3', ('mediator',), 'tb', 'dfb')})
SELECT e3.mediator, a, pa.p AS a_p, b, pb.p AS b_p, direct, a * b AS indirect
FROM e3 LEFT JOIN pa ON pa.mediator = e3.mediator LEFT JOIN pb ON pb.mediator = e3.mediator
"""
