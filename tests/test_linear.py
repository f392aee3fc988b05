"""Regression statistics against dense NumPy computations on the same model rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlab.operators import linear as L
from cohortlab.operators.absorbed import fit_absorbed
from cohortlab.plans import models
from cohortlab.sources import tables
from cohortlab.operators.frame import join_profiles


@pytest.fixture(scope="module")
def dense(spark, sf001):
    frame = join_profiles(tables.responses(spark, sf001), tables.participants(spark, sf001))
    fit = L.fit_ols(frame)
    cols = [c.alias(f"x{i}") for i, c in enumerate(fit.design.columns)]
    pdf = fit.rows.select("participant_id", "product_id", "wtp", *cols).toPandas()
    x = pdf[[f"x{i}" for i in range(fit.design.k)]].to_numpy(float)
    y = pdf["wtp"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    return fit, pdf, x, y, beta, e


def inverse_gram(x):
    """(X'X)^-1 from the SVD of X, which avoids squaring X's condition number."""
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    return (vt.T / s ** 2) @ vt


def test_coefficients_and_classical_se(spark, sf001, dense):
    fit, pdf, x, y, beta, e = dense
    n, k = x.shape
    rank = np.linalg.matrix_rank(x)
    cov = inverse_gram(x) * (e @ e) / (n - rank)
    got = {r.term: r for r in models.ols_classical(spark, sf001).collect()}
    for i, term in enumerate(fit.design.terms):
        assert got[term].coef == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert got[term].se == pytest.approx(math.sqrt(cov[i, i]), rel=1e-6)


def test_cluster_robust_se(spark, sf001, dense):
    fit, pdf, x, y, beta, e = dense
    n, k = x.shape
    bread = inverse_gram(x)
    scores = pdf.assign(**{f"s{i}": x[:, i] * e for i in range(k)}).groupby("participant_id")[[f"s{i}" for i in range(k)]].sum().to_numpy()
    g = scores.shape[0]
    v = g / (g - 1) * (n - 1) / (n - k) * bread @ (scores.T @ scores) @ bread
    got = {r.term: r for r in models.ols_cluster_robust(spark, sf001).collect()}
    for i, term in enumerate(fit.design.terms):
        assert got[term].se == pytest.approx(math.sqrt(v[i, i]), rel=1e-5)
        assert got[term].n_clusters == g and got[term].n_obs == n
    t = got["treatment"]
    assert t.p == pytest.approx(math.erfc(abs(t.z) / math.sqrt(2)), rel=1e-9, abs=1e-300)


def test_fit_statistics(spark, sf001, dense):
    fit, pdf, x, y, beta, e = dense
    n = len(y)
    r = np.linalg.matrix_rank(x)
    sse, sst = e @ e, ((y - y.mean()) ** 2).sum()
    ll = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    got = models.ols_fit_stats(spark, sf001).first()
    assert (got.n, got.rank, got.df_resid) == (n, r, n - r)
    assert got.r2 == pytest.approx(1 - sse / sst, rel=1e-8)
    assert got.loglik == pytest.approx(ll, rel=1e-8)
    assert got.bic == pytest.approx(r * math.log(n) - 2 * ll, rel=1e-8)


def test_residual_moments_and_durbin_watson(spark, sf001, dense):
    fit, pdf, x, y, beta, e = dense
    c = e - e.mean()
    skew = (c ** 3).mean() / (c ** 2).mean() ** 1.5
    kurt = (c ** 4).mean() / (c ** 2).mean() ** 2
    got = models.residual_normality(spark, sf001).first()
    assert got.skew == pytest.approx(skew, rel=1e-6) and got.kurtosis == pytest.approx(kurt, rel=1e-6)
    assert got.jb == pytest.approx(len(e) / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4), rel=1e-6)
    order = pdf.assign(e=e).sort_values(["participant_id", "product_id", "e"])["e"].to_numpy()
    dw = (np.diff(order) ** 2).sum() / (e @ e)
    assert models.durbin_watson(spark, sf001).first().dw == pytest.approx(dw, rel=1e-8)


def test_condition_number(spark, sf001, dense):
    fit, pdf, x, y, beta, e = dense
    values = np.linalg.svd(x, compute_uv=False)
    assert models.condition_number(spark, sf001).first().cond == pytest.approx(values[0] / values[-1], rel=1e-7)


def test_wald_f(spark, sf001, dense):
    got = models.ols_wald_f(spark, sf001).first()
    assert got.df_num >= 1 and got.f > 0 and 0 <= got.p <= 1


def test_normality_scores_of_a_published_sample():
    # 62 cholesterol values in D'Agostino, Belanger and D'Agostino (1990): skewness 1.02, kurtosis 4.58.
    assert L.skewness_z(1.02, 62) == pytest.approx(3.14, abs=0.01)
    assert L.kurtosis_z(4.58, 62) == pytest.approx(2.21, abs=0.01)
    assert L.skewness_z(0.0, 62) == 0


def test_rare_level_keeps_its_coefficient_beside_a_repeated_factor():
    # 2 million rows as 200 distinct ones of equal weight, and 8 rows of a rare product.
    rng = np.random.default_rng(4)
    group = rng.integers(0, 2, 208)
    rare = np.arange(208) >= 200
    x = np.column_stack([np.ones(208), rng.uniform(15_000, 300_000, 208), group, group, rare])
    y = x @ np.array([20, 1e-5, 3, 3, 39.86])
    weight = np.where(rare, 1, 10_000)
    inverse, rank = L.scaled_inverse((x.T * weight) @ x)
    assert rank == 4
    assert inverse @ ((x.T * weight) @ y) == pytest.approx([20, 1e-5, 3, 3, 39.86], rel=1e-6)


def test_wald_f_does_not_depend_on_units():
    rng = np.random.default_rng(5)
    half = rng.standard_normal((6, 5))
    beta, cov = rng.standard_normal(5), half.T @ half
    unit = np.array([1, 1e-6, 1, 1e3, 1])
    f, q = L.wald_all_slopes(beta, cov)
    assert q == 4 and f == pytest.approx(beta[1:] @ np.linalg.solve(cov[1:, 1:], beta[1:]) / 4)
    assert L.wald_all_slopes(beta * unit, cov * np.outer(unit, unit)) == (pytest.approx(f), 4)


def test_wald_f_matches_numpy(spark, sf001, dense):
    fit, pdf, x, y, beta, e = dense
    n, k = x.shape
    bread = inverse_gram(x)
    scores = pdf.assign(**{f"s{i}": x[:, i] * e for i in range(k)}).groupby("participant_id")[[f"s{i}" for i in range(k)]].sum().to_numpy()
    g = scores.shape[0]
    v = g / (g - 1) * (n - 1) / (n - k) * bread @ (scores.T @ scores) @ bread
    vs, b = v[1:, 1:], beta[1:]
    se = np.sqrt(np.diag(vs))
    related = vs / np.outer(se, se)
    q = np.linalg.matrix_rank(related, tol=1e-10 * np.linalg.norm(related, 2))
    f = (b / se) @ np.linalg.pinv(related, rcond=1e-10) @ (b / se) / q
    got = models.ols_wald_f(spark, sf001).first()
    assert got.df_num == q and got.df_den == g - 1
    assert got.f == pytest.approx(f, rel=1e-5)


def test_tables_outlive_the_released_model_rows(spark, sf0001):
    fit = models.fit_adjusted_model(spark, sf0001)
    assert fit.rows.storageLevel.useMemory or fit.rows.storageLevel.useDisk
    table = models.table_from_fit(spark, fit, models.robust_table)
    level = fit.rows.storageLevel
    assert not (level.useMemory or level.useDisk)
    rows = {r.term: r for r in table.collect()}
    assert rows["treatment"].n_obs == fit.n and rows["treatment"].se > 0


@pytest.mark.parametrize("table", [models.ols_cluster_robust, models.ols_classical])
def test_absorbed_products_give_the_coded_result(spark, sf001, monkeypatch, table):
    coded = {r.term: r.asDict() for r in table(spark, sf001).collect()}
    monkeypatch.setattr(L, "MAX_DESIGN_COLUMNS", 25)
    absorbed = {r.term: r.asDict() for r in table(spark, sf001).collect()}
    assert coded.keys() == absorbed.keys()
    for term, row in coded.items():
        for name, value in row.items():
            assert absorbed[term][name] == (value if isinstance(value, str) else pytest.approx(value, rel=1e-6, abs=1e-9))


def test_twenty_thousand_levels(spark):
    # Made-up answers: 3 to a product, with a known effect of each product and of the treatment.
    n = 60_000
    rows = spark.range(n).selectExpr(
        "id % 7001 as participant_id", "id % 20000 as product_id", "if(id % 7001 % 2 = 0, 'loneliness', 'control') as condition",
        "id % 7001 % 50 as age", "id % 7001 % 1013 * 100.0 as income", "'a' as gender", "'b' as education", "'c' as employment",
        "'d' as relationship_status",
    ).selectExpr("*", "10 + product_id % 100 + if(condition = 'loneliness', 3, 0) + 0.5 * age as wtp")
    fit = fit_absorbed(rows)
    terms = {r.term: r for r in fit.terms.collect()}
    assert len(terms) == 20_003 and fit.n == n and fit.rank == 20_003 and fit.clusters == 7001
    assert terms["treatment"].coef == pytest.approx(3) and terms["age"].coef == pytest.approx(0.5)
    assert terms["product_id[19999]"].coef == pytest.approx(99) and terms["Intercept"].coef == pytest.approx(10)


def test_moderation_matches_numpy(spark, sf001):
    got = {r.moderator: r for r in models.moderation_tests(spark, sf001).collect()}
    assert list(got) == [*L.MODEL_NUMERIC, *L.MODEL_FACTORS]
    frame = join_profiles(tables.responses(spark, sf001), tables.participants(spark, sf001))
    for moderator in ("income", "employment", "product_id"):
        pdf = L.model_rows(frame).toPandas()
        treated = (pdf["condition"] == "loneliness").to_numpy(float)
        if moderator != "income":
            sizes = pdf.assign(t=treated).groupby([moderator, "t"])["participant_id"].nunique().unstack(fill_value=0)
            kept = pdf[moderator].isin(sizes.index[(sizes >= 10).all(axis=1)]).to_numpy()
            pdf, treated = pdf[kept], treated[kept]
        blocks = {c: pdf[[c]].to_numpy(float) / pdf[c].std() for c in L.MODEL_NUMERIC}
        blocks |= {c: np.column_stack([pdf[c] == v for v in sorted(pdf[c].unique())[1:]]).astype(float) for c in L.MODEL_FACTORS}
        added = blocks[moderator] * treated[:, None]
        x = np.column_stack([np.ones(len(pdf)), treated, *blocks.values(), added])
        y = pdf["wtp"].to_numpy(float)
        e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        beta, bread = np.linalg.lstsq(x, y, rcond=None)[0], inverse_gram(x)
        scores = pdf[["participant_id"]].assign(**{f"s{i}": x[:, i] * e for i in range(x.shape[1])}).groupby("participant_id").sum().to_numpy()
        g, (n, k), q = len(scores), x.shape, added.shape[1]
        v = g / (g - 1) * (n - 1) / (n - k) * bread @ scores.T @ scores @ bread
        f = beta[-q:] @ np.linalg.solve(v[-q:, -q:], beta[-q:]) / q
        row = got[moderator]
        assert (row.n, row.df_num, row.df_den) == (n, q, g - 1)
        assert row.f == pytest.approx(f, rel=1e-5) and 0 <= row.p <= 1


def test_treatment_by_product_products_equal_the_anova(spark, sf001):
    # With no covariates, the classical test of the products is the two-way interaction test.
    frame = join_profiles(tables.responses(spark, sf001), tables.participants(spark, sf001), ()).where("condition is not null")
    both = [L.fit_ols(frame, numeric=(), factors=("product_id",), moderator=m) for m in (None, "product_id")]
    anova = models.anova_interaction(spark, sf001).first()
    assert (both[0].sse - both[1].sse) == pytest.approx(anova.ss_interaction, rel=1e-6)


def test_moderated_fit_is_the_dense_one_in_batches_of_any_size(spark, sf001):
    frame = join_profiles(tables.responses(spark, sf001), tables.participants(spark, sf001))
    fit = L.fit_ols(frame, moderator="gender")
    inputs = fit.rows.select(*(c.alias(f"i{i}") for i, c in enumerate(fit.design.inputs())), *(
        c.alias(f"x{i}") for i, c in enumerate(fit.design.columns)
    )).toArrow().combine_chunks()
    given = [inputs[c].combine_chunks() for c in inputs.column_names if c.startswith("i")]
    x = np.column_stack([inputs[f"x{i}"].to_numpy() for i in range(fit.design.k)])
    assert fit.design.terms[-1].startswith("treatment:gender[") and np.array_equal(fit.design.matrix()(given), x)
    whole, clusters = L.cluster_covariance(fit)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 3)
    try:
        parts, again = L.cluster_covariance(fit)
    finally:
        spark.conf.set(size, before)
    assert again == clusters == fit.rows.select("participant_id").distinct().count()
    se = np.sqrt(np.diag(whole))
    assert np.allclose(parts / np.outer(se, se), whole / np.outer(se, se), rtol=0, atol=1e-9)
    fit.release()
