"""Reference SQL fragments (DuckDB dialect) used to state what a query returns.

The library's jobs are DataFrame plans; these fragments build the plain SQL
each job's result is checked against, over views named after the study
tables.  Tail probabilities use Simpson's rule on the regularised incomplete
beta integral after the substitution t = sin^2(u), whose integrand
2 sin^(2a-1)(u) cos^(2b-1)(u) / B(a, b) is smooth for a, b >= 1/2.
"""

from __future__ import annotations

STEPS = 2000
TREAT = "'loneliness'"
CONTROL = "'control'"
MEASURE_LIST = (
    "mc_lonely", "mc_disconnected", "mc_isolated", "wtp", "purchase_intention", "appeal_1", "appeal_2",
    "appeal_3", "attention_check", "med_nostalgia", "med_comfort", "med_surrogate",
)

FRAME_CTE = """frame AS (
  SELECT r.participant_id, r.product_id, r.condition,
         r.mc_lonely, r.mc_disconnected, r.mc_isolated, r.wtp, r.purchase_intention,
         r.appeal_1, r.appeal_2, r.appeal_3, r.attention_check,
         r.med_nostalgia, r.med_comfort, r.med_surrogate,
         p.age, p.gender, p.income, p.education, p.employment, p.relationship_status,
         (coalesce(r.appeal_1, 0) + coalesce(r.appeal_2, 0) + coalesce(r.appeal_3, 0))::DOUBLE
           / NULLIF((r.appeal_1 IS NOT NULL)::INT + (r.appeal_2 IS NOT NULL)::INT + (r.appeal_3 IS NOT NULL)::INT, 0)
           AS appeal_composite,
         (coalesce(r.mc_lonely, 0) + coalesce(r.mc_disconnected, 0) + coalesce(r.mc_isolated, 0))::DOUBLE
           / NULLIF((r.mc_lonely IS NOT NULL)::INT + (r.mc_disconnected IS NOT NULL)::INT
                    + (r.mc_isolated IS NOT NULL)::INT, 0) AS mc_composite,
         CASE WHEN p.age > 17 AND p.age <= 25 THEN '18-25' WHEN p.age > 25 AND p.age <= 35 THEN '26-35'
              WHEN p.age > 35 AND p.age <= 50 THEN '36-50' WHEN p.age > 50 AND p.age <= 80 THEN '51+' END AS age_group,
         CASE WHEN p.income > 0 AND p.income <= 35000 THEN 'Low' WHEN p.income > 35000 AND p.income <= 65000 THEN 'Medium'
              WHEN p.income > 65000 AND p.income <= 100000 THEN 'High'
              WHEN p.income > 100000 AND p.income <= 500000 THEN 'Very High' END AS income_group
  FROM responses r JOIN participants p ON p.participant_id = r.participant_id
)"""


def moments(src: str, y: str, keys: tuple[str, ...] = ()) -> str:
    """Per group: n, mean and sample variance of ``y`` in each arm."""
    k = ", ".join(keys)
    head = f"{k}, " if keys else ""
    group = f" GROUP BY {k}" if keys else ""
    return f"""SELECT {head}
  count({y}) FILTER (WHERE condition = {TREAT}) AS n_treat,
  count({y}) FILTER (WHERE condition = {CONTROL}) AS n_control,
  avg({y}) FILTER (WHERE condition = {TREAT}) AS mean_treat,
  avg({y}) FILTER (WHERE condition = {CONTROL}) AS mean_control,
  var_samp({y}) FILTER (WHERE condition = {TREAT}) AS var_treat,
  var_samp({y}) FILTER (WHERE condition = {CONTROL}) AS var_control
FROM {src}{group}"""


def tests(src: str) -> str:
    """Pooled t, df, Cohen's d and SDs on a moments relation."""
    return f"""SELECT *, sqrt(var_treat) AS sd_treat, sqrt(var_control) AS sd_control,
  (n_treat + n_control - 2)::BIGINT AS df,
  (mean_treat - mean_control) / NULLIF(sqrt(((n_treat - 1) * var_treat + (n_control - 1) * var_control)
      / NULLIF(n_treat + n_control - 2, 0) * (1.0 / NULLIF(n_treat, 0) + 1.0 / NULLIF(n_control, 0))), 0) AS t,
  (mean_treat - mean_control) / NULLIF(sqrt((var_treat + var_control) / 2), 0) AS d
FROM {src}"""


def beta_tail(src: str, keys: tuple[str, ...], x: str, a: str, b: str, where: str) -> str:
    """Per key row of ``src``: the regularised incomplete beta I_x(a, b), by Simpson's rule.

    The log-integrand is concave with curvature at least 2a + 2b - 2, so all
    but a negligible part of the mass lies within 14 / sqrt(2a + 2b - 2) below
    min(upper limit, mode); the rule integrates over that window only.
    """
    k = ", ".join(keys)
    return f"""SELECT {k}, sum(w * f) * max(h) / 3 AS p FROM (
  SELECT {k},
    CASE WHEN i = 0 OR i = {STEPS} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w,
    (top - lo) / {STEPS} AS h,
    exp((2 * a_ - 1) * ln(greatest(sin(lo + i * (top - lo) / {STEPS}), 1e-300))
        + CASE WHEN 2 * b_ - 1 = 0 THEN 0
               ELSE (2 * b_ - 1) * ln(greatest(cos(lo + i * (top - lo) / {STEPS}), 1e-300)) END
        - (lgamma(a_) + lgamma(b_) - lgamma(a_ + b_)) + ln(2)) AS f
  FROM (SELECT *, greatest(0.0, least(top, atan(sqrt(greatest(2 * a_ - 1, 0.0) / greatest(2 * b_ - 1, 1e-300))))
                       - 14 / sqrt(greatest(2 * a_ + 2 * b_ - 2, 1.0))) AS lo
        FROM (SELECT {k}, asin(sqrt(least(greatest({x}, 0.0), 1.0))) AS top, ({a})::DOUBLE AS a_, ({b})::DOUBLE AS b_
              FROM {src} WHERE {where}) s0) s, range(0, {STEPS + 1}) r(i)
) GROUP BY {k}"""


def t_tail(src: str, keys: tuple[str, ...], t: str = "t", df: str = "df") -> str:
    """Two-sided Student t p-value per key row: I(df / (df + t^2); df / 2, 1 / 2)."""
    return beta_tail(src, keys, f"{df} / ({df} + {t} * {t})", f"{df} / 2.0", "0.5", f"{t} IS NOT NULL AND {df} > 0")


def f_tail(src: str, keys: tuple[str, ...], f: str, d1: str, d2: str) -> str:
    """Upper F tail per key row: I(d2 / (d2 + d1 F); d2 / 2, d1 / 2)."""
    return beta_tail(src, keys, f"{d2} / ({d2} + {d1} * {f})", f"{d2} / 2.0", f"{d1} / 2.0",
                     f"{f} IS NOT NULL AND {f} >= 0 AND {d1} > 0 AND {d2} > 0")


def test_columns(prefix: str = "") -> str:
    """The standard two-sample output columns."""
    cols = ["n_treat", "n_control", "mean_treat", "mean_control", "sd_treat", "sd_control", "t", "df", "p", "d"]
    return ", ".join(f"{prefix}{c}" for c in cols)


def two_sample(src: str, y: str, keys: tuple[str, ...] = (), min_n: int = 0, extra: str = "") -> str:
    """A full two-sample test query over ``src``, grouped by ``keys``; ``_k`` is a synthetic key when ungrouped."""
    gkeys = keys or ("_k",)
    source = src if keys else f"(SELECT *, 1 AS _k FROM {src})"
    guard = f" WHERE n_treat >= {min_n} AND n_control >= {min_n}" if min_n else ""
    on = " AND ".join(f"tt.{c} IS NOT DISTINCT FROM pv.{c}" for c in gkeys)
    return f"""mo AS ({moments(source, y, gkeys)}),
tt AS (SELECT * FROM ({tests('mo')}){guard}),
pv AS ({t_tail('tt', gkeys)}),
res AS (SELECT tt.*, pv.p{extra} FROM tt LEFT JOIN pv ON {on})"""
