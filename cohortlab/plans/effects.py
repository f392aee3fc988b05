"""Treatment-effect jobs: the analysis frame, unit means and two-sample tests."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.columns import ARM, CONTROL, ITEM, TREATMENT, UNIT
from cohortlab.functions import sql
from cohortlab.functions.text import format_p_value, round_stat, significance_stars
from cohortlab.operators.bootstrap import bootstrap_mean_ci, resampled_sums, value_counts
from cohortlab.operators.frame import analysis_frame, derive_columns, join_profiles, unit_means
from cohortlab.operators.twosample import TEST_COLUMNS, arm_moments, min_per_arm, with_tests
from cohortlab.sources import spec as specs
from cohortlab.sources import tables

SUBGROUP_DIMENSIONS = ("gender", "age_group", "income_group", "relationship_status")
UNIT_OUTCOMES = ("wtp", "purchase_intention", "appeal_composite", "mc_composite", "med_nostalgia", "med_comfort", "med_surrogate")


def _frame(spark: SparkSession, data_dir: str, covariates=None) -> DataFrame:
    r = tables.responses(spark, data_dir)
    p = tables.participants(spark, data_dir)
    if covariates is None:
        return derive_columns(join_profiles(r, p))
    return derive_columns(join_profiles(r, p, covariates))


def build_analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of known units with covariates, product name, composites, treatment code and bins.

    The frame is persisted (memory, spilling to disk) because every analysis of
    a study reads it; a lost executor recomputes its blocks from the scan.
    """
    frame = analysis_frame(
        tables.responses(spark, data_dir),
        tables.participants(spark, data_dir),
        specs.products(tables.study_specs(spark, data_dir)),
    )
    return frame.persist(StorageLevel.MEMORY_AND_DISK)


def unit_means_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (unit, arm) with the unit's mean of each outcome and its row count."""
    frame = _frame(spark, data_dir, covariates=())
    return unit_means(frame, UNIT_OUTCOMES, rows=True).select(UNIT, ARM, "rows", *UNIT_OUTCOMES)


def _unit_test(frame: DataFrame, outcome: str, ci: bool = False) -> DataFrame:
    means = unit_means(frame, [outcome])
    return with_tests(arm_moments(means, outcome), ci=ci)


def primary_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment effect on willingness to pay, tested on unit means, with d and a 95% interval."""
    frame = _frame(spark, data_dir, covariates=())
    return _unit_test(frame, "wtp", ci=True).select(*TEST_COLUMNS[:6], "t", "df", "p", "d", "ci_low", "ci_high")


def manipulation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did the treatment raise felt loneliness?  Unit means of the three-item check composite."""
    frame = _frame(spark, data_dir, covariates=())
    return _unit_test(frame, "mc_composite").select(*TEST_COLUMNS)


def multi_outcome_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-level tests of the secondary outcomes, one row per outcome, from one aggregation."""
    outcomes = ("purchase_intention", "appeal_composite")
    means = unit_means(_frame(spark, data_dir, covariates=()), outcomes)
    long = means.select(
        ARM, F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("y")) for o in outcomes])).alias("o")
    ).select(ARM, "o.outcome", "o.y")
    return with_tests(arm_moments(long, "y", by=["outcome"])).select("outcome", *TEST_COLUMNS)


def per_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation-level wtp test within each product that has two or more values per arm."""
    frame = _frame(spark, data_dir, covariates=())
    tests = with_tests(min_per_arm(arm_moments(frame, "wtp", by=[ITEM])))
    names = specs.products(tables.study_specs(spark, data_dir)).select(ITEM, "product_name")
    return tests.join(F.broadcast(names), ITEM, "left").select(ITEM, "product_name", *TEST_COLUMNS)


def per_item_effect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product wtp tests rounded for the report, with formatted p-values and stars."""
    frame = _frame(spark, data_dir, covariates=())
    tests = with_tests(min_per_arm(arm_moments(frame, "wtp", by=[ITEM])))
    return tests.select(
        ITEM,
        round_stat("mean_treat", 2).alias("mean_treat"),
        round_stat("mean_control", 2).alias("mean_control"),
        round_stat("t", 3).alias("t"),
        round_stat("p", 6).alias("p"),
        format_p_value("p").alias("p_text"),
        significance_stars("p").alias("stars"),
    )


def dimension_rows(df: DataFrame, dims, keep) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dims])
    return df.select(*keep, F.explode(pairs).alias("g")).select(*keep, "g.dimension", "g.level").where(
        F.col("level").isNotNull()
    )


def subgroup_table(tests: DataFrame) -> DataFrame:
    return tests.withColumn("n", F.col("n_treat") + F.col("n_control")).select(
        "dimension", "level", "n", *TEST_COLUMNS
    )


def subgroup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation-level wtp tests within each level of gender, age group, income group and relationship.

    Rows are expanded once per dimension and aggregated in one grouped pass,
    instead of one scan per level.
    """
    frame = _frame(spark, data_dir, covariates=("age", "gender", "income", "relationship_status"))
    long = dimension_rows(frame, SUBGROUP_DIMENSIONS, [ARM, "wtp"])
    return subgroup_table(with_tests(min_per_arm(arm_moments(long, "wtp", by=["dimension", "level"]))))


def subgroup_effects_unit_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subgroup wtp tests on unit means, so a unit's repeated rows count once."""
    frame = _frame(spark, data_dir, covariates=("age", "gender", "income", "relationship_status"))
    means = (
        frame.where(F.col(UNIT).isNotNull())
        .groupBy(UNIT, ARM, *SUBGROUP_DIMENSIONS)
        .agg(F.avg("wtp").alias("wtp"))
    )
    long = dimension_rows(means, SUBGROUP_DIMENSIONS, [ARM, "wtp"])
    return subgroup_table(with_tests(min_per_arm(arm_moments(long, "wtp", by=["dimension", "level"]))))


BOOTSTRAP_REPLICATES = 1000
BOOTSTRAP_SEED = 42
ARM_CHART_OUTCOMES = ("wtp", "mc_composite")
#: Participants per arm for which the power of a replication is worked out.
STUDY_SIZES = (10, 20, 50, 100, 200, 500, 1000)
POWER_REPLICATES = 2000


def _arm_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frame(spark, data_dir, covariates=()).where(F.col(ARM).isin(TREATMENT, CONTROL))


def bootstrap_arm_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wtp and felt loneliness per arm, over unit means, with seeded 95% percentile bootstrap intervals."""
    means = unit_means(_arm_frame(spark, data_dir), ARM_CHART_OUTCOMES)
    long = means.select(ARM, F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).alias("value")) for o in ARM_CHART_OUTCOMES
    ])).alias("o")).select("o.outcome", ARM, "o.value")
    return bootstrap_mean_ci(long, "value", ["outcome", ARM], BOOTSTRAP_REPLICATES, BOOTSTRAP_SEED)


def bootstrap_item_arm_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wtp per product and arm with a seeded 95% percentile bootstrap interval."""
    out = bootstrap_mean_ci(_arm_frame(spark, data_dir), "wtp", [ITEM, ARM], BOOTSTRAP_REPLICATES, BOOTSTRAP_SEED)
    return out.select(ITEM, F.col(ARM).alias("condition"), "n", "mean", "ci_low", "ci_high")


def power_curve(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Chance that a study of a given size finds the wtp effect: simulated studies drawn from the unit means of each arm.

    2,000 studies a size keep the standard error of a chance below 0.012.  Without units in one arm the power is null.
    """
    means = unit_means(_arm_frame(spark, data_dir), ["wtp"]).where("wtp is not null")
    # Centred amounts keep the sums of squares exact enough to see a sample without spread.
    centred = means.select(ARM, (F.col("wtp") - means.agg(F.avg("wtp")).scalar()).alias("wtp"))
    drawn = resampled_sums(value_counts(centred, "wtp", [ARM]), [ARM], POWER_REPLICATES, BOOTSTRAP_SEED, STUDY_SIZES)
    n, squares = F.col("size"), F.col("squares")
    around = squares - F.col("total") * F.col("total") / n
    spread = F.when(around > 1e-12 * squares, around).otherwise(0.0) / (n - 1)
    pick = lambda arm, value: F.max(F.when(F.col(ARM) == arm, value))
    studies = drawn.groupBy("size", "replicate").agg(
        pick(TREATMENT, F.col("total") / n).alias("mean_treat"), pick(CONTROL, F.col("total") / n).alias("mean_control"),
        pick(TREATMENT, spread).alias("var_treat"), pick(CONTROL, spread).alias("var_control"),
    ).withColumns({"n_treat": n, "n_control": n})
    found = F.coalesce(F.col("p") < alpha, F.lit(False)).cast("double")
    power = with_tests(studies).groupBy("size").agg(
        F.avg(F.when(F.col("mean_treat").isNotNull() & F.col("mean_control").isNotNull(), found)).alias("power")
    )
    sizes = spark.range(1).select(F.explode(F.array(*map(F.lit, STUDY_SIZES))).alias("n_per_arm"))
    return sizes.join(power, F.col("n_per_arm") == F.col("size"), "left").select("n_per_arm", "power")


def adjusted_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and subgroup tests with p-values corrected for the number of tests of their family.

    ``p_holm`` bounds the chance of any false finding in the family, ``p_bh`` the share of false ones among the findings.
    The windows hold one row per product or subgroup level.
    """
    products = per_item_effects(spark, data_dir).select(F.lit("product").alias("family"), F.col(ITEM).cast("string").alias("test"), "p")
    groups = subgroup_effects(spark, data_dir).select(F.lit("subgroup"), F.concat_ws(":", "dimension", "level"), "p")
    tests = products.union(groups)
    ascending = Window.partitionBy("family").orderBy(F.col("p").asc_nulls_last(), "test")
    upto = ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = ascending.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = tests.select("*", F.row_number().over(ascending).alias("i"), F.count("p").over(Window.partitionBy("family")).alias("m"))
    one, p, i, m = F.lit(1.0), F.col("p"), F.col("i"), F.col("m")
    holm = F.max(F.when(p.isNotNull(), F.least(one, (m - i + 1) * p))).over(upto)
    bh = F.min(F.when(p.isNotNull(), F.least(one, F.greatest(p, m * p / i)))).over(onward)
    adjusted = ranked.select("family", "test", "p", holm.alias("p_holm"), bh.alias("p_bh"))
    known = lambda c: F.when(p.isNotNull(), c)
    return adjusted.select(
        "family", "test", "p", known(F.greatest("p_holm", "p_bh")).alias("p_holm"), known(F.col("p_bh")).alias("p_bh")
    )


# Reference SQL (DuckDB, over views named after the study tables) stating each job's result.

_TESTS = sql.test_columns()
_PRODUCT_NAMES = """names AS (
  SELECT product_id, product_name FROM (
    SELECT p.product_id AS product_id, p.product_name AS product_name,
           row_number() OVER (PARTITION BY p.product_id ORDER BY pos DESC) AS rn
    FROM (SELECT unnest(products) AS p, unnest(generate_series(1, len(products))) AS pos FROM study_specs))
  WHERE rn = 1 AND product_id IS NOT NULL)"""

BUILD_ANALYSIS_FRAME_SQL = f"""
WITH {sql.FRAME_CTE}, {_PRODUCT_NAMES}
SELECT f.participant_id, f.product_id, f.condition, mc_lonely, mc_disconnected, mc_isolated, wtp, purchase_intention,
       appeal_1, appeal_2, appeal_3, attention_check, med_nostalgia, med_comfort, med_surrogate,
       age, gender, income, education, employment, relationship_status, n.product_name, appeal_composite, mc_composite,
       (f.condition IS NOT DISTINCT FROM 'loneliness')::INTEGER AS condition_code, age_group, income_group
FROM frame f LEFT JOIN names n ON n.product_id = f.product_id
"""

UNIT_MEANS_SQL = f"""
WITH {sql.FRAME_CTE}
SELECT participant_id, condition, count(*) AS rows, avg(wtp) AS wtp, avg(purchase_intention) AS purchase_intention,
       avg(appeal_composite) AS appeal_composite, avg(mc_composite) AS mc_composite,
       avg(med_nostalgia) AS med_nostalgia, avg(med_comfort) AS med_comfort, avg(med_surrogate) AS med_surrogate
FROM frame WHERE participant_id IS NOT NULL GROUP BY participant_id, condition
"""

PRIMARY_EFFECT_SQL = f"""
WITH {sql.FRAME_CTE},
um AS (SELECT participant_id, condition, avg(wtp) AS y FROM frame GROUP BY participant_id, condition),
{sql.two_sample('um', 'y')}
SELECT {_TESTS},
       (mean_treat - mean_control) - 1.96 * sqrt(var_treat / NULLIF(n_treat, 0) + var_control / NULLIF(n_control, 0)) AS ci_low,
       (mean_treat - mean_control) + 1.96 * sqrt(var_treat / NULLIF(n_treat, 0) + var_control / NULLIF(n_control, 0)) AS ci_high
FROM res
"""

MANIPULATION_CHECK_SQL = f"""
WITH {sql.FRAME_CTE},
um AS (SELECT participant_id, condition, avg(mc_composite) AS y FROM frame GROUP BY participant_id, condition),
{sql.two_sample('um', 'y')}
SELECT {_TESTS} FROM res
"""

MULTI_OUTCOME_EFFECTS_SQL = f"""
WITH {sql.FRAME_CTE},
um AS (SELECT participant_id, condition, avg(purchase_intention) AS pi, avg(appeal_composite) AS ac
       FROM frame GROUP BY participant_id, condition),
long AS (SELECT 'purchase_intention' AS outcome, condition, pi AS y FROM um
         UNION ALL SELECT 'appeal_composite', condition, ac FROM um),
{sql.two_sample('long', 'y', ('outcome',))}
SELECT outcome, {_TESTS} FROM res
"""

PER_ITEM_EFFECTS_SQL = f"""
WITH {sql.FRAME_CTE}, {_PRODUCT_NAMES},
{sql.two_sample('frame', 'wtp', ('product_id',), min_n=2)}
SELECT res.product_id, n.product_name, {sql.test_columns('res.')} FROM res LEFT JOIN names n ON n.product_id = res.product_id
"""

PER_ITEM_EFFECT_LABELS_SQL = f"""
WITH {sql.FRAME_CTE},
{sql.two_sample('frame', 'wtp', ('product_id',), min_n=2)}
SELECT product_id, round_even(mean_treat * 100, 0) / 100 AS mean_treat, round_even(mean_control * 100, 0) / 100 AS mean_control,
       round_even(t * 1000, 0) / 1000 AS t, round_even(p * 1000000, 0) / 1000000 AS p,
       CASE WHEN p IS NULL THEN NULL WHEN p < 0.001 THEN 'p < .001' ELSE 'p = ' || format('{{:.3f}}', p) END AS p_text,
       CASE WHEN p IS NULL THEN NULL WHEN p < 0.001 THEN '***' WHEN p < 0.01 THEN '**' WHEN p < 0.05 THEN '*'
            ELSE '(ns)' END AS stars
FROM res
"""

_SUBGROUP_LONG = """long AS (
  SELECT 'gender' AS dimension, gender AS level, condition, y FROM src
  UNION ALL SELECT 'age_group', age_group, condition, y FROM src
  UNION ALL SELECT 'income_group', income_group, condition, y FROM src
  UNION ALL SELECT 'relationship_status', relationship_status, condition, y FROM src)"""

SUBGROUP_EFFECTS_SQL = f"""
WITH {sql.FRAME_CTE},
src AS (SELECT *, wtp AS y FROM frame),
{_SUBGROUP_LONG},
lv AS (SELECT * FROM long WHERE level IS NOT NULL),
{sql.two_sample('lv', 'y', ('dimension', 'level'), min_n=2)}
SELECT dimension, level, n_treat + n_control AS n, {_TESTS} FROM res
"""

SUBGROUP_EFFECTS_UNIT_LEVEL_SQL = f"""
WITH {sql.FRAME_CTE},
src AS (SELECT participant_id, condition, gender, relationship_status, age_group, income_group, avg(wtp) AS y
        FROM frame GROUP BY participant_id, condition, gender, relationship_status, age_group, income_group),
{_SUBGROUP_LONG},
lv AS (SELECT * FROM long WHERE level IS NOT NULL),
{sql.two_sample('lv', 'y', ('dimension', 'level'), min_n=2)}
SELECT dimension, level, n_treat + n_control AS n, {_TESTS} FROM res
"""


def attention_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary wtp effect on unit means for all rows and for attentive rows only, side by side.

    Attentive rows answer the spec's attention check correctly.  Both samples
    are tested in one grouped pass: each row is tagged with the samples it
    belongs to and the unit means are grouped by sample.
    """
    expected = tables.study_specs(spark, data_dir).select(F.col("attention_check.correct_answer")).scalar()
    frame = _frame(spark, data_dir, covariates=())
    attentive = F.coalesce(F.col("attention_check") == expected, F.lit(False))
    samples = F.when(attentive, F.array(F.lit("all"), F.lit("attentive"))).otherwise(F.array(F.lit("all")))
    tagged = frame.select(UNIT, ARM, "wtp", F.explode(samples).alias("sample"))
    means = tagged.where(F.col(UNIT).isNotNull()).groupBy("sample", UNIT, ARM).agg(F.avg("wtp").alias("wtp"))
    tests = with_tests(arm_moments(means, "wtp", by=["sample"]), ci=True)
    return tests.select("sample", *TEST_COLUMNS, "ci_low", "ci_high")


def item_effects_unit_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product wtp tests where a unit's repeated rows for the product count once (pair means)."""
    frame = _frame(spark, data_dir, covariates=())
    pairs = frame.where(F.col(UNIT).isNotNull()).groupBy(UNIT, ITEM, ARM).agg(F.avg("wtp").alias("wtp"))
    tests = with_tests(min_per_arm(arm_moments(pairs, "wtp", by=[ITEM])))
    names = specs.products(tables.study_specs(spark, data_dir)).select(ITEM, "product_name")
    return tests.join(F.broadcast(names), ITEM, "left").select(ITEM, "product_name", *TEST_COLUMNS)


ATTENTION_SENSITIVITY_SQL = f"""
WITH {sql.FRAME_CTE},
tagged AS (SELECT 'all' AS sample, * FROM frame
           UNION ALL
           SELECT 'attentive', f.* FROM frame f, (SELECT attention_check.correct_answer AS c FROM study_specs) s
           WHERE f.attention_check = s.c),
um AS (SELECT sample, participant_id, condition, avg(wtp) AS y FROM tagged WHERE participant_id IS NOT NULL
       GROUP BY sample, participant_id, condition),
{sql.two_sample('um', 'y', ('sample',))}
SELECT sample, {_TESTS},
       (mean_treat - mean_control) - 1.96 * sqrt(var_treat / NULLIF(n_treat, 0) + var_control / NULLIF(n_control, 0)) AS ci_low,
       (mean_treat - mean_control) + 1.96 * sqrt(var_treat / NULLIF(n_treat, 0) + var_control / NULLIF(n_control, 0)) AS ci_high
FROM res
"""

ITEM_EFFECTS_UNIT_LEVEL_SQL = f"""
WITH {sql.FRAME_CTE}, {_PRODUCT_NAMES},
pm AS (SELECT participant_id, product_id, condition, avg(wtp) AS y FROM frame WHERE participant_id IS NOT NULL
       GROUP BY participant_id, product_id, condition),
{sql.two_sample('pm', 'y', ('product_id',), min_n=2)}
SELECT res.product_id, n.product_name, {sql.test_columns('res.')} FROM res LEFT JOIN names n ON n.product_id = res.product_id
"""
