"""Descriptive jobs over the cohort and the answer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.columns import ARM, CONTROL, MEASURES, TREATMENT, UNIT
from cohortlab.functions import sql
from cohortlab.operators import describe as D
from cohortlab.operators.frame import derive_columns, join_profiles
from cohortlab.operators.twosample import arm_moments
from cohortlab.sources import tables

PROFILE_LEVEL_COLUMNS = ("gender", "education", "employment", "relationship_status", "condition")


def sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, units and products per arm value and overall."""
    return D.sample_sizes(tables.responses(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level frequencies of the categorical profile columns, most frequent first."""
    return D.value_counts(tables.participants(spark, data_dir), PROFILE_LEVEL_COLUMNS).select("column", "level", "n", "rank")


def profile_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, SD, range and exact median of age and income."""
    return D.numeric_summary(tables.participants(spark, data_dir), ["age", "income"]).select(
        "column", "n", "mean", "sd", "min", "max", "median"
    )


def arm_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation-level mean of each measure per arm value, as printed after a collection run."""
    return D.arm_means(tables.responses(spark, data_dir), MEASURES).select("condition", "measure", "n", "mean")


def attention_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all answer rows giving the spec's correct attention-check answer; missing counts as a fail."""
    expected = tables.study_specs(spark, data_dir).select(F.col("attention_check.correct_answer")).scalar()
    r = tables.responses(spark, data_dir)
    return r.agg(
        F.count_if(F.coalesce(F.col("attention_check") == expected, F.lit(False))).alias("passed"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("rate", F.try_divide(F.col("passed").cast("double"), F.col("n").cast("double")))


def arm_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm: means of wtp, intention and appeal, wtp SD, and all rows including failed ones."""
    frame = derive_columns(join_profiles(tables.responses(spark, data_dir), tables.participants(spark, data_dir), ()))
    return (
        frame.where(F.col(ARM).isin(TREATMENT, CONTROL))
        .groupBy(ARM)
        .agg(
            F.avg("wtp").alias("wtp_mean"),
            F.stddev_samp("wtp").alias("wtp_sd"),
            F.avg(F.col("purchase_intention").cast("double")).alias("purchase_intention_mean"),
            F.avg("appeal_composite").alias("appeal_composite_mean"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(F.col(ARM).alias("condition"), "wtp_mean", "wtp_sd", "purchase_intention_mean", "appeal_composite_mean", "rows")
    )


def cohort_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size, arm sizes, age, gender and income, with the median income formatted for text."""
    p = tables.participants(spark, data_dir)
    return p.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(ARM) == TREATMENT).alias("n_treat"),
        F.count_if(F.col(ARM) == CONTROL).alias("n_control"),
        F.avg("age").alias("age_mean"),
        F.stddev_samp("age").alias("age_sd"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        F.count_if(F.col("gender") == "male").alias("n_male"),
        F.count_if(F.col("gender") == "female").alias("n_female"),
        F.count_if(F.col("gender") == "non-binary").alias("n_nonbinary"),
        F.avg(F.col("income").cast("double")).alias("income_mean"),
        F.median(F.col("income").cast("double")).alias("income_median"),
    ).withColumn("income_median_text", F.format_number(F.col("income_median"), 0))


def arm_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned arm (profiles) against recorded arm (answers), with row and unit counts per pair."""
    r = tables.responses(spark, data_dir).select(UNIT, F.col(ARM).alias("recorded"))
    p = tables.participants(spark, data_dir).select(UNIT, F.col(ARM).alias("assigned"))
    return (
        r.join(p, UNIT, "inner")
        .groupBy("assigned", "recorded")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(UNIT).alias("units"))
    )


# Reference SQL (DuckDB, over views named after the study tables) stating each job's result.

SAMPLE_SIZES_SQL = """
SELECT 'arm' AS scope, condition, count(*) AS rows, count(DISTINCT participant_id) AS units,
       count(DISTINCT product_id) AS products
FROM responses GROUP BY condition
UNION ALL
SELECT 'all', NULL, count(*), count(DISTINCT participant_id), count(DISTINCT product_id) FROM responses
"""

PROFILE_VALUE_COUNTS_SQL = """
WITH long AS (
  SELECT 'gender' AS "column", gender AS level FROM participants
  UNION ALL SELECT 'education', education FROM participants
  UNION ALL SELECT 'employment', employment FROM participants
  UNION ALL SELECT 'relationship_status', relationship_status FROM participants
  UNION ALL SELECT 'condition', condition FROM participants
), c AS (SELECT "column", level, count(*) AS n FROM long WHERE level IS NOT NULL GROUP BY "column", level)
SELECT "column", level, n, (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, level ASC))::INTEGER AS rank FROM c
"""

PROFILE_NUMERIC_SUMMARY_SQL = """
SELECT 'age' AS "column", count(age) AS n, avg(age) AS mean, stddev_samp(age) AS sd, min(age)::DOUBLE AS min,
       max(age)::DOUBLE AS max, median(age)::DOUBLE AS median FROM participants
UNION ALL
SELECT 'income', count(income), avg(income), stddev_samp(income), min(income)::DOUBLE, max(income)::DOUBLE,
       median(income)::DOUBLE FROM participants
"""

ARM_MEANS_SQL = "SELECT condition, measure, count(v) AS n, avg(v) AS mean FROM (\n" + "\nUNION ALL ".join(
    f"SELECT condition, '{m}' AS measure, {m}::DOUBLE AS v FROM responses" for m in MEASURES
) + "\n) GROUP BY condition, measure"

ATTENTION_PASS_RATE_SQL = """
SELECT passed, n, passed::DOUBLE / NULLIF(n, 0) AS rate FROM (
  SELECT count(*) FILTER (WHERE r.attention_check = s.correct) AS passed, count(*) AS n
  FROM responses r, (SELECT attention_check.correct_answer AS correct FROM study_specs) s)
"""

ARM_DESCRIPTIVES_SQL = f"""
WITH {sql.FRAME_CTE}
SELECT condition, avg(wtp) AS wtp_mean, stddev_samp(wtp) AS wtp_sd,
       avg(purchase_intention) AS purchase_intention_mean, avg(appeal_composite) AS appeal_composite_mean,
       count(*) AS rows
FROM frame WHERE condition IN ('loneliness', 'control') GROUP BY condition
"""

COHORT_DESCRIPTION_SQL = """
SELECT *, format('{:,.0f}', income_median) AS income_median_text FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE condition = 'loneliness') AS n_treat,
         count(*) FILTER (WHERE condition = 'control') AS n_control,
         avg(age) AS age_mean, stddev_samp(age) AS age_sd, min(age) AS age_min, max(age) AS age_max,
         count(*) FILTER (WHERE gender = 'male') AS n_male, count(*) FILTER (WHERE gender = 'female') AS n_female,
         count(*) FILTER (WHERE gender = 'non-binary') AS n_nonbinary,
         avg(income) AS income_mean, median(income)::DOUBLE AS income_median
  FROM participants)
"""

ARM_AGREEMENT_SQL = """
SELECT p.condition AS assigned, r.condition AS recorded, count(*) AS rows, count(DISTINCT r.participant_id) AS units
FROM responses r JOIN participants p ON p.participant_id = r.participant_id
GROUP BY p.condition, r.condition
"""


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomisation check: per covariate (and level), arm means or shares and the standardised difference.

    Numeric covariates compare means, SMD = (m1 - m0) / sqrt((v1 + v0) / 2);
    each level of a categorical covariate compares shares among participants
    with a non-null value, SMD = (p1 - p0) / sqrt((p1 (1 - p1) + p0 (1 - p0)) / 2).
    One pass per kind: numeric values and observed levels are unpivoted and
    aggregated per (covariate, level); only participants in the two arms count.
    """
    people = tables.participants(spark, data_dir).where(F.col(ARM).isin(TREATMENT, CONTROL))
    nums = people.select(ARM, F.explode(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("v")) for c in ("age", "income")
    ])).alias("x")).select(ARM, "x.covariate", "x.v")
    num = arm_moments(nums, "v", by=["covariate"]).select(
        "covariate", F.lit(None).cast("string").alias("level"), "mean_treat", "mean_control",
        F.try_divide(F.col("mean_treat") - F.col("mean_control"),
                     F.sqrt((F.col("var_treat") + F.col("var_control")) / 2.0)).alias("smd"),
    )
    cats = people.select(ARM, F.explode(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(c).alias("level")) for c in ("gender", "education", "employment", "relationship_status")
    ])).alias("x")).select(ARM, "x.covariate", "x.level").where(F.col("level").isNotNull())
    counts = cats.groupBy("covariate", "level").agg(
        F.count_if(F.col(ARM) == TREATMENT).alias("c1"), F.count_if(F.col(ARM) == CONTROL).alias("c0")
    )
    per = Window.partitionBy("covariate")
    shares = counts.select(
        "covariate", "level",
        F.try_divide(F.col("c1").cast("double"), F.sum("c1").over(per).cast("double")).alias("mean_treat"),
        F.try_divide(F.col("c0").cast("double"), F.sum("c0").over(per).cast("double")).alias("mean_control"),
    )
    p1, p0 = F.col("mean_treat"), F.col("mean_control")
    cat = shares.select("covariate", "level", "mean_treat", "mean_control",
                        F.try_divide(p1 - p0, F.sqrt((p1 * (1 - p1) + p0 * (1 - p0)) / 2.0)).alias("smd"))
    return num.unionByName(cat)


COVARIATE_BALANCE_SQL = """
WITH p AS (SELECT * FROM participants WHERE condition IN ('loneliness', 'control')),
num AS (
  SELECT covariate, NULL::VARCHAR AS level,
         avg(v) FILTER (WHERE condition = 'loneliness') AS mean_treat, avg(v) FILTER (WHERE condition = 'control') AS mean_control,
         (avg(v) FILTER (WHERE condition = 'loneliness') - avg(v) FILTER (WHERE condition = 'control'))
           / NULLIF(sqrt((var_samp(v) FILTER (WHERE condition = 'loneliness') + var_samp(v) FILTER (WHERE condition = 'control')) / 2), 0) AS smd
  FROM (SELECT condition, 'age' AS covariate, age::DOUBLE AS v FROM p UNION ALL SELECT condition, 'income', income::DOUBLE FROM p)
  GROUP BY covariate),
cats AS (SELECT condition, 'gender' AS covariate, gender AS level FROM p UNION ALL SELECT condition, 'education', education FROM p
         UNION ALL SELECT condition, 'employment', employment FROM p
         UNION ALL SELECT condition, 'relationship_status', relationship_status FROM p),
c AS (SELECT covariate, level, count(*) FILTER (WHERE condition = 'loneliness') AS c1, count(*) FILTER (WHERE condition = 'control') AS c0
      FROM cats WHERE level IS NOT NULL GROUP BY covariate, level),
s AS (SELECT covariate, level, c1::DOUBLE / NULLIF(sum(c1) OVER (PARTITION BY covariate), 0) AS mean_treat,
             c0::DOUBLE / NULLIF(sum(c0) OVER (PARTITION BY covariate), 0) AS mean_control FROM c)
SELECT * FROM num
UNION ALL
SELECT covariate, level, mean_treat, mean_control,
       (mean_treat - mean_control) / NULLIF(sqrt((mean_treat * (1 - mean_treat) + mean_control * (1 - mean_control)) / 2), 0) FROM s
"""
