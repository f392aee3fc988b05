"""Design, spec and collection-bookkeeping jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.columns import ARM, UNIT
from cohortlab.operators import design as D
from cohortlab.operators.prompts import system_prompt, task_prompts
from cohortlab.operators.validate import flag_responses, invalid_participant_values
from cohortlab.sources import sinks
from cohortlab.sources import spec as specs
from cohortlab.sources import tables

ASSIGNMENT_SEED = 42


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension of the spec; the last listed entry of an id wins."""
    return specs.products(tables.study_specs(spark, data_dir)).select(
        "study_id", "product_id", "position", "product_name", "product_category", "list_price", "description"
    )


def flatten_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arms of the spec with their labels and stimulus texts."""
    return specs.arms(tables.study_specs(spark, data_dir))


def flatten_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question of the spec in one table."""
    return specs.questions(tables.study_specs(spark, data_dir))


def product_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spec's product list as one line of report text."""
    return specs.product_list_text(tables.study_specs(spark, data_dir))


def design_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every participant crossed with every distinct product of the spec, with the stored arm."""
    ids = D.spec_item_ids(tables.study_specs(spark, data_dir))
    return D.design_grid(tables.participants(spark, data_dir), ids)


def _pending(spark: SparkSession, data_dir: str, retry_failed: bool) -> DataFrame:
    ids = D.spec_item_ids(tables.study_specs(spark, data_dir))
    return D.pending_pairs(tables.participants(spark, data_dir), ids, tables.responses(spark, data_dir), retry_failed)


def pending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid pairs with no stored answer row at all (stored failures are not retried)."""
    return _pending(spark, data_dir, retry_failed=False)


def pending_pairs_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid pairs with no answered row; pairs whose stored rows all failed are pending again."""
    return _pending(spark, data_dir, retry_failed=True)


def collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned, done, remaining and failed pairs of the design."""
    ids = D.spec_item_ids(tables.study_specs(spark, data_dir))
    return D.collection_status(tables.participants(spark, data_dir), ids, tables.responses(spark, data_dir))


def assign_arms(spark: SparkSession, data_dir: str, seed: int = ASSIGNMENT_SEED) -> DataFrame:
    """A fresh balanced random assignment of every participant id to the two arms."""
    return D.assign_balanced(tables.participants(spark, data_dir), seed)


def write_assignment(spark: SparkSession, data_dir: str, table: str, seed: int = ASSIGNMENT_SEED) -> str:
    """Commit the participants table with the new assignment as its arm column to ``table``."""
    people = tables.participants(spark, data_dir).drop(ARM)
    assigned = people.join(assign_arms(spark, data_dir, seed), UNIT, "inner")
    return sinks.commit_table(assigned.select(*tables.PARTICIPANTS_SCHEMA.fieldNames()), table)


def render_unit_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persona prompt of every participant."""
    return tables.participants(spark, data_dir).select(UNIT, system_prompt().alias("system_prompt"))


def render_task_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task prompt of every arm x listed product of the spec."""
    return task_prompts(tables.study_specs(spark, data_dir))


def validate_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile values outside the cohort's domain, one row per participant and column."""
    return invalid_participant_values(tables.participants(spark, data_dir))


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer rows that are orphaned, inconsistent, out of range, empty or repeated."""
    ids = D.spec_item_ids(tables.study_specs(spark, data_dir))
    return flag_responses(tables.responses(spark, data_dir), tables.participants(spark, data_dir), ids)


def write_quarantine(df: DataFrame, table: str) -> str:
    """Commit flagged rows to their own quarantine table."""
    return sinks.commit_table(df, table)


# Reference SQL (DuckDB, over views named after the study tables) stating each job's result.

_SPEC_IDS = "(SELECT DISTINCT x.product_id AS product_id FROM (SELECT unnest(products) AS x FROM study_specs) WHERE x.product_id IS NOT NULL)"
_GRID = f"(SELECT p.participant_id, i.product_id, p.condition FROM participants p, {_SPEC_IDS} i)"

FLATTEN_PRODUCTS_SQL = """
WITH e AS (SELECT study_id, unnest(products) AS p, unnest(generate_series(1, len(products))) AS position FROM study_specs),
r AS (SELECT *, row_number() OVER (PARTITION BY study_id, p.product_id ORDER BY position DESC) AS rn
      FROM e WHERE p.product_id IS NOT NULL)
SELECT study_id, p.product_id AS product_id, position::INTEGER AS position, p.product_name AS product_name,
       p.product_category AS product_category, p.list_price AS list_price, p.description AS description
FROM r WHERE rn = 1
"""

FLATTEN_ARMS_SQL = """
SELECT study_id, m.key AS arm, m.value.label AS label, m.value.prompt_text AS prompt_text
FROM (SELECT study_id, unnest(map_entries(manipulation)) AS m FROM study_specs)
"""

FLATTEN_QUESTIONS_SQL = """
SELECT study_id, 'manipulation_check' AS section, q.item_id::VARCHAR AS item, q.item_text AS item_text,
       q.scale AS scale, NULL::INTEGER AS correct_answer
FROM (SELECT study_id, unnest(manipulation_checks) AS q FROM study_specs)
UNION ALL
SELECT study_id, 'appeal', q.item_id::VARCHAR, q.item_text, q.scale, NULL
FROM (SELECT study_id, unnest(dv_measures.appeal) AS q FROM study_specs)
UNION ALL
SELECT study_id, 'mediator', m.key, m.value.item_text, m.value.scale, NULL
FROM (SELECT study_id, unnest(map_entries(mediators)) AS m FROM study_specs)
UNION ALL
SELECT study_id, 'purchase_intention', 'purchase_intention', dv_measures.purchase_intention.item_text,
       dv_measures.purchase_intention.scale, NULL FROM study_specs WHERE dv_measures.purchase_intention IS NOT NULL
UNION ALL
SELECT study_id, 'wtp', 'wtp', dv_measures.wtp.description, NULL, NULL FROM study_specs WHERE dv_measures.wtp IS NOT NULL
UNION ALL
SELECT study_id, 'attention_check', 'attention_check', attention_check.item_text, attention_check.scale,
       attention_check.correct_answer FROM study_specs WHERE attention_check IS NOT NULL
"""

PRODUCT_LIST_TEXT_SQL = """
SELECT study_id, array_to_string(list_transform(products, lambda p: p.product_name || ' (' || p.product_category || ')'), ', ') AS text
FROM study_specs
"""

DESIGN_GRID_SQL = f"SELECT participant_id, product_id, condition FROM {_GRID}"

PENDING_PAIRS_SQL = f"""
SELECT g.participant_id, g.product_id, g.condition FROM {_GRID} g
WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.participant_id = g.participant_id AND r.product_id = g.product_id)
"""

PENDING_PAIRS_RETRY_FAILED_SQL = f"""
SELECT g.participant_id, g.product_id, g.condition FROM {_GRID} g
WHERE NOT EXISTS (
  SELECT 1 FROM responses r WHERE r.participant_id = g.participant_id AND r.product_id = g.product_id
    AND NOT (r.mc_lonely IS NULL AND r.mc_disconnected IS NULL AND r.mc_isolated IS NULL AND r.wtp IS NULL
             AND r.purchase_intention IS NULL AND r.appeal_1 IS NULL AND r.appeal_2 IS NULL AND r.appeal_3 IS NULL
             AND r.attention_check IS NULL AND r.med_nostalgia IS NULL AND r.med_comfort IS NULL
             AND r.med_surrogate IS NULL))
"""

COLLECTION_STATUS_SQL = f"""
WITH grid AS {_GRID},
pairs AS (SELECT r.participant_id, r.product_id, bool_or(r.wtp IS NOT NULL) AS has_wtp
          FROM responses r JOIN grid g ON g.participant_id = r.participant_id AND g.product_id = r.product_id
          GROUP BY r.participant_id, r.product_id)
SELECT planned, done, planned - done AS remaining, failed FROM (
  SELECT (SELECT count(*) FROM grid) AS planned, count(*) AS done, count(*) FILTER (WHERE NOT has_wtp) AS failed
  FROM pairs)
"""

RENDER_UNIT_PROMPTS_SQL = """
SELECT participant_id,
  'You are participating in a research study as a simulated participant. '
  || 'Respond as if you are a real person with these characteristics: Age ' || age::VARCHAR || ', ' || gender
  || ', annual income $' || format('{:,}', income) || ', education: '
  || CASE education WHEN 'high_school' THEN 'a high school diploma' WHEN 'bachelors' THEN 'a bachelor''s degree'
                    WHEN 'masters' THEN 'a master''s degree' WHEN 'phd' THEN 'a PhD' ELSE education END
  || ', employment: ' || replace(employment, '_', ' ') || ', relationship status: '
  || replace(relationship_status, '_', ' ')
  || '. Respond naturally and authentically. Do not break character or mention you are an AI.' AS system_prompt
FROM participants
"""

VALIDATE_PARTICIPANTS_SQL = """
SELECT participant_id, 'age' AS "column", age::VARCHAR AS value FROM participants WHERE NOT coalesce(age BETWEEN 18 AND 75, false)
UNION ALL SELECT participant_id, 'income', income::VARCHAR FROM participants WHERE NOT coalesce(income BETWEEN 15000 AND 300000, false)
UNION ALL SELECT participant_id, 'gender', gender FROM participants WHERE NOT coalesce(gender IN ('male', 'female', 'non-binary'), false)
UNION ALL SELECT participant_id, 'education', education FROM participants
  WHERE NOT coalesce(education IN ('high_school', 'bachelors', 'masters', 'phd'), false)
UNION ALL SELECT participant_id, 'employment', employment FROM participants
  WHERE NOT coalesce(employment IN ('full_time', 'part_time', 'student', 'retired', 'unemployed'), false)
UNION ALL SELECT participant_id, 'relationship_status', relationship_status FROM participants
  WHERE NOT coalesce(relationship_status IN ('single', 'in_relationship', 'married', 'divorced'), false)
UNION ALL SELECT participant_id, 'condition', condition FROM participants
  WHERE NOT coalesce(condition IN ('loneliness', 'control'), false)
"""

VALIDATE_RESPONSES_SQL = f"""
WITH d AS (
  SELECT mc_lonely, mc_disconnected, mc_isolated, wtp, purchase_intention, appeal_1, appeal_2, appeal_3,
         attention_check, med_nostalgia, med_comfort, med_surrogate, participant_id, product_id, condition,
         count(*) AS copies
  FROM responses GROUP BY ALL),
j AS (SELECT d.*, p.condition AS assigned, p.participant_id IS NOT NULL AS known
      FROM d LEFT JOIN participants p ON p.participant_id = d.participant_id)
SELECT participant_id, product_id, 'no_participant' AS problem, copies FROM j WHERE NOT known
UNION ALL SELECT participant_id, product_id, 'arm_mismatch', copies FROM j
  WHERE condition IS NOT NULL AND assigned IS NOT NULL AND condition <> assigned
UNION ALL SELECT participant_id, product_id, 'unknown_product', copies FROM j
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM {_SPEC_IDS})
UNION ALL SELECT participant_id, product_id, 'out_of_range', copies FROM j
  WHERE coalesce(mc_lonely NOT BETWEEN 1 AND 7, false) OR coalesce(mc_disconnected NOT BETWEEN 1 AND 7, false)
     OR coalesce(mc_isolated NOT BETWEEN 1 AND 7, false) OR coalesce(purchase_intention NOT BETWEEN 1 AND 7, false)
     OR coalesce(appeal_1 NOT BETWEEN 1 AND 7, false) OR coalesce(appeal_2 NOT BETWEEN 1 AND 7, false)
     OR coalesce(appeal_3 NOT BETWEEN 1 AND 7, false) OR coalesce(attention_check NOT BETWEEN 1 AND 7, false)
     OR coalesce(med_nostalgia NOT BETWEEN 1 AND 7, false) OR coalesce(med_comfort NOT BETWEEN 1 AND 7, false)
     OR coalesce(med_surrogate NOT BETWEEN 1 AND 7, false) OR coalesce(wtp < 0, false)
UNION ALL SELECT participant_id, product_id, 'all_missing', copies FROM j
  WHERE mc_lonely IS NULL AND mc_disconnected IS NULL AND mc_isolated IS NULL AND wtp IS NULL
    AND purchase_intention IS NULL AND appeal_1 IS NULL AND appeal_2 IS NULL AND appeal_3 IS NULL
    AND attention_check IS NULL AND med_nostalgia IS NULL AND med_comfort IS NULL AND med_surrogate IS NULL
UNION ALL SELECT participant_id, product_id, 'repeated_row', copies FROM j WHERE copies > 1
"""


COHORT_SEED = 42


def generate_cohort(spark: SparkSession, data_dir: str, seed: int = COHORT_SEED) -> DataFrame:
    """Fresh covariate draws from the profile distributions for every participant id of the cohort."""
    return D.draw_profiles(tables.participants(spark, data_dir).select(UNIT), seed)
