"""Every job that has reference SQL returns the rows that SQL states, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from cohortlab.plans import calls, describe, design, effects, models
from cohortlab.streaming import calllog
from tests.compare import check_against_sql

CASES = [
    (describe.sample_sizes, describe.SAMPLE_SIZES_SQL),
    (describe.profile_value_counts, describe.PROFILE_VALUE_COUNTS_SQL),
    (describe.profile_numeric_summary, describe.PROFILE_NUMERIC_SUMMARY_SQL),
    (describe.arm_means, describe.ARM_MEANS_SQL),
    (describe.attention_pass_rate, describe.ATTENTION_PASS_RATE_SQL),
    (describe.arm_descriptives, describe.ARM_DESCRIPTIVES_SQL),
    (describe.cohort_description, describe.COHORT_DESCRIPTION_SQL),
    (describe.arm_agreement, describe.ARM_AGREEMENT_SQL),
    (design.flatten_products, design.FLATTEN_PRODUCTS_SQL),
    (design.flatten_arms, design.FLATTEN_ARMS_SQL),
    (design.flatten_questions, design.FLATTEN_QUESTIONS_SQL),
    (design.product_list_text, design.PRODUCT_LIST_TEXT_SQL),
    (design.design_grid, design.DESIGN_GRID_SQL),
    (design.pending_pairs, design.PENDING_PAIRS_SQL),
    (design.pending_pairs_retry_failed, design.PENDING_PAIRS_RETRY_FAILED_SQL),
    (design.collection_status, design.COLLECTION_STATUS_SQL),
    (design.render_unit_prompts, design.RENDER_UNIT_PROMPTS_SQL),
    (design.validate_participants, design.VALIDATE_PARTICIPANTS_SQL),
    (design.validate_responses, design.VALIDATE_RESPONSES_SQL),
    (effects.build_analysis_frame, effects.BUILD_ANALYSIS_FRAME_SQL),
    (effects.unit_means_table, effects.UNIT_MEANS_SQL),
    (effects.primary_effect, effects.PRIMARY_EFFECT_SQL),
    (effects.manipulation_check, effects.MANIPULATION_CHECK_SQL),
    (effects.multi_outcome_effects, effects.MULTI_OUTCOME_EFFECTS_SQL),
    (effects.per_item_effects, effects.PER_ITEM_EFFECTS_SQL),
    (effects.per_item_effect_labels, effects.PER_ITEM_EFFECT_LABELS_SQL),
    (effects.subgroup_effects, effects.SUBGROUP_EFFECTS_SQL),
    (effects.subgroup_effects_unit_level, effects.SUBGROUP_EFFECTS_UNIT_LEVEL_SQL),
    (models.model_factor_levels, models.MODEL_FACTOR_LEVELS_SQL),
    (effects.attention_sensitivity, effects.ATTENTION_SENSITIVITY_SQL),
    (effects.item_effects_unit_level, effects.ITEM_EFFECTS_UNIT_LEVEL_SQL),
    (describe.covariate_balance, describe.COVARIATE_BALANCE_SQL),
    (models.anova_interaction, models.ANOVA_INTERACTION_SQL),
    (models.mediation_paths, models.MEDIATION_PATHS_SQL),
]


CALL_CASES = [
    (calls.parse_call_answers, calls.PARSE_CALL_ANSWERS_SQL),
    (calls.quarantine_bad_replies, calls.QUARANTINE_BAD_REPLIES_SQL),
    (calls.ingest_call_archive, calls.INGEST_CALL_ARCHIVE_SQL),
    (calls.append_responses, calls.APPEND_RESPONSES_SQL),
    (calls.retry_outcomes, calls.RETRY_OUTCOMES_SQL),
    (calls.first_k_calls, calls.FIRST_K_CALLS_SQL),
    (calls.collection_throughput, calls.COLLECTION_THROUGHPUT_SQL),
    (calllog.stream_ingest_call_archive, calls.INGEST_CALL_ARCHIVE_SQL),
    (calllog.stream_collection_status, calllog.STREAM_COLLECTION_STATUS_SQL),
]



@pytest.mark.parametrize("fn,query", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, sf001, fn, query):
    check_against_sql(spark, fn, query, sf001)


@pytest.mark.parametrize("fn,query", CASES + CALL_CASES, ids=[f.__name__ for f, _ in CASES + CALL_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, fn, query):
    check_against_sql(spark, fn, query, odd)

@pytest.mark.parametrize("fn,query", CALL_CASES, ids=[f.__name__ for f, _ in CALL_CASES])
def test_call_jobs_match_reference_sql(spark, sf001, fn, query):
    check_against_sql(spark, fn, query, sf001)
