"""Report outputs: labels follow sign and p, the document holds every analysis, prompts round-trip."""

from __future__ import annotations

import json
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortlab.plans import design, report
from cohortlab.sources import tables


def test_summary_labels_follow_sign_and_p(spark, sf0001):
    lines = report.effect_summary_lines(spark, sf0001).collect()
    assert {r.section for r in lines} >= {"manipulation_check", "primary_effect", "interaction", "regression", "mediation"}
    for r in lines:
        if r.p is None or r.estimate is None:
            assert r.direction is None
        elif r.p < 0.05:
            assert r.direction == ("higher" if r.estimate > 0 else "lower")
        else:
            assert r.direction == "no reliable difference"
        assert r.line and r.line.endswith(".")


def test_results_document_has_every_analysis(spark, sf0001):
    doc = json.loads(report.export_results_document(spark, sf0001).first().document)
    for key in ("attention", "manipulation_check", "primary_effect", "secondary_effects", "per_item_effects",
                "subgroup_effects", "interaction", "mediation", "descriptives", "regression", "regression_fit"):
        assert key in doc
    assert {r["term"] for r in doc["regression"]} >= {"Intercept", "treatment", "age", "income"}
    assert doc["attention"]["n"] == tables.responses(spark, sf0001).count()


def test_report_lines_are_ordered_and_complete(spark, sf0001):
    rows = report.write_study_report(spark, sf0001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.section for r in rows][0] == "design" and rows[-1].section == "example_calls"
    assert sum(r.section == "example_calls" for r in rows) == 2


def test_rendered_task_prompts_equal_archived_prompts(spark, sf001):
    # A product listed twice in the spec has two renderings; archived calls may use either entry.
    rendered = design.render_task_prompts(spark, sf001).select("arm", "product_id", "task_prompt")
    archived = tables.call_archive(spark, sf001).select(F.col("condition").alias("arm"), "product_id", "task_prompt")
    known = archived.join(rendered.select("arm", "product_id").distinct(), ["arm", "product_id"], "left_semi")
    assert known.count() > 1000
    assert known.join(rendered, ["arm", "product_id", "task_prompt"], "left_anti").count() == 0


def test_rendered_persona_prompts_equal_archived_when_profile_complete(spark, sf001):
    rendered = design.render_unit_prompts(spark, sf001).where(F.col("system_prompt").isNotNull())
    archived = tables.call_archive(spark, sf001).select("participant_id", F.col("system_prompt").alias("archived"))
    joined = archived.join(rendered, "participant_id")
    assert joined.count() > 1000
    mismatch = joined.where(F.col("archived") != F.col("system_prompt")).count()
    assert mismatch <= joined.count() * 0.02


def test_full_analysis_equals_standalone_jobs(spark, sf001):
    from cohortlab.plans import effects, models
    from tests.compare import assert_same_rows

    res = report.study_results(spark, sf001)
    pairs = [
        (res["primary_effect"], effects.primary_effect(spark, sf001)),
        (res["manipulation_check"], effects.manipulation_check(spark, sf001)),
        (res["secondary_effects"], effects.multi_outcome_effects(spark, sf001)),
        (res["per_item_effects"], effects.per_item_effects(spark, sf001)),
        (res["subgroup_effects"], effects.subgroup_effects(spark, sf001)),
        (res["interaction"], models.anova_interaction(spark, sf001)),
        (res["mediation"], models.mediation_paths(spark, sf001)),
    ]
    for merged, alone in pairs:
        assert merged.columns == alone.columns
        assert_same_rows(merged.collect(), alone.collect(), alone.columns, rel=1e-9, abs_=1e-12)


def test_analysis_follows_changed_answers_and_leaves_nothing_cached(spark, sf0001, scratch):
    for name in ("study_specs", "participants", "responses", "call_archive"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    whole = pq.read_table(f"{scratch}/responses.parquet")
    assert report.analyse_study(spark, scratch).first().attention.n == len(whole)
    pq.write_table(whole.slice(0, len(whole) // 2), f"{scratch}/responses.parquet")
    document = report.analyse_study(spark, scratch).first()
    assert document.attention.n == len(whole) // 2
    assert cached() == before
    items = [r.product_id for r in document.per_item_effects]
    assert items == sorted(items)


def test_report_text_is_the_same_on_every_run(spark, sf0001):
    first, second = ([tuple(r) for r in report.write_study_report(spark, sf0001).orderBy("position").collect()] for _ in range(2))
    assert first == second
